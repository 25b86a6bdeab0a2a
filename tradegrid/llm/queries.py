"""The operators on text corpora applied to the tables of a folder.

Every function takes ``(spark, tables_dir)`` and reads whole tables from
``<tables_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradegrid.llm.collocations import collocations
from tradegrid.llm.exact_dedup import exact_duplicates
from tradegrid.llm.hidden_markov import text_chances
from tradegrid.llm.jaccard_join import similar_texts
from tradegrid.llm.mixing import mix_sources
from tradegrid.llm.personal_data import BASE_KINDS, personal_data
from tradegrid.llm.pieces import encode_pieces
from tradegrid.llm.quality import quality_scores, train_quality
from tradegrid.llm.secret_scan import CERTAIN, secrets
from tradegrid.llm.spelling import spelling_variants
from tradegrid.llm.token_counts import token_counts
from tradegrid.llm.top_k import top_inner_products
from tradegrid.llm.warc import read_archives, with_revisits, write_archives
from tradegrid.plans.storage import work_folder

#: Weights of the sources in the training mix, taken in turn.
MIX_WEIGHTS = [5.0, 2.0, 1.0]
#: Texts scored below this are rejected.
QUALITY_BAR = 0.7
#: Longest text, in tokens, that fits a training window.
WINDOW_TOKENS = 1024


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(id_column: str, folds: int) -> Column:
    """A stable fold number, from the checksum of the id as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a training mix takes from each document so that the sources meet their target weights."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"), MIX_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of web archives written from all pages, equal payloads stored once."""
    pages = _table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )

    def urn(page: Column) -> Column:
        return F.concat(F.lit("urn:page:"), page)

    # A page without an id has a record name without one.
    name = urn(F.coalesce(F.col("id").cast("string"), F.lit("")))
    records = with_revisits(pages).select(name.alias("record_id"), "uri", "payload", urn(F.col("refers_to").cast("string")).alias("refers_to"))
    files = write_archives(records, work_folder(spark, "page-archives"))
    read = read_archives(files, with_payload=False)

    def page(column: str) -> Column:
        return F.substring_index(column, ":", -1).try_cast("long")

    return read.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "target_uri")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by chains of pairs that share three quarters of their five-word shingles."""
    return similar_texts(_table(spark, tables_dir, "documents"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the copy that stays of all texts equal to it but for white space."""
    found = exact_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others, in 1/1024 steps."""
    vectors = _table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: x.cast("double")).alias("x"))
    finite = vectors.where("forall(x, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('Infinity'))")
    rows = finite.select("id", F.transform("x", lambda v: F.floor(v * 1024)).alias("vector"))
    return top_inner_products(rows, rows.where("id % 100 = 0"), 10).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from three quarters of the labelled documents."""
    documents = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    weights = train_quality(texts.join(labels.where(_fold("id", 4) != 2), "id"))
    scores = quality_scores(documents, weights)
    return scores.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= QUALITY_BAR).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training window."""
    path = tokenizer or _tokenizer("byte_bpe_50k.json")
    counts = token_counts(_table(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > WINDOW_TOKENS)


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, with a tenth of all merges skipped."""
    return encode_pieces(_table(spark, tables_dir, "documents"), model or _tokenizer("piece_bpe_32k.model"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the certain kinds, their checksum and all spans."""
    found = personal_data(_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(certain, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("spans", lambda x: x["certain"])
    counts = [number(kind) for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_chances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under a language model of nine tenths of them."""
    scores = text_chances(_table(spark, tables_dir, "documents"), _fold("doc_id", 10) != 0)
    return scores.select("doc_id", (_fold("doc_id", 10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the certain kinds, their checksum, all spans and how many look live."""
    found = secrets(_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(certain, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    certain = F.filter("spans", lambda x: x["certain"])
    live = F.size(F.filter("spans", lambda x: x["live"])).cast("long").alias("n_live")
    counts = [number(x.kind) for x in CERTAIN]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), live)


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents with the more frequent word that each is a variant of."""
    return spelling_variants(_table(spark, tables_dir, "documents"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, tables_dir, "documents"), 2000)
