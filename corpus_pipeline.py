"""From raw documents to training pieces, in five stages.

Each stage takes all documents that the one before it kept, as
``(spark, docs, tables_dir)``. Its result is written as Parquet and read again
for the next stage, so a lost executor never sends the job back to the start.

Every row is decided by itself, also one that shares its ``doc_id`` with others
or has none. A null text counts as an empty one, and long texts are handled
whole. An empty table gives an empty result in every stage. Columns other than
``doc_id``, ``text`` and ``source`` are handed on, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradegrid.llm.exact_dedup import exact_duplicates
from tradegrid.llm.jaccard_join import similar_texts
from tradegrid.llm.mixing import mix_sources
from tradegrid.llm.pieces import encode_pieces
from tradegrid.llm.quality import texts_of_quality, train_quality
from tradegrid.llm.queries import MIX_WEIGHTS, QUALITY_BAR
from tradegrid.llm.tables import numbered_rows, saved, sent_if_few


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on all labelled documents, doesn't reject.

    Null and empty texts have no words to judge by and get the classifier's average verdict.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    weights = train_quality(docs.select(F.col("doc_id").alias("id"), "text").join(labels, "id"))
    return texts_of_quality(docs, weights, QUALITY_BAR)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts; null, empty and white-space texts are one group."""
    rows, key = numbered_rows(docs)
    found = exact_duplicates(rows, key)
    dropped = saved(found.where(F.col(key) != F.col("keep_id")).select(key), "dropped-copies")
    return rows.join(sent_if_few(dropped), key, "left_anti").drop(key)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar texts; texts without words stay."""
    rows, key = numbered_rows(docs)
    found = similar_texts(rows, key)
    dropped = saved(found.where(F.col(key) != F.col("component_id")).select(key), "dropped-near-copies")
    return rows.join(sent_if_few(dropped), key, "left_anti").drop(key)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the training mix takes them; those without words are taken by chance."""
    rows, key = numbered_rows(docs)
    taken = mix_sources(rows, MIX_WEIGHTS, id_column=key).where("copies > 0")
    copies = saved(taken.select(key, F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(key), "mix-copies")
    return rows.join(sent_if_few(copies), key).drop(key)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as SentencePiece ids, in which copies of a document differ; null and empty texts have none."""
    rows, key = numbered_rows(docs)
    return encode_pieces(rows, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), draw_column=key)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing sources to target weights", mixed),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
