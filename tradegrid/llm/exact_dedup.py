"""Exact de-duplication of texts that differ at most in white space.

Rows are grouped by the 128-bit hash of their normalised text. Only hashes and
lengths are shuffled for that. The texts of repeated hashes are then compared
byte by byte: the smallest and the largest text of a hash are equal when all
are. That comparison combines in each task before the shuffle, so a group with
a third of all rows moves one text per task. Should two different texts share
a hash, its rows are grouped again by the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradegrid.llm.tables import saved, sent_if_few

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts that it belongs to.

    Returns ``id_column``, ``keep_id`` (the group's row that stays: the longest
    original text, then the smallest id), ``group_size`` and ``text_sha256`` of
    the normalised text. Null, empty and white-space texts are equal. A null id
    sorts before all others. Rows with the same id count as rows of their own,
    and all of them carry the group's ``keep_id``. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    norm = normalised(F.col("text"))
    prints = saved(
        docs.select(
            "id",
            F.unhex(content_hash(norm)).alias("hash"),
            F.coalesce(F.char_length("text"), F.lit(0)).alias("length"),
            F.unhex(F.sha2(norm, 256)).alias("sha"),
        ),
        "content-hashes",
    )
    best = F.min(F.struct((-F.col("length")).alias("shorter"), "id")).alias("best")
    groups = saved(
        prints.groupBy("hash").agg(F.count(F.lit(1)).alias("size"), best).where("size > 1"), "repeated-hashes"
    )
    grouped = prints.join(groups, "hash", "left")

    texts = docs.select(F.unhex(content_hash(norm)).alias("hash"), norm.alias("norm")).join(sent_if_few(groups.select("hash")), "hash", "left_semi")
    ends = texts.groupBy("hash").agg(F.min("norm").alias("low"), F.max("norm").alias("high"))
    collisions = saved(ends.where("low != high").select("hash"), "hash-collisions")
    if not collisions.isEmpty():
        apart = docs.select("id", "text", F.unhex(content_hash(norm)).alias("hash")).join(collisions, "hash", "left_semi")
        apart = apart.select("id", F.char_length("text").alias("length"), norm.alias("norm"))
        exact = apart.groupBy("norm").agg(F.count(F.lit(1)).alias("size"), best)
        regrouped = apart.join(exact, "norm").select("id", "best", "size", F.unhex(F.sha2("norm", 256)).alias("sha"))
        clean = grouped.join(collisions, "hash", "left_anti").select("id", "best", "size", "sha")
        grouped = clean.unionByName(regrouped)
    repeated = F.col("size").isNotNull()
    return grouped.select(
        F.col("id").alias(id_column),
        F.when(repeated, F.col("best.id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
