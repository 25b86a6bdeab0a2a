"""Work tables in the cluster's shared folder.

A job that reads an intermediate result more than once writes it as a Parquet
table below ``spark.checkpoint.dir`` and reads it back. That cuts the lineage,
so a lost executor costs the tasks it ran and never the whole job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrid.operators.ordering import with_positions
from tradegrid.plans.storage import work_folder

#: Rows of a few numbers or short hashes that may be sent to every task.
SENT_ROWS = 500_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back."""
    spark = df.sparkSession
    folder = work_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def sent_if_few(rows: DataFrame) -> DataFrame:
    """A written table of narrow rows, to be joined with texts.

    If it has at most ``SENT_ROWS`` rows, it is sent to every task and the texts
    stay where they are. Otherwise both sides are shuffled, and the texts are
    not sorted.
    """
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows.hint("shuffle_hash")


def numbered_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for each row, and that column's name, which ``docs`` doesn't have.

    Every later read finds the same numbers. Rows read from Parquet files are
    numbered by file and place, so they aren't written again; others are.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(f"{key}file"), F.col("_metadata.row_index").alias(f"{key}place"))
    except AnalysisException:
        return saved(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-rows"), key
    files = placed.select(F.col(f"{key}file").alias("file")).distinct()
    files = saved(with_positions(files, [F.col("file")], "number"), "file-numbers")
    number = (F.shiftleft("number", 40) + F.col(f"{key}place")).alias(key)
    return placed.join(files, placed[f"{key}file"] == files["file"]).select(*(placed[f"`{c}`"] for c in docs.columns), number), key
