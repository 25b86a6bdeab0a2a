"""Raw delivered lines: from a line table or straight from text files.

Both readers give the same columns, so every job downstream works on either:
``line_id`` (orders lines by arrival), ``file_name``, ``line_no``,
``received_at`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradegrid.operators.ordering import with_positions

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table with one row per delivered line."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Delivered text files read as lines, with CRLF and byte-order marks handled.

    ``line_id`` follows arrival: files by modification time, then path, and
    lines by their place in the file (files may have up to 1 TB). ``line_no``
    is unknown for a plain text scan and left NULL.
    """
    def reader(kind: str) -> DataFrame:
        found = spark.read.format(kind).option("recursiveFileLookup", "true")
        return (found.option("pathGlobFilter", glob) if glob else found).load(path)

    # Only names and times are read here. Spark sends them to every task if they are few.
    files = reader("binaryFile").select(F.col("_metadata.file_path").alias("file_name"), F.col("modificationTime").alias("received_at"))
    arrived = with_positions(files, [F.col("received_at"), F.col("file_name")], "arrival")
    # A task reads one full block of a file, or several short ones, so its row numbers stay below the block's length.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    raw = reader("text").select(
        F.col("_metadata.file_path").alias("file_name"), (F.col("_metadata.file_block_start") + row).alias("place"), F.col("value").alias("line")
    )
    return raw.join(arrived, "file_name").select(
        (F.shiftleft("arrival", 40) + F.col("place")).alias("line_id"),
        "file_name",
        F.lit(None).cast("int").alias("line_no"),
        "received_at",
        "line",
    )


def drop_header_lines(lines: DataFrame, prefix: str) -> DataFrame:
    """Drop every line that starts with ``prefix`` (case-sensitive), wherever it stands.

    Delivered files repeat their header mid-file, so position is never used.
    """
    return lines.where(~F.coalesce(F.col("line").startswith(prefix), F.lit(False)))
