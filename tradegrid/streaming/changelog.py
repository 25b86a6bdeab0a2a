"""Exactly-once micro-batch output as an append-only changelog table.

A streaming job's ``foreachBatch`` writes each batch into
``<root>/batches/<batch_id>`` through a staging folder that is renamed into
place. If a restarted query replays a batch whose folder already exists,
the write is skipped, so no batch lands twice. Each row carries its
``batch_id``; the current table is the latest row per key.

Only changed keys are written per batch, so the cost of a batch follows
the batch, not the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradegrid.plans import storage


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batches/{batch_id:012d}"


def committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return storage.exists(spark, batch_folder(root, batch_id))


def write_batch(rows: DataFrame, root: str, batch_id: int) -> bool:
    """Write one batch's rows once; returns False when the batch was already written."""
    spark = rows.sparkSession
    target = batch_folder(root, batch_id)
    if storage.exists(spark, target):
        return False
    stage = storage.staging_name(f"{root.rstrip('/')}/staging/{batch_id:012d}")
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(stage)
    storage.mkdirs(spark, f"{root.rstrip('/')}/batches")
    try:
        storage.rename(spark, stage, target)
    except FileExistsError:
        return False
    return True


def read_log(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """The rows of all committed batches, or None before the first."""
    batches = f"{root.rstrip('/')}/batches"
    paths = [f"{batches}/{n}" for n in storage.list_names(spark, batches) if n.isdigit()]
    if not paths:
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(*paths)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of each key (highest batch_id)."""
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    return (
        log.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), "batch_id").alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
    )


def sum_per_key(log: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Totals of additive per-batch deltas."""
    return log.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def last_batch(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest committed batch id (below ``before`` when given)."""
    names = [int(n) for n in storage.list_names(spark, f"{root.rstrip('/')}/batches") if n.isdigit()]
    if before is not None:
        names = [n for n in names if n < before]
    return max(names) if names else None
