"""Global row positions and running maxima in a total order, computed in parallel.

A window without a partition key moves every row into one task. Both functions
here cut the rows into ranges of the order instead, carry one small total per
range, and finish inside each range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradegrid.plans.storage import checkpoint_root

DEFAULT_ROWS_PER_RANGE = 1_000_000


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the BIGINT ``name`` = 1..n following ``order`` (ascending columns forming a unique key).

    Descending order is expressed by the caller, for example by negating a
    number. Rows are range-partitioned and sorted by the key and then
    checkpointed, which fixes each row's partition and its place in it. The
    place plus the rows of all earlier partitions is the position. Only one
    count per partition is brought together for that.
    """
    checkpoint_root(df.sparkSession)
    keys = [c.alias(f"_k{i}") for i, c in enumerate(order)]
    names = [f"_k{i}" for i in range(len(order))]
    placed = (
        df.select("*", *keys)
        .repartitionByRange(*names)
        .sortWithinPartitions(*names)
        .drop(*names)
        .withColumn("_place", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id holds the partition in its upper bits and the row's place in the lower 33.
    part = F.shiftright("_place", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_part", F.coalesce(earlier, F.lit(0)).alias("_start"))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.withColumn("_part", part)
        .join(starts, "_part")
        .withColumn(name, F.col("_start") + place + 1)
        .drop("_part", "_place", "_start")
    )


def group_medians(df: DataFrame, key: str, value: str, unique: str) -> DataFrame:
    """The exact median of ``value`` per ``key``, as columns ``key`` and ``median``; nulls are left out.

    The values of all keys are sorted together, so a key with a third of all
    rows is spread over many tasks, and the one or two rows in the middle of
    each key are picked by position. ``unique`` tells equal values apart.
    """
    placed = with_positions(df.where(F.col(value).isNotNull()).select(key, value, unique), [F.col(key), F.col(value), F.col(unique)])
    spans = placed.groupBy(key).agg((F.min("position") + F.max("position")).alias("ends"))
    middle = spans.select(F.explode(F.array_distinct(F.expr("array(ends DIV 2, (ends + 1) DIV 2)"))).alias("position"))
    return placed.join(middle, "position", "left_semi").groupBy(key).agg(F.avg(value).alias("median"))


def prefix_max_before(
    df: DataFrame, order: str, value: str, carry=None, rows_per_range: int = DEFAULT_ROWS_PER_RANGE
) -> DataFrame:
    """Add ``_before`` = the largest ``value`` over rows with a smaller ``order``, and ``carry``.

    ``order`` is a unique numeric column. Rows are cut into ranges of
    ``order`` holding about ``rows_per_range`` rows each; the maximum of
    every earlier range (one small aggregate, bounded by the number of
    ranges) starts each range, and a window inside the range finishes it.
    """
    stats = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return df.withColumn("_before", F.lit(carry).cast(df.schema[value].dataType))
    ranges = max(1, math.ceil(stats["n"] / rows_per_range))
    width = (stats["hi"] - stats["lo"]) // ranges + 1
    # Whole-number division: doubles would misplace ids beyond 2**53.
    keyed = df.withColumn("_range", F.expr(f"(CAST({order} AS BIGINT) - {stats['lo']}L) DIV {width}L"))
    maxima = dict(keyed.groupBy("_range").agg(F.max(value).alias("m")).collect())
    starts, running = [], carry
    for r in range(ranges):
        starts.append(running)
        m = maxima.get(r)
        if m is not None and (running is None or m > running):
            running = m
    start = F.element_at(F.array(*[F.lit(v).cast(df.schema[value].dataType) for v in starts]), F.col("_range").cast("int") + 1)
    within = F.max(value).over(
        Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return keyed.withColumn("_before", F.greatest(within, start)).drop("_range")
