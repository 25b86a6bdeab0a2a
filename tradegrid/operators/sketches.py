"""Small-memory estimates: distinct counts, quantiles and frequent partners.

These use Spark's mergeable sketches, so each task keeps a bounded summary
per group and only summaries cross the shuffle:

* distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``)
  with 2^14 buckets (about 0.8% relative standard error). A sketch keeps
  a plain list of hashed values until it grows, so small groups cost a
  few bytes and their counts are exact, and large groups are capped at a
  few KiB. The sketch ignores empty strings, so every value is prefixed
  with one fixed character: an empty partner name still counts once.
* ``percentile_approx`` is a Greenwald-Khanna summary; accuracy 10,000
  keeps the rank error under 0.01% of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrid.sources.energy import with_clock

SKETCH_LG_BUCKETS = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str) -> F.Column:
    """Estimated number of distinct non-NULL strings of a column, as BIGINT."""
    tagged = F.concat(F.lit("#"), F.col(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(tagged, SKETCH_LG_BUCKETS)).cast("long")


def approx_distinct_partners(records: DataFrame) -> DataFrame:
    """Estimated number of distinct partner strings per product."""
    return records.groupBy("product_code").agg(approx_distinct("country").alias("estimate"))


def approx_distinct_products_per_month(records: DataFrame) -> DataFrame:
    """Estimated number of distinct product codes per month key."""
    return records.groupBy("month_key").agg(approx_distinct("product_code").alias("estimate"))


def approx_value_quantiles(records: DataFrame) -> DataFrame:
    """Exact line count and approximate median and 90th percentile of line value per month key."""
    q = F.percentile_approx("value", [0.5, 0.9], QUANTILE_ACCURACY)
    return records.groupBy("month_key").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "month_key", "lines", F.col("_q")[0].alias("median_value"), F.col("_q")[1].alias("p90_value")
    )


def approx_energy_hour_quantiles(readings: DataFrame) -> DataFrame:
    """Exact reading count and approximate median and 95th percentile of consumption per hour of day."""
    c = with_clock(readings, keep_unreadable=True)
    q = F.percentile_approx("consumption", [0.5, 0.95], QUANTILE_ACCURACY)
    hour = F.when(F.col("_minute").isNotNull(), F.col("_hour")).alias("hour_of_day")
    return (
        c.groupBy(hour)
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"), F.count("_minute").alias("_n"))
        .where(F.col("_n") > 0)
        .select("hour_of_day", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def approx_frequent_partners(records: DataFrame, support: float = 0.05) -> DataFrame:
    """Partners named on at least ``support`` of all lines, with their line counts.

    One pass over the lines: counts per partner are combined map-side (a
    task holds one counter per partner it sees), and the total is a scalar
    subquery over the same small per-partner result. The counts are exact,
    which is within any error bound a sketch would allow.
    """
    freq = records.groupBy(F.col("country").alias("partner")).agg(F.count(F.lit(1)).alias("estimated_lines"))
    total = freq.select(F.sum("estimated_lines")).scalar()
    return freq.where(F.col("estimated_lines") >= F.lit(support) * total)
