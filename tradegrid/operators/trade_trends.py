"""How traded values and prices moved over time, apart from noise, late deliveries and changes of mix."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradegrid.functions import columns as C
from tradegrid.operators.trade_totals import with_calendar_month

#: Months that a level lasts at least.
LEAST_MONTHS = 3
#: Weight of a further level against the noise between neighbouring months.
LEVEL_WEIGHT = 1.5


def level_starts(values: np.ndarray) -> list[int]:
    """Where new levels begin in the cheapest split of a series into runs of three points or more.

    A split costs the squared distances from the mean of each run, and for every
    run after the first 1.5 * ln(n) times the mean squared step between
    neighbours. Of equal splits the one with fewest runs counts.
    """
    n = len(values)
    if n < 2 * LEAST_MONTHS:
        return []
    x = values - values.mean()
    sums, squares = np.concatenate(([0.0], np.cumsum(x))), np.concatenate(([0.0], np.cumsum(x * x)))
    extra = LEVEL_WEIGHT * np.log(n) * np.mean(np.diff(x) ** 2)
    cost, runs, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = -extra
    for end in range(LEAST_MONTHS, n + 1):
        low = np.arange(end - LEAST_MONTHS + 1)
        spread = squares[end] - squares[low] - (sums[end] - sums[low]) ** 2 / (end - low)
        total = cost[low] + np.maximum(spread, 0) + extra
        cheapest = np.flatnonzero(total == total.min())
        start[end] = cheapest[np.argmin(runs[cheapest])]
        cost[end], runs[end] = total[start[end]], runs[start[end]] + 1
    found, at = [], n
    while start[at]:
        at = start[at]
        found.append(int(at))
    return found[::-1]


def _level_changes(series: pd.Series) -> pd.Series:
    def changes(values: np.ndarray) -> list[dict]:
        starts = level_starts(values)
        levels = [float(run.mean()) for run in np.split(values, starts)]
        return [{"at": at, "level_before": a, "level_after": b} for at, a, b in zip(starts, levels, levels[1:])]

    return series.map(changes)


def product_value_breaks(records: DataFrame) -> DataFrame:
    """The months in which a product's monthly value moved to a new lasting level, with both levels.

    Lines are added up by product and month before any product's series is
    brought together, so a series has one number for each month.
    """
    monthly = with_calendar_month(records).groupBy("product_code", "period").agg(F.sum("value").alias("value")).where(F.col("period").isNotNull())
    series = monthly.groupBy("product_code").agg(F.sort_array(F.collect_list(F.struct("period", "value"))).alias("x")).where(F.size("x") >= 2 * LEAST_MONTHS)
    find = F.pandas_udf(_level_changes, "array<struct<at:int,level_before:double,level_after:double>>")
    changes = series.select("product_code", F.col("x.period").alias("periods"), find("x.value").alias("changes"))
    each = changes.select("product_code", "periods", F.explode("changes").alias("c"))
    return each.select("product_code", F.get("periods", F.col("c.at")).alias("period"), "c.level_before", "c.level_after")


def monthly_revisions(records: DataFrame) -> DataFrame:
    """How each calendar month's value grew with every delivery.

    A delivery is ``file_name`` up to its last '/'; deliveries come in code point
    order. ``completeness`` is the share of the month's final value that was known
    by then, NULL if that is 0.
    """
    delivery = F.regexp_extract("file_name", "^(.*)/[^/]*$", 1)
    per = with_calendar_month(records).groupBy("period", delivery.alias("delivery")).agg(F.count(F.lit(1)).alias("lines"), F.sum("value").alias("value"))
    month = Window.partitionBy("period")
    so_far, final = F.sum("value").over(month.orderBy("delivery")), F.sum("value").over(month)
    rows = per.where(F.col("period").isNotNull()).select("period", "delivery", "lines", "value", so_far.alias("value_so_far"), final.alias("final"))
    return rows.withColumn("completeness", F.when(F.col("final") != 0, F.col("value_so_far") / F.col("final"))).drop("final")


def trade_price_index(records: DataFrame) -> DataFrame:
    """Monthly price changes of imports and exports for an unchanged mix of products.

    Products traded in this and the previous month are compared. The change is
    the geometric mean of their price change at the old and at the new
    quantities. The index starts from 100, also after a month without comparison.
    """
    flows = records.where(F.col("flow").isin("IMP", "EXP")).withColumn("period", C.calendar_month("year", "month"))
    sums = flows.groupBy("flow", "period", "product_code").agg(F.sum("quantity").alias("q"), F.sum("value").alias("v")).where(F.col("period").isNotNull())
    # Each sum also counts as the previous one of the next month, so no join is needed.
    now = F.struct("period", F.lit(True).alias("now"), "q", "v")
    later = F.struct(F.add_months("period", 1).alias("period"), F.lit(False).alias("now"), "q", "v")
    both = sums.select("flow", "product_code", F.explode(F.array(now, later)).alias("x")).select("flow", "product_code", "x.*")
    is_now = F.col("now")
    pairs = both.groupBy("flow", "period", "product_code").agg(
        *(F.max(F.when(is_now if i else ~is_now, F.col(x))).alias(f"{x}{i}") for x in "qv" for i in (0, 1)), F.max("now").alias("now")
    )
    compared = (F.col("q0") > 0) & (F.col("v0") > 0) & (F.col("q1") > 0) & (F.col("v1") > 0)

    def total(prices: int, quantities: int) -> F.Column:
        return F.sum(F.when(compared, F.col(f"v{prices}") / F.col(f"q{prices}") * F.col(f"q{quantities}")))

    change = F.sqrt(total(1, 0) / total(0, 0) * total(1, 1) / total(0, 1))
    monthly = pairs.groupBy("flow", "period").agg(F.count(F.when(compared, 1)).alias("products"), change.alias("price_change"), F.max("now").alias("now")).where("now")
    in_order = Window.partitionBy("flow").orderBy("period")
    chained = monthly.withColumn("chain", F.count(F.when(F.col("price_change").isNull(), 1)).over(in_order))
    index = 100 * F.product(F.coalesce("price_change", F.lit(1.0))).over(Window.partitionBy("flow", "chain").orderBy("period"))
    return chained.select("flow", "period", "products", "price_change", index.alias("price_index"))
