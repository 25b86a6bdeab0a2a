"""The data behind the four charts, read back from saved text results.

Each report takes the ordered part-file lines of one result folder (see
``sources.saved``) and ends at a DataFrame; drawing is left to the caller.
Time-series points replace each other in line order (the last line of a
period wins, nothing is added). That rule is a ``max_by`` over the line
order, which combines map-side like a sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrid.functions import columns as C
from tradegrid.operators.ordering import with_positions
from tradegrid.operators.trade_totals import rank_by_frequency
from tradegrid.sources.saved import read_keyed_pairs, read_measure_tuples, read_partner_tuples, readable_pairs

# Series names of the monthly trend chart and of the energy chart.
QUANTITY_SERIES = ("Total Quantity", "Total Value")
ENERGY_SERIES = ("Total Consumption", "Total Production")
PARTNER_SERIES = "Trade Partners"
SCATTER_SERIES = "Trade Data"


def explode_partners(lists: DataFrame) -> DataFrame:
    """One row per list element (product_code, partner), repeats kept."""
    return lists.select("product_code", F.explode("partners").alias("partner"))


def partner_ranking_report(lines: DataFrame) -> DataFrame:
    """Partners of a saved partner-list folder ranked by occurrences, highest first."""
    partners = explode_partners(read_partner_tuples(lines))
    freq = partners.groupBy("partner").agg(F.count(F.lit(1)).alias("frequency"))
    return rank_by_frequency(freq)


def _last_per_period(pairs: DataFrame, period: F.Column) -> DataFrame:
    return (
        pairs.groupBy(period.alias("period"))
        .agg(F.max_by(F.struct("a", "b"), F.struct("file_name", "line_no")).alias("p"))
        .select("period", F.col("p.a").alias("a"), F.col("p.b").alias("b"))
    )


def monthly_series(lines: DataFrame) -> DataFrame:
    """One (quantity, value) point per calendar month of a saved monthly folder.

    '2023-4' and '2023-04' are the same month. A short line, a non-number or
    a key that is not a month fails the job.
    """
    pairs = read_keyed_pairs(lines, "monthly totals")
    return _last_per_period(pairs, C.require_year_month("key")).select(
        "period", F.col("a").alias("quantity"), F.col("b").alias("value")
    )


def series_long(points: DataFrame, labels: tuple[str, str]) -> DataFrame:
    """Two measures ``a`` and ``b`` per period as one long table (period, series, amount)."""
    return points.select(
        "period", F.col("a").alias(labels[0]), F.col("b").alias(labels[1])
    ).unpivot("period", list(labels), "series", "amount")


def series_chronological(series: DataFrame) -> DataFrame:
    """A series in time order, whatever the order of the saved lines; no gaps are filled."""
    return series.orderBy("period", *[c for c in ("series",) if c in series.columns])


def volume_value_points(products: DataFrame) -> DataFrame:
    """One (volume, value) point per product total; equal points and zeros are kept."""
    return products.select(F.col("quantity").alias("volume"), "value")


def monthly_trend_report(lines: DataFrame) -> DataFrame:
    """Two series per month ('Total Quantity', 'Total Value'), period as 'yyyy-MM'."""
    pts = monthly_series(lines).select(C.month_label("period").alias("period"), F.col("quantity").alias("a"), F.col("value").alias("b"))
    return series_long(pts, QUANTITY_SERIES)


def energy_minute_report(lines: DataFrame) -> DataFrame:
    """Two series per minute ('Total Consumption', 'Total Production') of a saved energy folder.

    The key's seconds are ignored, so readings of one minute replace each
    other; an unreadable key fails the job.
    """
    pairs = read_keyed_pairs(lines, "energy totals")
    p = C.minute_parts("key")
    label = C.minute_label(p["year"], p["month"], p["day"], p["hour"], p["minute_of_hour"])
    checked = F.when(p["minute"].isNotNull(), label).otherwise(
        F.raise_error(F.concat(F.lit("unreadable time key: "), F.col("key")))
    )
    return series_long(_last_per_period(pairs, checked), ENERGY_SERIES)


def volume_value_scatter_report(lines: DataFrame) -> DataFrame:
    """One point per saved product line on two base-10 logarithmic axes.

    The code is dropped; equal points and repeated codes are all kept.
    Short lines are skipped, non-numbers fail the job.
    """
    t = read_measure_tuples(lines, skip_short=True)
    return t.select(
        F.col("a").alias("volume"),
        F.col("b").alias("value"),
        C.log10_positive("a").alias("log_volume"),
        C.log10_positive("b").alias("log_value"),
    )


def _chart_series(points: DataFrame, labels: tuple[str, str]) -> DataFrame:
    """Two series of (period, a, b) points with positions in time order."""
    placed = with_positions(points, [F.col("period")])
    both = placed.select("position", F.col("period").alias("label"), F.col("a").alias(labels[0]), F.col("b").alias(labels[1]))
    long = both.unpivot(["position", "label"], list(labels), "series", "y")
    return long.select("series", "position", "label", F.lit(None).cast("double").alias("x"), "y")


def chart_points(partners: DataFrame, months: DataFrame, energy: DataFrame, products: DataFrame) -> DataFrame:
    """All points of the four charts, from the lines of four result folders: series, position, label, x, y.

    The order of lines means nothing here. Of several keys of one month the
    first by code point counts, and of several totals of one minute the one
    with the latest second (then the last key). Unreadable lines are skipped.
    The scatter chart has a point per product, without label or position.
    """
    ranked = partner_ranking_report(partners).select(
        F.lit(PARTNER_SERIES).alias("series"), F.col("position").cast("long").alias("position"), F.col("partner").alias("label"),
        F.lit(None).cast("double").alias("x"), F.col("frequency").cast("double").alias("y"),
    )
    month = F.col("month").isNotNull()
    by_month = readable_pairs(months).withColumn("month", C.parse_year_month("key")).where(month)
    by_month = by_month.groupBy(C.month_label("month").alias("period")).agg(F.min_by(F.struct("a", "b"), "key").alias("p")).select("period", "p.*")
    p = C.minute_parts("key")
    label = C.minute_label(p["year"], p["month"], p["day"], p["hour"], p["minute_of_hour"])
    by_minute = readable_pairs(energy).where(p["minute"].isNotNull()).select(label.alias("period"), p["seconds"].alias("seconds"), "key", "a", "b")
    by_minute = by_minute.groupBy("period").agg(F.max_by(F.struct("a", "b"), F.struct("seconds", "key")).alias("p")).select("period", "p.*")
    scatter = readable_pairs(products, trim=True).select(
        F.lit(SCATTER_SERIES).alias("series"), F.lit(None).cast("long").alias("position"), F.lit(None).cast("string").alias("label"),
        F.col("a").alias("x"), F.col("b").alias("y"),
    )
    return ranked.unionByName(_chart_series(by_month, QUANTITY_SERIES)).unionByName(_chart_series(by_minute, ENERGY_SERIES)).unionByName(scatter)
