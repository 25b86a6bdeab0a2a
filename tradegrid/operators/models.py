"""Fitted trends and forecasts behind the charts.

Least-squares fits use Spark's ``regr_*`` aggregates, which keep five
running sums per group, so a fit over millions of points is one combinable
aggregate. The meter forecast is a seasonal profile model built from
grouped means, also without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradegrid.functions import columns as C
from tradegrid.operators.trade_totals import product_totals, with_calendar_month
from tradegrid.sources.energy import with_clock

MIN_TREND_MONTHS = 3


def volume_value_power_fit(records: DataFrame) -> DataFrame:
    """Fit log10(value) = intercept + slope * log10(volume) over products with both totals above 0.

    One row: slope, intercept, r2 and points. Fewer than 2 points or no
    spread in x give NULL fit values.
    """
    pts = product_totals(records).where((F.col("quantity") > 0) & (F.col("value") > 0)).select(
        F.log10("quantity").alias("x"), F.log10("value").alias("y")
    )
    agg = pts.agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.count(F.lit(1)).alias("points"),
        F.var_pop("x").alias("_vx"),
    )
    ok = (F.col("points") >= 2) & (F.col("_vx") > 0)
    return agg.select(
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
        F.when(ok, F.col("r2")).alias("r2"),
        "points",
    )


def product_value_trend(records: DataFrame, min_months: int = MIN_TREND_MONTHS) -> DataFrame:
    """Per product, a linear trend of monthly traded value: months, slope, intercept.

    x counts months from January 2000; only months with lines are points,
    and products with fewer than ``min_months`` points are left out.
    """
    monthly = (
        with_calendar_month(records)
        .groupBy("product_code", "period")
        .agg(F.sum("value").alias("y"), F.count("period").alias("_dated"))
        .where(F.col("_dated") > 0)
        .withColumn("x", ((F.year("period") - 2000) * 12 + F.month("period") - 1).cast("double"))
    )
    return (
        monthly.groupBy("product_code")
        .agg(
            F.count(F.lit(1)).alias("months"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
        )
        .where(F.col("months") >= min_months)
    )


HOLD_OUT_HOURS = 48
MIN_METER_POINTS = 96
PROFILE_WEEKS = 4


def meter_consumption_forecast(readings: DataFrame) -> DataFrame:
    """Forecast each meter's 48 latest hourly points from its earlier ones.

    Points are the mean consumption per (meter, clock hour). Per meter the
    48 latest hours are held out; meters with fewer than 96 points are
    skipped. The model is a seasonal profile learned only from the
    training hours: the meter's mean at the same hour of day over its last
    ``PROFILE_WEEKS`` weeks of training data, scaled by the ratio of its
    last training week to that whole window (level), with the meter's
    hour-of-day mean over all training hours, then its overall mean, as
    fallbacks, so every held-out point gets a prediction.

    Windows are partitioned by meter: a meter's points are bounded by the
    hours in the data, not by the number of meters.
    """
    c = with_clock(readings.where(F.col("meter").isNotNull()), keep_unreadable=True)
    hour = F.when(F.col("_minute").isNotNull(), F.make_timestamp_ntz("_year", "_month", "_day", "_hour", F.lit(0), F.lit(0)))
    pts = (
        c.groupBy("meter", hour.alias("ts"))
        .agg(F.avg("consumption").alias("actual"), F.count("_minute").alias("_n"))
        .where(F.col("_n") > 0)
        .drop("_n")
    )
    by_meter = Window.partitionBy("meter")
    latest = Window.partitionBy("meter").orderBy(F.desc("ts"))
    ranked = pts.withColumn("_rank", F.row_number().over(latest)).withColumn("_n", F.count(F.lit(1)).over(by_meter))
    ranked = ranked.where(F.col("_n") >= MIN_METER_POINTS).withColumn("hod", F.hour("ts"))
    train = ranked.where(F.col("_rank") > HOLD_OUT_HOURS)
    test = ranked.where(F.col("_rank") <= HOLD_OUT_HOURS)

    # The last training hour per meter, over rows already partitioned by meter.
    last = F.max("ts").over(by_meter)
    train = train.withColumn("_last", last)
    recent = F.col("ts") > F.col("_last") - F.expr(f"INTERVAL {PROFILE_WEEKS * 7} DAYS")
    last_week = F.col("ts") > F.col("_last") - F.expr("INTERVAL 7 DAYS")
    by_hod = train.groupBy("meter", "hod").agg(
        F.avg(F.when(recent, F.col("actual"))).alias("_profile"),
        F.avg("actual").alias("_fallback"),
    )
    per_meter = train.groupBy("meter").agg(
        (F.avg(F.when(last_week, F.col("actual"))) / F.avg(F.when(recent, F.col("actual")))).alias("_level"),
        F.avg("actual").alias("_overall"),
    )
    scored = test.join(by_hod, ["meter", "hod"], "left").join(per_meter, "meter", "left")
    base = F.coalesce(F.col("_profile"), F.col("_fallback"), F.col("_overall"))
    predicted = base * F.coalesce(F.col("_level"), F.lit(1.0))
    return scored.select(
        "meter",
        C.hour_label(F.year("ts"), F.month("ts"), F.dayofmonth("ts"), F.hour("ts")).alias("hour"),
        "actual",
        predicted.alias("predicted"),
    )


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Mean absolute percentage error over held-out points with actual > 0."""
    return forecast.where(F.col("actual") > 0).agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual")) / F.col("actual")).alias("mape"),
        F.count(F.lit(1)).alias("points"),
    )
