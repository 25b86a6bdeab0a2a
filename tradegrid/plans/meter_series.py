"""Delivered meter files turned into one clean hourly series for each meter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradegrid.functions import columns as C
from tradegrid.operators.meters import clocked_readings
from tradegrid.plans import sinks
from tradegrid.plans.storage import checkpoint_root
from tradegrid.sources import energy as E
from tradegrid.sources.trade import reject_reason

#: Longest gap, in hours, that is estimated.
SHORT_GAP = 3


def unusable_lines(lines: DataFrame) -> DataFrame:
    """Lines without a reading of a known meter and hour: line_id, file_name, line_no and the first reason.

    Reasons are those of the meter line quarantine, then ``no_meter`` and
    ``bad_time``. Headers are left out.
    """
    clock = C.minute_parts("date_time")
    real = F.coalesce(clock["minute"].isNotNull() & (clock["seconds"] < 60), F.lit(False))
    reason = (
        F.when(~E.valid_condition(), reject_reason(F.col("line"), E.SEPARATOR, E.MIN_FIELDS, (E.CONSUMPTION_FIELD, E.PRODUCTION_FIELD)))
        .when(~E.names_meter(), F.lit("no_meter"))
        .when(~real, F.lit("bad_time"))
    )
    texts = lines.where(~F.col("line").startswith(E.HEADER_PREFIX)).withColumn("date_time", F.substring_index("line", E.SEPARATOR, 1))
    return texts.select("line_id", "file_name", "line_no", reason.alias("reason")).where("reason IS NOT NULL")


def latest_readings(readings: DataFrame) -> DataFrame:
    """The last delivered reading of each meter and hour, with the number of readings it was chosen from."""
    last = F.max(F.struct("line_id", "consumption", "production")).alias("last")
    return readings.groupBy("meter", "hour").agg(last, F.count(F.lit(1)).alias("n")).select("meter", "hour", "last.*", "n")


def replaced_readings(readings: DataFrame, latest: DataFrame) -> DataFrame:
    """Readings that a later line replaced, with the ``replaced_by`` line_id."""
    chosen = latest.where("n > 1").select("meter", "hour", F.col("line_id").alias("replaced_by"))
    found = readings.join(chosen, ["meter", "hour"]).where("line_id < replaced_by")
    return found.select("line_id", "meter", C.hour_number_label(F.col("hour")).alias("hour"), "consumption", "production", "replaced_by")


def hourly_series(latest: DataFrame, short_gap: int = SHORT_GAP) -> DataFrame:
    """One row per meter and hour; gaps of up to ``short_gap`` hours lie on the line between their neighbours.

    Longer gaps stay open. A meter has one row for each clock hour, so its
    window stays small however often its readings were delivered.
    """
    order = Window.partitionBy("meter").orderBy("hour")
    after = F.lead(F.struct("hour", "consumption", "production")).over(order)
    steps = F.col("after.hour") - F.col("hour")
    filled = F.when(steps <= short_gap + 1, steps - 1).otherwise(0)
    rows = latest.withColumn("after", after).withColumn("step", F.explode(F.sequence(F.lit(0), F.coalesce(filled, F.lit(0)))))

    def between(name: str) -> F.Column:
        line = F.col(name) + (F.col(f"after.{name}") - F.col(name)) * F.col("step") / steps
        return F.when(F.col("step") == 0, F.col(name)).otherwise(line).alias(name)

    hour = C.hour_number_label(F.col("hour") + F.col("step")).alias("hour")
    return rows.select("meter", hour, between("consumption"), between("production"), (F.col("step") > 0).alias("estimated"))


def meter_series_job(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Write the hourly series of all meters and return it.

    ``<out_root>/series`` is a versioned table for later jobs; malformed lines
    go to ``<out_root>/quarantine`` and readings replaced by later ones to
    ``<out_root>/replaced``. The series is committed last, so a stopped run
    leaves the version before it in place and can simply be started again.
    """
    checkpoint_root(spark)
    readings = clocked_readings(lines)
    latest = latest_readings(readings).checkpoint()
    sinks.write_version(unusable_lines(lines), f"{out_root}/quarantine")
    sinks.write_version(replaced_readings(readings, latest), f"{out_root}/replaced")
    return spark.read.parquet(sinks.write_version(hourly_series(latest), f"{out_root}/series"))
