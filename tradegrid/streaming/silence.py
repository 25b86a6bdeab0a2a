"""Alerts for meters that stop reporting while other meters go on.

A meter is silent while its newest hour is more than a day before the newest
hour of another meter. Lines count in the order of their line_id, and a batch
gives the alerts that its lines would give one by one, wherever batches end.

Spark's event-time timers only fire between batches and can't name the line
after which a meter is silent, so ``foreachBatch`` works this out with the
newest hour of each meter from the batch before. That table has one row for
each meter, and every batch writes its own, so a stopped batch starts again
from the same state. Tables of older batches aren't read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradegrid.functions import columns as C
from tradegrid.operators.meters import clocked_readings
from tradegrid.streaming import changelog as CL
from tradegrid.streaming.jobs import line_stream, run_query

SILENT_HOURS = 24
NEWEST = "meter string, hour int"
ALERTS = "meter string, last_hour string, line_id long"
# Stands for all lines of earlier batches.
_EARLIER = -(1 << 63)


def newest_hours(readings: DataFrame, known: DataFrame) -> DataFrame:
    """``meter, hour, line_id``: each rise of a meter's newest hour, beginning with the one in ``known``.

    ``known`` holds ``meter, hour`` from earlier batches. A meter has at most one
    row for each clock hour before its rows meet in one task.
    """
    seen = readings.groupBy("meter", "hour").agg(F.min("line_id").alias("line_id"))
    seen = seen.unionByName(known.withColumn("line_id", F.lit(_EARLIER)))
    order = Window.partitionBy("meter").orderBy("line_id")
    before = F.max("hour").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return seen.withColumn("before", before).where("before IS NULL OR hour > before").drop("before")


def silent_meters(rises: DataFrame, silent_hours: int = SILENT_HOURS) -> DataFrame:
    """One row each time a meter becomes silent: meter, last_hour and the line_id after which it is.

    A newest hour is left behind by the first line that is more than
    ``silent_hours`` later. These lines are found for all hours at once, in a
    running minimum over two rows for each clock hour.
    """
    hours = rises.groupBy("hour").agg(F.min("line_id").alias("line_id"))
    asked = hours.select((F.col("hour") + silent_hours + 1).alias("at"), F.lit(None).cast("long").alias("line_id"), "hour")
    both = hours.select(F.col("hour").alias("at"), "line_id", F.lit(None).cast("int").alias("hour")).unionByName(asked)
    left = both.select("hour", F.min("line_id").over(Window.orderBy(F.desc("at"))).alias("left_at")).where("hour IS NOT NULL AND left_at IS NOT NULL")

    order = Window.partitionBy("meter").orderBy("line_id")
    spans = rises.select("meter", "hour", "line_id", F.lag("line_id").over(order).alias("last"), F.lead("line_id").over(order).alias("next"))
    # A meter whose first line is already too old is silent at once.
    since = F.when((F.col("left_at") > F.col("line_id")) & (F.col("next").isNull() | (F.col("left_at") < F.col("next"))), F.col("left_at")).when(
        (F.col("left_at") < F.col("line_id")) & F.col("last").isNull(), F.col("line_id")
    )
    found = spans.join(left, "hour").select("meter", C.hour_number_label(F.col("hour")).alias("last_hour"), since.alias("line_id"))
    return found.where("line_id IS NOT NULL")


def _batch(batch: DataFrame, batch_id: int, work: str) -> None:
    spark = batch.sparkSession
    if CL.committed(spark, f"{work}/alerts", batch_id):
        return
    last = CL.last_batch(spark, f"{work}/newest", before=batch_id)
    known = spark.createDataFrame([], NEWEST)
    if last is not None:
        known = spark.read.schema(NEWEST).parquet(CL.batch_folder(f"{work}/newest", last))
    rises = newest_hours(clocked_readings(batch), known).cache()
    try:
        # The alerts commit the batch, so the state has to be there before.
        CL.write_batch(rises.groupBy("meter").agg(F.max("hour").alias("hour")), f"{work}/newest", batch_id)
        CL.write_batch(silent_meters(rises), f"{work}/alerts", batch_id)
    finally:
        rises.unpersist()


def silent_meter_alerts(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None, available_now: bool = True) -> DataFrame:
    """Alerts for silent meters from meter files that arrive in ``source``, in ascending order of line_id.

    Keeps ``<work>/alerts``, ``<work>/newest`` and a checkpoint. A restart on the
    same ``work`` neither loses nor repeats an alert. Returns all alerts so far.
    """
    lines = line_stream(spark, source, files_per_batch)
    run_query(lines.writeStream.foreachBatch(lambda rows, i: _batch(rows, i, work)), f"{work}/_checkpoints/alerts", available_now)
    log = CL.read_log(spark, f"{work}/alerts", ALERTS)
    return spark.createDataFrame([], ALERTS) if log is None else log
