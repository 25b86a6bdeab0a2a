"""Streaming jobs over delivered lines arriving as files.

The source is a folder where line files (the Parquet line layout of
``sources.lines``) land in arrival order. Each job is a Structured
Streaming query with its own checkpoint folder, so a stopped job resumes
from its last committed batch: Spark replays at most the uncommitted batch,
and the changelog skips a batch it already wrote.

* Totals jobs use Spark's stateful streaming aggregation in ``update``
  mode. The state holds one row per key; each batch emits only the keys it
  changed, appended to a changelog table. A second query on the same
  source writes rejected lines to a Parquet quarantine (the file sink is
  exactly-once on its own).
* The late-reading hour job needs per-line lateness: a reading is late if
  its hour is more than 6 hours before the newest hour of any earlier line.
  Spark's watermark advances only between batches, so this job computes
  the rule itself inside ``foreachBatch`` with a prefix maximum over
  line_id ranges and a carried maximum from the previous batch.

With ``available_now=True`` (the default) a job processes every file that
has arrived and stops, which suits a scheduled run; with ``False`` its
queries keep running every 30 seconds and are listed in
``spark.streams.active`` under names starting with ``tradegrid:``.

For large key counts, set ``spark.sql.streaming.stateStore.providerClass``
to the RocksDB provider in the cluster configuration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradegrid.functions import columns as C
from tradegrid.operators.ordering import prefix_max_before
from tradegrid.plans import sinks
from tradegrid.sources import energy as E
from tradegrid.sources import kv as K
from tradegrid.sources import trade as T
from tradegrid.sources.lines import LINE_SCHEMA
from tradegrid.streaming import changelog as CL

LATE_HOURS = 6


def line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered line files read as a stream, oldest files first."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_query(query_builder, checkpoint: str, available_now: bool) -> None:
    """Start a query on its checkpoint; with ``available_now`` wait until the arrived files are done."""
    name = "tradegrid:" + checkpoint.rstrip("/").split("/_checkpoints/")[-1] + ":" + checkpoint
    writer = query_builder.option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise RuntimeError(str(q.exception()))


def _quarantine_query(lines: DataFrame, reason: F.Column, header: str, out: str, checkpoint: str, available_now: bool) -> None:
    rejects = (
        lines.where(~F.col("line").startswith(header))
        .select("line_id", "file_name", "line_no", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    run_query(rejects.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, available_now)


def _changelog_query(agg: DataFrame, root: str, checkpoint: str, available_now: bool) -> None:
    def sink(batch: DataFrame, batch_id: int) -> None:
        CL.write_batch(batch, root, batch_id)

    run_query(agg.writeStream.outputMode("update").foreachBatch(sink), checkpoint, available_now)


# ----------------------------------------------------------- energy totals

def energy_totals_stream(
    spark: SparkSession, source: str, work: str, files_per_batch: int | None = None, available_now: bool = True
) -> DataFrame:
    """Per-timestamp consumption and production totals kept current as files arrive.

    Writes ``<work>/totals`` (changelog), ``<work>/quarantine`` and the
    checkpoints under ``<work>/_checkpoints``. Returns the current totals.
    """
    lines = line_stream(spark, source, files_per_batch)
    totals = E.energy_records(lines).groupBy("date_time").agg(
        F.sum("consumption").alias("consumption"), F.sum("production").alias("production")
    )
    _changelog_query(totals, f"{work}/totals", f"{work}/_checkpoints/totals", available_now)
    reason = T.reject_reason(F.col("line"), E.SEPARATOR, E.MIN_FIELDS, (E.CONSUMPTION_FIELD, E.PRODUCTION_FIELD))
    _quarantine_query(lines, reason, E.HEADER_PREFIX, f"{work}/quarantine", f"{work}/_checkpoints/quarantine", available_now)
    return current_energy_totals(spark, work)


def current_energy_totals(spark: SparkSession, work: str) -> DataFrame:
    log = CL.read_log(spark, f"{work}/totals", "date_time string, consumption double, production double, batch_id long")
    if log is None:
        return spark.createDataFrame([], "date_time string, consumption double, production double")
    return CL.latest_per_key(log, ["date_time"])


# ------------------------------------------------------------ trade totals

def trade_totals_stream(
    spark: SparkSession,
    source: str,
    base_kv: DataFrame,
    work: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Product totals upserted into the key-value table after each batch.

    Each batch appends the changed products' packed 'q,v' entries to the
    changelog ``<work>/kv_updates``; the key-value table after batch n is
    ``base_kv`` upserted with the latest entry per product up to n (see
    ``current_kv``). Returns the typed totals of the products seen.
    """
    lines = line_stream(spark, source, files_per_batch)
    totals = T.trade_records(lines).groupBy("product_code").agg(
        F.sum("quantity").alias("quantity"), F.sum("value").alias("value")
    )
    entries = totals.select(
        F.lit(K.PRODUCT_TOTALS).alias("namespace"),
        F.col("product_code").alias("field"),
        C.pack_measures("quantity", "value").alias("value"),
        "quantity",
        F.col("value").alias("value_d"),
    )
    _changelog_query(entries, f"{work}/kv_updates", f"{work}/_checkpoints/kv_updates", available_now)
    reason = T.reject_reason(F.col("line"), T.SEPARATOR, T.MIN_FIELDS, (T.QUANTITY_FIELD, T.VALUE_FIELD))
    _quarantine_query(lines, reason, T.HEADER_PREFIX, f"{work}/quarantine", f"{work}/_checkpoints/quarantine", available_now)
    latest = _latest_entries(spark, work)
    if latest is None:
        return spark.createDataFrame([], "product_code string, quantity double, value double")
    return latest.select(F.col("field").alias("product_code"), "quantity", F.col("value_d").alias("value"))


def _latest_entries(spark: SparkSession, work: str, as_of_batch: int | None = None) -> DataFrame | None:
    log = CL.read_log(
        spark,
        f"{work}/kv_updates",
        "namespace string, field string, value string, quantity double, value_d double, batch_id long",
    )
    if log is None:
        return None
    if as_of_batch is not None:
        log = log.where(F.col("batch_id") <= as_of_batch)
    return CL.latest_per_key(log, ["namespace", "field"])


def current_kv(spark: SparkSession, base_kv: DataFrame, work: str, as_of_batch: int | None = None) -> DataFrame:
    """The key-value table: the base snapshot upserted with every committed batch.

    With ``as_of_batch`` the table is the one published after that batch.
    """
    latest = _latest_entries(spark, work, as_of_batch)
    if latest is None:
        return base_kv
    return sinks.kv_upsert(base_kv, latest.select("namespace", "field", "value"))


# ---------------------------------------------------------- monthly totals

def monthly_totals_stream(
    spark: SparkSession, source: str, work: str, files_per_batch: int | None = None, available_now: bool = True
) -> DataFrame:
    """Monthly totals per month key; late revision lines update their old month.

    No watermark: every valid line updates its month however old it is,
    and ``last_line_id`` is the newest line that changed the month.
    """
    lines = line_stream(spark, source, files_per_batch)
    agg = T.trade_records(lines).groupBy("month_key").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("value").alias("value"),
        F.count(F.lit(1)).alias("lines"),
        F.max("line_id").alias("last_line_id"),
    )
    _changelog_query(agg, f"{work}/months", f"{work}/_checkpoints/months", available_now)
    log = CL.read_log(
        spark, f"{work}/months",
        "month_key string, quantity double, value double, lines long, last_line_id long, batch_id long",
    )
    if log is None:
        return spark.createDataFrame([], "month_key string, quantity double, value double, lines long, last_line_id long")
    return CL.latest_per_key(log, ["month_key"])


# ----------------------------------------------------- late energy readings

def _hour_index(year: F.Column, month: F.Column, day: F.Column, hour: F.Column) -> F.Column:
    """Hours since 1970-01-01 00:00 of a clock reading, with no time zone involved."""
    return F.unix_date(F.make_date(year, month, day)).cast("long") * 24 + hour


def _hour_text(index: F.Column) -> F.Column:
    day = F.date_add(F.lit("1970-01-01").cast("date"), (index / 24).cast("int"))
    return C.hour_label(F.year(day), F.month(day), F.dayofmonth(day), (index % 24).cast("int"))


def _late_batch(batch: DataFrame, batch_id: int, work: str) -> None:
    spark = batch.sparkSession
    root = f"{work}/hours"
    if CL.committed(spark, root, batch_id):
        return
    prev = CL.last_batch(spark, f"{work}/state", before=batch_id)
    carry = None
    if prev is not None:
        carry = spark.read.parquet(CL.batch_folder(f"{work}/state", prev)).first()["max_hour"]
    clocked = E.with_clock(E.energy_records(batch)).select(
        "line_id", "consumption", "production", _hour_index(F.col("_year"), F.col("_month"), F.col("_day"), F.col("_hour")).alias("hour_index")
    ).cache()
    ranked = prefix_max_before(clocked, "line_id", "hour_index", carry)
    late = F.col("_before").isNotNull() & (F.col("hour_index") < F.col("_before") - LATE_HOURS)
    ranked = ranked.withColumn("_late", late).cache()
    try:
        kept = ranked.where(~F.col("_late")).groupBy("hour_index").agg(
            F.sum("consumption").alias("consumption"),
            F.sum("production").alias("production"),
            F.count(F.lit(1)).alias("readings"),
        )
        lates = ranked.where(F.col("_late")).select(
            "line_id", _hour_text(F.col("hour_index")).alias("hour"), "consumption", "production"
        )
        newest = ranked.agg(F.max("hour_index").alias("m")).first()["m"]
        max_hour = max([h for h in (carry, newest) if h is not None], default=None)
        # Late rows, the hours this batch closes and the carried maximum
        # first; the hour deltas commit the batch.
        CL.write_batch(lates, f"{work}/late", batch_id)
        CL.write_batch(_closed_hours(spark, work, kept, batch_id, carry, max_hour), f"{work}/final", batch_id)
        CL.write_batch(spark.createDataFrame([(max_hour,)], "max_hour long"), f"{work}/state", batch_id)
        CL.write_batch(kept, root, batch_id)
    finally:
        ranked.unpersist()
        clocked.unpersist()


def _closed_hours(spark: SparkSession, work: str, kept: DataFrame, batch_id: int, carry, newest) -> DataFrame:
    """Final totals of the hours that this batch moves out of reach of later readings.

    An hour is closed once it is more than 6 hours before the newest hour
    seen: any later reading of it would be late. The hours closed here lie
    between the previous bound and the new one, so only their deltas are read.
    """
    empty = spark.createDataFrame([], "hour_index long, consumption double, production double, readings long")
    if newest is None:
        return empty
    hi = newest - LATE_HOURS
    lo = None if carry is None else carry - LATE_HOURS
    log = CL.read_log(
        spark, f"{work}/hours", "hour_index long, consumption double, production double, readings long, batch_id long"
    )
    this = kept.withColumn("batch_id", F.lit(batch_id).cast("long"))
    deltas = this if log is None else log.where(F.col("batch_id") < batch_id).unionByName(this)
    window = F.col("hour_index") < hi
    if lo is not None:
        window = window & (F.col("hour_index") >= lo)
    return CL.sum_per_key(deltas.where(window), ["hour_index"], ["consumption", "production", "readings"])


def closed_hours(spark: SparkSession, work: str) -> DataFrame:
    """The hours emitted as final, each once, with their totals."""
    log = CL.read_log(
        spark, f"{work}/final", "hour_index long, consumption double, production double, readings long, batch_id long"
    )
    if log is None:
        return spark.createDataFrame([], "hour string, consumption double, production double, readings long")
    return log.select(_hour_text(F.col("hour_index")).alias("hour"), "consumption", "production", "readings")


def energy_hour_stream_late(
    spark: SparkSession, source: str, work: str, files_per_batch: int | None = None, available_now: bool = True
) -> DataFrame:
    """Hourly totals by event time, leaving out readings more than 6 hours late.

    A reading is late when its hour is more than 6 hours before the newest
    hour among all valid readings with a smaller line_id, as if every line
    were its own batch. Late readings go to ``<work>/late`` with their
    line_id. Hour totals are additive per-batch deltas in ``<work>/hours``;
    each batch appends the hours it closes (no later reading can change
    them) with their final totals to ``<work>/final`` (``closed_hours``).
    Returns the totals of all hours with kept readings, closed or not.
    """
    lines = line_stream(spark, source, files_per_batch)
    run_query(
        lines.writeStream.foreachBatch(lambda b, i: _late_batch(b, i, work)),
        f"{work}/_checkpoints/hours",
        available_now,
    )
    return hour_totals(spark, work)


def hour_totals(spark: SparkSession, work: str) -> DataFrame:
    log = CL.read_log(
        spark, f"{work}/hours", "hour_index long, consumption double, production double, readings long, batch_id long"
    )
    if log is None:
        return spark.createDataFrame([], "hour string, consumption double, production double, readings long")
    s = CL.sum_per_key(log, ["hour_index"], ["consumption", "production", "readings"])
    return s.select(_hour_text(F.col("hour_index")).alias("hour"), "consumption", "production", "readings", "hour_index")


def late_readings(spark: SparkSession, work: str) -> DataFrame:
    """The readings left out as late, with their line_id and hour."""
    log = CL.read_log(
        spark, f"{work}/late", "line_id long, hour string, consumption double, production double, batch_id long"
    )
    if log is None:
        return spark.createDataFrame([], "line_id long, hour string, consumption double, production double")
    return log.drop("batch_id")


def finished_hours(spark: SparkSession, work: str) -> DataFrame:
    """Hours that no later reading can change: older than the newest hour minus 6 hours."""
    last = CL.last_batch(spark, f"{work}/state")
    totals = hour_totals(spark, work)
    newest = None
    if last is not None:
        newest = spark.read.parquet(CL.batch_folder(f"{work}/state", last)).first()["max_hour"]
    if newest is None:
        return totals.where(F.lit(False))
    return totals.where(F.col("hour_index") < F.lit(newest - LATE_HOURS))


__all__ = [
    "energy_totals_stream",
    "trade_totals_stream",
    "monthly_totals_stream",
    "energy_hour_stream_late",
    "current_kv",
    "finished_hours",
    "closed_hours",
    "late_readings",
]
