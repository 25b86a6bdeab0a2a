"""Totals and series over typed electricity readings.

Inputs come from ``sources.energy.energy_records``. The exact timestamp
text is the key of the per-timestamp result; clock-based results (hour, day,
minute) first read the text with ``with_clock`` and leave out unreadable
ones. No time zone is applied anywhere: labels are built from the parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradegrid.functions import columns as C
from tradegrid.sources.energy import CLOCKED_ENERGY_SQL, VALID_ENERGY_LINES_SQL, with_clock


def energy_totals(readings: DataFrame) -> DataFrame:
    """Summed consumption and production per exact timestamp text."""
    return readings.groupBy("date_time").agg(
        F.sum("consumption").alias("consumption"), F.sum("production").alias("production")
    )


def _dated(key: F.Column) -> F.Column:
    """The key for readable timestamps, NULL for the others (their group is dropped later)."""
    return F.when(F.col("_minute").isNotNull(), key)


def _sums() -> tuple[F.Column, ...]:
    return (
        F.sum("consumption").alias("consumption"),
        F.sum("production").alias("production"),
        F.count(F.lit(1)).alias("readings"),
    )


def energy_hour_totals(readings: DataFrame) -> DataFrame:
    """Consumption, production and reading count per clock hour 'yyyy-MM-dd HH'."""
    c = with_clock(readings, keep_unreadable=True)
    label = C.hour_label(F.col("_year"), F.col("_month"), F.col("_day"), F.col("_hour"))
    return (
        c.groupBy(_dated(label).alias("hour"))
        .agg(*_sums(), F.count("_minute").alias("_n"))
        .where(F.col("_n") > 0)
        .drop("_n")
    )


def energy_day_balance(readings: DataFrame) -> DataFrame:
    """Daily consumption, production, net balance (production - consumption) and readings."""
    c = with_clock(readings, keep_unreadable=True)
    return (
        c.groupBy(_dated(F.make_date("_year", "_month", "_day")).alias("day"))
        .agg(*_sums(), F.count("_minute").alias("_n"))
        .where(F.col("_n") > 0)
        .select("day", "consumption", "production", (F.col("production") - F.col("consumption")).alias("net"), "readings")
    )


def energy_zone_day_totals(readings: DataFrame) -> DataFrame:
    """Consumption, production, net balance and readings per grid zone and day.

    The zone is field 4 exactly as written; readings without a zone or with
    an unreadable timestamp are left out.
    """
    c = with_clock(readings.where(F.col("zone").isNotNull()), keep_unreadable=True)
    return (
        c.groupBy("zone", _dated(F.make_date("_year", "_month", "_day")).alias("day"))
        .agg(*_sums(), F.count("_minute").alias("_n"))
        .where(F.col("_n") > 0)
        .select(
            "zone", "day", "consumption", "production",
            (F.col("production") - F.col("consumption")).alias("net"), "readings",
        )
    )


def energy_meter_gaps(readings: DataFrame) -> DataFrame:
    """Runs of clock hours without a reading between a meter's first and last one.

    Readings without a real date and time are left out, so an hour that has
    only such readings is missing. Every day has 24 hours. A meter's window
    holds one row per hour, however many readings it sent.
    """
    real = F.col("_minute").isNotNull() & (F.col("_seconds") < 60)
    number = F.when(real, F.unix_date(F.make_date("_year", "_month", "_day")) * 24 + F.col("_hour"))
    hours = (
        with_clock(readings, keep_unreadable=True)
        .select("meter", number.alias("hour"))
        .groupBy("meter", "hour")
        .agg(F.count("hour").alias("_n"))
        .where(F.col("_n") > 0)
    )
    before = F.lag("hour").over(Window.partitionBy("meter").orderBy("hour"))

    return hours.withColumn("before", before).where(F.col("hour") - F.col("before") > 1).select(
        "meter",
        C.hour_number_label(F.col("before") + 1).alias("first_hour"),
        C.hour_number_label(F.col("hour") - 1).alias("last_hour"),
        (F.col("hour") - F.col("before") - 1).cast("long").alias("hours"),
    )


def _with_delivery(readings: DataFrame) -> DataFrame:
    """Readings with a real date and time, their ``day`` and their file's ``delivery_day`` (its second folder, yyyyMMdd)."""
    delivery = F.try_to_date(F.regexp_extract("file_name", "^[^/]*/([0-9]{8})/", 1), "yyyyMMdd")
    return (
        with_clock(readings)
        .where(F.col("_seconds") < 60)
        .withColumns({"day": F.make_date("_year", "_month", "_day"), "delivery_day": delivery})
    )


def overdue_readings(readings: DataFrame) -> DataFrame:
    """Every reading that is older than the day its file was delivered."""
    late = _with_delivery(readings).where(F.col("day") < F.col("delivery_day"))
    return late.select("line_id", "file_name", "date_time", "consumption")


def overdue_readings_by_file(overdue: DataFrame) -> DataFrame:
    """Per delivered file, the number, consumption and oldest day of its ``overdue_readings``."""
    return _with_delivery(overdue).groupBy("file_name", "delivery_day").agg(
        F.count(F.lit(1)).alias("late_readings"), F.sum("consumption").alias("consumption"), F.min("day").alias("oldest_day")
    )


def energy_minute_series(readings: DataFrame) -> DataFrame:
    """One point per minute from the per-timestamp totals; totals replace, never add.

    Within a minute the total whose text has the largest seconds wins (none
    counts as 0), and among equal seconds the greatest text by code point.
    ``max_by`` keeps this a combinable aggregate, so it is reduced map-side.
    Timestamps are read once per distinct text, after the first aggregate.
    """
    totals = with_clock(energy_totals(readings), keep_unreadable=True)
    period = C.minute_label(F.col("_year"), F.col("_month"), F.col("_day"), F.col("_hour"), F.col("_min"))
    return (
        totals.groupBy(_dated(period).alias("period"))
        .agg(
            F.max_by(F.struct("consumption", "production"), F.struct("_seconds", "date_time")).alias("p"),
            F.count("_minute").alias("_n"),
        )
        .where(F.col("_n") > 0)
        .select("period", F.col("p.consumption").alias("consumption"), F.col("p.production").alias("production"))
    )


ENERGY_TOTALS_SQL = (
    "WITH " + VALID_ENERGY_LINES_SQL
    + "SELECT date_time, sum(consumption) AS consumption, sum(production) AS production FROM valid_energy GROUP BY 1"
)

ENERGY_HOUR_TOTALS_SQL = (
    "WITH " + VALID_ENERGY_LINES_SQL + "," + CLOCKED_ENERGY_SQL
    + "SELECT printf('%04d-%02d-%02d %02d', y, mo, d, h) AS hour, sum(consumption) AS consumption, "
    "sum(production) AS production, count(*) AS readings FROM clocked GROUP BY 1"
)

ENERGY_DAY_BALANCE_SQL = (
    "WITH " + VALID_ENERGY_LINES_SQL + "," + CLOCKED_ENERGY_SQL
    + "SELECT make_date(y, mo, d) AS day, sum(consumption) AS consumption, sum(production) AS production, "
    "sum(production) - sum(consumption) AS net, count(*) AS readings FROM clocked GROUP BY 1"
)

ENERGY_MINUTE_SERIES_SQL = (
    "WITH " + VALID_ENERGY_LINES_SQL
    + ", totals AS (SELECT date_time, sum(consumption) AS consumption, sum(production) AS production "
    "FROM valid_energy GROUP BY 1), valid_energy2 AS (SELECT * FROM totals), "
    + CLOCKED_ENERGY_SQL.replace("FROM valid_energy)", "FROM valid_energy2)")
    + ", ranked AS (SELECT printf('%04d-%02d-%02d %02d:%02d', y, mo, d, h, mi) AS period, consumption, production, "
    "row_number() OVER (PARTITION BY y, mo, d, h, mi ORDER BY s DESC, date_time COLLATE \"binary\" DESC) AS rn "
    "FROM clocked) SELECT period, consumption, production FROM ranked WHERE rn = 1"
)

ENERGY_ZONE_DAY_TOTALS_SQL = (
    "WITH " + VALID_ENERGY_LINES_SQL.replace("f[4] AS meter,", "f[4] AS meter, f[5] AS zone,") + "," + CLOCKED_ENERGY_SQL
    + "SELECT zone, make_date(y, mo, d) AS day, sum(consumption) AS consumption, sum(production) AS production, "
    "sum(production) - sum(consumption) AS net, count(*) AS readings FROM clocked WHERE zone IS NOT NULL GROUP BY 1, 2"
)

ENERGY_METER_GAPS_SQL = (
    "WITH "
    + VALID_ENERGY_LINES_SQL.replace("f[4] AS meter,", "CASE WHEN regexp_matches(line, '^([^,]*,){3},*[^,]') THEN f[4] END AS meter,")
    + "," + CLOCKED_ENERGY_SQL
    + ", hours AS (SELECT DISTINCT meter, make_timestamp(y, mo, d, h, 0, 0) AS t FROM clocked WHERE meter IS NOT NULL AND s < 60), "
    "g AS (SELECT meter, t, lag(t) OVER (PARTITION BY meter ORDER BY t) AS b FROM hours) "
    "SELECT meter, strftime(b + INTERVAL 1 HOUR, '%Y-%m-%d %H') AS first_hour, "
    "strftime(t - INTERVAL 1 HOUR, '%Y-%m-%d %H') AS last_hour, date_diff('hour', b, t) - 1 AS hours "
    "FROM g WHERE date_diff('hour', b, t) > 1"
)

ENERGY_LATE_READINGS_SQL = (
    "WITH " + VALID_ENERGY_LINES_SQL + "," + CLOCKED_ENERGY_SQL
    + ", r AS (SELECT file_name, consumption, make_date(y, mo, d) AS day, "
    "CAST(try_strptime(regexp_extract(file_name, '^[^/]*/([0-9]{8})/', 1), '%Y%m%d') AS DATE) AS delivery_day "
    "FROM clocked WHERE s < 60) "
    "SELECT file_name, delivery_day, count(*) AS late_readings, sum(consumption) AS consumption, min(day) AS oldest_day "
    "FROM r WHERE day < delivery_day GROUP BY 1, 2"
)
