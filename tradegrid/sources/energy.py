"""Electricity meter lines: typed readings, rejected lines and per-file audit.

A delivered meter line is comma-separated without quoting:
``DateTime,Consumption,Production,Meter,Zone``. Every line that starts with
``DateTime`` (case-sensitive) is a header, wherever it stands. A line is a
valid reading when it has at least 3 fields (trailing empty fields not
counted) and fields 1 and 2, outer spaces removed, are decimal numbers.
The timestamp text is kept exactly as written; jobs that need a clock time
read it with ``minute_parts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrid.functions import columns as C
from tradegrid.sources.trade import file_audit, reject_reason

# Layout of a delivered meter line: header prefix, separator, minimum
# field count and the 0-based positions of the fields that are read.
HEADER_PREFIX = "DateTime"
SEPARATOR = ","
MIN_FIELDS = 3
CONSUMPTION_FIELD = 1
PRODUCTION_FIELD = 2
METER_FIELD = 3
ZONE_FIELD = 4

# Fields 0..4 are read; the rest stays in the last element.
_SPLIT_LIMIT = 6


def _fields() -> F.Column:
    return C.split_raw("line", SEPARATOR, _SPLIT_LIMIT)


def valid_condition() -> F.Column:
    """True for a data line that reads as a reading (fields 1 and 2 numbers); never NULL."""
    pattern = C.line_pattern(HEADER_PREFIX, SEPARATOR, MIN_FIELDS, (CONSUMPTION_FIELD, PRODUCTION_FIELD))
    return F.coalesce(F.col("line").rlike(pattern), F.lit(False))


def energy_records(lines: DataFrame) -> DataFrame:
    """One typed reading per valid line, repeats included.

    Columns: line_id, file_name, line_no, date_time, consumption, production,
    meter and zone (NULL when the line has no field 3 or 4).
    """
    return (
        lines.where(valid_condition())
        .select("line_id", "file_name", "line_no", "line", _fields().alias("f"))
        .select(
            "line_id",
            "file_name",
            "line_no",
            F.get(F.col("f"), 0).alias("date_time"),
            C.trim_spaces(F.get(F.col("f"), CONSUMPTION_FIELD)).try_cast("double").alias("consumption"),
            C.trim_spaces(F.get(F.col("f"), PRODUCTION_FIELD)).try_cast("double").alias("production"),
            F.get(F.col("f"), METER_FIELD).alias("meter"),
            F.get(F.col("f"), ZONE_FIELD).alias("zone"),
        )
    )


def names_meter() -> F.Column:
    """True when a line has a field 3, trailing empty fields not counted."""
    return F.col("line").rlike("^([^,]*,){3},*[^,]")


def energy_readings(lines: DataFrame) -> DataFrame:
    """The public reading columns: line_id, date_time, consumption, production."""
    return energy_records(lines).select("line_id", "date_time", "consumption", "production")


def with_clock(readings: DataFrame, column: str = "date_time", keep_unreadable: bool = False) -> DataFrame:
    """Add the clock parts of a 'y-M-d H:m[:s]' text.

    Rows that do not read are dropped, or kept with a NULL ``_minute`` when
    ``keep_unreadable`` is set. Aggregates over many lines keep them and
    drop their group afterwards on ``count(_minute) > 0``: a filter before
    the aggregate would parse each timestamp twice, once to filter and once
    to group.
    """
    p = C.minute_parts(column)
    parts = readings.withColumns(
        {
            "_minute": p["minute"],
            "_seconds": p["seconds"],
            "_year": p["year"],
            "_month": p["month"],
            "_day": p["day"],
            "_hour": p["hour"],
            "_min": p["minute_of_hour"],
        }
    )
    return parts if keep_unreadable else parts.where(F.col("_minute").isNotNull())


def energy_line_quarantine(lines: DataFrame) -> DataFrame:
    """Every non-header meter line that is not a valid reading, with the first failing reason."""
    reason = reject_reason(F.col("line"), SEPARATOR, MIN_FIELDS, (CONSUMPTION_FIELD, PRODUCTION_FIELD))
    return (
        lines.where(~F.col("line").startswith(HEADER_PREFIX) & ~valid_condition())
        .select("line_id", "file_name", "line_no", reason.alias("reason"))
    )


def energy_file_audit(lines: DataFrame) -> DataFrame:
    """Per delivered meter file: lines, headers, valid and rejected lines, totals."""
    staged = lines.select("file_name", "received_at", "line", _fields().alias("f"))
    valid = valid_condition()
    c = C.trim_spaces(F.get(F.col("f"), CONSUMPTION_FIELD)).try_cast("double")
    p = C.trim_spaces(F.get(F.col("f"), PRODUCTION_FIELD)).try_cast("double")
    return file_audit(staged, HEADER_PREFIX, valid, c, p, ("consumption", "production"))


# Valid meter lines in DuckDB SQL over a view named energy_lines.
VALID_ENERGY_LINES_SQL = r"""
valid_energy AS (
  SELECT line_id, file_name, line_no, f[1] AS date_time, f[4] AS meter,
         TRY_CAST(trim(f[2]) AS DOUBLE) AS consumption,
         TRY_CAST(trim(f[3]) AS DOUBLE) AS production
  FROM (SELECT *, string_split(line, ',') AS f FROM energy_lines)
  WHERE NOT starts_with(line, 'DateTime') AND len(f) >= 3
    AND regexp_full_match(trim(f[2]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(f[3]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
)
"""

ENERGY_READINGS_SQL = (
    "WITH " + VALID_ENERGY_LINES_SQL + "SELECT line_id, date_time, consumption, production FROM valid_energy"
)

# Readable clock parts of date_time, for the hour and day queries.
CLOCKED_ENERGY_SQL = r"""
clocked AS (
  SELECT *, TRY_CAST(m[1] AS INT) AS y, TRY_CAST(m[2] AS INT) AS mo, TRY_CAST(m[3] AS INT) AS d,
         TRY_CAST(m[4] AS INT) AS h, TRY_CAST(m[5] AS INT) AS mi,
         COALESCE(TRY_CAST(NULLIF(m[7], '') AS INT), 0) AS s
  FROM (SELECT *, regexp_extract(date_time,
          '^([0-9]{1,9})-([0-9]{1,9})-([0-9]{1,9}) ([0-9]{1,9}):([0-9]{1,9})(:([0-9]{1,9}))?$',
          ['y','mo','d','h','mi','x','s']) AS mm
        FROM valid_energy) q,
       LATERAL (SELECT [mm.y, mm.mo, mm.d, mm.h, mm.mi, mm.x, mm.s] AS m)
  WHERE mm.y <> ''
    AND TRY_CAST(mm.y AS INT) BETWEEN 1 AND 9999
    AND TRY_CAST(mm.mo AS INT) BETWEEN 1 AND 12
    AND TRY_CAST(mm.h AS INT) BETWEEN 0 AND 23
    AND TRY_CAST(mm.mi AS INT) BETWEEN 0 AND 59
    AND TRY_CAST(mm.d AS INT) BETWEEN 1 AND day(last_day(make_date(TRY_CAST(mm.y AS INT), TRY_CAST(mm.mo AS INT), 1)))
)
"""


# Rejected meter lines with the first failing reason, in DuckDB SQL.
ENERGY_LINE_QUARANTINE_SQL = r"""
WITH t AS (
  SELECT line_id, file_name, line_no, line,
         CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM energy_lines WHERE NOT starts_with(line, 'DateTime')
), r AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
              WHEN len(f) < 3 THEN 'short'
              WHEN NOT regexp_full_match(trim(f[2]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                OR NOT regexp_full_match(trim(f[3]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN 'bad_number' END AS reason
  FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

ENERGY_FILE_AUDIT_SQL = (
    "WITH " + VALID_ENERGY_LINES_SQL
    + ", v AS (SELECT file_name, count(*) AS valid_lines, sum(consumption) AS consumption, "
    "sum(production) AS production FROM valid_energy GROUP BY 1), a AS (SELECT file_name, "
    "max(received_at) AS received_at, count(*) AS lines, count(*) FILTER (WHERE starts_with(line, 'DateTime')) "
    "AS header_lines FROM energy_lines GROUP BY 1) "
    "SELECT a.file_name, received_at, lines, header_lines, coalesce(valid_lines, 0) AS valid_lines, "
    "lines - header_lines - coalesce(valid_lines, 0) AS rejected_lines, coalesce(consumption, 0.0) AS consumption, "
    "coalesce(production, 0.0) AS production FROM a LEFT JOIN v USING (file_name)"
)
