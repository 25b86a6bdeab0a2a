"""Customs trade lines: typed records, rejected lines and per-file audit.

A delivered trade line is semicolon-separated without quoting. Every file
starts with a header that begins with ``column_1``, and a header may repeat
anywhere, so every line with that prefix is dropped (case-sensitive).
Fields, 0-based: 0 flow (``IMP`` or ``EXP``), 1 month, 2 year, 5 product code,
6 partner country, 7 quantity, 8 value. The others are carried but never read.

A line is valid when it has at least 9 fields (trailing empty fields not
counted) and fields 7 and 8, outer spaces removed, are decimal numbers.
Keys are kept exactly as written: product codes are never cast, so
'01010001' and '1010001' stay two products, and month keys are not padded.

The labels of fields 7 and 8 follow the delivered layout. The totals
suggest that field 7 may hold money and field 8 mass; the positions are
parameters so that a corrected layout needs no code change, and the
``quantity_value_swap_check`` job measures the evidence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrid.functions import columns as C

# Layout of a delivered trade line: header prefix, separator, minimum
# field count and the 0-based positions of the two measures.
HEADER_PREFIX = "column_1"
SEPARATOR = ";"
MIN_FIELDS = 9
QUANTITY_FIELD = 7
VALUE_FIELD = 8

# Fields 0..8 are read; a limit of 10 keeps the free-text tail in one piece.
_SPLIT_LIMIT = 10


def _fields() -> F.Column:
    return C.split_raw("line", SEPARATOR, _SPLIT_LIMIT)


def is_header() -> F.Column:
    return F.col("line").startswith(HEADER_PREFIX)


def valid_condition(quantity_field: int = QUANTITY_FIELD, value_field: int = VALUE_FIELD) -> F.Column:
    """True for a data line that reads as a trade record; never NULL.

    Fields 7 and 8 must be non-empty numbers, so no trailing empty field
    can bring the count below 9: the count of the raw line is exact.
    """
    pattern = C.line_pattern(HEADER_PREFIX, SEPARATOR, MIN_FIELDS, (quantity_field, value_field))
    return F.coalesce(F.col("line").rlike(pattern), F.lit(False))


def trade_records(
    lines: DataFrame, quantity_field: int = QUANTITY_FIELD, value_field: int = VALUE_FIELD
) -> DataFrame:
    """One typed record per valid data line, repeats included.

    Columns: line_id, file_name, line_no, line, flow, month_key, year, month,
    product_code, country, quantity, value.
    """
    f = _fields()
    return (
        lines.where(valid_condition(quantity_field, value_field))
        .select("line_id", "file_name", "line_no", "line", f.alias("f"))
        .select(
            "line_id",
            "file_name",
            "line_no",
            "line",
            F.get(F.col("f"), 0).alias("flow"),
            C.month_key(F.get(F.col("f"), 2), F.get(F.col("f"), 1)).alias("month_key"),
            F.get(F.col("f"), 2).alias("year"),
            F.get(F.col("f"), 1).alias("month"),
            F.get(F.col("f"), 5).alias("product_code"),
            F.get(F.col("f"), 6).alias("country"),
            C.trim_spaces(F.get(F.col("f"), quantity_field)).try_cast("double").alias("quantity"),
            C.trim_spaces(F.get(F.col("f"), value_field)).try_cast("double").alias("value"),
        )
    )


# Inserted before the final '.csv' of a file that is delivered again.
RESEND_MARK = "_resend"


def superseded_files(lines: DataFrame) -> DataFrame:
    """Names of the files that were delivered again: 'a.csv' when there is an 'a_resend.csv'."""
    files = lines.select("file_name").distinct()
    ending = f"{RESEND_MARK}.csv"
    stem = F.col("file_name").substr(F.lit(1), F.length("file_name") - len(ending))
    earlier = files.where(F.col("file_name").endswith(ending)).select(F.concat(stem, F.lit(".csv")).alias("file_name"))
    return files.join(earlier, "file_name", "left_semi")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its fields read and a ``valid`` flag; nothing filtered.

    For controls that count valid and rejected lines in the same pass.
    """
    f = _fields()
    return lines.select("line", f.alias("f")).select(
        "line",
        valid_condition().alias("valid"),
        C.month_key(F.get(F.col("f"), 2), F.get(F.col("f"), 1)).alias("month_key"),
        F.get(F.col("f"), 5).alias("product_code"),
        F.get(F.col("f"), 6).alias("country"),
        C.trim_spaces(F.get(F.col("f"), QUANTITY_FIELD)).try_cast("double").alias("quantity"),
        C.trim_spaces(F.get(F.col("f"), VALUE_FIELD)).try_cast("double").alias("value"),
    )


def trade_record_view(lines: DataFrame) -> DataFrame:
    """The public record columns: line_id, month_key, product_code, country, quantity, value."""
    return trade_records(lines).select("line_id", "month_key", "product_code", "country", "quantity", "value")


def reject_reason(line: F.Column, sep: str, min_fields: int, number_fields: tuple[int, ...]) -> F.Column:
    """The first reason a non-header line fails: 'blank', 'short' or 'bad_number'; NULL if it passes."""
    fields = C.split_fields(line, sep)
    bad_number = F.lit(False)
    for i in number_fields:
        bad_number = bad_number | ~C.is_decimal(F.get(fields, i))
    return (
        F.when(line.rlike(r"^\s*$"), F.lit("blank"))
        .when(F.size(fields) < min_fields, F.lit("short"))
        .when(bad_number, F.lit("bad_number"))
    )


def trade_line_quarantine(lines: DataFrame) -> DataFrame:
    """Every non-header line that is not a valid record, with the first failing reason."""
    reason = reject_reason(F.col("line"), SEPARATOR, MIN_FIELDS, (QUANTITY_FIELD, VALUE_FIELD))
    # The one-pattern test leaves only the few rejected lines for the reason.
    return (
        lines.where(~is_header() & ~valid_condition())
        .select("line_id", "file_name", "line_no", reason.alias("reason"))
    )


def file_audit(lines: DataFrame, header_prefix: str, valid: F.Column, a: F.Column, b: F.Column, names: tuple[str, str]) -> DataFrame:
    """Per file: line counts by kind and the two measure totals over valid lines.

    One scan and one shuffle of small partial counts per file.
    """
    header = F.col("line").startswith(header_prefix)
    return lines.groupBy("file_name").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(header, 1)).alias("header_lines"),
        F.count(F.when(valid, 1)).alias("valid_lines"),
        F.coalesce(F.sum(F.when(valid, a)), F.lit(0.0)).alias(names[0]),
        F.coalesce(F.sum(F.when(valid, b)), F.lit(0.0)).alias(names[1]),
    ).select(
        "file_name",
        "received_at",
        "lines",
        "header_lines",
        "valid_lines",
        (F.col("lines") - F.col("header_lines") - F.col("valid_lines")).alias("rejected_lines"),
        *names,
    )


def trade_file_audit(lines: DataFrame) -> DataFrame:
    """Per delivered trade file: lines, headers, valid and rejected lines, totals."""
    f = _fields()
    staged = lines.select("file_name", "received_at", "line", f.alias("f"))
    valid = valid_condition()
    q = C.trim_spaces(F.get(F.col("f"), QUANTITY_FIELD)).try_cast("double")
    v = C.trim_spaces(F.get(F.col("f"), VALUE_FIELD)).try_cast("double")
    return file_audit(staged, HEADER_PREFIX, valid, q, v, ("quantity", "value"))


# Valid trade lines in DuckDB SQL over a view named trade_lines; used by the
# tests as an independent statement of the same rules.
VALID_TRADE_LINES_SQL = r"""
valid_trade AS (
  SELECT line_id, file_name, line_no, line, f[1] AS flow,
         f[3] || '-' || f[2] AS month_key, f[3] AS "year", f[2] AS "month",
         f[6] AS product_code, f[7] AS country,
         TRY_CAST(trim(f[8]) AS DOUBLE) AS quantity,
         TRY_CAST(trim(f[9]) AS DOUBLE) AS "value"
  FROM (SELECT *, string_split(line, ';') AS f FROM trade_lines)
  WHERE NOT starts_with(line, 'column_1') AND len(f) >= 9
    AND regexp_full_match(trim(f[8]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(trim(f[9]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
)
"""

TRADE_RECORDS_SQL = (
    "WITH "
    + VALID_TRADE_LINES_SQL
    + "SELECT line_id, month_key, product_code, country, quantity, \"value\" FROM valid_trade"
)


# Rejected trade lines with the first failing reason, in DuckDB SQL.
TRADE_LINE_QUARANTINE_SQL = r"""
WITH t AS (
  SELECT line_id, file_name, line_no, line,
         CASE WHEN regexp_full_match(line, ';+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ';+$', ''), ';') END AS f
  FROM trade_lines WHERE NOT starts_with(line, 'column_1')
), r AS (
  SELECT line_id, file_name, line_no,
         CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
              WHEN len(f) < 9 THEN 'short'
              WHEN NOT regexp_full_match(trim(f[8]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                OR NOT regexp_full_match(trim(f[9]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN 'bad_number' END AS reason
  FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

TRADE_FILE_AUDIT_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + ", v AS (SELECT file_name, count(*) AS valid_lines, sum(quantity) AS quantity, sum(\"value\") AS \"value\" "
    "FROM valid_trade GROUP BY 1), a AS (SELECT file_name, max(received_at) AS received_at, count(*) AS lines, "
    "count(*) FILTER (WHERE starts_with(line, 'column_1')) AS header_lines FROM trade_lines GROUP BY 1) "
    "SELECT a.file_name, received_at, lines, header_lines, coalesce(valid_lines, 0) AS valid_lines, "
    "lines - header_lines - coalesce(valid_lines, 0) AS rejected_lines, coalesce(quantity, 0.0) AS quantity, "
    "coalesce(\"value\", 0.0) AS \"value\" FROM a LEFT JOIN v USING (file_name)"
)
