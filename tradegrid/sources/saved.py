"""Saved text results: the lines of ``part-*`` files of one result folder.

A result folder written by the jobs holds one tuple per line, such as
``(code,(q,v))`` or ``(code,[A, B, A])``. Readers take only the ``part-``
files of the named folder; other files (``notes``, ``_SUCCESS``), the nested
``_temporary`` folder and sibling folders are ignored. Lines are ordered by
file name, then by position in the file, which is the order "later lines
replace earlier ones" refers to.

Two inputs are supported with one column layout (``file_name``, ``line_no``,
``line``): a table of saved lines with a ``dir_name`` column, and a real
folder of text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradegrid.functions import columns as C
from tradegrid.operators.ordering import with_positions

PART_PREFIX = "part-"


def saved_folder_lines(saved: DataFrame, folder: str) -> DataFrame:
    """Lines of the part files of one folder of a saved-lines table.

    Fails when the table holds no file at all under that folder, so that a
    missing folder cannot pass for an empty result.
    """
    in_folder = saved.where(F.col("dir_name") == folder)
    if in_folder.select("file_name").isEmpty():
        raise FileNotFoundError(f"result folder not found: {folder}")
    return in_folder.where(F.col("file_name").startswith(PART_PREFIX)).select("file_name", "line_no", "line")


def read_part_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the part files of a real result folder (not recursive), with 1-based line numbers.

    A part file is the output of one task, so numbering its lines with a
    window per file keeps each window to one task's output. Within a file,
    lines are ordered by the block they were read from, then by position.
    """
    raw = spark.read.option("pathGlobFilter", f"{PART_PREFIX}*").text(folder)
    placed = raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    in_file = Window.partitionBy("file_name").orderBy("_block", "_pos")
    return placed.select("file_name", F.row_number().over(in_file).alias("line_no"), "line")


def scan_part_files(lines: DataFrame) -> DataFrame:
    """The part-file lines in order, numbered 1..n as ``seq``."""
    return with_positions(lines, [F.col("file_name"), F.col("line_no")], "seq").select(
        "file_name", "line_no", "line", F.col("seq").cast("long").alias("seq")
    )


def _tokens(lines: DataFrame, chars: str, trim: bool) -> DataFrame:
    body = C.strip_chars("line", chars)
    if trim:
        body = C.trim_whitespace(body)
    return lines.withColumn("_t", C.split_fields(body, ","))


def read_measure_tuples(lines: DataFrame, skip_short: bool = True) -> DataFrame:
    """Typed rows of a saved '(key,(a,b))' folder: key, a, b, file_name, line_no.

    Lines with fewer than 3 tokens are skipped when ``skip_short`` is set and
    fail the job otherwise; a measure that is not a number fails the job.
    """
    t = _tokens(lines, "()", trim=True)
    short = F.size("_t") < 3
    if skip_short:
        t = t.where(~short)
    else:
        t = t.withColumn("_t", F.when(short, F.raise_error(F.concat(F.lit("short saved line: "), F.col("line")))).otherwise(F.col("_t")))
    return t.select(
        F.get(F.col("_t"), 0).alias("key"),
        C.require_measure(F.get(F.col("_t"), 1), "saved result").alias("a"),
        C.require_measure(F.get(F.col("_t"), 2), "saved result").alias("b"),
        "file_name",
        "line_no",
    )


def read_partner_tuples(lines: DataFrame) -> DataFrame:
    """Rows of a saved '(code,[A, B, A])' folder: file_name, line_no, product_code, partners.

    Lines with fewer than 2 tokens, such as '(k,[])', are skipped. A name
    holding a comma becomes two partners, as the text form has no escaping.
    """
    t = _tokens(lines, "()[]", trim=True).where(F.size("_t") >= 2)
    return t.select(
        "file_name",
        "line_no",
        F.get(F.col("_t"), 0).alias("product_code"),
        F.transform(F.slice("_t", 2, F.size("_t") - 1), lambda x: C.trim_whitespace(x)).alias("partners"),
    )


def read_keyed_pairs(lines: DataFrame, what: str) -> DataFrame:
    """Rows of a saved '(key,(a,b))' folder for the time-series readers.

    Token 0 is the key as written (not trimmed); tokens 1 and 2, outer
    spaces removed, are the measures. A line with fewer than 3 tokens or a
    measure that is not a number fails the job.
    """
    t = _tokens(lines, "()", trim=False)
    t = t.withColumn(
        "_t",
        F.when(F.size("_t") < 3, F.raise_error(F.concat(F.lit(f"short line in {what}: "), F.col("line")))).otherwise(F.col("_t")),
    )
    return t.select(
        "file_name",
        "line_no",
        F.get(F.col("_t"), 0).alias("key"),
        C.require_measure(F.get(F.col("_t"), 1), what).alias("a"),
        C.require_measure(F.get(F.col("_t"), 2), what).alias("b"),
    )


def readable_pairs(lines: DataFrame, trim: bool = False) -> DataFrame:
    """Rows (key, a, b) of a saved '(key,(a,b))' folder; short lines and those without two numbers are skipped.

    ``trim`` removes white space around the whole tuple first.
    """
    t = _tokens(lines, "()", trim=trim).where(F.size("_t") >= 3)
    a, b = (C.parse_measure(F.get(F.col("_t"), i)) for i in (1, 2))
    return t.select(F.get(F.col("_t"), 0).alias("key"), a.alias("a"), b.alias("b")).where("a IS NOT NULL AND b IS NOT NULL")


_PART_LINES_SQL = "SELECT file_name, line_no, line FROM saved_results WHERE dir_name = '{folder}' AND starts_with(file_name, 'part-')"

SCAN_MONTHLY_PART_FILES_SQL = (
    "SELECT file_name, line_no, line, row_number() OVER (ORDER BY file_name COLLATE \"binary\", line_no) AS seq FROM ("
    + _PART_LINES_SQL.format(folder="output/monthlyTradeTrends") + ")"
)

READ_PRODUCT_MEASURE_TUPLES_SQL = (
    "WITH l AS (" + _PART_LINES_SQL.format(folder="output/totalTradeVolumeAndValue") + "), "
    "b AS (SELECT *, regexp_replace(translate(line, '()', ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS body FROM l), "
    "t AS (SELECT *, CASE WHEN regexp_full_match(body, ',+') THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(body, ',+$', ''), ',') END AS tok FROM b) "
    "SELECT tok[1] AS key, CAST(trim(tok[2]) AS DOUBLE) AS a, CAST(trim(tok[3]) AS DOUBLE) AS b, file_name, line_no "
    "FROM t WHERE len(tok) >= 3"
)

READ_PARTNER_TUPLES_SQL = (
    "WITH l AS (" + _PART_LINES_SQL.format(folder="output/mainTradePartners") + "), "
    "b AS (SELECT *, regexp_replace(translate(line, '()[]', ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS body FROM l), "
    "t AS (SELECT *, CASE WHEN regexp_full_match(body, ',+') THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(body, ',+$', ''), ',') END AS tok FROM b) "
    "SELECT file_name, line_no, tok[1] AS product_code, "
    "list_transform(tok[2:], lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS partners "
    "FROM t WHERE len(tok) >= 2"
)

MONTHLY_SERIES_SQL = (
    "WITH l AS (" + _PART_LINES_SQL.format(folder="output/monthlyTradeTrends") + "), "
    "t AS (SELECT *, string_split(regexp_replace(translate(line, '()', ''), ',+$', ''), ',') AS tok FROM l), "
    "m AS (SELECT *, make_date(CAST(split_part(tok[1], '-', 1) AS INT), CAST(split_part(tok[1], '-', 2) AS INT), 1) AS period, "
    "row_number() OVER (PARTITION BY make_date(CAST(split_part(tok[1], '-', 1) AS INT), "
    "CAST(split_part(tok[1], '-', 2) AS INT), 1) ORDER BY file_name COLLATE \"binary\" DESC, line_no DESC) AS rn FROM t) "
    "SELECT period, CAST(trim(tok[2]) AS DOUBLE) AS quantity, CAST(trim(tok[3]) AS DOUBLE) AS \"value\" FROM m WHERE rn = 1"
)
