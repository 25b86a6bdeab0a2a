"""Data-quality findings the totals keep apart on purpose.

The trade results never normalise a key, so spelling variants of one
partner, product or month become separate rows. These jobs list such
variants so a data team can decide, together with repeated lines and
duplicated documents. All of them count per exact key first and only then
group by the normal form, so skewed keys are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrid.functions import columns as C
from tradegrid.operators.ordering import group_medians
from tradegrid.plans.storage import work_folder
from tradegrid.sources.trade import VALID_TRADE_LINES_SQL


def _variants(records: DataFrame, key: str, normal: F.Column, normal_name: str, out_name: str) -> DataFrame:
    exact = records.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return (
        exact.withColumn(normal_name, normal)
        .groupBy(normal_name)
        .agg(F.sort_array(F.collect_list(key)).alias(out_name), F.sum("n").alias("lines"))
        .where(F.size(out_name) >= 2)
    )


def partner_name_variants(records: DataFrame) -> DataFrame:
    """Partner names that differ only by ASCII case or outer spaces.

    Normal form: outer spaces removed, ASCII letters upper-cased. Empty
    normal forms are not reported.
    """
    lower = "abcdefghijklmnopqrstuvwxyz"
    normal = F.translate(F.trim(F.col("country")), lower, lower.upper())
    r = records.select("country")
    return _variants(r, "country", normal, "normal_name", "spellings").where(F.col("normal_name") != "")


def product_code_collisions(records: DataFrame) -> DataFrame:
    """Product codes that differ only by leading zeros ('01010001' and '1010001')."""
    return _variants(
        records.select("product_code"), "product_code", F.regexp_replace("product_code", "^0+", ""), "stripped_code", "spellings"
    )


def month_key_collisions(records: DataFrame) -> DataFrame:
    """Month keys written several ways ('2023-4', '2023-04') that name one calendar month."""
    keyed = records.select("month_key", C.calendar_month("year", "month").alias("_p"))
    exact = (
        keyed.groupBy("month_key", "_p")
        .agg(F.count(F.lit(1)).alias("n"), F.count("_p").alias("_dated"))
        .where(F.col("_dated") > 0)
    )
    return (
        exact.groupBy(C.month_label("_p").alias("period"))
        .agg(F.sort_array(F.collect_list("month_key")).alias("keys"), F.sum("n").alias("lines"))
        .where(F.size("keys") >= 2)
    )


def repeated_trade_lines(records: DataFrame) -> DataFrame:
    """Valid lines whose exact text occurs more than once, with copies, files and the first line_id.

    Almost no text repeats, so lines are first counted by a 64-bit hash. The
    hashes seen twice are written as a table, whose size then tells Spark
    whether it can be sent to every task. Only lines with such a hash are
    grouped by their text, which also sorts out equal hashes of different lines.
    """
    spark, line_hash = records.sparkSession, F.xxhash64("line")
    folder = work_folder(spark, "repeated-line-hashes")
    records.groupBy(line_hash.alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash").write.parquet(folder)
    likely = records.withColumn("hash", line_hash).join(spark.read.parquet(folder), "hash", "left_semi")
    per_file = likely.groupBy("line", "file_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first")
    )
    return (
        per_file.groupBy("line")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("files"), F.min("first").alias("first_line_id"))
        .where(F.col("copies") >= 2)
    )


def unit_value_outliers(records: DataFrame, factor: int = 10, spread: int = 5) -> DataFrame:
    """Lines whose value per unit is far from what is usual for their product.

    Usual is the median of log10(value / quantity). A line is far off when it
    lies more than ``factor`` times above or below it and also beyond
    ``spread`` times the median distance of the product's lines. Lines with a
    zero or negative measure have no unit value and are left out.
    """
    unit_value = F.col("value") / F.col("quantity")
    lines = records.where("quantity > 0 AND value > 0").select("line_id", "product_code", unit_value.alias("unit_value"), F.log10(unit_value).alias("u"))
    usual = group_medians(lines, "product_code", "u", "line_id").withColumnRenamed("median", "usual")
    apart = lines.join(usual, "product_code").withColumn("distance", F.abs(F.col("u") - F.col("usual")))
    typical = group_medians(apart, "product_code", "distance", "line_id")
    far = F.col("distance") > F.greatest(F.log10(F.lit(float(factor))), spread * F.col("median"))
    return apart.join(typical, "product_code").where(far).select(
        "line_id", "product_code", "unit_value", F.pow(F.lit(10.0), "usual").alias("usual_unit_value")
    )


# A delivery folder 'YYYY/MM/' in a file path, e.g. 'trade/2023/04/decl_07_0012.csv'.
FILE_MONTH_PATTERN = r"(?:^|/)([0-9]{4})/([0-9]{2})/[^/]*$"


def late_trade_lines(records: DataFrame) -> DataFrame:
    """Per delivered file, the valid lines declaring a month older than the file's delivery month.

    The delivery month is read from the file path's 'YYYY/MM/' folders; a
    file without them has a NULL month and no late lines. A line's month is
    its calendar month (field 2 year, field 1 month as integers); lines
    without a real month are not late. Late lines are revisions of closed
    months, which monthly totals add to the old month.
    """
    file_month = C.calendar_month(
        F.regexp_extract("file_name", FILE_MONTH_PATTERN, 1), F.regexp_extract("file_name", FILE_MONTH_PATTERN, 2)
    )
    line_month = C.calendar_month("year", "month")
    late = F.coalesce(line_month < file_month, F.lit(False))
    return records.groupBy("file_name").agg(
        F.first(file_month).alias("file_month"),
        F.count(F.lit(1)).alias("valid_lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        F.coalesce(F.sum(F.when(late, F.col("value"))), F.lit(0.0)).alias("late_value"),
        F.min(F.when(late, line_month)).alias("oldest_month"),
    )


DOCUMENT_FIELDS = ("collection", "productCode", "date", "quantity", "value", "partners")


def dedupe_documents(docs: DataFrame) -> DataFrame:
    """One document per group of equal documents, keeping the smallest doc_id.

    Equality is over every field but doc_id, NULL equal to NULL and lists
    compared element by element (an empty list differs from NULL), which is
    exactly Spark's grouping equality.
    """
    return docs.groupBy(*DOCUMENT_FIELDS).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")).select(
        "doc_id", *DOCUMENT_FIELDS, "copies"
    )


def quantity_value_swap_check(records: DataFrame, times: int = 10, least_lines: int = 20, least_zeros: int = 3) -> DataFrame:
    """Evidence on whether fields 7 and 8 hold money and mass rather than quantity and value.

    Money is almost never zero on a customs line while a mass or count
    often is (goods declared in other units). Per product and overall
    ('*'): lines, zero lines in each field, totals and the ratio of field 7
    to field 8. ``verdict`` is 'swapped' when field 8 is zero at least
    ``times`` as often as field 7, 'as_labelled' for the opposite, and
    'unclear' otherwise, with fewer than ``least_lines`` lines or where the
    field that is zero more often has fewer than ``least_zeros`` zero lines.
    """
    per_product = records.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("quantity") == 0, 1)).alias("zero_field7_lines"),
        F.count(F.when(F.col("value") == 0, 1)).alias("zero_field8_lines"),
        F.sum("quantity").alias("field7_total"),
        F.sum("value").alias("field8_total"),
    )
    overall = per_product.agg(
        F.lit("*").alias("product_code"),
        F.sum("lines").alias("lines"),
        F.sum("zero_field7_lines").alias("zero_field7_lines"),
        F.sum("zero_field8_lines").alias("zero_field8_lines"),
        F.sum("field7_total").alias("field7_total"),
        F.sum("field8_total").alias("field8_total"),
    )
    both = per_product.unionByName(overall)
    enough, zero7, zero8 = F.col("lines") >= least_lines, F.col("zero_field7_lines"), F.col("zero_field8_lines")
    return both.select(
        "product_code",
        "lines",
        "zero_field7_lines",
        "zero_field8_lines",
        "field7_total",
        "field8_total",
        F.when(F.col("field8_total") != 0, F.col("field7_total") / F.col("field8_total")).alias("field7_per_field8"),
        F.when(enough & (zero8 >= least_zeros) & (zero8 >= times * zero7), F.lit("swapped"))
        .when(enough & (zero7 >= least_zeros) & (zero7 >= times * zero8), F.lit("as_labelled"))
        .otherwise(F.lit("unclear"))
        .alias("verdict"),
    )


PARTNER_NAME_VARIANTS_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + ", e AS (SELECT country, count(*) AS n FROM valid_trade GROUP BY 1), "
    "g AS (SELECT translate(trim(country), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal_name, "
    "list(country ORDER BY country COLLATE \"binary\") AS spellings, sum(n) AS lines FROM e GROUP BY 1) "
    "SELECT normal_name, spellings, CAST(lines AS BIGINT) AS lines FROM g WHERE len(spellings) >= 2 AND normal_name <> ''"
)

PRODUCT_CODE_COLLISIONS_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + ", e AS (SELECT product_code, count(*) AS n FROM valid_trade GROUP BY 1), "
    "g AS (SELECT regexp_replace(product_code, '^0+', '') AS stripped_code, "
    "list(product_code ORDER BY product_code COLLATE \"binary\") AS spellings, sum(n) AS lines FROM e GROUP BY 1) "
    "SELECT stripped_code, spellings, CAST(lines AS BIGINT) AS lines FROM g WHERE len(spellings) >= 2"
)

MONTH_KEY_COLLISIONS_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + ", c AS (SELECT month_key, make_date(CAST(\"year\" AS INT), CAST(\"month\" AS INT), 1) AS p FROM valid_trade "
    "WHERE regexp_full_match(\"year\", '[0-9]{1,9}') AND regexp_full_match(\"month\", '[0-9]{1,9}') "
    "AND CAST(\"month\" AS INT) BETWEEN 1 AND 12 AND CAST(\"year\" AS INT) BETWEEN 1 AND 9999), "
    "e AS (SELECT month_key, p, count(*) AS n FROM c GROUP BY 1, 2), "
    "g AS (SELECT strftime(p, '%Y-%m') AS period, list(month_key ORDER BY month_key COLLATE \"binary\") AS keys, "
    "sum(n) AS lines FROM e GROUP BY 1) "
    "SELECT period, keys, CAST(lines AS BIGINT) AS lines FROM g WHERE len(keys) >= 2"
)

REPEATED_TRADE_LINES_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + "SELECT line, count(*) AS copies, count(DISTINCT file_name) AS files, min(line_id) AS first_line_id "
    "FROM valid_trade GROUP BY 1 HAVING count(*) >= 2"
)

UNIT_VALUE_OUTLIERS_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + ', p AS (SELECT line_id, product_code, "value" / quantity AS unit_value, log10("value" / quantity) AS u '
    'FROM valid_trade WHERE quantity > 0 AND "value" > 0), '
    "m AS (SELECT *, median(u) OVER (PARTITION BY product_code) AS m FROM p), "
    "d AS (SELECT *, median(abs(u - m)) OVER (PARTITION BY product_code) AS d FROM m) "
    "SELECT line_id, product_code, unit_value, power(10, m) AS usual_unit_value FROM d WHERE abs(u - m) > greatest(1, 5 * d)"
)

DEDUPE_DOCUMENTS_SQL = r"""
SELECT min(doc_id) AS doc_id, collection, productCode, "date", quantity, "value", partners, count(*) AS copies
FROM result_docs GROUP BY collection, productCode, "date", quantity, "value", partners
"""

LATE_TRADE_LINES_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + ", m AS (SELECT file_name, \"value\", "
    "CASE WHEN regexp_full_match(\"year\", '[0-9]{1,9}') AND regexp_full_match(\"month\", '[0-9]{1,9}') "
    "AND CAST(\"month\" AS INT) BETWEEN 1 AND 12 AND CAST(\"year\" AS INT) BETWEEN 1 AND 9999 THEN make_date(CAST(\"year\" AS INT), CAST(\"month\" AS INT), 1) END AS lm, "
    "CASE WHEN regexp_matches(file_name, '(?:^|/)([0-9]{4})/([0-9]{2})/[^/]*$') "
    "AND CAST(regexp_extract(file_name, '(?:^|/)([0-9]{4})/([0-9]{2})/[^/]*$', 2) AS INT) BETWEEN 1 AND 12 "
    "THEN make_date(CAST(regexp_extract(file_name, '(?:^|/)([0-9]{4})/([0-9]{2})/[^/]*$', 1) AS INT), "
    "CAST(regexp_extract(file_name, '(?:^|/)([0-9]{4})/([0-9]{2})/[^/]*$', 2) AS INT), 1) END AS fm FROM valid_trade) "
    "SELECT file_name, min(fm) AS file_month, count(*) AS valid_lines, "
    "count(*) FILTER (WHERE lm < fm) AS late_lines, coalesce(sum(\"value\") FILTER (WHERE lm < fm), 0.0) AS late_value, "
    "min(lm) FILTER (WHERE lm < fm) AS oldest_month FROM m GROUP BY 1"
)
