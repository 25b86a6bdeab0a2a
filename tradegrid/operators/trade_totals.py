"""Totals, lists and rankings over typed trade records.

Every function takes the records of ``sources.trade.trade_records`` and
returns a DataFrame; nothing is collected. Sums that feed several results
are built in two levels: first per fine key (which the map side combines
before the shuffle, so a product holding a third of all lines ships only a
few partial rows), then per the coarse key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradegrid.functions import columns as C
from tradegrid.operators.ordering import with_positions
from tradegrid.sources.trade import VALID_TRADE_LINES_SQL


def product_totals(records: DataFrame) -> DataFrame:
    """Summed quantity and value per product code, over all months and partners."""
    return records.groupBy("product_code").agg(
        F.sum("quantity").alias("quantity"), F.sum("value").alias("value")
    )


def monthly_totals(records: DataFrame) -> DataFrame:
    """Summed quantity and value per month key as written ('2023-4' and '2023-04' apart)."""
    return records.groupBy("month_key").agg(F.sum("quantity").alias("quantity"), F.sum("value").alias("value"))


def product_month_totals(records: DataFrame) -> DataFrame:
    """Quantity, value and line count per product and month key."""
    return records.groupBy("product_code", "month_key").agg(
        F.sum("quantity").alias("quantity"), F.sum("value").alias("value"), F.count(F.lit(1)).alias("lines")
    )


def product_partner_totals(records: DataFrame) -> DataFrame:
    """Quantity, value and line count per product and partner, names exactly as written."""
    return records.groupBy("product_code", F.col("country").alias("partner")).agg(
        F.sum("quantity").alias("quantity"), F.sum("value").alias("value"), F.count(F.lit(1)).alias("lines")
    )


def partner_totals(records: DataFrame) -> DataFrame:
    """Quantity, value, lines and distinct products per partner.

    Built from the product-partner partial totals, so the distinct count
    needs no second pass over the lines.
    """
    return (
        product_partner_totals(records)
        .groupBy("partner")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("value").alias("value"),
            F.sum("lines").alias("lines"),
            F.count(F.lit(1)).alias("products"),
        )
    )


def distinct_partners_per_product(records: DataFrame) -> DataFrame:
    """Exact number of distinct partner strings and of lines per product."""
    return (
        records.groupBy("product_code", "country")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("product_code")
        .agg(F.count(F.lit(1)).alias("partners"), F.sum("n").alias("lines"))
    )


def partner_counts(pairs: DataFrame) -> DataFrame:
    """Per product, ``partners`` as sorted (country, n) pairs, from rows of product_code, country and n.

    The saved and the packed text of a partner list are made from these.
    """
    return pairs.groupBy("product_code").agg(F.sort_array(F.collect_list(F.struct("country", "n"))).alias("partners"))


def product_partner_counts(records: DataFrame) -> DataFrame:
    """How many lines name each partner, as one row of (country, n) pairs per product."""
    return partner_counts(records.groupBy("product_code", "country").agg(F.count(F.lit(1)).alias("n")))


def product_partners(records: DataFrame) -> DataFrame:
    """Per product, the partner of every line, repeats kept, sorted by code point.

    Lines are first counted per (product, partner); the list is then rebuilt
    from (partner, count) pairs. Only the counts cross the shuffle, so a hot
    product costs a few rows per task instead of one row per line. The list
    itself has one element per line, so a product with billions of lines
    makes one very large row; ``product_partner_totals`` carries the same
    information as (partner, lines) rows and is the form to use there.
    """
    lines = F.transform("partners", lambda p: F.array_repeat(p["country"], p["n"].cast("int")))
    return product_partner_counts(records).select("product_code", F.flatten(lines).alias("partners"))


def partner_frequency(records: DataFrame) -> DataFrame:
    """Number of lines naming each partner (lines, not distinct products)."""
    return records.groupBy(F.col("country").alias("partner")).agg(F.count(F.lit(1)).alias("frequency"))


def rank_by_frequency(freq: DataFrame) -> DataFrame:
    """Positions 1..n by frequency, highest first, ties by partner code point."""
    return with_positions(freq, [-F.col("frequency"), F.col("partner")]).select(
        "partner", "frequency", F.col("position").cast("int").alias("position")
    )


def partner_ranking(records: DataFrame) -> DataFrame:
    """All partners ranked by how many lines name them, with no limit."""
    return rank_by_frequency(partner_frequency(records))


def product_top_partners(records: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` partners of each product by total value, ties by partner name."""
    w = Window.partitionBy("product_code").orderBy(F.desc("value"), F.asc("partner"))
    return (
        product_partner_totals(records)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("product_code", "rank", "partner", "value", "lines")
    )


def with_calendar_month(records: DataFrame) -> DataFrame:
    """Add ``period``, the first day of the line's calendar month, NULL when there is none.

    Aggregates over ``period`` group the NULL month too and drop it
    afterwards on ``count(period) > 0``: a filter on a grouping key would be
    pushed below the aggregate and evaluate the month twice per line.
    """
    return records.withColumn("period", C.calendar_month("year", "month"))


def monthly_period_totals(records: DataFrame) -> DataFrame:
    """Quantity, value and lines per calendar month, merging '4' with '04'."""
    return (
        with_calendar_month(records)
        .groupBy("period")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.sum("value").alias("value"),
            F.count(F.lit(1)).alias("lines"),
            F.count("period").alias("_dated"),
        )
        .where(F.col("_dated") > 0)
        .drop("_dated")
    )


def partner_trade_balance(records: DataFrame) -> DataFrame:
    """Imports, exports and balance (exports - imports) per calendar month and partner.

    Only lines whose flow is exactly 'IMP' or 'EXP' and whose month is real
    count; partners are kept as written.
    """

    def total(flow: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("flow") == flow, F.col("value"))), F.lit(0.0))

    dated = records.where(F.col("flow").isin("IMP", "EXP")).select(
        C.calendar_month("year", "month").alias("period"), F.col("country").alias("partner"), "flow", "value"
    )
    # The undated groups are dropped after the aggregate, so months are parsed once.
    return (
        dated.groupBy("period", "partner")
        .agg(total("IMP").alias("imports"), total("EXP").alias("exports"), F.count("period").alias("_n"))
        .where(F.col("_n") > 0)
        .select("period", "partner", "imports", "exports", (F.col("exports") - F.col("imports")).alias("balance"))
    )


def corrected_product_totals(records: DataFrame, superseded: DataFrame) -> DataFrame:
    """Totals per product without the lines of ``superseded`` files, whose number is given.

    ``superseded`` has distinct ``file_name`` values. A product that only
    superseded files hold stays, with totals of 0.
    """
    marked = records.join(superseded.select("file_name", F.lit(True).alias("superseded")), "file_name", "left")

    def total(measure: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("superseded").isNull(), F.col(measure))), F.lit(0.0)).alias(measure)

    return marked.groupBy("product_code").agg(total("quantity"), total("value"), F.count("superseded").alias("superseded_lines"))


def partner_month_shares(records: DataFrame) -> DataFrame:
    """Each partner's value, lines and share of its calendar month's total value.

    Partners are exact strings; lines without a calendar month are left
    out. The month total is a window over the month's partner rows, which
    are already aggregated, so a window holds one row per partner.
    ``share`` is NULL when the month's total value is zero.
    """
    per = (
        with_calendar_month(records)
        .groupBy("period", F.col("country").alias("partner"))
        .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("lines"), F.count("period").alias("_dated"))
        .where(F.col("_dated") > 0)
    )
    total = F.sum("value").over(Window.partitionBy("period"))
    return per.select(
        "period", "partner", "value", "lines", F.when(total != 0, F.col("value") / total).alias("share")
    )


def monthly_change(records: DataFrame) -> DataFrame:
    """Calendar-month totals with the change from the previous calendar month.

    The lines are aggregated once per month; each monthly row is then
    emitted twice — as itself and as the "previous" row of the next month —
    and grouped again, so no join or window over all months is needed and
    the lines are scanned once. A gap (no previous month) gives NULL changes.
    """
    monthly = monthly_period_totals(records)
    both = monthly.select(
        F.explode(
            F.array(
                F.struct(F.col("period").alias("p"), F.lit(True).alias("cur"), "quantity", "value"),
                F.struct(F.add_months("period", 1).alias("p"), F.lit(False).alias("cur"), "quantity", "value"),
            )
        ).alias("r")
    ).select("r.*")
    cur, prev = F.col("cur"), ~F.col("cur")
    return (
        both.groupBy(F.col("p").alias("period"))
        .agg(
            F.max(F.when(cur, F.col("quantity"))).alias("quantity"),
            F.max(F.when(cur, F.col("value"))).alias("value"),
            F.max(F.when(prev, F.col("quantity"))).alias("_pq"),
            F.max(F.when(prev, F.col("value"))).alias("_pv"),
            F.count(F.when(cur, 1)).alias("_has"),
        )
        .where(F.col("_has") > 0)
        .select(
            "period",
            "quantity",
            "value",
            (F.col("quantity") - F.col("_pq")).alias("quantity_change"),
            (F.col("value") - F.col("_pv")).alias("value_change"),
        )
    )


def product_scatter_points(records: DataFrame) -> DataFrame:
    """Per product, volume and value with their base-10 logarithms (NULL at or below 0)."""
    return product_totals(records).select(
        "product_code",
        F.col("quantity").alias("volume"),
        "value",
        C.log10_positive("quantity").alias("log_volume"),
        C.log10_positive("value").alias("log_value"),
    )


def trade_totals_reconciliation(lines: DataFrame) -> DataFrame:
    """One control row tying line counts to the totals of every trade result.

    Lines are first collapsed into a small table keyed by (header, valid,
    product, month key, partner) — partial sums combine map-side — and the
    counts, sums and distinct keys are taken over that table, so no raw line
    is expanded for the distinct counts. The list sizes of
    ``product_partners`` add up to the valid lines by construction, so that
    entry is the valid count.
    """
    from tradegrid.sources.trade import HEADER_PREFIX, parsed_lines

    p = parsed_lines(lines)
    valid = F.col("valid")
    keyed = p.groupBy(
        F.col("line").startswith(HEADER_PREFIX).alias("header"),
        "valid",
        F.when(valid, F.col("product_code")).alias("product_code"),
        F.when(valid, F.col("month_key")).alias("month_key"),
        F.when(valid, F.col("country")).alias("country"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(valid, F.col("quantity"))).alias("quantity"),
        F.sum(F.when(valid, F.col("value"))).alias("value"),
    )
    return keyed.agg(
        F.sum(F.when(F.col("header"), F.col("n")).otherwise(0)).alias("header_lines"),
        F.sum(F.when(~F.col("header"), F.col("n")).otherwise(0)).alias("data_lines"),
        F.sum(F.when(valid, F.col("n")).otherwise(0)).alias("valid_lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("value").alias("value"),
        F.count_distinct("product_code").alias("products"),
        F.count_distinct("month_key").alias("month_keys"),
        F.count_distinct("country").alias("partners"),
    ).select(
        "header_lines",
        "data_lines",
        "valid_lines",
        (F.col("data_lines") - F.col("valid_lines")).alias("rejected_lines"),
        "quantity",
        "value",
        "products",
        "month_keys",
        F.col("valid_lines").alias("partner_entries"),
        "partners",
    )


# The same rules stated in DuckDB SQL over the raw line tables, for the tests.
PRODUCT_TOTALS_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + 'SELECT product_code, sum(quantity) AS quantity, sum("value") AS "value" FROM valid_trade GROUP BY 1'
)

MONTHLY_TOTALS_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + 'SELECT month_key, sum(quantity) AS quantity, sum("value") AS "value" FROM valid_trade GROUP BY 1'
)

PRODUCT_MONTH_TOTALS_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + 'SELECT product_code, month_key, sum(quantity) AS quantity, sum("value") AS "value", count(*) AS lines '
    "FROM valid_trade GROUP BY 1, 2"
)

PRODUCT_PARTNER_TOTALS_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + 'SELECT product_code, country AS partner, sum(quantity) AS quantity, sum("value") AS "value", '
    "count(*) AS lines FROM valid_trade GROUP BY 1, 2"
)

PARTNER_TOTALS_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + 'SELECT country AS partner, sum(quantity) AS quantity, sum("value") AS "value", count(*) AS lines, '
    "count(DISTINCT product_code) AS products FROM valid_trade GROUP BY 1"
)

DISTINCT_PARTNERS_PER_PRODUCT_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + "SELECT product_code, count(DISTINCT country) AS partners, count(*) AS lines FROM valid_trade GROUP BY 1"
)

PRODUCT_PARTNERS_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + "SELECT product_code, list(country ORDER BY country COLLATE \"binary\") AS partners FROM valid_trade GROUP BY 1"
)

PARTNER_RANKING_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + ", f AS (SELECT country AS partner, count(*) AS frequency FROM valid_trade GROUP BY 1) "
    "SELECT partner, frequency, CAST(row_number() OVER (ORDER BY frequency DESC, partner COLLATE \"binary\") AS INT) "
    "AS position FROM f"
)

PRODUCT_TOP_PARTNERS_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + ', pp AS (SELECT product_code, country AS partner, sum("value") AS "value", count(*) AS lines '
    "FROM valid_trade GROUP BY 1, 2), "
    "r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_code ORDER BY \"value\" DESC, "
    "partner COLLATE \"binary\") AS INT) AS rank FROM pp) "
    'SELECT product_code, rank, partner, "value", lines FROM r WHERE rank <= 3'
)

_CALENDAR = (
    ', cal AS (SELECT *, make_date(CAST("year" AS INT), CAST("month" AS INT), 1) AS period FROM valid_trade '
    "WHERE regexp_full_match(\"year\", '[0-9]{1,9}') AND regexp_full_match(\"month\", '[0-9]{1,9}') "
    'AND CAST("month" AS INT) BETWEEN 1 AND 12 AND CAST("year" AS INT) BETWEEN 1 AND 9999) '
)

MONTHLY_PERIOD_TOTALS_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL + _CALENDAR
    + 'SELECT period, sum(quantity) AS quantity, sum("value") AS "value", count(*) AS lines FROM cal GROUP BY 1'
)

MONTHLY_CHANGE_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL + _CALENDAR
    + ', m AS (SELECT period, sum(quantity) AS quantity, sum("value") AS "value" FROM cal GROUP BY 1) '
    'SELECT a.period, a.quantity, a."value", a.quantity - b.quantity AS quantity_change, '
    'a."value" - b."value" AS value_change FROM m a LEFT JOIN m b ON b.period + INTERVAL 1 MONTH = a.period'
)

PRODUCT_SCATTER_POINTS_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + ', p AS (SELECT product_code, sum(quantity) AS volume, sum("value") AS "value" FROM valid_trade GROUP BY 1) '
    'SELECT product_code, volume, "value", CASE WHEN volume > 0 THEN log10(volume) END AS log_volume, '
    'CASE WHEN "value" > 0 THEN log10("value") END AS log_value FROM p'
)

TRADE_TOTALS_RECONCILIATION_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + ", c AS (SELECT count(*) FILTER (WHERE starts_with(line, 'column_1')) AS header_lines, "
    "count(*) FILTER (WHERE NOT starts_with(line, 'column_1')) AS data_lines FROM trade_lines), "
    'v AS (SELECT count(*) AS valid_lines, sum(quantity) AS quantity, sum("value") AS "value", '
    "count(DISTINCT product_code) AS products, count(DISTINCT month_key) AS month_keys, "
    "count(DISTINCT country) AS partners FROM valid_trade) "
    "SELECT header_lines, data_lines, valid_lines, data_lines - valid_lines AS rejected_lines, quantity, "
    '"value", products, month_keys, valid_lines AS partner_entries, partners FROM c, v'
)

PARTNER_TRADE_BALANCE_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL + _CALENDAR
    + """, b AS (SELECT period, country AS partner, coalesce(sum("value") FILTER (WHERE flow = 'IMP'), 0.0) AS imports, """
    """coalesce(sum("value") FILTER (WHERE flow = 'EXP'), 0.0) AS exports FROM cal WHERE flow IN ('IMP', 'EXP') GROUP BY 1, 2) """
    "SELECT *, exports - imports AS balance FROM b"
)

TRADE_RESEND_CORRECTION_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL
    + ", s AS (SELECT product_code, quantity, \"value\", file_name LIKE '%.csv' AND left(file_name, -4) || '_resend.csv' "
    "IN (SELECT file_name FROM trade_lines) AS old FROM valid_trade) "
    "SELECT product_code, coalesce(sum(quantity) FILTER (WHERE NOT old), 0.0) AS quantity, "
    "coalesce(sum(\"value\") FILTER (WHERE NOT old), 0.0) AS \"value\", "
    "count(*) FILTER (WHERE old) AS superseded_lines FROM s GROUP BY 1"
)

PARTNER_MONTH_SHARES_SQL = (
    "WITH " + VALID_TRADE_LINES_SQL + _CALENDAR
    + ', pm AS (SELECT period, country AS partner, sum("value") AS "value", count(*) AS lines FROM cal GROUP BY 1, 2) '
    'SELECT period, partner, "value", lines, CASE WHEN sum("value") OVER (PARTITION BY period) <> 0 '
    'THEN "value" / sum("value") OVER (PARTITION BY period) END AS share FROM pm'
)
