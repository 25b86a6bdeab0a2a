"""The key-value table (named hashes) and the document collections.

The key-value table has one row per (namespace, field) with a packed text
value, for example ``totalTradeVolumeAndValue / 01010001 -> '7.0,3.0'``.
It is stored as Parquet partitioned by ``namespace``, so reading one hash
prunes the others at the scan.

Documents have one fixed layout for the three collections; fields a
collection does not use are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradegrid.functions import columns as C

# Names of the three trade results: hash names, collection names and result folder names.
PRODUCT_TOTALS = "totalTradeVolumeAndValue"
PRODUCT_PARTNERS = "mainTradePartners"
MONTHLY_TOTALS = "monthlyTradeTrends"
TRADE_NAMESPACES = (PRODUCT_TOTALS, PRODUCT_PARTNERS, MONTHLY_TOTALS)

KV_SCHEMA = T.StructType(
    [
        T.StructField("namespace", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

DOC_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("productCode", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("partners", T.ArrayType(T.StringType())),
    ]
)


def read_kv(spark: SparkSession, path: str) -> DataFrame:
    """A key-value table, columns selected by name (an empty table still has its schema)."""
    return spark.read.schema(KV_SCHEMA).parquet(path).select("namespace", "field", "value")


def kv_scan(kv: DataFrame, namespace: str) -> DataFrame:
    """Every field and value of one named hash; an unknown name gives no rows."""
    return kv.where(F.col("namespace") == namespace).select("field", "value")


def unpack_measures(kv: DataFrame, namespace: str | tuple[str, ...]) -> DataFrame:
    """Entries of one or more 'q,v' hashes with their unpack result.

    Columns: namespace, field, value, quantity, value_d, reason. ``reason``
    is NULL for entries that unpack, else 'short' (fewer than 2 tokens) or
    'bad_number'. Tokens after the second are ignored.
    """
    names = (namespace,) if isinstance(namespace, str) else tuple(namespace)
    t = C.split_fields("value", ",")
    return (
        kv.where(F.col("namespace").isin(*names))
        .select("namespace", "field", "value", t.alias("_t"))
        .select(
            "namespace",
            "field",
            "value",
            C.parse_measure(F.get(F.col("_t"), 0)).alias("quantity"),
            C.parse_measure(F.get(F.col("_t"), 1)).alias("value_d"),
            F.when(F.size("_t") < 2, F.lit("short"))
            .when(~(C.is_decimal(F.get(F.col("_t"), 0)) & C.is_decimal(F.get(F.col("_t"), 1))), F.lit("bad_number"))
            .alias("reason"),
        )
    )


def unpack_partners(value: F.Column | str) -> F.Column:
    """A packed 'A,B,A' list as an array: order, repeats and inner empty names kept, nothing trimmed."""
    return C.split_fields(value, ",")


def kv_entry_quarantine(kv: DataFrame) -> DataFrame:
    """Entries of the two measure hashes that cannot be unpacked, with the reason.

    Partner lists always unpack; other namespaces are not read.
    """
    return (
        unpack_measures(kv, (PRODUCT_TOTALS, MONTHLY_TOTALS))
        .where(F.col("reason").isNotNull())
        .select("namespace", "field", "value", "reason")
    )


def product_total_documents(kv: DataFrame) -> DataFrame:
    """Typed product documents (productCode, quantity, value) from the product totals hash."""
    return (
        unpack_measures(kv, PRODUCT_TOTALS)
        .where(F.col("reason").isNull())
        .select(F.col("field").alias("productCode"), "quantity", F.col("value_d").alias("value"))
    )


def monthly_total_documents(kv: DataFrame) -> DataFrame:
    """Typed monthly documents (date, quantity, value); the date stays the stored text."""
    return (
        unpack_measures(kv, MONTHLY_TOTALS)
        .where(F.col("reason").isNull())
        .select(F.col("field").alias("date"), "quantity", F.col("value_d").alias("value"))
    )


def product_partner_documents(kv: DataFrame) -> DataFrame:
    """Product documents with the partner array (productCode, partners)."""
    return kv.where(F.col("namespace") == PRODUCT_PARTNERS).select(
        F.col("field").alias("productCode"), unpack_partners("value").alias("partners")
    )


def as_documents(df: DataFrame, collection: str) -> DataFrame:
    """Fit documents of one collection to the common layout (doc_id left NULL)."""
    cols = []
    for f in DOC_SCHEMA.fields:
        if f.name == "collection":
            cols.append(F.lit(collection).alias("collection"))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """A document collection stored as Parquet or JSON Lines, in the common layout."""
    fmt = "json" if path.rstrip("/").endswith(".json") else "parquet"
    return spark.read.schema(DOC_SCHEMA).format(fmt).load(path).select(*[f.name for f in DOC_SCHEMA.fields])


KV_ENTRY_QUARANTINE_SQL = r"""
WITH t AS (
  SELECT namespace, field, "value",
         CASE WHEN regexp_full_match("value", ',+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace("value", ',+$', ''), ',') END AS tok
  FROM kv_entries WHERE namespace IN ('totalTradeVolumeAndValue', 'monthlyTradeTrends')
)
SELECT namespace, field, "value",
       CASE WHEN len(tok) < 2 THEN 'short' ELSE 'bad_number' END AS reason
FROM t
WHERE len(tok) < 2
   OR NOT regexp_full_match(trim(tok[1]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
   OR NOT regexp_full_match(trim(tok[2]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
"""


KV_SCAN_PARTNERS_SQL = "SELECT field, \"value\" FROM kv_entries WHERE namespace = 'mainTradePartners'"

_UNPACKED_SQL = r"""
WITH t AS (
  SELECT namespace, field, "value",
         CASE WHEN regexp_full_match("value", ',+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace("value", ',+$', ''), ',') END AS tok
  FROM kv_entries WHERE namespace = '{ns}'
)
SELECT field AS {key}, TRY_CAST(trim(tok[1]) AS DOUBLE) AS quantity, TRY_CAST(trim(tok[2]) AS DOUBLE) AS "value"
FROM t WHERE len(tok) >= 2
  AND regexp_full_match(trim(tok[1]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(trim(tok[2]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
"""

MIGRATE_PRODUCT_TOTALS_SQL = _UNPACKED_SQL.format(ns="totalTradeVolumeAndValue", key="productCode")
MIGRATE_MONTHLY_TOTALS_SQL = _UNPACKED_SQL.format(ns="monthlyTradeTrends", key='"date"')
MIGRATE_PRODUCT_PARTNERS_SQL = r"""
SELECT field AS productCode,
       CASE WHEN regexp_full_match("value", ',+') THEN []::VARCHAR[]
            ELSE string_split(regexp_replace("value", ',+$', ''), ',') END AS partners
FROM kv_entries WHERE namespace = 'mainTradePartners'
"""
