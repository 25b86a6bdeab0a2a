"""The catalog of jobs, each run over a folder of input tables.

Every function takes ``(spark, tables_dir)``, reads the Parquet tables it
needs from ``<tables_dir>/<table>.parquet`` and returns a DataFrame. Jobs
that write (result folders, key-value versions, collections) write into a
fresh folder under the session's shared ``spark.checkpoint.dir`` and
return what they wrote, read back.

Tables: ``trade_lines`` and ``energy_lines`` (one row per delivered line),
``kv_entries`` (the key-value snapshot), ``saved_results`` (lines of saved
result folders) and ``result_docs`` (the document collections).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradegrid.operators import energy_totals as EN
from tradegrid.operators import meters as ME
from tradegrid.operators import models as M
from tradegrid.operators import quality as Q
from tradegrid.operators import reports as R
from tradegrid.operators import sketches as S
from tradegrid.operators import trade_totals as TT
from tradegrid.operators import trade_trends as TR
from tradegrid.plans import jobs as J
from tradegrid.plans import sinks, storage
from tradegrid.plans.document_sync import documents_sync_job as sync_documents
from tradegrid.plans.meter_series import meter_series_job as write_meter_series
from tradegrid.sources import energy as E
from tradegrid.sources import kv as K
from tradegrid.sources import saved as SV
from tradegrid.sources import trade as T
from tradegrid.sources.lines import read_line_table

# Folders of the saved text results in the saved-lines table.
SAVED_PRODUCTS = "output/totalTradeVolumeAndValue"
SAVED_PARTNERS = "output/mainTradePartners"
SAVED_MONTHLY = "output/monthlyTradeTrends"
SAVED_ENERGY = "output/totalConsumptionAndProduction"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def trade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(tables_dir, "trade_lines"))


def energy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_table(spark, table_path(tables_dir, "energy_lines"))


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trade_records(trade_lines(spark, tables_dir))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.energy_records(energy_lines(spark, tables_dir))


def kv_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.read_kv(spark, table_path(tables_dir, "kv_entries"))


def saved_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "saved_results"))


def saved_lines(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    return SV.saved_folder_lines(saved_table(spark, tables_dir), folder)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.read_documents(spark, table_path(tables_dir, "result_docs"))


# ------------------------------------------------------------ trade lines

def trade_record_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed record per valid trade line: line_id, month key, product, partner, quantity, value."""
    return T.trade_record_view(trade_lines(spark, tables_dir))


def trade_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected trade lines with their first reason, written as their own table and read back."""
    out = storage.work_folder(spark, "trade_line_quarantine")
    T.trade_line_quarantine(trade_lines(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def trade_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered trade file: lines, headers, valid and rejected lines, totals and arrival time."""
    return T.trade_file_audit(trade_lines(spark, tables_dir))


def product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and value per product code."""
    return TT.product_totals(records(spark, tables_dir))


def product_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the partner of every line, repeats kept, sorted."""
    return TT.product_partners(records(spark, tables_dir))


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and value per month key as written."""
    return TT.monthly_totals(records(spark, tables_dir))


def partner_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partners by number of lines, positions 1..n, ties by name."""
    return TT.partner_ranking(records(spark, tables_dir))


def monthly_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, value and lines per calendar month ('4' and '04' merged)."""
    return TT.monthly_period_totals(records(spark, tables_dir))


def product_month_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, value and lines per product and month key."""
    return TT.product_month_totals(records(spark, tables_dir))


def product_partner_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, value and lines per product and partner."""
    return TT.product_partner_totals(records(spark, tables_dir))


def partner_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, value, lines and distinct products per partner."""
    return TT.partner_totals(records(spark, tables_dir))


def product_top_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three partners of each product with the highest value."""
    return TT.product_top_partners(records(spark, tables_dir))


def distinct_partners_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct partner count and line count per product."""
    return TT.distinct_partners_per_product(records(spark, tables_dir))


def partner_month_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each partner's value, lines and share of its calendar month's total value."""
    return TT.partner_month_shares(records(spark, tables_dir))


def partner_trade_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imports, exports and trade balance with each partner per calendar month."""
    return TT.partner_trade_balance(records(spark, tables_dir))


def trade_resend_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product totals in which a file delivered again replaces its earlier delivery.

    The names of the replaced files are written as their own table.
    """
    out = storage.work_folder(spark, "superseded_files")
    T.superseded_files(trade_lines(spark, tables_dir)).write.parquet(out)
    return TT.corrected_product_totals(records(spark, tables_dir), spark.read.parquet(out))


def monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month totals with the change from the previous month (NULL after a gap)."""
    return TT.monthly_change(records(spark, tables_dir))


def product_scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, volume and value with base-10 logarithms."""
    return TT.product_scatter_points(records(spark, tables_dir))


def trade_totals_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One control row: header, data, valid and rejected lines, totals, distinct keys."""
    return TT.trade_totals_reconciliation(trade_lines(spark, tables_dir))


def partner_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner names that differ only by ASCII case or outer spaces."""
    return Q.partner_name_variants(records(spark, tables_dir))


def product_code_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes written several ways that differ only by leading zeros."""
    return Q.product_code_collisions(records(spark, tables_dir))


def month_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month keys written several ways that name one calendar month."""
    return Q.month_key_collisions(records(spark, tables_dir))


def repeated_trade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid line texts seen more than once, with copies, files and first line_id."""
    return Q.repeated_trade_lines(records(spark, tables_dir))


def unit_value_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade lines whose value per unit is far from what is usual for their product."""
    return Q.unit_value_outliers(records(spark, tables_dir))


def late_trade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, valid lines declaring a month older than the file's delivery month."""
    return Q.late_trade_lines(records(spark, tables_dir))


def quantity_value_swap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and overall, evidence on whether fields 7 and 8 hold money and mass."""
    return Q.quantity_value_swap_check(records(spark, tables_dir))


def approx_distinct_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct partners per product, from HLL sketches."""
    return S.approx_distinct_partners(records(spark, tables_dir))


def approx_distinct_products_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products per month key, from HLL sketches."""
    return S.approx_distinct_products_per_month(records(spark, tables_dir))


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and approximate median and 90th percentile of line value per month key."""
    return S.approx_value_quantiles(records(spark, tables_dir))


def approx_frequent_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partners named on at least 5% of lines."""
    return S.approx_frequent_partners(records(spark, tables_dir))


def volume_value_power_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Power-law fit of value against volume over products (slope, intercept, r2)."""
    return M.volume_value_power_fit(records(spark, tables_dir))


def product_value_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product with 3+ months, the linear monthly trend of value."""
    return M.product_value_trend(records(spark, tables_dir))


def product_value_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a product's traded value moved to a new lasting level."""
    return TR.product_value_breaks(records(spark, tables_dir))


def monthly_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each calendar month's traded value grew with every delivery."""
    return TR.monthly_revisions(records(spark, tables_dir))


def trade_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-month price changes of imports and exports, apart from what was traded."""
    return TR.trade_price_index(records(spark, tables_dir))


def monthly_publish_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product totals left in the store after one trade run per file, in arrival order."""
    return J.monthly_publish_replay(trade_lines(spark, tables_dir))


def product_totals_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product totals written as a '(code,(q,v))' folder; rows read back with their line."""
    out = storage.work_folder(spark, "product_totals_lines")
    totals = TT.product_totals(records(spark, tables_dir))
    sinks.write_text_folder(sinks.measure_tuple_lines(totals, "product_code", "quantity", "value"), out)
    return sinks.read_back_measure_folder(spark, out, "product_code", "quantity", "value", line="line")


def partner_list_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner lists written as a '(code,[A, B, A])' folder; rows read back."""
    out = storage.work_folder(spark, "partner_list_lines")
    lists = TT.product_partner_counts(records(spark, tables_dir))
    sinks.write_text_folder(sinks.partner_tuple_lines(lists), out)
    raw = spark.read.option("pathGlobFilter", "part-*").text(out)
    return raw.select(F.regexp_extract("value", r"^\((.*?),\[", 1).alias("product_code"), F.col("value").alias("line"))


def trade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full trade job into a fresh work folder; returns the published key-value table."""
    work = storage.work_folder(spark, "trade_job")
    return J.trade_job(
        spark,
        trade_lines(spark, tables_dir),
        kv_table(spark, tables_dir),
        f"{work}/output",
        f"{work}/kv",
        quarantine_folder=f"{work}/quarantine",
    )


def trade_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One trade run per delivery folder into a live store, migrated into the collections at the end."""
    work = storage.work_folder(spark, "trade_documents_job")
    return J.trade_documents_job(
        spark, trade_lines(spark, tables_dir), kv_table(spark, tables_dir), documents(spark, tables_dir), work, uuid.uuid4().hex
    )


def chart_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The points of all four charts, from result folders written by the energy and trade jobs."""
    work = storage.work_folder(spark, "chart_data_job")
    return J.chart_data_job(spark, energy_lines(spark, tables_dir), trade_lines(spark, tables_dir), f"{work}/output", f"{work}/quarantine")


# ----------------------------------------------------------- energy lines

def energy_reading_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed reading per valid meter line: line_id, timestamp text, consumption, production."""
    return E.energy_readings(energy_lines(spark, tables_dir))


def energy_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected meter lines with their first reason, written as their own table and read back."""
    out = storage.work_folder(spark, "energy_line_quarantine")
    E.energy_line_quarantine(energy_lines(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def energy_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered meter file: lines, headers, valid and rejected lines, totals and arrival time."""
    return E.energy_file_audit(energy_lines(spark, tables_dir))


def energy_hour_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption, production and readings per clock hour."""
    return EN.energy_hour_totals(readings(spark, tables_dir))


def energy_day_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption, production, net balance and readings per day."""
    return EN.energy_day_balance(readings(spark, tables_dir))


def energy_zone_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption, production, net balance and readings per grid zone and day."""
    return EN.energy_zone_day_totals(readings(spark, tables_dir))


def energy_meter_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours without a reading between each meter's first and last one, to request them again."""
    return EN.energy_meter_gaps(E.energy_records(energy_lines(spark, tables_dir).where(E.names_meter())))


def energy_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered meter file, the readings older than its delivery day, each also written to its own table."""
    out = storage.work_folder(spark, "energy_late_readings")
    EN.overdue_readings(readings(spark, tables_dir)).write.parquet(out)
    return EN.overdue_readings_by_file(spark.read.parquet(out))


def meter_load_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters grouped by the shape of their average day."""
    return ME.meter_load_groups(ME.clocked_readings(energy_lines(spark, tables_dir)))


def simultaneous_meter_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grid zone, when most of its meters were without readings at once."""
    return ME.simultaneous_meter_outages(ME.clocked_readings(energy_lines(spark, tables_dir)))


def meter_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hourly series per meter: the last reading of each hour, with short gaps estimated."""
    return write_meter_series(spark, energy_lines(spark, tables_dir), storage.work_folder(spark, "meter_series_job"))


def energy_minute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One point per minute, the latest timestamp of the minute winning."""
    return EN.energy_minute_series(readings(spark, tables_dir))


def approx_energy_hour_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and approximate median and 95th percentile of consumption per hour of day."""
    return S.approx_energy_hour_quantiles(readings(spark, tables_dir))


def meter_consumption_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's last 48 hours forecast from its earlier hours, with the actual values."""
    return M.meter_consumption_forecast(readings(spark, tables_dir))


def energy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The energy job into a fresh work folder; returns the written rows."""
    work = storage.work_folder(spark, "energy_job")
    return J.energy_job(
        spark, energy_lines(spark, tables_dir), f"{work}/output/{J.ENERGY_RESULT}", quarantine_folder=f"{work}/quarantine"
    )


# ------------------------------------------------------- saved text results

def scan_part_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of one saved result folder, in order, numbered."""
    return SV.scan_part_files(saved_lines(spark, tables_dir, SAVED_MONTHLY))


def read_measure_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved product totals folder as typed (key, a, b) rows; short lines skipped."""
    return SV.read_measure_tuples(saved_lines(spark, tables_dir, SAVED_PRODUCTS), skip_short=True)


def read_partner_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved partner folder as product rows with partner arrays."""
    return SV.read_partner_tuples(saved_lines(spark, tables_dir, SAVED_PARTNERS))


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One point per calendar month from a saved monthly folder, later lines winning."""
    return R.monthly_series(saved_lines(spark, tables_dir, SAVED_MONTHLY))


def partner_ranking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partners of the saved partner folder ranked by occurrences, the bar chart's data."""
    return R.partner_ranking_report(saved_lines(spark, tables_dir, SAVED_PARTNERS))


def monthly_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved monthly folder as two chronological series, the trend chart's data."""
    return R.series_chronological(R.monthly_trend_report(saved_lines(spark, tables_dir, SAVED_MONTHLY)))


def energy_minute_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved energy folder as two chronological per-minute series, the consumption and production chart's data."""
    return R.series_chronological(R.energy_minute_report(saved_lines(spark, tables_dir, SAVED_ENERGY)))


def volume_value_scatter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved product folder as volume-value points on log axes, the scatter chart's data."""
    return R.volume_value_scatter_report(saved_lines(spark, tables_dir, SAVED_PRODUCTS))


# ------------------------------------------------- key-value and documents

def kv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field and value of one named hash."""
    return K.kv_scan(kv_table(spark, tables_dir), K.PRODUCT_PARTNERS)


def kv_entry_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed entries the migration cannot unpack."""
    return K.kv_entry_quarantine(kv_table(spark, tables_dir))


def kv_restore_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key-value table after republishing the saved monthly folder, as a new version."""
    root = storage.work_folder(spark, "kv_restore_monthly")
    new = J.kv_restore_monthly(kv_table(spark, tables_dir), saved_lines(spark, tables_dir, SAVED_MONTHLY))
    sinks.publish_kv(new, root)
    return sinks.read_kv_version(spark, root)


def _migrate_one(spark: SparkSession, tables_dir: str, collection: str, columns: list[str]) -> DataFrame:
    store = storage.work_folder(spark, "migration")
    J.migration_job(spark, kv_table(spark, tables_dir), documents(spark, tables_dir), store,
                    uuid.uuid4().hex, collections=(collection,))
    return J.read_appended(spark, store, collection).select(*columns)


def migrate_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product total documents made from the key-value table and appended to their collection."""
    return _migrate_one(spark, tables_dir, K.PRODUCT_TOTALS, ["productCode", "quantity", "value"])


def migrate_product_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner list documents made from the key-value table and appended to their collection."""
    return _migrate_one(spark, tables_dir, K.PRODUCT_PARTNERS, ["productCode", "partners"])


def migrate_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly total documents made from the key-value table and appended to their collection."""
    return _migrate_one(spark, tables_dir, K.MONTHLY_TOTALS, ["date", "quantity", "value"])


def migration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents made from the key-value table and appended to the collections."""
    store = storage.work_folder(spark, "migration")
    return J.migration_job(spark, kv_table(spark, tables_dir), documents(spark, tables_dir), store, uuid.uuid4().hex)


def migration_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, stale, repeated and left-over documents, compared with the key-value table."""
    return J.migration_audit(kv_table(spark, tables_dir), documents(spark, tables_dir))


def documents_sync_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collections after missing, stale and repeated documents were put right from the key-value table."""
    work = storage.work_folder(spark, "documents_sync_job")
    return sync_documents(spark, kv_table(spark, tables_dir), documents(spark, tables_dir), work, uuid.uuid4().hex)


def dedupe_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated collections, written as a new version and read back."""
    root = storage.work_folder(spark, "dedupe_documents")
    path = sinks.write_version(Q.dedupe_documents(documents(spark, tables_dir)), root)
    return spark.read.parquet(path)
