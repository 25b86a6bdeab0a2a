"""Each query against a DuckDB statement of the same rules over the same tables.

Runs on the sf0.01 tables and on the small tables with odd rows (nulls,
repeated rows and keys).
"""

from __future__ import annotations

import pytest

from tests.conftest import rows_of, sql_rows
from tradegrid.operators import energy_totals as EN
from tradegrid.operators import quality as Q
from tradegrid.operators import trade_totals as TT
from tradegrid.plans import jobs as J
from tradegrid.plans import queries as QY
from tradegrid.sources import energy as E
from tradegrid.sources import kv as K
from tradegrid.sources import saved as SV
from tradegrid.sources import trade as T

CASES = [
    (QY.product_totals, TT.PRODUCT_TOTALS_SQL),
    (QY.product_partners, TT.PRODUCT_PARTNERS_SQL),
    (QY.monthly_totals, TT.MONTHLY_TOTALS_SQL),
    (QY.partner_ranking, TT.PARTNER_RANKING_SQL),
    (QY.monthly_period_totals, TT.MONTHLY_PERIOD_TOTALS_SQL),
    (QY.product_month_totals, TT.PRODUCT_MONTH_TOTALS_SQL),
    (QY.product_partner_totals, TT.PRODUCT_PARTNER_TOTALS_SQL),
    (QY.partner_totals, TT.PARTNER_TOTALS_SQL),
    (QY.product_top_partners, TT.PRODUCT_TOP_PARTNERS_SQL),
    (QY.distinct_partners_per_product, TT.DISTINCT_PARTNERS_PER_PRODUCT_SQL),
    (QY.monthly_change, TT.MONTHLY_CHANGE_SQL),
    (QY.product_scatter_points, TT.PRODUCT_SCATTER_POINTS_SQL),
    (QY.trade_totals_reconciliation, TT.TRADE_TOTALS_RECONCILIATION_SQL),
    (QY.trade_record_rows, T.TRADE_RECORDS_SQL),
    (QY.trade_line_quarantine, T.TRADE_LINE_QUARANTINE_SQL),
    (QY.trade_file_audit, T.TRADE_FILE_AUDIT_SQL),
    (QY.energy_reading_rows, E.ENERGY_READINGS_SQL),
    (QY.energy_line_quarantine, E.ENERGY_LINE_QUARANTINE_SQL),
    (QY.energy_file_audit, E.ENERGY_FILE_AUDIT_SQL),
    (QY.energy_hour_totals, EN.ENERGY_HOUR_TOTALS_SQL),
    (QY.energy_day_balance, EN.ENERGY_DAY_BALANCE_SQL),
    (QY.energy_minute_series, EN.ENERGY_MINUTE_SERIES_SQL),
    (QY.energy_job, EN.ENERGY_TOTALS_SQL),
    (QY.kv_scan, K.KV_SCAN_PARTNERS_SQL),
    (QY.kv_entry_quarantine, K.KV_ENTRY_QUARANTINE_SQL),
    (QY.migrate_product_totals, K.MIGRATE_PRODUCT_TOTALS_SQL),
    (QY.migrate_product_partners, K.MIGRATE_PRODUCT_PARTNERS_SQL),
    (QY.migrate_monthly_totals, K.MIGRATE_MONTHLY_TOTALS_SQL),
    (QY.monthly_publish_replay, J.MONTHLY_PUBLISH_REPLAY_SQL),
    (QY.scan_part_files, SV.SCAN_MONTHLY_PART_FILES_SQL),
    (QY.read_measure_tuples, SV.READ_PRODUCT_MEASURE_TUPLES_SQL),
    (QY.read_partner_tuples, SV.READ_PARTNER_TUPLES_SQL),
    (QY.monthly_series, SV.MONTHLY_SERIES_SQL),
    (QY.partner_name_variants, Q.PARTNER_NAME_VARIANTS_SQL),
    (QY.product_code_collisions, Q.PRODUCT_CODE_COLLISIONS_SQL),
    (QY.month_key_collisions, Q.MONTH_KEY_COLLISIONS_SQL),
    (QY.repeated_trade_lines, Q.REPEATED_TRADE_LINES_SQL),
    (QY.dedupe_documents, Q.DEDUPE_DOCUMENTS_SQL),
    (QY.energy_zone_day_totals, EN.ENERGY_ZONE_DAY_TOTALS_SQL),
    (QY.late_trade_lines, Q.LATE_TRADE_LINES_SQL),
    (QY.partner_month_shares, TT.PARTNER_MONTH_SHARES_SQL),
    (QY.partner_trade_balance, TT.PARTNER_TRADE_BALANCE_SQL),
    (QY.trade_resend_correction, TT.TRADE_RESEND_CORRECTION_SQL),
    (QY.energy_meter_gaps, EN.ENERGY_METER_GAPS_SQL),
    (QY.unit_value_outliers, Q.UNIT_VALUE_OUTLIERS_SQL),
    (QY.energy_late_readings, EN.ENERGY_LATE_READINGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_matches_its_sql(spark, data_root, query, sql, which):
    tables = f"{data_root}/{which}"
    df = query(spark, tables)
    assert rows_of(df) == sql_rows(tables, sql, df.columns)
