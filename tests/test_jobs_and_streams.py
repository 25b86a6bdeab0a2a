"""Jobs that write, restarts and streams, on small inputs built here.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tradegrid.operators import energy_totals as EN
from tradegrid.plans import jobs as J
from tradegrid.plans import storage, store
from tradegrid.sources import energy as E
from tradegrid.sources import kv as K
from tradegrid.sources.lines import LINE_SCHEMA
from tradegrid.streaming import jobs as SJ

TRADE = [
    "column_1;column_2;column_3;column_4;column_5;column_6;column_7;column_8;column_9",
    "x;03;2023;x;x;1010001;DE;100;10",
    "x;03;2023;x;x;1010001;DE;50;5",
    "y;04;2023;x;x;1010001;BE;25;0",
    "x;04;2023;x;x;20200002;DE;12000000;0",
    "x;4;2023;x;x;01010001;IT;7;3;extra",
    "x;4;2023;x;x;01010001;;1;1",
    "",
    "x;4;2023;x;x;01010001;IT;n/a;1",
]

PREVIOUS_KV = [
    ("totalTradeVolumeAndValue", "1010001", "1.0,1.0"),
    ("totalTradeVolumeAndValue", "999", "5.0,5.0"),
    ("sessionCache", "u1", "abc"),
]


def lines_df(spark, texts, file_name="f.csv", start=0):
    rows = [(start + i, file_name, i + 1, dt.datetime(2024, 1, 1), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def kv_df(spark):
    return spark.createDataFrame(PREVIOUS_KV, "namespace string, field string, value string")


EXPECTED_KV = {
    ("totalTradeVolumeAndValue", "1010001"): "175.0,15.0",
    ("totalTradeVolumeAndValue", "20200002"): "1.2E7,0.0",
    ("totalTradeVolumeAndValue", "01010001"): "8.0,4.0",
    ("totalTradeVolumeAndValue", "999"): "5.0,5.0",
    ("mainTradePartners", "1010001"): "BE,DE,DE",
    ("mainTradePartners", "20200002"): "DE",
    ("mainTradePartners", "01010001"): "IT",
    ("monthlyTradeTrends", "2023-03"): "150.0,15.0",
    ("monthlyTradeTrends", "2023-04"): "1.2000025E7,0.0",
    ("monthlyTradeTrends", "2023-4"): "8.0,4.0",
    ("sessionCache", "u1"): "abc",
}


def kv_dict(df):
    return {(r.namespace, r.field): r.value for r in df.collect()}


def test_trade_job_publishes_and_writes_folders(spark, tmp_path):
    out, kv_root = str(tmp_path / "out"), str(tmp_path / "kv")
    got = J.trade_job(spark, lines_df(spark, TRADE), kv_df(spark), out, kv_root, quarantine_folder=str(tmp_path / "q"))
    assert kv_dict(got) == EXPECTED_KV
    partners = {r.value for r in spark.read.text(f"{out}/mainTradePartners").collect()}
    assert partners == {"(1010001,[BE, DE, DE])", "(20200002,[DE])", "(01010001,[, IT])"}
    assert {r.reason for r in spark.read.parquet(str(tmp_path / "q")).collect()} == {"blank", "bad_number"}
    with pytest.raises(FileExistsError):
        J.trade_job(spark, lines_df(spark, TRADE), kv_df(spark), out, str(tmp_path / "kv2"))
    assert not storage.exists(spark, str(tmp_path / "kv2"))


def test_trade_job_restart_replaces_partial_and_is_idempotent(spark, tmp_path):
    out, kv_root = str(tmp_path / "out"), str(tmp_path / "kv")
    # The stopped attempt left one partial folder and published nothing.
    partial = tmp_path / "out" / "monthlyTradeTrends"
    partial.mkdir(parents=True)
    (partial / "part-00000").write_text("(2023-03,(1.0,1.0))\n")
    lines, kv = lines_df(spark, TRADE), kv_df(spark)
    first = kv_dict(J.trade_job(spark, lines, kv, out, kv_root, run_id="r", resume=True))
    second = kv_dict(J.trade_job(spark, lines, kv, out, kv_root, run_id="r", resume=True))
    assert first == second == EXPECTED_KV
    months = sorted(r.value for r in spark.read.text(f"{out}/monthlyTradeTrends").collect())
    assert months == ["(2023-03,(150.0,15.0))", "(2023-04,(1.2000025E7,0.0))", "(2023-4,(8.0,4.0))"]
    assert store.published_runs(spark, kv_root) == {"r"}


def test_migration_restart_appends_each_document_once(spark, tmp_path):
    kv = spark.createDataFrame(
        [
            ("totalTradeVolumeAndValue", "a", "1.0,2.0"),
            ("totalTradeVolumeAndValue", "b", "bad"),
            ("mainTradePartners", "a", "DE,DE,FR"),
            ("monthlyTradeTrends", "2023-4", "3.0,4.0"),
        ],
        "namespace string, field string, value string",
    )
    existing = K.as_documents(spark.createDataFrame([("a", 1.0, 2.0)], "productCode string, quantity double, value double"), "totalTradeVolumeAndValue").withColumn("doc_id", F.lit("0" * 24))
    store = str(tmp_path / "store")
    # The stopped attempt appended the product documents only.
    J.migration_job(spark, kv, existing, store, "run1", collections=(J.PRODUCT_RESULT,))
    after = J.migration_job(spark, kv, existing, store, "run1")
    again = J.migration_job(spark, kv, existing, store, "run1")
    rows = sorted((r.collection, r.productCode, r.date, r.quantity, r.value, tuple(r.partners or ())) for r in after.collect())
    assert rows == sorted(
        [
            ("totalTradeVolumeAndValue", "a", None, 1.0, 2.0, ()),
            ("totalTradeVolumeAndValue", "a", None, 1.0, 2.0, ()),
            ("mainTradePartners", "a", None, None, None, ("DE", "DE", "FR")),
            ("monthlyTradeTrends", None, "2023-4", 3.0, 4.0, ()),
        ]
    )
    assert again.count() == after.count()
    ids = [r.doc_id for r in after.collect()]
    assert len(set(ids)) == len(ids) and all(re.fullmatch("[0-9a-f]{24}", i) for i in ids)
    assert {r.field for r in spark.read.parquet(f"{store}/_quarantine/run1").collect()} == {"b"}


ENERGY_LINES = [
    "DateTime,Consumption,Production,Meter,Zone",
    "2023-01-01 10:00:00,1,0,m1,east",
    "2023-01-01 11:00:00,2,0,m1,east",
    "2023-01-01 12:00:00,3,1,m1,east",
    "2023-01-01 03:00:00,4,0,m1,east",
    "2023-01-01 06:00:00,5,0,m1,east",
    "2023-01-01 20:00:00,6,0,m1,east",
    "2023-01-01 13:00,7,0,m1,east",
    "bad line",
    "2023-01-01 14:00:00,8,0,m1,east",
    "2023-01-01 20:30:10,9,2,m2,west",
    "2023-01-01 12:00:00,10,0,m1,east",
]


def stage(spark, lines, source, i, lo, hi):
    part = lines.where((F.col("line_id") >= lo) & (F.col("line_id") < hi)).coalesce(1)
    tmp = storage.staging_name(f"{source}-stage")
    part.write.parquet(tmp)
    storage.mkdirs(spark, source)
    for name in storage.list_names(spark, tmp):
        if name.startswith("part-"):
            storage.rename(spark, f"{tmp}/{name}", f"{source}/arrival-{i:03d}.parquet")


def late_brute_force(texts):
    best, kept = None, {}
    for t in texts:
        f = t.split(",")
        if t.startswith("DateTime") or len(f) < 3:
            continue
        m = re.fullmatch(r"(\d+)-(\d+)-(\d+) (\d+):(\d+)(:\d+)?", f[0])
        if not m:
            continue
        y, mo, d, h = (int(m.group(i)) for i in range(1, 5))
        idx = (dt.date(y, mo, d) - dt.date(1970, 1, 1)).days * 24 + h
        if best is None or idx >= best - 6:
            key = f"{y:04d}-{mo:02d}-{d:02d} {h:02d}"
            c, p, n = kept.get(key, (0.0, 0.0, 0))
            kept[key] = (c + float(f[1]), p + float(f[2]), n + 1)
        best = idx if best is None else max(best, idx)
    return kept


def test_streams_match_batch_results_across_a_restart(spark, tmp_path):
    lines = lines_df(spark, ENERGY_LINES)
    source, work = str(tmp_path / "src"), str(tmp_path / "work")
    stage(spark, lines, source, 0, 0, 5)
    SJ.energy_totals_stream(spark, source, work, files_per_batch=1)
    stage(spark, lines, source, 1, 5, 9)
    stage(spark, lines, source, 2, 9, 100)
    got = SJ.energy_totals_stream(spark, source, work, files_per_batch=1)
    want = EN.energy_totals(E.energy_records(lines))
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}
    assert spark.read.parquet(f"{work}/quarantine").count() == 1

    late_work = str(tmp_path / "late")
    hours = SJ.energy_hour_stream_late(spark, source, late_work, files_per_batch=1)
    got_h = {r.hour: (r.consumption, r.production, r.readings) for r in hours.collect()}
    assert got_h == late_brute_force(ENERGY_LINES)
    late_ids = {r.line_id for r in SJ.late_readings(spark, late_work).collect()}
    assert late_ids == {4, 7, 11}
    finished = {r.hour for r in SJ.finished_hours(spark, late_work).collect()}
    assert "2023-01-01 10" in finished and "2023-01-01 20" not in finished
    closed = {r.hour: (r.consumption, r.production, r.readings) for r in SJ.closed_hours(spark, late_work).collect()}
    assert len(closed) == len(SJ.closed_hours(spark, late_work).collect())
    assert set(closed) == finished and all(closed[h] == got_h[h] for h in closed)


def test_trade_stream_upserts_kv_and_monthly_stream_counts(spark, tmp_path):
    lines = lines_df(spark, TRADE)
    source = str(tmp_path / "src")
    stage(spark, lines, source, 0, 0, 4)
    stage(spark, lines, source, 1, 4, 100)
    work = str(tmp_path / "trade")
    totals = SJ.trade_totals_stream(spark, source, kv_df(spark), work, files_per_batch=1)
    assert {(r.product_code, r.quantity, r.value) for r in totals.collect()} == {
        ("1010001", 175.0, 15.0), ("20200002", 1.2e7, 0.0), ("01010001", 8.0, 4.0)
    }
    kv = kv_dict(SJ.current_kv(spark, kv_df(spark), work))
    assert kv[("totalTradeVolumeAndValue", "999")] == "5.0,5.0"
    assert kv[("totalTradeVolumeAndValue", "01010001")] == "8.0,4.0"
    # After the first file only 1010001 was seen; its old value was replaced.
    first = kv_dict(SJ.current_kv(spark, kv_df(spark), work, as_of_batch=0))
    assert first[("totalTradeVolumeAndValue", "1010001")] == "175.0,15.0"
    assert ("totalTradeVolumeAndValue", "01010001") not in first
    months = SJ.monthly_totals_stream(spark, source, str(tmp_path / "m"), files_per_batch=1)
    got = {r.month_key: (r.quantity, r.lines, r.last_line_id) for r in months.collect()}
    assert got == {"2023-03": (150.0, 2, 2), "2023-04": (12000025.0, 2, 4), "2023-4": (8.0, 2, 6)}


def test_trade_job_from_delivered_text_files(spark, tmp_path):
    from tradegrid.__main__ import main

    landing = tmp_path / "landing" / "2023" / "04"
    landing.mkdir(parents=True)
    (landing / "decl_00.csv").write_text("\n".join(TRADE[:5]) + "\n")
    (landing / "decl_01.csv").write_text("\n".join([TRADE[0], *TRADE[5:]]) + "\r\n")
    kv_path = str(tmp_path / "kv_in")
    kv_df(spark).write.parquet(kv_path)
    out, kv_root = str(tmp_path / "out"), str(tmp_path / "kv")
    assert main(["trade-job", str(tmp_path / "landing"), kv_path, out, kv_root, "--quarantine", str(tmp_path / "q")]) == 0
    assert kv_dict(store.read_store(spark, kv_root)) == EXPECTED_KV


def test_changelog_writes_a_batch_once(spark, tmp_path):
    from tradegrid.streaming import changelog as CL

    root = str(tmp_path / "log")
    schema = "k string, v double, batch_id long"
    assert CL.read_log(spark, root, schema) is None
    CL.write_batch(spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double"), root, 0)
    CL.write_batch(spark.createDataFrame([("a", 3.0)], "k string, v double"), root, 1)
    assert CL.write_batch(spark.createDataFrame([("a", 9.0)], "k string, v double"), root, 1) is False
    log = CL.read_log(spark, root, schema)
    assert {tuple(r) for r in CL.latest_per_key(log, ["k"]).collect()} == {("a", 3.0), ("b", 2.0)}
    assert {tuple(r) for r in CL.sum_per_key(log, ["k"], ["v"]).collect()} == {("a", 4.0), ("b", 2.0)}
