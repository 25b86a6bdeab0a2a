"""Behaviour on small hand-built inputs, including the awkward rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException

from tradegrid.functions import columns as C
from tradegrid.operators import energy_totals as EN
from tradegrid.operators import reports as R
from tradegrid.operators import trade_totals as TT
from tradegrid.plans import jobs as J
from tradegrid.plans import sinks
from tradegrid.sources import energy as E
from tradegrid.sources import kv as K
from tradegrid.sources import saved as SV
from tradegrid.sources import trade as T
from tradegrid.sources.lines import LINE_SCHEMA, read_text_lines

ENERGY = [
    "DateTime,Consumption,Production,Extra",
    "2021-10-31 02:00:00,5000,5200,x",
    "2021-10-31 03:00:00,4900,5100,x",
    "2021-10-31 03:00:00,4800,5050,x",
    "DateTime,Consumption,Production,Extra",
    "2021-10-31 04:00:10, 10.5 ,0",
    "2021-10-31 04:00:50,1E7,-3",
]

TRADE = [
    "column_1;column_2;column_3;column_4;column_5;column_6;column_7;column_8;column_9",
    "x;03;2023;x;x;1010001;DE;100;10",
    "x;03;2023;x;x;1010001;DE;50;5",
    "y;04;2023;x;x;1010001;BE;25;0",
    "x;04;2023;x;x;20200002;DE;12000000;0",
    "x;4;2023;x;x;01010001;IT;7;3;extra",
]

DIRTY_TRADE = [
    "",
    "   ",
    "IMP;04;2023;R1;10",
    "IMP;04;2023;R1;10;123;DE;1,5;7",
    "IMP;04;2023;R1;10;123;DE;n/a;7",
    "IMP;04;2023;R1;10;123;DE;5;",
    "Column_1;column_2;x;x;x;x;x;x;x",
    "IMP;04;2023;R1;10;123; de ; 12 ;1.2E7;note",
]


def lines_df(spark, texts, file_name="f.csv", start=0):
    rows = [(start + i, file_name, i + 1, dt.datetime(2024, 1, 1), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def as_dict(df, key, *vals):
    return {r[key]: tuple(r[v] for v in vals) for r in df.collect()}


def test_energy_totals_per_exact_timestamp(spark):
    got = as_dict(EN.energy_totals(E.energy_records(lines_df(spark, ENERGY))), "date_time", "consumption", "production")
    assert got == {
        "2021-10-31 02:00:00": (5000.0, 5200.0),
        "2021-10-31 03:00:00": (9700.0, 10150.0),
        "2021-10-31 04:00:10": (10.5, 0.0),
        "2021-10-31 04:00:50": (1.0e7, -3.0),
    }


def test_energy_minute_series_keeps_latest_not_sum(spark):
    got = as_dict(EN.energy_minute_series(E.energy_records(lines_df(spark, ENERGY))), "period", "consumption", "production")
    assert got["2021-10-31 04:00"] == (1.0e7, -3.0)
    assert len(got) == 3


def test_trade_results(spark):
    recs = T.trade_records(lines_df(spark, TRADE))
    assert as_dict(TT.product_totals(recs), "product_code", "quantity", "value") == {
        "01010001": (7.0, 3.0),
        "1010001": (175.0, 15.0),
        "20200002": (1.2e7, 0.0),
    }
    assert as_dict(TT.product_partners(recs), "product_code", "partners") == {
        "01010001": (["IT"],),
        "1010001": (["BE", "DE", "DE"],),
        "20200002": (["DE"],),
    }
    assert as_dict(TT.monthly_totals(recs), "month_key", "quantity", "value") == {
        "2023-03": (150.0, 15.0),
        "2023-04": (12000025.0, 0.0),
        "2023-4": (7.0, 3.0),
    }
    ranking = [(r.partner, r.frequency, r.position) for r in TT.partner_ranking(recs).orderBy("position").collect()]
    assert ranking == [("DE", 3, 1), ("BE", 1, 2), ("IT", 1, 3)]


def test_saved_text_forms(spark, tmp_path):
    recs = T.trade_records(lines_df(spark, TRADE))
    out = str(tmp_path / "products")
    sinks.write_text_folder(sinks.measure_tuple_lines(TT.product_totals(recs), "product_code", "quantity", "value"), out)
    text = {r.value for r in spark.read.text(out).collect()}
    assert text == {"(01010001,(7.0,3.0))", "(1010001,(175.0,15.0))", "(20200002,(1.2E7,0.0))"}
    partners = str(tmp_path / "partners")
    sinks.write_text_folder(sinks.partner_tuple_lines(TT.product_partner_counts(recs)), partners)
    assert "(1010001,[BE, DE, DE])" in {r.value for r in spark.read.text(partners).collect()}
    with pytest.raises(FileExistsError):
        sinks.write_text_folder(sinks.partner_tuple_lines(TT.product_partner_counts(recs)), partners)


def test_round_trip_text_results(spark, tmp_path):
    recs = T.trade_records(lines_df(spark, TRADE))
    out = str(tmp_path / "p")
    totals = TT.product_totals(recs)
    sinks.write_text_folder(sinks.measure_tuple_lines(totals, "product_code", "quantity", "value"), out)
    back = SV.read_measure_tuples(SV.read_part_files(spark, out))
    assert as_dict(back, "key", "a", "b") == as_dict(totals, "product_code", "quantity", "value")
    lists = TT.product_partners(recs)
    out2 = str(tmp_path / "l")
    sinks.write_text_folder(sinks.partner_tuple_lines(TT.product_partner_counts(recs)), out2)
    back2 = SV.read_partner_tuples(SV.read_part_files(spark, out2))
    assert as_dict(back2, "product_code", "partners") == as_dict(lists, "product_code", "partners")


def test_quarantine_reasons(spark):
    q = T.trade_line_quarantine(lines_df(spark, DIRTY_TRADE))
    got = [r.reason for r in q.orderBy("line_id").collect()]
    assert got == ["blank", "blank", "short", "bad_number", "bad_number", "short", "bad_number"]
    recs = T.trade_records(lines_df(spark, DIRTY_TRADE)).collect()
    assert [(r.country, r.quantity, r.value) for r in recs] == [(" de ", 12.0, 1.2e7)]


def test_split_fields_matches_string_split(spark):
    df = spark.createDataFrame([("",), (",,,",), ("a,,b,,",), (",FR,,DE,",)], "s string")
    got = [r[0] for r in df.select(C.split_fields("s", ",")).collect()]
    assert got == [[""], [], ["a", "", "b"], ["", "FR", "", "DE"]]


def test_pack_and_unpack_partners(spark):
    df = spark.createDataFrame([("k", [("", 3), ("DE", 1), ("FR", 2)]), ("k", [("", 1)])], "k string, p array<struct<country string, n long>>")
    assert [r.v for r in df.select(C.pack_partners("p").alias("v")).collect()] == ["DE,FR,FR", ""]
    assert [r.v for r in df.select(C.partner_tuple_line("k", "p").alias("v")).collect()] == ["(k,[, , , DE, FR, FR])", "(k,[])"]
    df2 = spark.createDataFrame([("FR,,DE,",)], "v string")
    assert df2.select(K.unpack_partners("v")).first()[0] == ["FR", "", "DE"]


def test_month_and_minute_parsing(spark):
    df = spark.createDataFrame([("2024-3",), ("2024-03",), ("2024-13",), ("x",)], "k string")
    got = [r[0] for r in df.select(C.parse_year_month("k")).collect()]
    assert got == [dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, None]
    with pytest.raises(PySparkException):
        spark.createDataFrame([("2024-13",)], "k string").select(C.require_year_month("k")).collect()


def test_minute_labels_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        df = spark.createDataFrame([("2021-03-28 02:30:59",), ("2021-3-28 2:30",), ("2021-02-30 01:00",)], "t string")
        p = C.minute_parts("t")
        got = [r[0] for r in df.select(C.minute_label(p["year"], p["month"], p["day"], p["hour"], p["minute_of_hour"]).alias("l"), p["minute"].alias("m")).where("m IS NOT NULL").collect()]
        assert got == ["2021-03-28 02:30", "2021-03-28 02:30"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_kv_upsert_replaces_adds_and_keeps(spark):
    kv = spark.createDataFrame([("h", "a", "1"), ("h", "b", "2"), ("other", "a", "9")], "namespace string, field string, value string")
    new = spark.createDataFrame([("h", "b", "3"), ("h", "c", "4")], "namespace string, field string, value string")
    once = sinks.kv_upsert(kv, new)
    twice = sinks.kv_upsert(once, new)
    want = {("h", "a", "1"), ("h", "b", "3"), ("h", "c", "4"), ("other", "a", "9")}
    assert {tuple(r) for r in once.collect()} == want
    assert sorted(tuple(r) for r in twice.collect()) == sorted(want)
    copied = kv.unionByName(kv)
    assert sorted(tuple(r) for r in sinks.kv_upsert(copied, new).collect()) == sorted(want)


def test_append_documents_twice_doubles(spark, tmp_path):
    docs = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "productCode string, quantity double")
    out = str(tmp_path / "docs")
    sinks.append_documents(docs, out)
    sinks.append_documents(docs, out)
    assert spark.read.json(out).count() == 6


def test_part_files_only_and_missing_folder(spark, tmp_path):
    folder = tmp_path / "res"
    folder.mkdir()
    (folder / "part-00000").write_text("(2023-04,(1.0,2.0))\n(2023-4,(3.0,4.0))\n")
    (folder / "_SUCCESS").write_text("")
    (folder / "notes").write_text("not a result\n")
    lines = SV.read_part_files(spark, str(folder))
    assert [r.line for r in lines.orderBy("line_no").collect()] == ["(2023-04,(1.0,2.0))", "(2023-4,(3.0,4.0))"]
    series = R.monthly_series(lines).collect()
    assert [(r.period, r.quantity, r.value) for r in series] == [(dt.date(2023, 4, 1), 3.0, 4.0)]
    with pytest.raises(PySparkException):
        SV.read_part_files(spark, str(tmp_path / "missing")).collect()


def test_saved_table_missing_folder_raises(spark):
    saved = spark.createDataFrame([(1, "output/a", "part-00000", 1, "(k,(1.0,2.0))")], "line_id long, dir_name string, file_name string, line_no int, line string")
    with pytest.raises(FileNotFoundError):
        SV.saved_folder_lines(saved, "output/b")


def test_reports_fail_on_malformed_lines(spark):
    saved = spark.createDataFrame(
        [(1, "o", "part-00000", 1, "(2023-04,(1.0))")], "line_id long, dir_name string, file_name string, line_no int, line string"
    )
    with pytest.raises(PySparkException):
        R.monthly_series(SV.saved_folder_lines(saved, "o")).collect()
    # The scatter reader skips the same short line instead.
    assert R.volume_value_scatter_report(SV.saved_folder_lines(saved, "o")).count() == 0


def test_partner_report_splits_names_with_commas(spark):
    saved = spark.createDataFrame(
        [(1, "o", "part-00000", 1, "(k,[Korea, Rep., DE])"), (2, "o", "part-00000", 2, "(k2,[])")],
        "line_id long, dir_name string, file_name string, line_no int, line string",
    )
    got = {r.partner: r.frequency for r in R.partner_ranking_report(SV.saved_folder_lines(saved, "o")).collect()}
    assert got == {"Korea": 1, "Rep.": 1, "DE": 1}


def test_energy_job_refuses_existing_folder_and_resumes_partial(spark, tmp_path):
    lines = lines_df(spark, ENERGY)
    out = str(tmp_path / "out" / J.ENERGY_RESULT)
    first = {tuple(r) for r in J.energy_job(spark, lines, out).collect()}
    with pytest.raises(FileExistsError):
        J.energy_job(spark, lines, out)
    # A stopped attempt left a partial folder: one part file and no run marker.
    partial = tmp_path / "out2" / J.ENERGY_RESULT
    partial.mkdir(parents=True)
    (partial / "part-00000").write_text("(2021-10-31 02:00:00,(1.0,1.0))\n")
    again = J.energy_job(spark, lines, str(partial), run_id="r1", resume=True)
    assert {tuple(r) for r in again.collect()} == first
    assert {tuple(r) for r in J.energy_job(spark, lines, str(partial), run_id="r1", resume=True).collect()} == first
    with pytest.raises(FileExistsError):
        J.energy_job(spark, lines, str(partial), run_id="other", resume=True)


def test_resumed_jobs_never_take_another_runs_quarantine_for_their_own(spark, tmp_path):
    lines = lines_df(spark, ["bad line", *ENERGY])
    q = str(tmp_path / "q")
    J.energy_job(spark, lines, str(tmp_path / "a"), q, run_id="first")
    with pytest.raises(FileExistsError):
        J.energy_job(spark, lines, str(tmp_path / "b"), q, run_id="second", resume=True)
    assert not (tmp_path / "b").exists()


def test_a_folder_copied_in_part_is_written_again(spark, tmp_path):
    lines = lines_df(spark, ENERGY)
    want = {tuple(r) for r in J.energy_job(spark, lines, str(tmp_path / "whole")).collect()}
    # A rename that copies file by file stopped after _SUCCESS, before the part files.
    partial = tmp_path / "partial"
    partial.mkdir()
    (partial / "_SUCCESS").write_text("")
    got = J.energy_job(spark, lines, str(partial), run_id="r", resume=True)
    assert {tuple(r) for r in got.collect()} == want and want


def test_text_scan_reads_delivered_files(spark, tmp_path):
    src = tmp_path / "energy"
    src.mkdir()
    (src / "grid_00.csv").write_text("\n".join(ENERGY) + "\n")
    got = as_dict(EN.energy_totals(E.energy_records(read_text_lines(spark, str(src)))), "date_time", "consumption", "production")
    assert got["2021-10-31 03:00:00"] == (9700.0, 10150.0)


def test_text_lines_are_numbered_by_arrival(spark, tmp_path):
    def line(value):
        return f"x;04;2023;x;x;1010001;DE;1;{value}"

    # The older file has the later name and fewer lines.
    for name, lines, time in (("b.csv", [line(1), line(2)], 1_700_000_000), ("a.csv", [line(10)] * 50, 1_700_000_100)):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        os.utime(tmp_path / name, (time, time))
    got = read_text_lines(spark, str(tmp_path))
    ordered = [r.line for r in got.orderBy("line_id").collect()]
    assert ordered == [line(1), line(2)] + [line(10)] * 50
    assert got.select("line_id").distinct().count() == 52
    assert [r["value"] for r in J.monthly_publish_replay(got).collect()] == [500.0]


def test_kv_quarantine_and_documents(spark):
    kv = spark.createDataFrame(
        [
            ("totalTradeVolumeAndValue", "a", "7.0"),
            ("totalTradeVolumeAndValue", "b", ""),
            ("totalTradeVolumeAndValue", "c", "abc,1.0"),
            ("totalTradeVolumeAndValue", "d", "1.0, 2.0,9"),
            ("mainTradePartners", "e", ""),
            ("mainTradePartners", "f", ",,"),
            ("mainTradePartners", "g", "Korea, Rep.,DE"),
        ],
        "namespace string, field string, value string",
    )
    q = {(r.field, r.reason) for r in K.kv_entry_quarantine(kv).collect()}
    assert q == {("a", "short"), ("b", "short"), ("c", "bad_number")}
    assert [tuple(r) for r in K.product_total_documents(kv).collect()] == [("d", 1.0, 2.0)]
    parts = as_dict(K.product_partner_documents(kv), "productCode", "partners")
    assert parts == {"e": ([""],), "f": ([],), "g": (["Korea", " Rep.", "DE"],)}


def test_records_ignore_partition_count(spark):
    lines = lines_df(spark, TRADE * 50)
    a = as_dict(TT.product_totals(T.trade_records(lines.repartition(1))), "product_code", "quantity", "value")
    b = as_dict(TT.product_totals(T.trade_records(lines.repartition(13))), "product_code", "quantity", "value")
    assert a == b


def test_scatter_log_is_null_at_zero(spark):
    recs = T.trade_records(lines_df(spark, TRADE))
    pts = as_dict(TT.product_scatter_points(recs), "product_code", "log_volume", "log_value")
    assert pts["20200002"][1] is None
    assert pts["1010001"][0] == pytest.approx(2.243038, rel=1e-6)


def test_command_line_runs_a_query_and_the_energy_job(spark, sf001, tmp_path):
    from tradegrid.__main__ import main

    out = str(tmp_path / "pt")
    assert main(["query", "product_totals", sf001, out]) == 0
    from tradegrid.plans import queries

    assert spark.read.parquet(out).count() == queries.product_totals(spark, sf001).count()
    src = tmp_path / "landing"
    src.mkdir()
    (src / "grid_00.csv").write_text("\n".join(ENERGY) + "\n")
    result = str(tmp_path / "res")
    assert main(["energy-job", str(src), result, "--quarantine", str(tmp_path / "q")]) == 0
    assert "(2021-10-31 03:00:00,(9700.0,10150.0))" in {r.value for r in spark.read.text(result).collect()}


def test_small_building_blocks(spark):
    from tradegrid.sources.lines import drop_header_lines

    lines = lines_df(spark, ENERGY)
    assert drop_header_lines(lines, "DateTime").count() == 5
    recs = T.trade_records(lines_df(spark, TRADE))
    exploded = R.explode_partners(TT.product_partners(recs))
    assert exploded.count() == recs.count()
    pts = R.volume_value_points(TT.product_totals(recs))
    assert sorted(tuple(r) for r in pts.collect()) == [(7.0, 3.0), (175.0, 15.0), (1.2e7, 0.0)]
    saved = spark.createDataFrame(
        [(1, "o", "part-00001", 1, "(2023-04,(1.0,2.0))"), (2, "o", "part-00000", 1, "(2023-03,(3.0,4.0))")],
        "line_id long, dir_name string, file_name string, line_no int, line string",
    )
    ordered = R.series_chronological(R.monthly_trend_report(SV.saved_folder_lines(saved, "o"))).collect()
    assert [(r.period, r.series) for r in ordered] == [
        ("2023-03", "Total Quantity"), ("2023-03", "Total Value"), ("2023-04", "Total Quantity"), ("2023-04", "Total Value")
    ]


def test_kv_scan_unknown_or_differently_cased_namespace_is_empty(spark):
    kv = spark.createDataFrame([("mainTradePartners", "a", "DE")], "namespace string, field string, value string")
    assert [tuple(r) for r in K.kv_scan(kv, "mainTradePartners").collect()] == [("a", "DE")]
    assert K.kv_scan(kv, "maintradepartners").count() == 0
    assert K.kv_scan(kv, "noSuchHash").count() == 0
