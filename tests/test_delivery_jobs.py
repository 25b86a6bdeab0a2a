"""Trade runs per delivery folder with their migration, and the data behind the charts."""

from __future__ import annotations

from collections import Counter

import pytest

from tradegrid.__main__ import main
from tradegrid.plans import jobs, sinks, store
from tradegrid.plans import queries as QY
from tradegrid.plans.storage import list_names
from tradegrid.sources import kv as K
from tradegrid.sources.lines import LINE_SCHEMA

HEADER = "column_1;column_2;column_3;column_4;column_5;column_6;column_7;column_8;column_9"


def trade_line(month, product, country, quantity, value):
    return f"IMP;{month};2023;x;x;{product};{country};{quantity};{value}"


DELIVERIES = [
    ("trade/2023/05/a.csv", [HEADER, trade_line("05", "p1", "DE", 5, 50), trade_line("05", "p2", "FR", 1, 1)]),
    ("trade/2023/04/a.csv", [HEADER, trade_line("04", "p1", "BE", 1, 10), trade_line("4", "p3", "", 2, 20), "broken"]),
    ("trade/2023/04/b.csv", [trade_line("04", "p1", "AT", 2, 10)]),
    ("late.csv", [trade_line("05", "p1", "IT", 9, 9)]),
]


def line_table(spark, files):
    rows = [(name, i, None, line) for name, lines in files for i, line in enumerate(lines, 1)]
    return spark.createDataFrame([(n, *r) for n, r in enumerate(rows)], LINE_SCHEMA)


def kv(spark):
    rows = [("totalTradeVolumeAndValue", "p9", "7.0,7.0"), ("totalTradeVolumeAndValue", "p1", "0.0,0.0"), ("totalTradeVolumeAndValue", "bad", "1"), ("session", "a", "b")]
    return spark.createDataFrame(rows, K.KV_SCHEMA)


def plain(docs):
    return Counter((r["collection"], r["productCode"], r["date"], r["quantity"], r["value"], tuple(r["partners"] or ())) for r in docs.collect())


EXPECTED = Counter(
    [
        ("totalTradeVolumeAndValue", "p1", None, 5.0, 50.0, ()),
        ("totalTradeVolumeAndValue", "p2", None, 1.0, 1.0, ()),
        ("totalTradeVolumeAndValue", "p3", None, 2.0, 20.0, ()),
        ("totalTradeVolumeAndValue", "p9", None, 7.0, 7.0, ()),
        ("mainTradePartners", "p1", None, None, None, ("DE",)),
        ("mainTradePartners", "p2", None, None, None, ("FR",)),
        ("mainTradePartners", "p3", None, None, None, ("",)),
        ("monthlyTradeTrends", None, "2023-04", 3.0, 20.0, ()),
        ("monthlyTradeTrends", None, "2023-4", 2.0, 20.0, ()),
        ("monthlyTradeTrends", None, "2023-05", 6.0, 51.0, ()),
    ]
)


def runs(*folders):
    return {f"r-{jobs.delivery_name(x)}" for x in folders}


def test_runs_follow_each_other_and_resume(spark, tmp_path, monkeypatch):
    lines, none, work = line_table(spark, DELIVERIES), spark.createDataFrame([], K.DOC_SCHEMA), str(tmp_path)
    publish, write = store.publish, sinks.write_folder

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    def run():
        return jobs.trade_documents_job(spark, lines, kv(spark), none, work, "r")

    # Stopped inside the second run, after its first result folder, and then before its publish.
    def second_folder(df, folder, *args, **kwargs):
        if "trade-2023-04" in folder and folder.endswith("mainTradePartners"):
            raise KeyboardInterrupt
        write(df, folder, *args, **kwargs)

    monkeypatch.setattr(sinks, "write_folder", second_folder)
    with pytest.raises(KeyboardInterrupt):
        run()
    assert store.published_runs(spark, f"{work}/kv") == runs("")
    monkeypatch.setattr(sinks, "write_folder", write)
    monkeypatch.setattr(store, "publish", stopped)
    with pytest.raises(KeyboardInterrupt):
        run()
    monkeypatch.setattr(store, "publish", publish)
    assert plain(run()) == EXPECTED
    assert store.published_runs(spark, f"{work}/kv") == runs("", "trade/2023/04", "trade/2023/05")
    versions = list_names(spark, f"{work}/kv/_versions")
    monkeypatch.setattr(store, "publish", stopped)
    assert plain(run()) == EXPECTED
    assert list_names(spark, f"{work}/kv/_versions") == versions
    assert {r["reason"] for r in spark.read.parquet(f"{work}/quarantine").collect()} == {"short"}
    assert {r["field"] for r in spark.read.parquet(f"{work}/documents/_quarantine/r").collect()} == {"bad"}
    entries = {(r["namespace"], r["field"]): r["value"] for r in store.read_store(spark, f"{work}/kv").collect()}
    assert entries["session", "a"] == "b" and entries["mainTradePartners", "p1"] == "DE"


def test_no_deliveries(spark, tmp_path):
    docs = spark.createDataFrame([("d", "monthlyTradeTrends", None, "2020-01", 1.0, 1.0, None)], K.DOC_SCHEMA)
    found = jobs.trade_documents_job(spark, line_table(spark, []), kv(spark), docs, str(tmp_path), "r")
    assert found.count() == 3


def test_equals_one_run_after_the_other(spark, sf001):
    """The last folder that names a product, in code point order, decides on it."""
    lines = QY.trade_lines(spark, sf001)
    docs = QY.trade_documents_job(spark, sf001)
    expected = {}
    records = QY.records(spark, sf001).selectExpr("regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder", "product_code", "quantity", "value")
    for r in sorted(records.groupBy("folder", "product_code").sum("quantity", "value").collect()):
        expected[r["product_code"]] = (r[2], r[3])
    new = docs.join(QY.documents(spark, sf001).select("doc_id"), "doc_id", "left_anti").where("collection = 'totalTradeVolumeAndValue'")
    found = {r["productCode"]: (r["quantity"], r["value"]) for r in new.collect()}
    assert lines.count() and len(expected) > 100
    assert all(found[p] == pytest.approx(x) for p, x in expected.items())


ENERGY = [
    ("energy/a.csv", ["DateTime,Consumption,Production", "2023-01-02 10:00:10,1,2", "2023-01-02 10:00:10,1,2", "2023-01-02 10:00:50,5,6", "2023-1-2 9:00,3,4", "never,1,1", "x"]),
]


def test_charts(spark, tmp_path):
    energy, trade = line_table(spark, ENERGY), line_table(spark, DELIVERIES)
    out = str(tmp_path / "out")
    points = jobs.chart_data_job(spark, energy, trade, out, str(tmp_path / "rejected"))
    found = {tuple(r) for r in points.collect()}
    partners = [("AT", 1), ("BE", 1), ("DE", 1), ("FR", 1), ("IT", 1)]
    expected = {("Trade Partners", i, p, None, float(n)) for i, (p, n) in enumerate(partners, 1)}
    expected |= {("Total Quantity", 1, "2023-04", None, 3.0), ("Total Quantity", 2, "2023-05", None, 15.0)}
    expected |= {("Total Value", 1, "2023-04", None, 20.0), ("Total Value", 2, "2023-05", None, 60.0)}
    expected |= {("Total Consumption", 1, "2023-01-02 09:00", None, 3.0), ("Total Consumption", 2, "2023-01-02 10:00", None, 5.0)}
    expected |= {("Total Production", 1, "2023-01-02 09:00", None, 4.0), ("Total Production", 2, "2023-01-02 10:00", None, 6.0)}
    expected |= {("Trade Data", None, None, x, y) for x, y in ((17.0, 79.0), (1.0, 1.0), (2.0, 20.0))}
    assert {x for x in found if x[2] != ""} == expected
    with pytest.raises(FileExistsError):
        jobs.chart_data_job(spark, energy, trade, out, str(tmp_path / "other"))
    assert not (tmp_path / "other").exists()


def test_commands(spark, tmp_path):
    for name, lines in DELIVERIES + ENERGY:
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
    kv(spark).write.parquet(str(tmp_path / "kv"))
    landing, live = tmp_path / "landing", str(tmp_path / "live")
    assert main(["trade-documents-job", str(landing / "trade"), str(tmp_path / "kv"), live, "--run-id", "r"]) == 0
    assert main(["migration-job", f"{live}/kv", str(tmp_path / "again"), "--run-id", "r"]) == 0
    written = [plain(jobs.read_appended(spark, root, K.PRODUCT_TOTALS)) for root in (f"{live}/documents", str(tmp_path / "again"))]
    assert written[0] == written[1] == Counter({k: n for k, n in EXPECTED.items() if k[0] == K.PRODUCT_TOTALS})
    assert main(["chart-data-job", str(landing / "energy"), str(landing / "trade"), str(tmp_path / "charts")]) == 0
    assert spark.read.parquet(str(tmp_path / "charts" / "points")).count() > 10
