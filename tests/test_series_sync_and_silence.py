"""Meter series, synchronised documents and silent meters against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_meters_and_trends import meter_hours
from tradegrid.__main__ import main
from tradegrid.plans import queries as QY
from tradegrid.plans import sinks, storage, store
from tradegrid.plans.document_sync import documents_sync_job
from tradegrid.plans.jobs import migration_rows
from tradegrid.plans.meter_series import meter_series_job
from tradegrid.sources.kv import DOC_SCHEMA, KV_SCHEMA, MONTHLY_TOTALS, PRODUCT_PARTNERS, PRODUCT_TOTALS
from tradegrid.streaming.silence import newest_hours, silent_meter_alerts, silent_meters


def hour_number(text):
    return F.expr(f"unix_date(to_date(substr({text}, 1, 10))) * 24 + int(substr({text}, 12))")


def latest_version(spark, root):
    return spark.read.parquet(sinks.latest_version(spark, root)[1])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_meter_series(spark, data_root, which):
    lines = QY.energy_lines(spark, f"{data_root}/{which}")
    work = storage.work_folder(spark, "series")
    found = {(r["meter"], r["at"]): (r["consumption"], r["estimated"]) for r in meter_series_job(spark, lines, work).withColumn("at", hour_number("hour")).collect()}
    read, used = {}, defaultdict(set)
    for i, meter, _, hour, consumption in meter_hours(lines):
        used[meter, hour].add(i)
        read[meter, hour] = max(read.get((meter, hour), (-1, 0.0)), (i, consumption))
    want = {k: (v, False) for k, (_, v) in read.items()}
    by_meter = defaultdict(list)
    for meter, hour in sorted(read):
        by_meter[meter].append(hour)
    for meter, hours in by_meter.items():
        for a, b in zip(hours, hours[1:]):
            if 1 < b - a <= 4:
                low, high = read[meter, a][1], read[meter, b][1]
                want |= {(meter, h): (low + (high - low) * (h - a) / (b - a), True) for h in range(a + 1, b)}
    assert found.keys() == want.keys() and any(x for _, x in want.values())
    assert all(found[k][1] == e and found[k][0] == pytest.approx(v) for k, (v, e) in want.items())
    replaced = {r["line_id"] for r in latest_version(spark, f"{work}/replaced").collect()}
    assert replaced == {i for k, ids in used.items() for i in ids if i != read[k][0]}
    rejected = {r["line_id"] for r in latest_version(spark, f"{work}/quarantine").collect()}
    data = {r["line_id"] for r in lines.where("NOT startswith(line, 'DateTime')").collect()}
    assert rejected == data - {i for ids in used.values() for i in ids}


def content(r):
    return tuple(tuple(r[c]) if c == "partners" and r[c] is not None else r[c] for c in ("collection", "productCode", "date", "quantity", "value", "partners"))


def check_sync(spark, kv, docs):
    work = storage.work_folder(spark, "sync")
    synced = documents_sync_job(spark, kv, docs, work, "first")
    made = {(r["collection"], r["field"]): content(r) for r in migration_rows(kv, "x").where("reason IS NULL").collect()}
    old, others = defaultdict(list), Counter()
    before = docs.collect()
    for r in before:
        key = r["collection"], r["date"] if r["collection"] == MONTHLY_TOTALS else r["productCode"]
        if key in made:
            old[key].append(r["doc_id"])
        else:
            others[r["doc_id"], content(r)] += 1
    want = others + Counter((min(old[k]) if k in old else None, c) for k, c in made.items())
    known, after = {r["doc_id"] for r in before}, synced.collect()
    assert Counter((r["doc_id"] if r["doc_id"] in known else None, content(r)) for r in after) == want
    new = [r["doc_id"] for r in after if r["doc_id"] not in known]
    assert len(set(new)) == len(new) and all(len(x) == 24 and int(x, 16) >= 0 for x in new)
    # What went out is what is no longer there.
    gone = Counter()
    for r in latest_version(spark, f"{work}/replaced").collect():
        gone[r["doc_id"], content(r)] += r["copies"]
    assert gone == Counter((r["doc_id"], content(r)) for r in before) - Counter((r["doc_id"], content(r)) for r in after)
    again = documents_sync_job(spark, kv, synced, work, "second").collect()
    assert Counter((r["doc_id"], content(r)) for r in again) == Counter((r["doc_id"], content(r)) for r in after)
    assert sinks.latest_version(spark, f"{work}/documents")[0] == 2


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_documents_sync(spark, data_root, which):
    check_sync(spark, QY.kv_table(spark, f"{data_root}/{which}"), QY.documents(spark, f"{data_root}/{which}"))


def test_documents_sync_of_each_case(spark):
    kv = [(PRODUCT_TOTALS, "a", "1.0,2.0"), (PRODUCT_TOTALS, "bad", "1.0"), (PRODUCT_TOTALS, "new", "3,4"), (PRODUCT_PARTNERS, "a", "DE,,FR"), (MONTHLY_TOTALS, "2023-4", "5,6"), ("other", "a", "1,2")]
    docs = [(f"{i:024x}", PRODUCT_TOTALS, "a", None, 1.0, q, None) for i, q in enumerate([9.0, 2.0, 2.0])]
    docs += [(f"{10:024x}", PRODUCT_TOTALS, "bad", None, 1.0, 1.0, None)] * 2 + [(f"{11:024x}", PRODUCT_TOTALS, None, None, None, None, None)]
    docs += [(f"{12:024x}", PRODUCT_PARTNERS, "a", None, None, None, ["DE", "", "FR"])] * 2 + [(f"{13:024x}", PRODUCT_TOTALS, "left", None, 1.0, 1.0, None)]
    for rows in (docs, []):
        check_sync(spark, spark.createDataFrame(kv, KV_SCHEMA), spark.createDataFrame(rows, DOC_SCHEMA))
    check_sync(spark, spark.createDataFrame([], KV_SCHEMA), spark.createDataFrame(docs, DOC_SCHEMA))


def silences(rows):
    """Alerts of (line_id, meter, hour) rows, taken one at a time."""
    newest, silent, found = {}, set(), set()
    for i, meter, hour in sorted(rows):
        newest[meter] = max(newest.get(meter, hour), hour)
        top = max(newest.values())
        now = {m for m, h in newest.items() if h < top - 24}
        found |= {(m, newest[m], i) for m in now - silent}
        silent = now
    return found


@pytest.mark.parametrize("seed", range(3))
def test_silent_meters_in_batches(spark, seed):
    drawn = random.Random(seed)
    rows = [(i, f"m{drawn.randrange(6)}", i // 3 + drawn.choice([0, 1, 5, -30, -60]) + (40 if i == 150 else 0)) for i in range(300)]
    known, found = spark.createDataFrame([], "meter string, hour int"), set()
    for a, b in ((0, 90), (90, 91), (91, 300)):
        rises = newest_hours(spark.createDataFrame(rows[a:b], "line_id long, meter string, hour int"), known)
        alerts = silent_meters(rises).withColumn("hour", hour_number("last_hour")).collect()
        assert not found & {(r["meter"], r["hour"], r["line_id"]) for r in alerts}
        found |= {(r["meter"], r["hour"], r["line_id"]) for r in alerts}
        known = spark.createDataFrame(rises.groupBy("meter").agg(F.max("hour").alias("hour")).collect(), "meter string, hour int")
    assert found == silences(rows) and found


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_alerts_of_a_restarted_stream(spark, data_root, which):
    lines = QY.energy_lines(spark, f"{data_root}/{which}")
    work = storage.work_folder(spark, "silence")
    middle = lines.selectExpr("percentile(line_id, 0.6)").first()[0]
    for part in ("line_id <= {}", "line_id > {}"):
        lines.where(part.format(middle)).coalesce(1).write.mode("append").parquet(f"{work}/arrivals")
        found = silent_meter_alerts(spark, f"{work}/arrivals", f"{work}/state").withColumn("hour", hour_number("last_hour")).collect()
    alerts = [(r["meter"], r["hour"], r["line_id"]) for r in found]
    assert len(set(alerts)) == len(alerts)
    assert set(alerts) == silences({(i, meter, hour) for i, meter, _, hour, _ in meter_hours(lines)})
    # Nothing new has arrived.
    assert silent_meter_alerts(spark, f"{work}/arrivals", f"{work}/state").count() == len(alerts)


def test_commands(spark, tmp_path):
    (tmp_path / "meters").mkdir()
    (tmp_path / "meters" / "a.csv").write_text("DateTime,Consumption\n2023-01-01 00:00:00,1,0,m\n2023-01-01 02:00:00,3,0,m\nbroken\n")
    assert main(["meter-series-job", str(tmp_path / "meters"), str(tmp_path / "series")]) == 0
    rows = latest_version(spark, f"{tmp_path}/series/series").collect()
    assert {(r["hour"], r["consumption"], r["estimated"]) for r in rows} == {("2023-01-01 00", 1.0, False), ("2023-01-01 01", 2.0, True), ("2023-01-01 02", 3.0, False)}

    kv, docs, out = (str(tmp_path / x) for x in ("kv", "documents", "synced"))
    store.publish(spark.createDataFrame([(PRODUCT_TOTALS, "a", "1.0,2.0")], KV_SCHEMA), spark.createDataFrame([], KV_SCHEMA), kv, "first")
    spark.createDataFrame([("0" * 24, PRODUCT_TOTALS, "a", None, 9.0, 9.0, None)], DOC_SCHEMA).write.parquet(docs)
    assert main(["documents-sync-job", kv, docs, out, "--run-id", "one"]) == 0
    assert [tuple(r) for r in latest_version(spark, f"{out}/documents").collect()] == [("0" * 24, PRODUCT_TOTALS, "a", None, 1.0, 2.0, None)]
