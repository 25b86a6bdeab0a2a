"""Meter gaps, late readings and re-delivered files on small made-up lines."""

from __future__ import annotations

import datetime

from tradegrid.operators import energy_totals as EN
from tradegrid.operators import trade_totals as TT
from tradegrid.sources import energy as E
from tradegrid.sources import trade as T


def lines_of(spark, rows):
    return spark.createDataFrame([(i, name, i, line) for i, (name, line) in enumerate(rows)], "line_id long, file_name string, line_no int, line string")


def test_gaps_cross_days_and_ignore_malformed_lines(spark):
    rows = [
        "2023-02-28 22:10:00,1,1,A",
        "2023-02-28 23:00,n/a,1,A",
        "2023-3-1 1:59,1,1,A,east",
        "2023-03-01 01:10:00,1,1,A",
        "2023-03-01 02:00:99,1,1,A",
        "2023-03-01 03:00:00,1,1,A",
        "2023-03-01 00:00:00,1,1,",
        "2023-03-01 05:00:00,1,1,,,",
        "2023-03-01 00:00:00,1,1,,east",
        "2023-03-01 01:00:00,1,1,,east",
    ]
    lines = lines_of(spark, [("energy/20230301/a.csv", x) for x in rows])
    gaps = EN.energy_meter_gaps(E.energy_records(lines.where(E.names_meter()))).collect()
    assert sorted(map(tuple, gaps)) == [("A", "2023-02-28 23", "2023-03-01 00", 2), ("A", "2023-03-01 02", "2023-03-01 02", 1)]


def test_late_readings_need_a_delivery_day(spark):
    old = "2023-02-28 22:10:00,1.5,1,A"
    rows = [("energy/20230301/a.csv", old), ("energy/20230301/a.csv", old), ("energy/20230301/a.csv", "2023-03-01 00:00,1,1,A")]
    rows += [("energy/20230230/b.csv", old), ("a.csv", old), ("energy/x/20230301/a.csv", old)]
    late = EN.overdue_readings(E.energy_records(lines_of(spark, rows)))
    assert sorted(r["line_id"] for r in late.collect()) == [0, 1]
    found = EN.overdue_readings_by_file(late).collect()
    assert [tuple(r) for r in found] == [("energy/20230301/a.csv", datetime.date(2023, 3, 1), 2, 3.0, datetime.date(2023, 2, 28))]


def test_each_delivery_replaces_the_one_before(spark):
    def line(product, value):
        return f"IMP;04;2023;1;1;{product};DE;1;{value}"

    rows = [("a.csv", line("P", 1)), ("a.csv", line("Q", 1)), ("a_resend.csv", line("P", 10)), ("a_resend_resend.csv", line("P", 100))]
    rows += [("b_resend.csv", line("P", 1000)), ("c.csv", line("P", 10000)), ("c_resend.csv", "column_1;column_2")]
    lines = lines_of(spark, rows)
    superseded = T.superseded_files(lines)
    assert sorted(r[0] for r in superseded.collect()) == ["a.csv", "a_resend.csv", "c.csv"]
    totals = TT.corrected_product_totals(T.trade_records(lines), superseded).collect()
    assert sorted(map(tuple, totals)) == [("P", 2.0, 1100.0, 3), ("Q", 0.0, 0.0, 1)]
