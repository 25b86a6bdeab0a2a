"""Meter groups, outages, value levels, revisions and prices against plain Python."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tradegrid.operators import meters as ME
from tradegrid.operators.trade_trends import level_starts
from tradegrid.plans import queries as QY

NUMBER = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")
EPOCH = datetime(1970, 1, 1)


def fields(lines, header, separator, measures):
    """Fields of the valid lines, with the line's id and file."""
    for r in lines.select("line_id", "file_name", "line").collect():
        f = r["line"].split(separator)
        while f and f[-1] == "":
            f.pop()
        if not r["line"].startswith(header) and len(f) > max(measures) and all(NUMBER.fullmatch(f[i].strip(" ")) for i in measures):
            yield r["line_id"], r["file_name"], f


def meter_hours(lines):
    for i, _, f in fields(lines, "DateTime", ",", (1, 2)):
        m = re.fullmatch(r"(\d+)-(\d+)-(\d+) (\d+):(\d+)(?::(\d+))?", f[0])
        if m and len(f) > 3:
            try:
                at = datetime(*(int(x or 0) for x in m.groups()))
            except ValueError:
                continue
            yield i, f[3], f[4] if len(f) > 4 else "", (at - EPOCH) // timedelta(hours=1), float(f[1])


def trade_months(lines):
    for _, name, f in fields(lines, "column_1", ";", (7, 8)):
        if f[1].isdigit() and f[2].isdigit() and 1 <= int(f[1]) <= 12:
            yield name, f, date(int(f[2]), int(f[1]), 1), float(f[7]), float(f[8])


def check_groups(rows, profiles, k):
    found = {r["meter"]: r for r in rows}
    assert found.keys() == profiles.keys() and {r["load_group"] for r in rows} == set(range(1, k + 1))
    centres = [np.mean([profiles[m] for m, r in found.items() if r["load_group"] == g], axis=0) for g in range(1, k + 1)]
    for m, r in found.items():
        away = [np.linalg.norm(profiles[m] - c) for c in centres]
        assert away[r["load_group"] - 1] <= min(away) + 1e-6 and abs(r["distance"] - away[r["load_group"] - 1]) < 1e-6


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_load_groups(spark, data_root, which):
    sums = defaultdict(lambda: defaultdict(list))
    for _, meter, _, hour, used in meter_hours(QY.energy_lines(spark, f"{data_root}/{which}")):
        sums[meter][hour % 24].append(used)
    profiles = {m: np.array([np.mean(h[i]) for i in range(24)]) for m, h in sums.items() if len(h) == 24}
    profiles = {m: p / p.mean() for m, p in profiles.items() if p.mean() > 0}
    check_groups(QY.meter_load_groups(spark, f"{data_root}/{which}").collect(), profiles, min(4, len({tuple(p.round(9)) for p in profiles.values()})))


@pytest.mark.parametrize("shapes", [0, 1, 3, 9])
def test_few_distinct_profiles(spark, shapes):
    drawn = random.Random(shapes)
    days = [[drawn.random() + 0.1 for _ in range(24)] for _ in range(shapes)]
    rows = [(f"m{i}", h, days[i % shapes][h] * (i + 1)) for i in range(shapes * 6) for h in range(24)] + [("short", 3, 1.0)] + [("zero", h, 0.0) for h in range(24)]
    profiles = {f"m{i}": np.array(days[i % shapes]) / np.mean(days[i % shapes]) for i in range(shapes * 6)}
    found = ME.meter_load_groups(spark.createDataFrame(rows, "meter string, hour int, consumption double")).collect()
    check_groups(found, profiles, min(4, shapes))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_outages(spark, data_root, which):
    seen, zone = defaultdict(set), {}
    for i, meter, z, hour, _ in meter_hours(QY.energy_lines(spark, f"{data_root}/{which}")):
        seen[meter].add(hour)
        zone[meter] = max(zone.get(meter, (-1, "")), (i, z))
    out, meters = defaultdict(lambda: defaultdict(int)), defaultdict(int)
    for meter, hours in seen.items():
        meters[zone[meter][1]] += 1
        for hour in set(range(min(hours), max(hours))) - hours:
            out[zone[meter][1]][hour] += 1
    expected = set()
    for z, hours in out.items():
        most = max(hours.values())
        at = [h for h, n in hours.items() if n == most]
        expected.add((z, meters[z], most, (EPOCH + timedelta(hours=min(at))).strftime("%Y-%m-%d %H"), len(at)))
    assert {tuple(r) for r in QY.simultaneous_meter_outages(spark, f"{data_root}/{which}").collect()} == expected


def test_level_starts():
    drawn = np.random.default_rng(1)
    for n in [*range(13), 13] * 8:
        x = np.round(drawn.normal(size=n) + 4 * (np.arange(n) >= drawn.integers(0, 14)), 1)
        splits = [s for k in range(4) for s in itertools.combinations(range(1, n), k) if all(b - a >= 3 for a, b in zip((0, *s), (*s, n)))]
        if n < 3:
            assert level_starts(x) == []
            continue
        extra = 1.5 * math.log(n) * np.mean(np.diff(x) ** 2)
        costs = {s: sum(((r - r.mean()) ** 2).sum() for r in np.split(x, s)) + extra * len(s) for s in splits}
        assert costs[tuple(level_starts(x))] == pytest.approx(min(costs.values()))
    assert level_starts(np.full(20, 7.0)) == [] and level_starts(np.repeat([1.0, 9.0], 12)) == [12]


def test_value_breaks(spark, sf001):
    months = defaultdict(lambda: defaultdict(float))
    for _, f, month, _, value in trade_months(QY.trade_lines(spark, sf001)):
        months[f[5]][month] += value
    found = defaultdict(list)
    for r in QY.product_value_breaks(spark, sf001).collect():
        found[r["product_code"]].append(r)
    assert found
    for product, m in months.items():
        order = sorted(m)
        starts = level_starts(np.array([m[x] for x in order]))
        rows = sorted(found[product], key=lambda r: r["period"])
        assert [r["period"] for r in rows] == [order[i] for i in starts]
        runs = np.split(np.array([m[x] for x in order]), starts)
        assert [(r["level_before"], r["level_after"]) for r in rows] == [pytest.approx((a.mean(), b.mean())) for a, b in zip(runs, runs[1:])]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_revisions(spark, data_root, which):
    per = defaultdict(lambda: defaultdict(list))
    for name, _, month, _, value in trade_months(QY.trade_lines(spark, f"{data_root}/{which}")):
        per[month][name.rpartition("/")[0]].append(value)
    expected = {}
    for month, deliveries in per.items():
        total, so_far = sum(map(sum, deliveries.values())), 0.0
        for d in sorted(deliveries):
            so_far += sum(deliveries[d])
            expected[month, d] = (len(deliveries[d]), sum(deliveries[d]), so_far, so_far / total if total else None)
    found = {(r["period"], r["delivery"]): tuple(r)[2:] for r in QY.monthly_revisions(spark, f"{data_root}/{which}").collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(x) for k, x in expected.items())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_price_index(spark, data_root, which):
    sums = defaultdict(lambda: defaultdict(lambda: [0.0, 0.0]))
    for _, f, month, quantity, value in trade_months(QY.trade_lines(spark, f"{data_root}/{which}")):
        if f[0] in ("IMP", "EXP"):
            total = sums[f[0], month][f[5]]
            total[0] += quantity
            total[1] += value
    expected, index = {}, {}
    for flow, month in sorted(sums):
        before = (month - timedelta(days=1)).replace(day=1)
        now, old = sums[flow, month], sums.get((flow, before), {})
        both = [(*now[p], *old[p]) for p in now if p in old and min(*now[p], *old[p]) > 0]
        change = None
        if both:
            change = math.sqrt(
                sum(v1 / q1 * q0 for q1, v1, q0, v0 in both) / sum(v0 for *_, v0 in both) * sum(v1 for _, v1, *_ in both) / sum(v0 / q0 * q1 for q1, v1, q0, v0 in both)
            )
        index[flow, month] = index[flow, before] * change if both else 100
        expected[flow, month] = (len(both), change, index[flow, month])
    found = {(r["flow"], r["period"]): tuple(r)[2:] for r in QY.trade_price_index(spark, f"{data_root}/{which}").collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(x) for k, x in expected.items())
