"""Queries without a SQL statement, against plain-Python versions of their rules.

The Python versions read the same Parquet tables with pandas and apply the
rules line by line, as the text results were read by hand before.
"""

from __future__ import annotations

import math
import re
from decimal import Decimal

import pandas as pd
import pytest

from tradegrid.plans import queries as QY

EDGE = re.compile(r"^[\x00-\x20]+|[\x00-\x20]+$")


def java_split(text: str, sep: str) -> list[str]:
    """String.split semantics: trailing empty fields dropped, only separators gives []."""
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts if text != "" else [""]


def jvm_double(v: float) -> str:
    """A double as the JVM prints it: plain between 10^-3 and 10^7, else d.dddE<n>; shortest digits."""
    if v == 0 or 1e-3 <= abs(v) < 1e7:
        text = repr(v)
        return text if "." in text else text + ".0"
    sign = "-" if v < 0 else ""
    digits, exp = Decimal(repr(abs(v))).normalize().as_tuple()[1:]
    body = "".join(map(str, digits))
    power = len(body) + exp - 1
    return f"{sign}{body[0]}.{body[1:] or '0'}E{power}"


def saved_lines(tables: str, folder: str) -> list[tuple[str, int, str]]:
    df = pd.read_parquet(f"{tables}/saved_results.parquet")
    df = df[(df.dir_name == folder) & df.file_name.str.startswith("part-")]
    return sorted(zip(df.file_name, df.line_no, df.line, strict=True), key=lambda r: (r[0].encode(), r[1]))


def month_of(key: str):
    m = re.fullmatch(r"([0-9]{1,9})-([0-9]{1,9})", key)
    assert m and 1 <= int(m.group(2)) <= 12, key
    return int(m.group(1)), int(m.group(2))


def test_monthly_trend_report(spark, sf001):
    points = {}
    for _, _, line in saved_lines(sf001, "output/monthlyTradeTrends"):
        t = java_split(line.replace("(", "").replace(")", ""), ",")
        points[month_of(t[0])] = (float(t[1].strip(" ")), float(t[2].strip(" ")))
    want = set()
    for (y, m), (q, v) in points.items():
        want |= {(f"{y:04d}-{m:02d}", "Total Quantity", q), (f"{y:04d}-{m:02d}", "Total Value", v)}
    got = {tuple(r) for r in QY.monthly_trend_report(spark, sf001).collect()}
    assert got == want


def test_energy_minute_report(spark, sf001):
    points = {}
    for _, _, line in saved_lines(sf001, "output/totalConsumptionAndProduction"):
        t = java_split(line.replace("(", "").replace(")", ""), ",")
        y, mo, d, h, mi = (int(x) for x in re.split(r"[-: ]", t[0])[:5])
        points[f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}"] = (float(t[1].strip(" ")), float(t[2].strip(" ")))
    want = set()
    for p, (c, pr) in points.items():
        want |= {(p, "Total Consumption", c), (p, "Total Production", pr)}
    assert {tuple(r) for r in QY.energy_minute_report(spark, sf001).collect()} == want


def test_volume_value_scatter_report(spark, sf001):
    want = []
    for _, _, line in saved_lines(sf001, "output/totalTradeVolumeAndValue"):
        t = java_split(EDGE.sub("", line.replace("(", "").replace(")", "")), ",")
        if len(t) < 3:
            continue
        a, b = float(t[1].strip(" ")), float(t[2].strip(" "))
        want.append((a, b, math.log10(a) if a > 0 else None, math.log10(b) if b > 0 else None))
    got = [tuple(r) for r in QY.volume_value_scatter_report(spark, sf001).collect()]

    def key(r):
        return tuple(-1e300 if x is None else round(x, 9) for x in r)

    assert sorted(map(key, got)) == sorted(map(key, want))


def test_partner_ranking_report(spark, sf001):
    freq: dict[str, int] = {}
    for _, _, line in saved_lines(sf001, "output/mainTradePartners"):
        t = java_split(EDGE.sub("", re.sub(r"[()\[\]]", "", line)), ",")
        for p in t[1:] if len(t) >= 2 else []:
            p = EDGE.sub("", p)
            freq[p] = freq.get(p, 0) + 1
    order = sorted(freq.items(), key=lambda kv: (-kv[1], kv[0].encode()))
    want = {(p, n, i + 1) for i, (p, n) in enumerate(order)}
    assert {tuple(r) for r in QY.partner_ranking_report(spark, sf001).collect()} == want


def test_kv_restore_monthly(spark, sf001):
    kv = pd.read_parquet(f"{sf001}/kv_entries.parquet")
    state = {(r.namespace, r.field): r.value for r in kv.itertuples()}
    for _, _, line in saved_lines(sf001, "output/monthlyTradeTrends"):
        t = java_split(line.replace("(", "").replace(")", ""), ",")
        state[("monthlyTradeTrends", t[0])] = f"{t[1]},{t[2]}"
    got = {(r.namespace, r.field): r.value for r in QY.kv_restore_monthly(spark, sf001).collect()}
    assert got == state


def test_text_line_queries(spark, sf001):
    totals = {r.product_code: (r.quantity, r.value) for r in QY.product_totals(spark, sf001).collect()}
    lines = QY.product_totals_lines(spark, sf001).collect()
    assert {r.product_code: (r.quantity, r.value) for r in lines} == totals
    assert jvm_double(12000025.0) == "1.2000025E7" and jvm_double(175.0) == "175.0"
    for r in lines:
        assert r.line == f"({r.product_code},({jvm_double(r.quantity)},{jvm_double(r.value)}))"
    lists = {r.product_code: r.partners for r in QY.product_partners(spark, sf001).collect()}
    got = {r.product_code: r.line for r in QY.partner_list_lines(spark, sf001).collect()}
    assert got == {k: f"({k},[{', '.join(v)}])" for k, v in lists.items()}


def test_product_value_trend_matches_numpy(spark, sf001):
    np = pytest.importorskip("numpy")
    recs = QY.records(spark, sf001).select("product_code", "year", "month", "value").toPandas()
    ok = recs.year.str.fullmatch(r"[0-9]{1,9}") & recs.month.str.fullmatch(r"[0-9]{1,9}")
    recs = recs[ok]
    recs = recs[recs.month.astype(int).between(1, 12)]
    recs = recs.assign(x=(recs.year.astype(int) - 2000) * 12 + recs.month.astype(int) - 1)
    pts = recs.groupby(["product_code", "x"]).value.sum().reset_index()
    got = {r.product_code: r for r in QY.product_value_trend(spark, sf001).collect()}
    n_want = 0
    for code, g in pts.groupby("product_code"):
        if len(g) < 3:
            assert code not in got
            continue
        n_want += 1
        slope, intercept = np.polyfit(g.x.astype(float), g.value, 1)
        assert got[code].months == len(g)
        assert got[code].slope == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert got[code].intercept == pytest.approx(intercept, rel=1e-6, abs=1e-3)
    assert len(got) == n_want


def test_energy_hour_quantiles_within_rank_bounds(spark, sf001):
    readings = QY.readings(spark, sf001).select("date_time", "consumption").toPandas()
    values: dict[int, list[float]] = {}
    for t, c in zip(readings.date_time, readings.consumption, strict=True):
        m = re.fullmatch(r"([0-9]{1,9})-([0-9]{1,9})-([0-9]{1,9}) ([0-9]{1,9}):([0-9]{1,9})(:[0-9]{1,9})?", t)
        if not m:
            continue
        y, mo, d, h, mi = (int(m.group(i)) for i in range(1, 6))
        try:
            pd.Timestamp(year=y, month=mo, day=d, hour=h, minute=mi)
        except ValueError:
            continue
        values.setdefault(h, []).append(c)
    got = {r.hour_of_day: r for r in QY.approx_energy_hour_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for h, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[h].readings == n
        for q, est in ((0.5, got[h].p50), (0.95, got[h].p95)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_swap_check_overall_row_adds_up(spark, sf001):
    rows = QY.quantity_value_swap_check(spark, sf001).collect()
    overall = [r for r in rows if r.product_code == "*"]
    per = [r for r in rows if r.product_code != "*"]
    assert len(overall) == 1
    assert overall[0].lines == sum(r.lines for r in per) == QY.records(spark, sf001).count()
    assert overall[0].zero_field8_lines == sum(r.zero_field8_lines for r in per)
    assert {r.verdict for r in rows} <= {"swapped", "as_labelled", "unclear"}


VALID = re.compile(
    r"^(?!column_1)(?:[^;]*;){7} *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *;"
    r" *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *(?:;|$)"
)


def test_trade_job_publishes_the_brute_force_table(spark, sf001):
    lines = pd.read_parquet(f"{sf001}/trade_lines.parquet").line
    product, month, partners = {}, {}, {}
    for line in lines:
        if "\n" in line or "\r" in line or not VALID.match(line):
            continue
        f = line.split(";")
        q, v = float(f[7].strip(" ")), float(f[8].strip(" "))
        a = product.setdefault(f[5], [0.0, 0.0])
        a[0] += q
        a[1] += v
        b = month.setdefault(f"{f[2]}-{f[1]}", [0.0, 0.0])
        b[0] += q
        b[1] += v
        partners.setdefault(f[5], []).append(f[6])
    kv = pd.read_parquet(f"{sf001}/kv_entries.parquet")
    want = {(r.namespace, r.field): r.value for r in kv.itertuples()}
    for k, (q, v) in product.items():
        want[("totalTradeVolumeAndValue", k)] = (q, v)
    for k, (q, v) in month.items():
        want[("monthlyTradeTrends", k)] = (q, v)
    for k, names in partners.items():
        want[("mainTradePartners", k)] = ",".join(sorted((n for n in names if n), key=lambda s: s.encode()))
    got = {(r.namespace, r.field): r.value for r in QY.trade_job(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        if isinstance(w, tuple):
            q, v = (float(x) for x in got[key].split(","))
            assert q == pytest.approx(w[0], rel=1e-9) and v == pytest.approx(w[1], rel=1e-9), key
            assert got[key] == f"{jvm_double(q)},{jvm_double(v)}"
        else:
            assert got[key] == w, key


def test_migration_job_is_old_documents_plus_new(spark, sf001):
    old = pd.read_parquet(f"{sf001}/result_docs.parquet")
    kv = pd.read_parquet(f"{sf001}/kv_entries.parquet")

    def doc(collection, code=None, date=None, q=None, v=None, partners=None):
        return (collection, code, date, q, v, None if partners is None else tuple(partners))

    want = [doc(r.collection, r.productCode, r.date, None if pd.isna(r.quantity) else r.quantity,
                None if pd.isna(r.value) else r.value, None if r.partners is None else list(r.partners)) for r in old.itertuples()]
    for r in kv.itertuples():
        tok = [] if re.fullmatch(",+", r.value) else java_split(r.value, ",")
        if r.namespace == "mainTradePartners":
            want.append(doc(r.namespace, code=r.field, partners=tok))
        elif r.namespace in ("totalTradeVolumeAndValue", "monthlyTradeTrends"):
            num = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
            if len(tok) >= 2 and num.match(tok[0].strip(" ")) and num.match(tok[1].strip(" ")):
                q, v = float(tok[0].strip(" ")), float(tok[1].strip(" "))
                if r.namespace == "totalTradeVolumeAndValue":
                    want.append(doc(r.namespace, code=r.field, q=q, v=v))
                else:
                    want.append(doc(r.namespace, date=r.field, q=q, v=v))
    got = [
        doc(r.collection, r.productCode, r.date, r.quantity, r.value, r.partners)
        for r in QY.migration_job(spark, sf001).collect()
    ]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_job_quarantines_equal_the_quarantine_statements(spark, sf001, tmp_path):
    from tests.conftest import rows_of, sql_rows
    from tradegrid.plans import jobs as J
    from tradegrid.sources import energy as E
    from tradegrid.sources import trade as T

    J.trade_job(spark, QY.trade_lines(spark, sf001), QY.kv_table(spark, sf001), str(tmp_path / "out"),
                str(tmp_path / "kv"), quarantine_folder=str(tmp_path / "tq"))
    got = spark.read.parquet(str(tmp_path / "tq"))
    assert rows_of(got) == sql_rows(sf001, T.TRADE_LINE_QUARANTINE_SQL, got.columns)
    J.energy_job(spark, QY.energy_lines(spark, sf001), str(tmp_path / "e" / "totals"), quarantine_folder=str(tmp_path / "eq"))
    got = spark.read.parquet(str(tmp_path / "eq"))
    assert rows_of(got) == sql_rows(sf001, E.ENERGY_LINE_QUARANTINE_SQL, got.columns)
