"""A product holding a third of all lines: results stay whole and shuffles carry partial rows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from tradegrid.operators import quality as Q
from tradegrid.operators import trade_totals as TT
from tradegrid.plans import jobs as J
from tradegrid.sources import trade as T
from tradegrid.sources.lines import LINE_SCHEMA

PARTNERS = ["DE", "FR", "NL", "BE", "IT", "ES", " de", "", "PL", "CN"]


def skewed_lines(spark, n=30000):
    rnd = random.Random(11)
    rows = []
    for i in range(n):
        product = "00000001" if i % 3 == 0 else f"{rnd.randint(2, 500):08d}"
        partner = PARTNERS[min(int(rnd.expovariate(0.5)), len(PARTNERS) - 1)]
        rows.append((i, f"f{i // 5000}.csv", i % 5000 + 1, dt.datetime(2024, 1, 1), f"IMP;0{1 + i % 9};2023;R;1;{product};{partner};{i % 7};{i % 11}"))
    return spark.createDataFrame(rows, LINE_SCHEMA).repartition(8), rows


def test_hot_product_results_are_whole(spark):
    lines, rows = skewed_lines(spark)
    recs = T.trade_records(lines)
    hot = [r[4].split(";") for r in rows if r[4].split(";")[5] == "00000001"]
    lists = {r.product_code: r.partners for r in TT.product_partners(recs).collect()}
    assert lists["00000001"] == sorted((f[6] for f in hot), key=lambda s: s.encode())
    top = [(r.partner, r.value) for r in TT.product_top_partners(recs).where("product_code = '00000001'").orderBy("rank").collect()]
    by_value = Counter()
    for f in hot:
        by_value[f[6]] += float(f[8])
    want = sorted(by_value.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:3]
    assert top == want
    freq = Counter(r[4].split(";")[6] for r in rows)
    ranking = {r.partner: (r.frequency, r.position) for r in TT.partner_ranking(recs).collect()}
    order = sorted(freq.items(), key=lambda kv: (-kv[1], kv[0].encode()))
    assert ranking == {p: (n, i + 1) for i, (p, n) in enumerate(order)}


def test_hot_product_shuffles_partial_rows(spark):
    lines, _ = skewed_lines(spark)
    recs = T.trade_records(lines)
    for df in (TT.product_partners(recs), TT.partner_totals(recs), TT.product_top_partners(recs)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        # Every exchange sits on top of a partial aggregate or a partial
        # top-k, never on raw lines.
        steps = [ln.strip() for ln in plan.splitlines()]
        for i, step in enumerate(steps):
            if "Exchange hashpartitioning" in step:
                below = next(s for s in steps[i + 1:] if s.lstrip("+- :").split("(")[0] not in ("", "AQEShuffleRead"))
                assert "Aggregate" in below or ("WindowGroupLimit" in below and "Partial" in below), (step, below)


def test_only_repeated_lines_shuffle_their_text(spark):
    recs = T.trade_records(skewed_lines(spark)[0])
    plan = Q.repeated_trade_lines(recs)._jdf.queryExecution().executedPlan().toString()
    steps = [x.strip() for x in plan.splitlines()]
    first = max(i for i, x in enumerate(steps) if "Exchange hashpartitioning" in x)
    assert any("BroadcastHashJoin" in x for x in steps[first:])


def test_trade_job_cube_is_whole_under_skew(spark):
    lines, rows = skewed_lines(spark)
    keyed = J.trade_keyed(lines)
    res = J.trade_results(keyed)
    hot = res[J.PRODUCT_RESULT].where(F.col("product_code") == "00000001").first()
    want_q = sum(float(r[4].split(";")[7]) for r in rows if r[4].split(";")[5] == "00000001")
    assert hot.quantity == want_q
    kinds = {r.kind: r["count"] for r in keyed.groupBy("kind").count().collect()}
    assert set(kinds) == {"product", "month", "product_partner"}
    assert kinds["product"] == len({r[4].split(";")[5] for r in rows})
