"""Laws between results, error bounds of the estimates and plan shape."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tradegrid.operators import models as M
from tradegrid.operators import sketches as S
from tradegrid.operators import trade_totals as TT
from tradegrid.operators.ordering import prefix_max_before, with_positions
from tradegrid.plans import queries as QY
from tradegrid.plans import sinks
from tradegrid.sources import kv as K


@pytest.fixture(scope="module")
def recs(spark, sf001):
    return QY.records(spark, sf001).cache()


def test_grand_totals_agree(recs):
    p = TT.product_totals(recs).agg(F.sum("quantity"), F.sum("value")).first()
    m = TT.monthly_totals(recs).agg(F.sum("quantity"), F.sum("value")).first()
    assert p[0] == pytest.approx(m[0], rel=1e-12) and p[1] == pytest.approx(m[1], rel=1e-12)


def test_list_sizes_and_frequencies_add_up_to_lines(recs):
    n = recs.count()
    assert TT.product_partners(recs).agg(F.sum(F.size("partners"))).first()[0] == n
    assert TT.partner_ranking(recs).agg(F.sum("frequency")).first()[0] == n
    per_product = TT.product_partner_totals(recs).groupBy("product_code").agg(F.sum("lines").alias("l"))
    sizes = TT.product_partners(recs).select("product_code", F.size("partners").alias("s"))
    assert per_product.join(sizes, "product_code").where("l != s").count() == 0


def test_product_month_totals_roll_up(recs):
    pm = TT.product_month_totals(recs)
    by_p = pm.groupBy("product_code").agg(F.sum("quantity").alias("q"))
    diff = by_p.join(TT.product_totals(recs), "product_code").where(F.abs(F.col("q") - F.col("quantity")) > 1e-6 * F.abs("quantity"))
    assert diff.count() == 0


def test_positions_have_no_gaps(recs):
    pos = [r.position for r in TT.partner_ranking(recs).collect()]
    assert sorted(pos) == list(range(1, len(pos) + 1))


def test_positions_match_a_single_window(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 50), f"k{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "freq long, name string").repartition(7)
    ranged = with_positions(df, [-F.col("freq"), F.col("name")])
    assert dict(ranged.dtypes)["position"] == "bigint"
    want = sorted(rows, key=lambda r: (-r[0], r[1]))
    got = [(r.freq, r.name) for r in ranged.orderBy("position").collect()]
    assert got == want
    assert [r.position for r in ranged.orderBy("position").collect()] == list(range(1, 3001))


def test_prefix_max_matches_brute_force(spark):
    rnd = random.Random(5)
    # Sparse ids beyond 2**53, which doubles can't tell apart.
    ids = [rnd.randrange(1 << 62) for _ in range(1500)] + list(range(1 << 61, (1 << 61) + 500))
    rows = [(i, rnd.randint(0, 1000)) for i in ids]
    df = spark.createDataFrame(rows, "id long, v long").repartition(5)
    got = {r.id: r._before for r in prefix_max_before(df, "id", "v", carry=17, rows_per_range=150).collect()}
    best, want = 17, {}
    for i, v in sorted(rows):
        want[i] = best
        best = max(best, v)
    assert got == want


def test_distinct_estimates_within_bounds(recs):
    exact = TT.distinct_partners_per_product(recs).select("product_code", F.col("partners").alias("exact"))
    est = S.approx_distinct_partners(recs)
    rows = exact.join(est, "product_code").collect()
    assert len(rows) == exact.count()
    for r in rows:
        if r.exact <= 10:
            assert r.estimate == r.exact
        assert abs(r.estimate - r.exact) <= 0.15 * r.exact
    assert sum(abs(r.estimate - r.exact) <= 0.05 * r.exact for r in rows) >= 0.99 * len(rows)


def test_quantiles_within_rank_bounds(recs):
    est = {r.month_key: r for r in S.approx_value_quantiles(recs).collect()}
    values: dict[str, list[float]] = {}
    for r in recs.select("month_key", "value").collect():
        values.setdefault(r.month_key, []).append(r.value)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert est[key].lines == n
        for q, got in ((0.5, est[key].median_value), (0.9, est[key].p90_value)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_frequent_partners_cover_threshold(recs):
    n = recs.count()
    exact = {r.partner: r.frequency for r in TT.partner_frequency(recs).collect()}
    got = {r.partner: r.estimated_lines for r in S.approx_frequent_partners(recs).collect()}
    assert {p for p, c in exact.items() if c >= 0.05 * n} <= set(got)
    assert all(exact[p] >= 0.04 * n and abs(got[p] - exact[p]) <= 0.01 * n for p in got)


def test_power_fit_matches_numpy(recs):
    np = pytest.importorskip("numpy")
    pts = [(r.quantity, r.value) for r in TT.product_totals(recs).collect() if r.quantity > 0 and r.value > 0]
    x = np.log10([p[0] for p in pts])
    y = np.log10([p[1] for p in pts])
    slope, intercept = np.polyfit(x, y, 1)
    fit = M.volume_value_power_fit(recs).first()
    assert fit.points == len(pts)
    assert fit.slope == pytest.approx(slope, rel=1e-6)
    assert fit.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-9)


def test_forecast_is_scored_on_held_out_hours(spark, sf001):
    fc = QY.meter_consumption_forecast(spark, sf001)
    per_meter = fc.groupBy("meter").count().collect()
    assert per_meter and all(r["count"] == 48 for r in per_meter)
    mape = M.forecast_error(fc).first().mape
    assert mape <= 0.20
    assert fc.where("predicted IS NULL").count() == 0


def test_power_fit_needs_spread(spark):
    one = spark.createDataFrame([("a", 10.0, 100.0)], "product_code string, quantity double, value double")
    fit = M.volume_value_power_fit(one).first()
    assert fit.points == 1 and fit.slope is None and fit.r2 is None


def test_plans_stay_in_the_jvm(spark, sf001):
    for q in (QY.product_totals, QY.product_partners, QY.partner_totals, QY.energy_minute_series, QY.monthly_change):
        plan = q(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_product_totals_scan_prunes_columns_and_combines(spark, sf001):
    spark.catalog.clearCache()
    df = QY.product_totals(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_sum" in plan


def test_kv_namespace_read_prunes_partitions(spark, tmp_path):
    kv = spark.createDataFrame([("a", "x", "1"), ("b", "y", "2")], "namespace string, field string, value string")
    root = str(tmp_path / "kv")
    sinks.publish_kv(kv, root)
    table = sinks.read_kv_version(spark, root)
    scan = K.kv_scan(table, "a")
    assert [tuple(r) for r in scan.collect()] == [("x", "1")]
    assert "PartitionFilters: [isnotnull(namespace" in scan._jdf.queryExecution().executedPlan().toString()


def test_products_per_month_estimates_within_bounds(recs):
    exact = {r.month_key: r.n for r in recs.groupBy("month_key").agg(F.count_distinct("product_code").alias("n")).collect()}
    est = {r.month_key: r.estimate for r in S.approx_distinct_products_per_month(recs).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - n) <= 0.15 * n for k, n in exact.items())
    assert sum(abs(est[k] - n) <= 0.05 * n for k, n in exact.items()) >= 0.99 * len(exact)


def test_frequent_partners_scan_the_lines_once(spark, sf001):
    spark.catalog.clearCache()
    df = QY.approx_frequent_partners(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The total comes from a scalar subquery that reuses the per-partner shuffle.
    assert "ReusedExchange" in plan


def test_trade_job_pass_scans_once_and_shuffles_once(spark, sf001):
    from tradegrid.plans import jobs as J

    spark.catalog.clearCache()
    plan = J.trade_keyed(QY.trade_lines(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Expand" in plan and "partial_sum" in plan
