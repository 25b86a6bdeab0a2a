"""Publishing into the key-value store keeps what other runs published."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tradegrid.__main__ import main
from tradegrid.functions import columns as C
from tradegrid.operators.quality import quantity_value_swap_check
from tradegrid.plans import store
from tradegrid.plans.storage import list_names, mkdirs, try_rename, work_folder, write_text

KV = "namespace string, field string, value string"


def entries(spark, *rows):
    return spark.createDataFrame(list(rows), KV)


def found(spark, root):
    return {tuple(r) for r in store.read_store(spark, root).collect()}


def test_runs_keep_each_others_entries(spark):
    root, first = work_folder(spark, "store"), entries(spark, ("n", "old", "1"), ("other", "x", "1"))
    store.publish(entries(spark, ("n", "a", "1")), first, root, "2024-04")
    assert store.published_runs(spark, root) == {"2024-04"}
    before = set(list_names(spark, root))
    store.publish(entries(spark, ("n", "b", "2"), ("n", "a", "3")), first, root, "04")
    assert found(spark, root) == {("n", "old", "1"), ("n", "a", "3"), ("n", "b", "2"), ("other", "x", "1")}
    assert store.published_runs(spark, root) == {"2024-04", "04"}
    # Only the hash that changed is written again.
    (new,) = set(list_names(spark, root)) - before
    assert [x for x in list_names(spark, f"{root}/{new}") if "=" in x] == ["namespace=n"]
    store.publish(entries(spark, ("n", "b", "4")), first, root, "05")
    assert found(spark, root) == {("n", "old", "1"), ("n", "a", "3"), ("n", "b", "4"), ("other", "x", "1")}


def test_the_slower_of_two_publishers_starts_again(spark):
    root, first = work_folder(spark, "store"), entries(spark, ("n", "old", "1"))
    store.publish(entries(spark, ("n", "fast", "1")), first, root, "fast")
    # The slow one began before the fast one committed, so it aims at the same version.
    with pytest.raises(store.VersionTaken):
        store.commit(spark, root, 1, [], "slow")
    store.publish(entries(spark, ("n", "slow", "1")), first, root, "slow")
    assert found(spark, root) == {("n", x, "1") for x in ("old", "fast", "slow")}


def test_two_publishers_after_a_stopped_one_both_keep_their_results(spark, monkeypatch):
    monkeypatch.setattr(store, "CLAIM_SECONDS", 2)
    root, first = work_folder(spark, "store"), entries(spark, ("n", "old", "1"))
    # A publisher that stopped between its claim and its commit.
    mkdirs(spark, f"{root}/_versions")
    write_text(spark, f"{root}/_versions/claim-000001", "[]")
    with ThreadPoolExecutor(2) as pool:
        both = [pool.submit(store.publish, entries(spark, ("n", x, "1")), first, root, x) for x in "ab"]
        assert [x.result(120) for x in both] == [None, None]
    assert found(spark, root) == {("n", x, "1") for x in ("old", "a", "b")}
    assert store.published_runs(spark, root) == {"a", "b"}


def test_a_publisher_whose_claim_was_taken_over_cannot_commit(spark, monkeypatch):
    monkeypatch.setattr(store, "CLAIM_SECONDS", 0)
    root = work_folder(spark, "store")
    mkdirs(spark, f"{root}/_versions")
    claim = store._claim(spark, root, 1, "[]")
    store.commit(spark, root, 1, [], "second")
    assert not try_rename(spark, claim, f"{root}/_versions/v-000001-first")
    assert store.published_runs(spark, root) == {"second"}


def test_a_number_before_a_line_break_is_none(spark):
    df = spark.createDataFrame([("12.5",), ("12.5\n",), ("12.5\r",), ("1e3\n",), ("7",)], "x string")
    assert [r[0] for r in df.select(C.is_decimal(df["x"])).collect()] == [True, False, False, False, True]


def test_stray_zeros_do_not_block_the_swap_verdict(spark):
    rows = [("a", 0.0 if i == 0 else 5.0, 0.0 if i % 4 == 1 else 2.0) for i in range(100)] + [("b", 1.0, 0.0)]
    found = quantity_value_swap_check(spark.createDataFrame(rows, "product_code string, quantity double, value double"))
    assert {r["product_code"]: r["verdict"] for r in found.collect()} == {"a": "swapped", "b": "unclear", "*": "swapped"}


def test_resume_needs_a_run_id():
    with pytest.raises(SystemExit):
        main(["energy-job", "in", "out", "--resume"])


def test_few_zeros_give_no_swap_verdict(spark):
    rows = [(code, 1.0, 0.0 if i < zeros else 1.0) for code, zeros in (("one", 1), ("three", 3)) for i in range(20)]
    found = quantity_value_swap_check(spark.createDataFrame(rows, "product_code string, quantity double, value double"))
    assert {r["product_code"]: r["verdict"] for r in found.collect()} == {"one": "unclear", "three": "swapped", "*": "swapped"}
