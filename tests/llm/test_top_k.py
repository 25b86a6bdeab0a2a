"""Top inner products against all products."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradegrid.llm import top_k

ROWS = "id long, vector array<long>, length string, block int"


@pytest.mark.parametrize("block", [4096, 40])
def test_equals_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", block)
    drawn = random.Random(4)
    rows = [(i, [int(drawn.gauss(0, 300) * (1 + i % 5)) for _ in range(20)]) for i in range(400)]
    rows += [(500 + i, rows[7][1]) for i in range(60)] + [(600, [0] * 20), (601, None), (602, [1, None]), (603, [5, -7]), (604, [])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS)
    queries = [r for r in rows if r[0] % 25 == 0 or r[0] > 590]
    found = top_k.top_inner_products(table, table.where("id % 25 = 0 OR id > 590"), 10)
    got = sorted(map(tuple, found.collect()))
    whole = [(i, v) for i, v in rows if v is not None and None not in v]
    expected = []
    for q, v in queries:
        if v is None or None in v:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q)[:10]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    assert got == sorted(expected)


def test_few_and_no_rows(spark):
    two = spark.createDataFrame([(1, [2], "", 0), (2, [3], "", 0)], ROWS)
    assert sorted(map(tuple, top_k.top_inner_products(two, two).collect())) == [(1, 1, 2, 6), (2, 1, 1, 6)]
    assert sorted(map(tuple, top_k.top_inner_products(two, two.union(two)).collect())) == [(1, 1, 2, 6), (2, 1, 1, 6)]
    none = two.where("id < 0")
    assert top_k.top_inner_products(none, none).count() == 0
    assert top_k.top_inner_products(two, none).count() == 0


def test_products_beyond_doubles(spark):
    drawn = random.Random(5)
    rows = [(i, [drawn.randrange(-(2**30), 2**30) for _ in range(6)]) for i in range(90)]
    # Products that differ by one, where doubles are far apart.
    rows += [(100 + i, [2**30, 2**30, 0, 0, 0, i % 7]) for i in range(30)] + [(200, [2**30, 2**30, 0, 0, 0, 1])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS)
    asked = dict(rows)[200]
    found = top_k.top_inner_products(table, table.where("id = 200"), 12).orderBy("rank").select("id", "score").collect()
    expected = sorted((-sum(a * b for a, b in zip(asked, v)), i) for i, v in rows if i != 200)[:12]
    assert [tuple(r) for r in found] == [(i, -score) for score, i in expected]


def test_a_block_gives_nothing_below_the_floor():
    drawn = np.random.default_rng(6)
    vectors = drawn.integers(-500, 500, (300, 24))
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths)
    ids, vectors, lengths = order, vectors[order], lengths[order]
    axes = np.linalg.eigh((vectors.T @ vectors).astype(float))[1][:, ::-1]
    products = vectors[:100] @ vectors.T
    floors = np.sort(products, axis=1)[:, -6].astype(float)
    found = list(top_k._search(ids, vectors, lengths, ids[:100], vectors[:100], floors, axes, 10))
    assert [x[0] for x in found] == ids[:100].tolist()
    for (query_id, near, scores), row, floor in zip(found, products, floors):
        expected = sorted((-score, i) for i, score in zip(ids.tolist(), row.tolist()) if i != query_id and score >= floor)
        assert list(zip((-scores).tolist(), near.tolist())) == expected


def test_computes_every_vector_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("array<long>")
    def vector(number):
        computed.add(1)
        return [number % 13, number % 7, 5]

    vectors = spark.range(200).select("id", vector("id").alias("vector"))
    asked = spark.createDataFrame([(7, [7, 0, 5], "", 0)], ROWS)
    assert top_k.top_inner_products(vectors, asked, 3).count() == 3
    assert computed.value == 200


@pytest.mark.parametrize("block", [4096, 2])
def test_null_and_repeated_ids(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", block)
    rows = [(None, [9, 9]), (1, [3, 1]), (1, [3, 1]), (1, [1, 3]), (2, [2, 2]), (3, None), (4, [None, 8]), (5, []), (6, [4])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], ROWS)
    found = top_k.top_inner_products(table, table.where("id IS NULL OR id IN (2, 3, 4)"), 4)
    assert sorted(map(tuple, found.collect())) == [(2, 1, 1, 8), (2, 2, 1, 8), (2, 3, 1, 8), (2, 4, 6, 8)]
