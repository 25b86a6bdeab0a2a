"""Exact duplicates against a grouping in plain Python, also when hashes collide."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tradegrid.llm.exact_dedup import exact_duplicates

ROWS = [
    (1, "a b", "s"), (2, "ab", "s"), (3, "a  b", "s"), (4, None, "s"), (5, "", None), (6, " \n", "s"), (7, "Ab", "s"),
    (8, "long " * 5000, "s"), (9, "long" * 5000, "s"), (10, "a b", "s"), (11, "é", "s"), (11, "é", "s"), (12, "zz", "s"),
]


@pytest.mark.parametrize("weak", [False, True])
def test_groups(make_docs, weak):
    groups = defaultdict(list)
    for i, text, _ in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    expected = []
    for norm, rows in groups.items():
        expected += [(i, min(rows)[1], len(rows), hashlib.sha256(norm.encode()).hexdigest()) for _, i in rows]
    options = {"content_hash": lambda x: F.substring(F.md5(x), 1, 1).cast("string")} if weak else {}
    found = exact_duplicates(make_docs(ROWS), **options)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_no_rows(make_docs):
    assert exact_duplicates(make_docs([])).count() == 0


def test_runs_in_the_jvm(make_docs):
    plan = exact_duplicates(make_docs(ROWS))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
