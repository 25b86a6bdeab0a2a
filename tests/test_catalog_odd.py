"""Every catalog query runs to completion over the tables with odd rows (nulls, repeats)."""

from __future__ import annotations

import inspect

import pytest

from tradegrid.plans import queries as QY

HELPERS = {"table_path", "trade_lines", "energy_lines", "records", "readings", "kv_table", "saved_table", "saved_lines", "documents"}
CATALOG = [
    fn
    for name, fn in inspect.getmembers(QY, inspect.isfunction)
    if fn.__module__ == QY.__name__ and not name.startswith("_") and name not in HELPERS
]


def test_catalog_is_complete():
    assert len(CATALOG) == 74


@pytest.mark.parametrize("query", CATALOG, ids=[f.__name__ for f in CATALOG])
def test_query_runs_on_odd_tables(spark, odd, query):
    df = query(spark, odd)
    rows = df.collect()
    assert df.columns and all(len(r) == len(df.columns) for r in rows)
