"""The mix meets its targets, keeps its limits and repeats itself."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from tradegrid.llm import mixing
from tradegrid.llm.mixing import mix_sources, settle


def targets(sizes, weights, share=1.5, most=2.0):
    """Share out by weight, hand on what exceeds the ceilings, and repeat."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, share * sum(sizes.values())
    while True:
        open_sources = [s for s in order if s not in full]
        rate = (left - sum(full.values())) / sum(weight[s] for s in open_sources) if open_sources else 0
        above = [s for s in open_sources if weight[s] * rate > most * sizes[s]]
        if not above:
            return {s: full.get(s, weight[s] * rate) for s in order}
        full.update({s: most * sizes[s] for s in above})


@pytest.mark.parametrize("bucket", [4096, 16])
def test_targets_are_met(make_docs, letters, monkeypatch, bucket):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", bucket)
    sources = ["b", "a", None, "c", "b", "b", "b"]
    rows = [(i, " ".join(letters(i % 40, i)), sources[i % 7]) for i in range(700)] + [(900, None, "a"), (901, "", "d"), (5, "same id", "a")]
    docs = make_docs(rows)
    mixed = mix_sources(docs, [5.0, 2.0, 1.0])
    got = mixed.collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    expected = targets(sizes, [5.0, 2.0, 1.0])
    for r in got:
        assert 0 <= r["copies"] <= 2 and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(expected[r["source"]])
        taken[r["source"]] = taken.get(r["source"], 0) + r["copies"] * r["size"]
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 40
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5), [5.0, 2.0, 1.0]).collect()))


def test_settling_keeps_sums_and_chances():
    drawn = __import__("random").Random(5)
    hits, runs = [0] * 6, 3000
    sizes, fraction = [5, 1, 9, 3, 3, 7], 0.3
    for _ in range(runs):
        rows = pd.DataFrame({"size": sizes, "draw": [drawn.random() for _ in sizes], "fraction": fraction, "place": range(6)})
        out = settle(rows, False)
        assert (out["size"] * out["fraction"]).sum() == pytest.approx(fraction * sum(sizes))
        assert ((out["fraction"] > 0) & (out["fraction"] < 1)).sum() <= 1
        for place, value in zip(out["place"], out["fraction"]):
            hits[place] += value
    assert all(abs(h / runs - fraction) < 0.04 for h in hits)


def test_text_sizes_get_their_due():
    drawn, taken = __import__("random").Random(9), {10: 0, 3: 0}
    for _ in range(600):
        rows = pd.DataFrame({"size": [10] * 5 + [3] * 20, "draw": [drawn.random() for _ in range(25)], "fraction": 0.3})
        out = settle(rows, True)
        assert abs((out["size"] * out["fraction"]).sum() - 33) <= 3
        for size in taken:
            taken[size] += out.loc[out["size"] == size, "fraction"].mean() / 600
    assert all(abs(x - 0.3) < 0.025 for x in taken.values())


def test_a_very_long_text_is_settled_first():
    rows = pd.DataFrame({"size": [9000] + [30] * 400, "draw": [i / 401 for i in range(401)], "fraction": 0.62})
    out = settle(rows, True)
    assert abs((out["size"] * out["fraction"]).sum() - 0.62 * 21000) <= 30


def test_no_rows(make_docs):
    assert mix_sources(make_docs([]), [1.0]).count() == 0
