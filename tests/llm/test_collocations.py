"""Collocations against counting in plain Python, and the trie against a set."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tradegrid.llm.collocations import collocations
from tradegrid.llm.double_array import Trie
from tradegrid.llm.queries import document_collocations


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def mined(rows, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if a >= 30 and len(p) > 1}
        inside = Counter()
        for p, a in known.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside[p[i : i + n]], a)
        found = []
        for p, a in known.items():
            if 100 * inside[p] < 80 * a:
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


@pytest.fixture(scope="module")
def texts(letters):
    drawn = random.Random(5)
    common = [" ".join(letters(drawn.randint(2, 6), s)) for s in range(25)]
    rows = []
    for i in range(240):
        said = [drawn.choice(common) if drawn.random() < 0.4 else drawn.choice(letters(8, 1, 30)) for _ in range(90)]
        rows.append((drawn.choice(["en", "de", None]), "".join(x + drawn.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "-", " "]) for x in said)))
    return rows + [("en", None), ("en", ""), ("fr", "!?"), ("en", rows[0][1]), ("en", rows[0][1])]


@pytest.fixture(scope="module")
def table(spark, texts):
    return spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(texts)], "doc_id long, lang string, text string, n int, word string").repartition(5)


@pytest.mark.parametrize("trie_phrases", [1_000_000, 0])
def test_equals_counting(table, texts, trie_phrases):
    expected = mined(texts, 40)
    assert len(expected) == 120 and any(x[2].count(" ") == 3 for x in expected)
    assert sorted(map(tuple, collocations(table, 40, trie_phrases=trie_phrases).collect())) == expected


def test_query(spark, table, texts, tmp_path):
    table.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, document_collocations(spark, str(tmp_path)).collect())) == mined(texts, 2000)


def test_no_rows(table):
    assert collocations(table.limit(0)).count() == 0


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_trie_accepts_its_sequences(depth):
    drawn = np.random.default_rng(depth)
    # Squares make a few words very frequent.
    words = (drawn.random(60_000) ** 4 * 3000).astype(np.uint64) ** 3
    linked = drawn.random(60_000) < 0.9
    linked[-1] = False
    runs = np.column_stack([words[i : i + 20_000] for i in range(depth)])
    known = set(map(tuple, runs.tolist()))
    expected = [all(linked[i : i + depth - 1]) and tuple(words[i : i + depth].tolist()) in known for i in range(len(words))]
    assert (Trie(runs).states(words, linked) >= 0).tolist() == expected
