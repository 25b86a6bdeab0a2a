"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from tradegrid.llm.components import components
from tradegrid.llm.jaccard_join import similar_texts


def expected(rows, words=5, percent=75):
    sets = []
    for _, text, _ in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets.append({tuple(own[j : j + words]) for j in range(max(1, len(own) - words + 1))} if own else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)), key=lambda x: (rows[x][0], x))
                root[b] = a
    return sorted((rows[i][0], len(sets[i]), rows[find(i)][0]) for i in range(len(rows)))


@pytest.mark.parametrize("show_all", [False, True])
def test_near_copies_chains_and_odd_rows(make_docs, letters, show_all):
    drawn, rows = random.Random(3), []

    def edited(words, n):
        words = list(words)
        for _ in range(n):
            words[drawn.randrange(len(words))] = f"new{drawn.randrange(10**6)}"
        return words

    passage = letters(60, 900)
    for family in range(12):
        text = letters(drawn.choice([8, 30, 120, 400]), family, 3000)
        rows += [" ".join(edited(text, drawn.randint(0, max(1, len(text) // 35)))) for _ in range(drawn.randint(1, 8))]
    # A chain whose ends are not similar, and different texts that share a passage.
    chain = letters(200, 77, 3000)
    for _ in range(8):
        rows.append(" ".join(chain))
        chain = edited(chain, 3)
    rows += [" ".join(passage + letters(n, 1000 + n, 3000)) for n in (2, 4, 10, 15, 18, 22, 40, 100)]
    rows += ["one", "ONE ", "one two", "one two three four five", "one two  three four five", None, "", " \n", "x", None, rows[5].upper()]
    drawn.shuffle(rows)
    rows = [(i * 3 + 1, text, None) for i, text in enumerate(rows)]
    found = similar_texts(make_docs(rows), show_all=show_all)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_repeated_ids_and_no_rows(make_docs):
    rows = [(1, "a b c d e f", "s"), (1, "a b c d e f", "s"), (2, "a b c d e f", "s"), (3, "z", "s")]
    assert sorted(map(tuple, similar_texts(make_docs(rows)).collect())) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 1, 3)]
    assert similar_texts(make_docs([])).count() == 0


def test_components_of_long_paths(spark):
    nodes = list(range(60))
    random.Random(1).shuffle(nodes)
    links = spark.createDataFrame([*zip(nodes[:40], nodes[1:41]), *zip(nodes[41:], nodes[42:])], "a long, b long")
    found = dict(map(tuple, components(links).collect()))
    assert found == {x: min(part) for part in (nodes[:41], nodes[41:]) for x in part}
