"""Small documents built for the tests of the text operators."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, source string, hash string, id string, n int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of (doc_id, text, source) with extra columns whose names the operators use inside."""

    def make(rows):
        return spark.createDataFrame([(i, t, s, "x", "y", 7) for i, t, s in rows], DOCS)

    return make


@pytest.fixture(scope="session")
def letters():
    """Made-up prose: words of random syllables, the same in every run."""

    def words(n, seed, vocabulary=400):
        drawn = random.Random(seed)
        syllables = ["ka", "lo", "mi", "ren", "tu", "sa", "vor", "Ei", "qu", "é"]
        known = ["".join(drawn.choice(syllables) for _ in range(drawn.randint(1, 4))) for _ in range(vocabulary)]
        return [drawn.choice(known) for _ in range(n)]

    return words
