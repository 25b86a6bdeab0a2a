"""Hashed words against the same words found by a regular expression."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tradegrid.llm import words as W


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from("aAbé \t\n\x0b\x1c|.日"), max_size=30)), max_size=6), st.sampled_from([4, 16, 1 << 20]))
def test_words_and_shingles(texts, window):
    whole, W.WINDOW = W.WINDOW, window
    try:
        found = W.find_words(*W.text_bytes(pa.array(texts, pa.string())))
    finally:
        W.WINDOW = whole
    expected = [(i, lower(x)) for i, t in enumerate(texts) for x in re.findall(W.WORD_PATTERN, t or "")]
    assert found.texts.tolist() == [i for i, _ in expected]
    names = dict(zip(found.hashes.tolist(), (x for _, x in expected)))
    assert [names[h] for h in found.hashes.tolist()] == [x for _, x in expected]
    assert len(set(names.values())) == len(names)

    hashed, offsets = W.shingles(found, len(texts), 3)
    for i in range(len(texts)):
        own = [x for t, x in expected if t == i]
        runs = [tuple(own[j : j + 3]) for j in range(max(1, len(own) - 2))] if own else []
        assert offsets[i + 1] - offsets[i] == len(runs)
        assert len(np.unique(hashed[offsets[i] : offsets[i + 1]])) == len(set(runs))


def test_sliced_columns_and_batches_of_bytes():
    batch = pa.RecordBatch.from_arrays([pa.array(["aa", None, "b" * 50, "c d", "", "e"])], ["text"])
    assert len(W.find_words(*W.text_bytes(batch.slice(3).column("text"))).hashes) == 3
    parts = [x.column("text").to_pylist() for x in W.pieces_of([batch], "text", 10)]
    assert parts == [["aa", None], ["b" * 50], ["c d", "", "e"]]
