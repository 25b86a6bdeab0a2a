"""The language model: exact base scores, exact likelihoods and held-out gain."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradegrid.llm import hidden_markov as H


@pytest.mark.parametrize("slot_words", [H.SLOT_WORDS, 20])
def test_base_scores_and_held_out_gain(make_docs, letters, monkeypatch, slot_words):
    monkeypatch.setattr(H, "SLOT_WORDS", slot_words)
    # Two made-up languages with words of their own.
    rows = [(i, " ".join(letters(30 + i % 50, 1 + i % 2, 150)[i % 17 :]), "s") for i in range(240)]
    rows += [(300, None, "s"), (301, "", "s"), (302, "UNSEEN-word Ka", "s"), (303, "UNSEEN-word Ka", "s")]
    held = {i for i, _, _ in rows if i % 10 == 0 or i in (302, 303)}
    train = ~F.col("doc_id").isin(*held)
    got = {r["doc_id"]: r for r in H.text_chances(make_docs(rows).repartition(4), train).collect()}

    tokens = {i: [re.sub("[A-Z]", lambda m: m.group().lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + ["\n"] for i, t, _ in rows}
    counts = Counter(x for i, own in tokens.items() if i not in held for x in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(x in counts for x in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in own))
        assert r["score"] < 0
    assert got[302]["score"] == pytest.approx(got[303]["score"])
    assert sum(got[i]["score"] for i in held) > sum(got[i]["base_score"] for i in held)


def test_forward_recursion_sums_over_all_state_paths():
    drawn = np.random.default_rng(1)
    model = H.improved(H.Parameters(drawn.random(3), drawn.random((3, 3)), drawn.random((H.CLASSES + 1, 3)) ** 8))
    sequences = [[5, 9, 9, 2], [7], [1, 2, 3, 4, 5]]
    found = H.log_chances(np.concatenate(sequences), np.array([len(x) for x in sequences]), model)
    for own, score in zip(sequences, found):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(own)):
            chance = model.start[path[0]] * model.emit[own[0], path[0]]
            for t in range(1, len(own)):
                chance *= model.step[path[t - 1], path[t]] * model.emit[own[t], path[t]]
            total += chance
        assert score == pytest.approx(math.log10(total))


def packed(sequences):
    """All pieces of some class sequences in one group."""
    (_, found), *rest = H.side_by_side(np.concatenate(sequences).astype(np.int16), np.array([len(x) for x in sequences]))
    assert not rest
    return found


def test_training_never_lowers_the_likelihood(monkeypatch):
    monkeypatch.setattr(H, "SMOOTHING", 1e-9)
    monkeypatch.setattr(H, "FIRST_SHARE", 1)
    drawn = np.random.default_rng(2)
    sequences = [drawn.integers(0, 30, drawn.integers(1, 200)) + 30 * (i % 2) for i in range(60)]
    flat, last = np.concatenate(sequences), -math.inf
    model = H.first_guess(np.bincount(flat, minlength=H.CLASSES + 1))
    for _ in range(6):
        score = H.log_chances(flat, np.array([len(x) for x in sequences]), model).sum()
        counts = H.expected_counts(packed(sequences), model)
        assert score > last - 0.01
        assert counts.likelihood == pytest.approx(score * math.log(10), rel=1e-5)
        last, model = score, H.improved(counts)


def test_expected_counts_of_whole_texts(monkeypatch):
    """Against forward and backward chances of every state in double precision, also for a text in several pieces."""
    monkeypatch.setattr(H, "FIRST_SHARE", 1)
    drawn = np.random.default_rng(4)
    model = H.improved(H.Parameters(drawn.random(3), drawn.random((3, 3)) + 3 * np.eye(3), drawn.random((H.CLASSES + 1, 3)) ** 8))
    sequences = [drawn.integers(0, 50, n) for n in (200, 3, 1, 64, 1100)]
    start, step, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((H.CLASSES + 1, 3))
    for own in sequences:
        for at in range(0, len(own), H.PIECE):
            piece = own[at : at + H.PIECE]
            now = H.long_run(model.step) if at else model.start
            forward = []
            for c in piece:
                now = now * model.emit[c]
                now = now / now.sum()
                forward.append(now)
                now = now @ model.step
            back = np.ones(3)
            for t in reversed(range(len(piece))):
                share = forward[t] * back / (forward[t] @ back)
                emit[piece[t]] += share
                if t:
                    both = forward[t - 1][:, None] * model.step * (model.emit[piece[t]] * back)
                    step += both / both.sum()
                    back = model.step @ (model.emit[piece[t]] * back)
                    back /= back.sum()
            start += 0 if at else share
    found = H.expected_counts(packed(sequences), model)
    for a, b in zip(found, (start, step, emit)):
        assert np.allclose(a, b, rtol=1e-3, atol=1e-3)


def test_states_come_from_all_training_texts(make_docs, letters, monkeypatch):
    monkeypatch.setattr(H, "BATCH_BYTES", 500)
    # Made-up prose in two languages; the first two rows are no training texts.
    rows = [(i, " ".join(letters(150, 1 + i % 2, 60)[i:]), "s") for i in range(6)]

    def scores(rows):
        return {r["doc_id"]: r["score"] for r in H.text_chances(make_docs(rows).coalesce(1), F.col("doc_id") > 1).collect()}

    assert scores(rows) == pytest.approx(scores(rows[::-1]), rel=1e-3)


def test_passes_over_few_texts_take_few_tasks(make_docs, letters, monkeypatch):
    """Each task of a pass writes sums as large as the model, so tasks follow the tokens and not the files."""
    sums, tasks = H._sums, []

    def counted(cells, *columns):
        if columns == ("value",):
            tasks.append(cells.rdd.getNumPartitions())
        return sums(cells, *columns)

    monkeypatch.setattr(H, "_sums", counted)
    # Made-up prose.
    docs = make_docs([(i, " ".join(letters(40, i, 60)), "s") for i in range(64)]).repartition(16)
    assert H.text_chances(docs, F.lit(True)).count() == 64
    assert set(tasks) == {1}
    tasks.clear()
    monkeypatch.setattr(H, "TASK_TOKENS", 64 * 41 // 2)
    assert H.text_chances(docs, F.lit(True)).count() == 64
    assert set(tasks) == {1, 2}


def test_no_rows_and_no_training_rows(make_docs):
    assert H.text_chances(make_docs([]), F.lit(True)).count() == 0
    r = H.text_chances(make_docs([(1, "a b", "s")]), F.lit(None).cast("boolean")).collect()[0]
    assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) == (3, 0, 0, 0.0)
