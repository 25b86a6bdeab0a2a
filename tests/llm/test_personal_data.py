"""Personal data: certain spans against plain patterns, and what the labelers add."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tradegrid.llm import personal_data as P


def plain(text):
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(x) for x in m.group() if x in "0123456789"]
        doubled = [x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(digits))]
        if 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(x in "0123456789" for x in m.group()) <= 15]


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aZ19@@..-+ ()05_%é"), max_size=70))
def test_certain_spans(text):
    assert P.certain_spans(text) == plain(text)


def test_long_runs_take_no_longer_than_their_length():
    for text in ("a" * 200_000 + "@", "1" * 200_000 + ".1.1", "@" * 200_000, "+1" + "(" * 200_000):
        assert P.certain_spans(text) == []


def test_added_spans_and_odd_rows(make_docs):
    # All names, numbers and keys here are made up for the test.
    rows = [(i, f"Please call 407 555-{1000 + i} today", "s") for i in range(30)]
    rows += [(100 + i, f'token = "9b0b3c6a43eb78aa99cbd7049c5723{i:02d}" stays', "s") for i in range(30)]
    rows += [(200 + i, f"mail a{i}@b.example.com now", "s") for i in range(30)]
    rows += [(300, None, "s"), (301, "", "s"), (302, "no data here: 12 apples = 3 pears", "s"), (303, "é +1 (407) 555-7710 x", "s"), (304, "aaaaaaaa = aaaaaaaaaaaaaaaaaaaaaaa", "s")]
    found = {r["doc_id"]: [tuple(x) for x in r["spans"]] for r in P.personal_data(make_docs(rows)).collect()}
    assert len(found) == len(rows)
    assert found[3] == [("phone", 12, 24, False)]
    assert found[105] == [("key", 9, 41, False)]
    assert found[210] == [("email", 5, 22, True)]
    assert found[303] == [("phone", 2, 19, True)]
    assert all(found[i] == [] for i in (300, 301, 302, 304))
    assert P.personal_data(make_docs([])).count() == 0


def test_estimated_reliability_follows_agreement():
    drawn = np.random.default_rng(3)
    truth = drawn.random(4000) < 0.4
    vote = np.column_stack([np.where(drawn.random(4000) < right, truth, ~truth) + 1 for right in (0.95, 0.9, 0.7, 0.55)])
    patterns, where, counts = np.unique(vote, axis=0, return_inverse=True, return_counts=True)
    chance = P.estimate(patterns, counts.astype(float))[where.ravel()]
    assert ((chance > 0.5) == truth).mean() > 0.94


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))), st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))))
def test_spans_taken_do_not_overlap(certain, others):
    kept = [(a, a + n) for a, n in certain]
    take = P.free_of(kept)
    for a, n in others:
        free = all(a + n <= x or y <= a for x, y in kept)
        assert take(a, a + n) == free
        kept += [(a, a + n)] if free else []


def test_cues_in_four_languages_and_reserved_values():
    # All numbers and addresses here are made up for the test.
    for words, kind, span in (("Rückruf: Telefon ", "phone", "407 555-7710"), ("llámame al ", "phone", "407 555-7710"), ("mot de passe : ", "key", "a8f7a8f7b2c3d4e5"), ("Ausweis ", "identity", "219-09-9999")):
        assert P.votes(words + span, kind, len(words), len(words) + len(span), False)[1] == 2
    assert P.votes("the ship 407 555-7710", "ip", 9, 21, False)[1] == 0
    for kind, span, vote in (("phone", "407 555-0123", 1), ("phone", "407 555-7710", 0), ("identity", "000-12-3456", 1), ("ip", "192.168.1.9", 1), ("ip", "81.2.69.160", 0), ("email", "a@mail.example.org", 1), ("email", "a@examples.org", 0)):
        assert P.votes(span, kind, 0, len(span), True)[2] == vote


def test_many_spans_in_one_text(make_docs):
    # Made-up numbers; every second one is written with its country code.
    text = " ".join(f"tel {'+1 ' * (i % 2)}(407) 555-{i % 9000 + 1000}" for i in range(20_000))
    spans = P.personal_data(make_docs([(1, text, "s")])).first()["spans"]
    assert len(spans) == 20_000 and sum(x["certain"] for x in spans) == 10_000
