"""Spelling variants against a comparison of all words with all others."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from tradegrid.llm.queries import word_variants
from tradegrid.llm.spelling import spelling_variants


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def are_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(rows, every):
    counts = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = lower(run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            at = h % len(run)
            counts[run if h % every else run[:at] + run[at + 1 :]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in words if are_near(w, x)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), words.get(form[w], 0)) for w, n in words.items())


def texts():
    drawn = random.Random(3)
    stems = ["".join(drawn.choice("aaabéÿ×") for _ in range(drawn.randint(5, 8))) for _ in range(60)]
    common = [(s, 3 ** (i % 6)) for i, s in enumerate(stems)] + [("x" * 90, 9), ("x" * 89, 50), ("Ärger", 9), ("ÄRGERLICH", 9), ("Überlong" * 20, 6)]
    rows = []
    for i in range(80):
        chosen = drawn.choices([w for w, _ in common], [n for _, n in common], k=120)
        rows.append((i, "".join(w + drawn.choice([" ", "7", "ł", ", "]) for w in chosen)))
    rows += [(i, "melodia melodics" * (i < 210) + " melodic" * 6 + " melodics" * 60) for i in range(200, 212)]
    # Texts that end and begin with letters stay apart; null, empty and repeated rows.
    return rows + [(100 + i, "partition") for i in range(6)] + [(7, None), (8, ""), (None, "nobody knows"), *[(None, "nobody")] * 5, *[(9, "ABCDEFG abcdefh")] * 6]


def found(df):
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in df.collect())


def test_equals_all_pairs(make_docs):
    rows = texts()
    docs = make_docs([(*r, "s") for r in rows]).repartition(3)
    expected = variants(rows, 7)
    assert sum(bool(x[1]) for x in expected) > 20 and any(x[1] != x[2] for x in expected if x[1])
    assert found(spelling_variants(docs, every=7)) == expected


def test_no_rows(make_docs):
    assert spelling_variants(make_docs([])).count() == 0


def test_query(spark, make_docs, tmp_path):
    make_docs([(*r, "s") for r in texts()]).write.parquet(f"{tmp_path}/documents.parquet")
    assert found(word_variants(spark, str(tmp_path))) == variants(texts(), 199)
