"""SentencePiece encoding against the library's, and lossless decoding."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tradegrid.llm import pieces as P

TEXTS = ["", None, " ", "  Two  spaces \n and\ttabs", "mark ▁ in ▁text▁", "日本語の長い文章 é ß", "a" * 500, "x \U0001f600\U0001f600 y", " lead and trail ", "====----....", "\x00\x01", "wordswithoutanyspace" * 9]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_without_dropout_equals_the_library(path, letters):
    from sentencepiece import SentencePieceProcessor

    model, library = P.load_model(path), SentencePieceProcessor(model_file=path)
    texts = [x for x in TEXTS if x and "▁" not in x] + [" ".join(letters(300, 4))]
    pieces, offsets = P.encode_texts(model, texts, np.arange(len(texts), dtype=np.uint64), 0.0)
    for i, text in enumerate(texts):
        assert pieces[offsets[i] : offsets[i + 1]].tolist() == library.encode(text)


def test_dropout_varies_decodes_and_repeats(make_docs, path, letters):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=path)
    texts = [*TEXTS, " ".join(letters(2000, 5)), *["the same words again and again " * 20] * 2]
    docs = make_docs([(i, t, "s") for i, t in enumerate(texts)])
    rows = {r["doc_id"]: r for r in P.encode_pieces(docs, path, 0.2).collect()}
    assert len(rows) == len(texts) and all(r["lossless"] for r in rows.values())
    for i, text in enumerate(texts):
        assert library.decode(rows[i]["pieces"]) == (text or "")
    last = len(texts) - 1
    assert rows[last]["pieces"] != rows[last - 1]["pieces"]
    again = {r["doc_id"]: r["pieces"] for r in P.encode_pieces(docs.repartition(3), path, 0.2).collect()}
    assert again == {i: r["pieces"] for i, r in rows.items()}
    assert P.encode_pieces(docs, path, 0.2, seed=1).where("doc_id = 12").first()["pieces"] != rows[12]["pieces"]
    decoded = P.decode_documents(P.encode_pieces(docs, path, 0.2), path)
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_heap_and_side_by_side_agree(path, letters, monkeypatch):
    model, texts = P.load_model(path), [" ".join(letters(400, 6)), "abcabcabc" * 7]
    keys = np.array([3, 4], np.uint64)
    one = P.encode_texts(model, texts, keys, 0.3)
    monkeypatch.setattr(P, "SIDE_BY_SIDE", 1)
    two = P.encode_texts(model, texts, keys, 0.3)
    assert one[0].tolist() == two[0].tolist() and one[1].tolist() == two[1].tolist()


def test_every_merge_skipped_and_no_rows(make_docs, path):
    row = P.encode_pieces(make_docs([(1, "abc", "s")]), path, 1.0).first()
    assert len(row["pieces"]) == 4 and row["lossless"]
    assert P.encode_pieces(make_docs([]), path).count() == 0


def test_every_occurrence_has_draws_of_its_own(path):
    model = P.load_model(path)
    for key in range(3):
        pieces, _ = P.encode_texts(model, [" ".join(["a"] * 20_000)], np.array([key], np.uint64), 0.1)
        # The word has one merge, and each skipped one leaves a piece more.
        assert abs(len(pieces) / 20_000 - 1.1) < 0.01
    texts = ["international"] * 2000
    pieces, offsets = P.encode_texts(model, texts, np.arange(2000, dtype=np.uint64), 0.3)
    assert len({tuple(x) for x in np.split(pieces, offsets[1:-1])}) > 30
