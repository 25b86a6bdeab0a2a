"""Token counts against the tokenizer libraries on whole texts."""

from __future__ import annotations

import os

import pytest

from tradegrid.llm.token_counts import token_counts

TEXTS = ["", None, " a b ", "a  b \n c<|endoftext|> x 's it's  \t z", "<|endoftext|> a", "\n\n a", "a  b   c", "x" * 3000, "end ", "日本 語 é"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts(make_docs, letters, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [*TEXTS, " ".join(letters(5000, 8)), *["twice the same"] * 2]
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=path)
        expected = [len(library.encode(t or "")) for t in texts]
    else:
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        library.no_truncation()
        expected = [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    found = token_counts(make_docs([(i, t, "s") for i, t in enumerate(texts)]), path).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(i, len((t or "").encode()), n) for i, (t, n) in enumerate(zip(texts, expected))]
    assert token_counts(make_docs([]), path).count() == 0
