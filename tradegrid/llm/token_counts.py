"""Token counts of whole texts, as a public tokenizer library gives them.

Texts are encoded in Arrow batches of about the same number of bytes, and only
the counts leave the Python worker. A text is cut at every place where no
token can cross: before a single space between two characters that are not
white space. The tokenizers in use start a new token there. Each distinct part
of a batch is encoded once, so one very long text costs no more memory than
its distinct words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrid.llm.words import pieces_of

BATCH_BYTES = 4 << 20
#: Counts of distinct parts kept by a worker before it starts afresh.
REMEMBERED = 500_000
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=4)
def part_counter(path: str) -> tuple[Callable[[list[str]], list[int]], str, dict[str, int]]:
    """For a tokenizer file: a function that counts the tokens of texts, what a part after a cut starts with, and known counts."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        # A part's first word gets the same leading mark that the space before it would give.
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)], "", {}
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], " ", {}


def count_tokens(texts: list[str], path: str) -> list[int]:
    """The number of tokens of each text."""
    encode, lead, known = part_counter(path)
    split = []
    for text in texts:
        parts = SAFE_CUT.split(text)
        split.append([parts[0], *[lead + x for x in parts[1:]]] if lead else parts)
    if len(known) > REMEMBERED:
        known.clear()
    new = [x for x in set(chain.from_iterable(split)) if x not in known]
    known.update(zip(new, encode(new)))
    return [sum(map(known.__getitem__, parts)) for parts in split]


def token_counts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    ``tokenizer`` names a ``.json`` or SentencePiece ``.model`` file that all
    executors can read. No begin, end or other special token is added, and
    nothing is truncated. Null and empty texts have no tokens. Repeated rows
    are counted each; other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in pieces_of(batches, "text", BATCH_BYTES):
            n_tokens = count_tokens(batch.column("text").to_pylist(), tokenizer)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(n_tokens, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(counts, f"id {id_type.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_column)
