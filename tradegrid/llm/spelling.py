"""Grouping the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter makes them equal.
Each word is a path in a trie and, read from its end, a path in a second one.
Leaving out a letter of a word gives a pair of integers: the node before the
letter and the reversed node behind it. Cutting a word between two letters
gives such a pair too. Words that leave out a letter at the same pair differ by a
replaced letter, and a word cut at that pair lacks the letter.

A node's number is the hash of the letters that lead to it, so all tasks number
alike without a shared trie. Both numbers of a pair would have to agree by chance
for a wrong neighbour. At most one word for each letter of the alphabet has the
same pair, so no group is large.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradegrid.llm.tables import saved
from tradegrid.llm.words import cut_out, mix, pieces_of, text_bytes
from tradegrid.operators.ordering import with_positions

BATCH_BYTES = 8 << 20
#: Runs handled at once, which bounds a task's memory.
RUNS = 500_000
#: Longer runs are handled one by one.
LONG_RUN = 64
#: The first byte of the UTF-8 form of U+00C0 to U+00FF.
LATIN = 0xC3
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A word that is so many times as frequent as a near one is its right form.
MORE_FREQUENT = 5


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8 texts."""
    low = offsets[0]
    own = data[low : offsets[-1]]
    small = own | 32
    inside = (small >= ord("a")) & (small <= ord("z")) | (own == LATIN)
    inside[1:] |= own[:-1] == LATIN
    new = np.diff(inside, prepend=False)
    new[offsets[:-1][offsets[:-1] < offsets[-1]] - low] = True
    bounds = np.flatnonzero(new)
    run = inside[bounds]
    return bounds[run] + low, np.append(bounds[1:], len(own))[run] + low


def _altered(run: str, crc: int, every: int) -> str:
    """The run without one letter if ``every`` divides the checksum."""
    at = crc % len(run)
    return run if crc % every else run[:at] + run[at + 1 :]


def _lower(run: bytes) -> str:
    return run.lower().decode()


def count_runs(data: np.ndarray, offsets: np.ndarray, ids: list[str], every: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Distinct words with their counts, in parts in which a word may occur again.

    The checksums of all runs advance together, one byte in each step.
    """
    table, values = _crc_table(), mix(np.arange(1, 257, dtype=np.uint64))
    prefixes = np.array([zlib.crc32(f"{i}:".encode()) for i in ids], np.uint32)
    all_starts, all_ends = letter_runs(data, offsets)
    enough = all_ends - all_starts >= LEAST_LETTERS
    all_starts, all_ends = all_starts[enough], all_ends[enough]
    single: list[str] = []
    for low in range(0, len(all_starts), RUNS):
        starts, ends = all_starts[low : low + RUNS], all_ends[low : low + RUNS]
        before = prefixes[np.searchsorted(offsets, starts, "right") - 1]
        for i in np.flatnonzero(ends - starts > LONG_RUN):
            run = data[starts[i] : ends[i]].tobytes().lower()
            single.append(_altered(run.decode(), zlib.crc32(run, int(before[i])), every))
        order = np.argsort(starts - ends, kind="stable")
        order = order[np.searchsorted((starts - ends)[order], -LONG_RUN) :]
        starts, ends, crc = starts[order], ends[order], ~before[order]
        shorter, hashes, letters = starts - ends, np.zeros(len(order), np.uint64), np.zeros(len(order), np.uint8)
        for j in range(-int(shorter[0]) if len(order) else 0):
            k = int(np.searchsorted(shorter, -j))
            byte = data[starts[:k] + j]
            byte = np.where(byte < ord("a"), byte | 32, byte)
            crc[:k] = table[(crc[:k] ^ byte) & 255] ^ (crc[:k] >> 8)
            hashes[:k] = mix(hashes[:k] + values[byte])
            letters[:k] += byte & 0xC0 != 0x80
        crc = ~crc
        changed = crc % every == 0
        for i in np.flatnonzero(changed):
            single.append(_altered(_lower(data[starts[i] : ends[i]].tobytes()), int(crc[i]), every))
        plain = np.flatnonzero(~changed & (letters >= LEAST_LETTERS))
        _, first, counts = np.unique(hashes[plain], return_index=True, return_counts=True)
        yield cut_out(data, starts[plain[first]], ends[plain[first]]), counts
    words = [x for x in single if len(x) >= LEAST_LETTERS]
    yield pa.array([x.encode() for x in words], pa.large_binary()), np.ones(len(words), np.int64)


def word_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", every: int = 199) -> DataFrame:
    """``word, n``: words of six letters or more that occur five times or more.

    A word is a run of Latin letters with A-Z lower-cased. One run in ``every``,
    chosen by the checksum of its row's id and itself, lacks a letter. Null and
    empty texts have no words; a null id counts as an empty one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text", BATCH_BYTES):
            for words, counts in count_runs(*text_bytes(batch.column("text")), batch.column("id").to_pylist(), every):
                yield pa.RecordBatch.from_arrays([words.cast(pa.binary()), pa.array(counts, pa.int64())], ["word", "n"])

    rows = docs.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counted = rows.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
    return counted.select(F.col("word").cast("string").alias("word"), "n")


def node_pairs(words: list[str], numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of trie nodes of each word, and for each pair the word's number and how it came about.

    The last two bits of that are 2 for a letter left out and 1 where the letter
    before it is another one. Of equal letters in a row only the first has the
    latter, so that words a letter apart meet once.
    """
    order = sorted(range(len(words)), key=lambda i: -len(words[i]))
    letters = np.frombuffer("".join(words[i] for i in order).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(words[i]) for i in order], np.int64)
    numbers = numbers[order]
    first = np.cumsum(lengths) - lengths
    at = first + np.arange(len(words))  # a word has one node more than letters
    before = np.zeros(len(letters) + len(words), np.uint64)
    after = before.copy()
    for j in range(int(lengths[0]) if words else 0):
        k = int(np.searchsorted(-lengths, -j))
        here, end = at[:k] + j, at[:k] + lengths[:k] - j
        before[here + 1] = mix(before[here] + mix(letters[first[:k] + j]))
        after[end - 1] = mix(after[end] + mix(letters[first[:k] + lengths[:k] - j - 1]))
    left_out = np.delete(np.arange(len(before)), at + lengths)
    leads = np.concatenate(([True], letters[1:] != letters[:-1])) if words else np.zeros(0, bool)
    leads[first] = True
    kinds = np.concatenate((np.repeat(numbers, lengths + 1) * 4, np.repeat(numbers, lengths) * 4 + 2 + leads))
    return np.concatenate((before, before[left_out])), np.concatenate((after, after[left_out + 1])), kinds


def near_words(words: DataFrame) -> DataFrame:
    """``number, n_near, nearest`` of the rows of ``number, word`` that have near ones; ``nearest`` is the smallest number of those."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "word", 1 << 18):
            columns = node_pairs(batch.column("word").to_pylist(), batch.column("number").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns], ["before", "after", "member"])

    def left_out(x: Column) -> Column:
        return x.bitwiseAND(2) > 0

    def leads(x: Column) -> Column:
        return x.bitwiseAND(1) > 0

    def near(x: Column) -> Column:
        return F.filter("members", lambda y: (x != y) & ((left_out(x) & left_out(y)) | leads(x) | leads(y)))

    met = words.mapInArrow(pairs, "before long, after long, member long").groupBy("before", "after").agg(F.collect_list("member").alias("members")).where(F.size("members") > 1)
    each = met.select(F.explode(F.transform("members", lambda x: F.struct(F.shiftright(x, 2).alias("number"), near(x).alias("near")))).alias("x")).select("x.*").where(F.size("near") > 0)
    return each.groupBy("number").agg(F.sum(F.size("near")).cast("long").alias("n_near"), F.shiftright(F.min(F.array_min("near")), 2).alias("nearest"))


def _roots(forms: DataFrame) -> DataFrame:
    """``number, root`` from ``number, form``: the last word on the way from form to form.

    Every pass doubles the steps taken. A form is several times as frequent as
    its word, so the ways are short.
    """
    tops = forms.select("number", F.col("form").alias("root"))
    while True:
        onward = tops.select(F.col("number").alias("root"), F.col("root").alias("next"))
        stepped = saved(tops.join(onward, "root", "left").select("number", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        tops = stepped.select("number", "root")
        if stepped.where("moved").isEmpty():
            return tops


def spelling_variants(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", every: int = 199) -> DataFrame:
    """Each word of ``word_counts`` with its right form.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. The
    form is the most frequent near word (of several, the first in code-point
    order) if it occurs at least five times as often, else null. ``root`` is
    found by going from form to form. Repeated rows count as often as they
    occur; other columns are ignored.
    """
    counted = saved(word_counts(docs, id_column, text_column, every), "words")
    # Numbers follow the frequency, so the smallest number among near words is the form.
    words = saved(with_positions(counted, [-F.col("n"), F.col("word")], "number"), "numbered-words")
    near = saved(near_words(words.select("number", "word")), "near-words")
    nearest = words.select(F.col("number").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = words.join(near, "number", "left").join(nearest, "nearest", "left")
    right = F.col("form_n") >= MORE_FREQUENT * F.col("n")
    found = saved(found.select("number", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(right, F.col(x)).alias(x) for x in ("nearest", "form", "form_n"))), "word-forms")
    roots = _roots(found.where("nearest IS NOT NULL").select("number", F.col("nearest").alias("form")))
    named = roots.join(words.select(F.col("number").alias("root"), F.col("word").alias("root_word")), "root").select("number", "root_word")
    return found.join(named, "number", "left").select("word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
