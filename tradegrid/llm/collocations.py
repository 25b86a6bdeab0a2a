"""Mining collocations: phrases whose words occur together more often than apart.

Phrases grow word by word. A phrase can only be frequent if it is so without its
last and without its first word. The frequent phrases of one length form a
double-array trie that is sent to every task. There all positions of a batch of
texts walk through the trie together. Where two neighbouring positions are both
accepted, a candidate that is a word longer begins. Each batch counts its
candidates by their accepting states, and Spark adds up the counts of all batches.

Words and phrases are hashes until the end, and every language has hashes of its
own. A trie has a largest size. Beyond it, tasks get a filter of fixed size
instead, which lets more candidates through to be counted and gives equal results.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradegrid.llm.double_array import Trie
from tradegrid.llm.tables import saved
from tradegrid.llm.words import cut_out, find_words, mix, pieces_of, text_bytes

BATCH_BYTES = 8 << 20
#: Marks that end a piece of text besides line breaks.
MARKS = b".,;:!?"
BREAKS = MARKS + b"\n\x0b\x0c\r"
LONGEST = 4
LEAST_COUNT = 30
#: Phrases that a trie sent to all tasks may hold.
TRIE_PHRASES = 2_000_000
#: The filter has 2**FILTER_BITS bits, 64 in a number.
FILTER_BITS = 24
#: Percentage of a phrase's occurrences from which a longer phrase stands for it.
ABSORBED = 80


def _phrase_hash(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    total = np.zeros(len(at), np.uint64)
    for i in range(length):
        total = mix(total + words[at + i])
    return total


class Filter:
    """The hashes of any number of phrases in a bit map of fixed size; some others pass too."""

    def __init__(self, phrases: DataFrame, depth: int):
        self.depth = depth

        def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = np.column_stack([batch.column(i).to_numpy() for i in range(depth)]).view(np.uint64).ravel()
                bit = (_phrase_hash(words, np.arange(batch.num_rows) * depth, depth) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(bit >> 6), pa.array(np.left_shift(1, bit & 63))], ["slot", "bits"])

        found = phrases.mapInArrow(bits, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        self.bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
        self.bits[found.column("slot").to_numpy()] = found.column("bits").to_numpy()

    def states(self, words: np.ndarray, linked: np.ndarray) -> np.ndarray:
        """0 where a phrase may begin, otherwise -1."""
        accepted = np.full(len(words), -1, np.int64)
        at = np.arange(max(0, len(words) - self.depth + 1))
        for i in range(self.depth - 1):
            at = at[linked[at + i]]
        bit = (_phrase_hash(words, at, self.depth) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        accepted[at[self.bits[bit >> 6] >> (bit & 63) & 1 > 0]] = 0
        return accepted


def _read(batch: pa.RecordBatch):
    """Bytes, words, their hashes for the text's language, and whether the next word follows in the same piece."""
    data, offsets = text_bytes(batch.column("text"))
    data = data[: offsets[-1]]
    ends_piece = np.isin(data, np.frombuffer(BREAKS, np.uint8))
    words = find_words(np.where(np.isin(data, np.frombuffer(MARKS, np.uint8)), np.uint8(32), data), offsets)
    languages = batch.column("lang").to_pylist()
    own = mix(np.array([zlib.crc32(x.encode()) + (len(x) << 32) for x in languages], np.uint64))
    hashes = mix(words.hashes + own[words.texts])
    pieces = np.searchsorted(np.flatnonzero(ends_piece), words.starts)
    linked = np.zeros(len(hashes), bool)
    linked[:-1] = (pieces[1:] == pieces[:-1]) & (words.texts[1:] == words.texts[:-1])
    return data, words, hashes, linked, languages


def count_words(texts: DataFrame) -> DataFrame:
    """``w0, lang, word, n`` of the frequent words; for each language, an empty word has the number of all its words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text", BATCH_BYTES):
            data, words, hashes, _, languages = _read(batch)
            distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            counts, names = np.bincount(which, minlength=len(distinct)), pa.array(languages, pa.string())
            word = cut_out(data, words.starts[first], words.ends[first]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), names.take(pa.array(words.texts[first])), word, pa.array(counts, pa.int64())], ["w0", "lang", "word", "n"])
            total = np.bincount(words.texts, minlength=len(languages))
            yield pa.RecordBatch.from_arrays([pa.array(np.zeros(len(total), np.int64)), names, pa.array([b""] * len(total), pa.binary()), pa.array(total, pa.int64())], ["w0", "lang", "word", "n"])

    counted = texts.mapInArrow(count, "w0 long, lang string, word binary, n long").groupBy("w0", "lang", "word").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= LEAST_COUNT) | (F.length("word") == 0)).withColumn("word", F.col("word").cast("string"))


def longer_phrases(texts: DataFrame, phrases: DataFrame, depth: int, trie_phrases: int) -> DataFrame:
    """``w0, w1, ..., n`` of the frequent phrases with one word more than the ``depth`` of those given."""
    spark, columns = texts.sparkSession, [f"w{i}" for i in range(depth + 1)]
    phrases = phrases.select(columns[:-1])
    if phrases.count() <= trie_phrases:
        known = phrases.toArrow()
        shorter = Trie(np.column_stack([known.column(x).to_numpy() for x in columns[:-1]]).view(np.uint64))
    else:
        shorter = Filter(phrases, depth)
    sent = spark.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text", BATCH_BYTES):
            _, _, hashes, linked, _ = _read(batch)
            accepted = sent.value.states(hashes, linked) >= 0
            at = np.flatnonzero(accepted[:-1] & accepted[1:] & linked[:-1])
            distinct, first, which = np.unique(_phrase_hash(hashes, at, depth + 1), return_index=True, return_inverse=True)
            counts = np.bincount(which, minlength=len(distinct))
            yield pa.RecordBatch.from_arrays([*(pa.array(hashes[at[first] + i].view(np.int64)) for i in range(depth + 1)), pa.array(counts, pa.int64())], [*columns, "n"])

    fields = ", ".join(f"{x} long" for x in columns)
    return texts.mapInArrow(count, f"{fields}, n long").groupBy(columns).agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _parts(words: Column, least: int) -> Column:
    """All shorter stretches of ``least`` words or more."""
    size = F.size(words)
    return F.flatten(F.transform(F.sequence(F.lit(least), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice(words, i, n))))


def _exact(x: Column | str) -> Column:
    return (F.col(x) if isinstance(x, str) else x).cast("decimal(20,0)")


def collocations(
    docs: DataFrame, top: int = 2000, language_column: str = "lang", text_column: str = "text", trie_phrases: int = TRIE_PHRASES
) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut into pieces at punctuation and line breaks, and A-Z is
    lower-cased. A phrase has two to four words of one piece and ``a`` >= 30
    occurrences. It is cut in two where its parts, with ``l`` and ``r``
    occurrences, tell least of each other: where 2,000,000 * a / (l + r),
    rounded down, is lowest. That is its ``score``. Phrases that mostly occur
    inside one longer phrase are left out. ``n`` counts all words of the
    language. Ties go to the more frequent phrase, then to the first in byte
    order. Null texts are empty, a null language is ``und``, repeated rows count
    as often as they occur, and other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(language_column), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counted = saved(count_words(texts), "words")
    totals, words = counted.where("word = ''").select("lang", F.col("n").alias("total")), counted.where("word <> ''")
    levels = [words]
    for depth in range(1, LONGEST):
        levels.append(saved(longer_phrases(texts, levels[-1], depth, trie_phrases), "phrases"))
    keyed = [x.select(F.array(*(f"w{i}" for i in range(k + 1))).alias("words"), "n") for k, x in enumerate(levels)]
    frequent, phrases = reduce(DataFrame.union, keyed), reduce(DataFrame.union, keyed[1:])

    within = reduce(DataFrame.union, keyed[2:]).select(F.explode(_parts(F.col("words"), 2)).alias("words"), "n").groupBy("words").agg(F.max("n").alias("longer"))
    absorbed = F.coalesce(_exact("longer") * 100 >= _exact("n") * ABSORBED, F.lit(False))
    kept = phrases.join(within, "words", "left").where(~absorbed).select("words", F.col("n").alias("a"))

    cut = kept.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    left = frequent.select(F.col("words").alias("left"), F.col("n").alias("l"))
    right = frequent.select(F.col("words").alias("right"), F.col("n").alias("r"))
    sides = cut.withColumn("left", F.slice("words", F.lit(1), F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, F.size("words")))
    scored = sides.join(left, "left").join(right, "right").select("words", "a", "k", "l", "r", F.expr("CAST(a AS DECIMAL(20,0)) * 2000000 DIV (CAST(l AS DECIMAL(20,0)) + r)").alias("score"))
    lowest = scored.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spelled = lowest.select("words", "a", "cut", F.posexplode("words").alias("place", "w0")).join(words.select("w0", "lang", "word"), "w0")
    named = spelled.groupBy("words", "a", "cut", "lang").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("x"))
    named = named.select("lang", F.array_join("x.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
