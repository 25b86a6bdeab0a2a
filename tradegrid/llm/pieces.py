"""SentencePiece encoding with seeded merge-dropout, and decoding.

A byte-pair model joins neighbouring pieces of a word, always the pair with the
best score first, until no pair forms a piece. Merge-dropout skips some of
these merges, so that a model in training sees a word cut in several ways. Here
a hash decides on every candidate merge, keyed by the seed, the text and the
word's place in it: the same seed gives the same pieces in every run, whatever
the partitions, and every occurrence of a word is cut by draws of its own. The
pieces always decode to the exact text.

NumPy runs the agenda of all words of a batch side by side: each round makes the
best open merge of every word. Occurrences of a word share one agenda as long as
their draws agree on all merges that it considers. Very long words have their
own heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrid.llm.words import mix, pieces_of, text_bytes

BATCH_BYTES = 2 << 20
#: Words of up to so many characters are merged side by side.
SIDE_BY_SIDE = 64
SPACE = "▁"
NONE = np.int32(2**31 - 1)


class Model(NamedTuple):
    """A byte-pair SentencePiece model as arrays."""

    keys: np.ndarray  # hash table of mergeable pairs: left * size + right, or -1
    merged: np.ndarray  # the piece that a pair forms
    order: np.ndarray  # for each piece its place by score, best first
    chars: np.ndarray  # piece of each single character by code point, or -1
    byte: np.ndarray  # piece of each byte
    text: np.ndarray  # UTF-8 of all pieces in a row
    offsets: np.ndarray


@lru_cache(maxsize=2)
def load_model(path: str) -> Model:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.vocab_size()
    names = [model.id_to_piece(i) for i in range(size)]
    normal = {x: i for i, x in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    if any(not model.is_byte(int(i)) for i in byte):
        raise ValueError(f"{path} has no byte pieces, so it can't encode every text without loss")
    if any(SPACE in x.lstrip(SPACE) for x in normal):
        raise ValueError(f"{path} has pieces of more than one word")
    pairs = {(normal[x[:i]], normal[x[i:]]): n for x, n in normal.items() for i in range(1, len(x)) if x[:i] in normal and x[i:] in normal}
    slots = 1 << (4 * len(pairs)).bit_length()
    keys, merged = np.full(slots, -1, np.int64), np.zeros(slots, np.int32)
    for (a, b), n in pairs.items():
        key = a * size + b
        slot = _slot(np.array([key]), slots)[0]
        while keys[slot] >= 0:
            slot = (slot + 1) % slots
        keys[slot], merged[slot] = key, n
    chars = np.full(0x110000, -1, np.int32)
    for x, n in normal.items():
        if len(x) == 1:
            chars[ord(x)] = n
    scores = np.array([model.get_score(i) for i in range(size)])
    order = np.empty(size, np.int32)
    order[np.lexsort((np.arange(size), -scores))] = np.arange(size)
    byte_of = {int(n): bytes([b]) for b, n in enumerate(byte)}
    text = [byte_of.get(i, x.replace(SPACE, " ").encode()) if i in byte_of or x in normal else b"" for i, x in enumerate(names)]
    return Model(keys, merged, order, chars, byte, np.frombuffer(b"".join(text), np.uint8), np.concatenate(([0], np.cumsum([len(x) for x in text]))))


def _slot(keys: np.ndarray, slots: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - slots.bit_length())).astype(np.int64)


def _join(model: Model, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The piece that each pair forms, or -1."""
    wanted = left.astype(np.int64) * len(model.order) + right
    slot = _slot(wanted, len(model.keys))
    found = model.keys[slot]
    out = np.where(found == wanted, model.merged[slot], -1)
    more = np.flatnonzero((found != wanted) & (found >= 0))
    while len(more):
        slot[more] = (slot[more] + 1) % len(model.keys)
        found = model.keys[slot[more]]
        hit = found == wanted[more]
        out[more[hit]] = model.merged[slot[more[hit]]]
        more = more[~hit & (found >= 0)]
    return out


def _skipped(keys: np.ndarray, start, middle, end, dropout: float) -> np.ndarray:
    """Whether a word's candidate merge of the characters start to middle and middle to end is skipped."""
    if dropout <= 0:
        return np.zeros(np.shape(keys), bool)
    start, middle, end = (np.atleast_1d(x).astype(np.uint64) for x in (start, middle, end))
    place = start * np.uint64(1 << 42) + middle * np.uint64(1 << 21) + end
    return mix(keys ^ mix(place)) < np.uint64(min(dropout, 1.0) * (2**64 - 2048))


def merge_long(model: Model, pieces: list[int], key: int, dropout: float) -> list[int]:
    """The agenda of one word of any length: a heap of candidate merges."""
    n = len(pieces)
    pieces, after, before, ends = list(pieces), list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
    heap, key = [], np.array([key], np.uint64)

    def offer(i: int) -> None:
        if i < 0 or after[i] >= n:
            return
        j = after[i]
        joined = int(_join(model, np.array([pieces[i]]), np.array([pieces[j]]))[0])
        if joined >= 0 and not _skipped(key, i, j, ends[j], dropout)[0]:
            heapq.heappush(heap, (int(model.order[joined]), i, j, ends[j], joined))

    for i in range(n - 1):
        offer(i)
    while heap:
        _, i, j, end, joined = heapq.heappop(heap)
        if pieces[i] < 0 or after[i] != j or pieces[j] < 0 or ends[j] != end:
            continue
        pieces[i], pieces[j], ends[i], after[i] = joined, -1, end, after[j]
        if after[i] < n:
            before[after[i]] = i
        offer(i)
        offer(before[i])
    return [x for x in pieces if x >= 0]


class Considered(NamedTuple):
    """Candidate merges that agendas came upon, in parallel arrays sorted by row."""

    rows: np.ndarray
    spans: np.ndarray  # start, middle and end
    skipped: np.ndarray


def _merge_side_by_side(model: Model, pieces: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, Considered]:
    """The agendas of words of equal length, one a row; merged places become -1."""
    words, n = pieces.shape
    pieces, considered = pieces.copy(), []
    after = np.tile(np.arange(1, n + 1, dtype=np.int16), (words, 1))
    before = np.tile(np.arange(-1, n - 1, dtype=np.int16), (words, 1))
    joined = np.full((words, n), -1, np.int32)
    rank = np.full((words, n), NONE, np.int32)

    def offer(rows: np.ndarray, i: np.ndarray) -> None:
        j = after[rows, i]
        rank[rows, i] = NONE
        inside = np.flatnonzero(j < n)
        rows, i, j = rows[inside], i[inside], j[inside]
        new = _join(model, pieces[rows, i], pieces[rows, j])
        possible = np.flatnonzero(new >= 0)
        rows, i, j, new = rows[possible], i[possible], j[possible], new[possible]
        end = after[rows, j]
        kept = ~_skipped(keys[rows], i, j, end, dropout)
        considered.append((rows, np.stack((i, j, end)).astype(np.int16), ~kept))
        joined[rows[kept], i[kept]], rank[rows[kept], i[kept]] = new[kept], model.order[new[kept]]

    for i in range(n - 1):
        offer(np.arange(words), np.full(words, i))
    rows = np.arange(words)
    while True:
        best = rank[rows].argmin(1)
        live = rank[rows, best] != NONE
        rows, best = rows[live], best[live]
        if not len(rows):
            break
        gone = after[rows, best]
        pieces[rows, best] = joined[rows, best]
        pieces[rows, gone], rank[rows, gone] = -1, NONE
        following = after[rows, gone]
        after[rows, best] = following
        inner = following < n
        before[rows[inner], following[inner]] = best[inner]
        offer(rows, best)
        previous = before[rows, best]
        has = previous >= 0
        offer(rows[has], previous[has])
    found, spans, skipped = (np.concatenate(x, -1) for x in zip(*considered))
    order = np.argsort(found, kind="stable")
    return pieces, Considered(found[order], spans[:, order], skipped[order])


def merge_words(model: Model, pieces: np.ndarray, keys: np.ndarray, dropout: float) -> np.ndarray:
    """Words of equal length merged, one a row, each by the draws of its own key.

    One word of a group of equal ones goes first. Those whose draws agree with
    it on every merge that it considered would take the same steps, so they get
    its pieces. The others form new groups by their draws, until none is left.
    """
    out, left = np.empty_like(pieces), np.arange(len(pieces))
    groups = np.full(len(pieces), pieces.shape[1], np.uint64)
    for column in pieces.T:
        groups = mix(groups + column.astype(np.uint64))
    chance = 0.0  # Most words have no merge skipped, so that agenda goes first.
    while len(left):
        _, first, group = np.unique(groups, return_index=True, return_inverse=True)
        merged, considered = _merge_side_by_side(model, pieces[left[first]], keys[left[first]], chance)
        if dropout <= 0:
            return merged[group]
        # The considered merges of each word's group, word by word.
        counts = np.bincount(considered.rows, minlength=len(first))
        own = counts[group]
        ends = np.cumsum(own)
        at = np.repeat((np.cumsum(counts) - counts)[group] - ends + own, own) + np.arange(own.sum())
        word = np.repeat(np.arange(len(left)), own)
        skipped = _skipped(keys[left[word]], *considered.spans[:, at], dropout)
        differs = np.bincount(word[skipped != considered.skipped[at]], minlength=len(left)) > 0
        out[left[~differs]] = merged[group[~differs]]
        # Words of a group have the same list, so the places of the skipped merges in it tell their draws apart.
        marks = np.zeros(len(left) + 1, np.uint64)
        np.add.at(marks, word[skipped], mix(at[skipped].astype(np.uint64) + np.uint64(1)))
        groups, left, chance = mix(groups + mix(marks[:-1] + np.uint64(1)))[differs], left[differs], dropout
    return out


def encode_texts(model: Model, texts: list[str], keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all texts in a row, and the n+1 offsets of the texts in them. ``keys`` has a 64-bit value for each text."""
    # Each text gets a leading space, as the model's own encoder gives it.
    marked = [" " + x if x else x for x in texts]
    points = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), np.uint32)
    text_ends = np.cumsum([len(x) for x in marked], dtype=np.int64)
    text_starts = np.concatenate(([0], text_ends[:-1]))
    if not len(points):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    # A word begins at a text's start, at a space after another character, and around characters without a piece of their own.
    space = points == 32
    # The mark that stands for a space is written in bytes where a text holds it, so that decoding can tell them apart.
    own = np.where(space, model.chars[ord(SPACE)], np.where(points == ord(SPACE), -1, model.chars[points]))
    alone = own < 0
    begins = alone.copy()
    begins[1:] |= (space[1:] & ~space[:-1]) | alone[:-1]
    begins[text_starts[text_starts < len(points)]] = True
    starts = np.flatnonzero(begins)
    lengths = np.diff(np.append(starts, len(points)))
    # The merges skipped depend on the text and the word's place in it.
    word_text = np.searchsorted(text_ends, starts, "right")
    word_keys = mix(keys[word_text] + (starts - text_starts[word_text]).astype(np.uint64))
    out = own.astype(np.int32)
    for length in np.unique(lengths):
        if length < 2:
            continue
        words = np.flatnonzero(lengths == length)
        if length > SIDE_BY_SIDE:
            for word in words:
                at = slice(starts[word], starts[word] + length)
                merged = merge_long(model, own[at].tolist(), int(word_keys[word]), dropout)
                out[at] = merged + [-1] * (length - len(merged))
            continue
        places = starts[words][:, None] + np.arange(length)
        out[places] = merge_words(model, own[places].astype(np.int32), word_keys[words], dropout)
    counts = (out >= 0).astype(np.int64)
    rare = np.flatnonzero(alone)
    in_bytes = [chr(x).encode() for x in points[rare].tolist()]
    counts[rare] = [len(x) for x in in_bytes]
    ends = np.cumsum(counts)
    pieces = np.repeat(out, counts)
    if len(rare):
        at = np.repeat(ends[rare] - np.cumsum(counts[rare]), counts[rare]) + np.arange(counts[rare].sum())
        pieces[at] = model.byte[np.frombuffer(b"".join(in_bytes), np.uint8)]
    return pieces, np.concatenate(([0], ends))[np.concatenate((text_starts, text_ends[-1:]))]


def decode_pieces(model: Model, pieces: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """UTF-8 of each list of pieces, without the leading space that encoding adds."""
    lengths = np.diff(model.offsets)[pieces]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    data = model.text[np.repeat(model.offsets[pieces] - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
    bounds = ends[offsets].tolist()
    return [data[low + 1 : high] if high > low and data[low] == 32 else data[low:high] for low, high in zip(bounds[:-1], bounds[1:])]


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 23,
    id_column: str = "doc_id",
    text_column: str = "text",
    draw_column: str | None = None,
) -> DataFrame:
    """``id_column``, ``pieces`` (array of ids) and ``lossless`` for every row.

    ``model_path`` names a byte-pair SentencePiece model with byte pieces that
    all executors can read. ``dropout`` is the chance that a candidate merge is
    skipped; 0 gives the library's own encoding. ``lossless`` tells that the
    pieces decode to the text. Null and empty texts have no pieces. Rows with
    equal text and equal ``draw_column`` (the id, if not given) get equal pieces;
    other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in pieces_of(batches, "text", BATCH_BYTES):
            texts = batch.column("text").to_pylist()
            keys = batch.column("key").to_numpy().view(np.uint64)
            pieces, offsets = encode_texts(model, texts, keys, dropout)
            same = [a == b.encode() for a, b in zip(decode_pieces(model, pieces, offsets), texts)]
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(pieces))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists, pa.array(same, pa.bool_())], ["id", "pieces", "lossless"])

    key = F.xxhash64(F.lit(seed), F.col(draw_column or id_column).cast("string")).alias("key")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), key)
    id_type = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(encode, f"id {id_type}, pieces array<int>, lossless boolean").withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, model_path: str, id_column: str = "doc_id", pieces_column: str = "pieces") -> DataFrame:
    """``id_column`` and ``text`` decoded from each row's pieces; null pieces give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in batches:
            lists = batch.column("pieces")
            offsets = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))).astype(np.int64)
            texts = decode_pieces(model, lists.flatten().to_numpy(), offsets)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([x.decode("utf-8", "replace") for x in texts], pa.string())], ["id", "text"])

    id_type = encoded.schema[id_column].dataType.simpleString()
    rows = encoded.select(F.col(id_column).alias("id"), F.col(pieces_column).alias("pieces"))
    return rows.mapInArrow(decode, f"id {id_type}, text string").withColumnRenamed("id", id_column)
