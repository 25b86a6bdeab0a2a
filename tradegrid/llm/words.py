"""The words of many texts at once, as 64-bit hashes.

The operators on words work on Arrow batches. A batch of texts is one byte
buffer, and NumPy finds and hashes all of its words without making a Python
string of any. Words are runs of ``[^\\x20\\x09-\\x0D]``, compared with A-Z
lower-cased. Two different words get the same hash with a chance of 2**-64.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\t\n\x0b\x0c\r "
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Bytes hashed in one go; longer texts are cut between words.
WINDOW = 1 << 20

_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Parallel arrays, one entry per word in text order."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n+1 offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@lru_cache(maxsize=2)
def _kinds(marks_apart: bool) -> np.ndarray:
    """0 for white space, 1 inside words; with ``marks_apart``, ASCII punctuation is 2."""
    kinds = np.ones(256, np.uint8)
    kinds[list(SPACES)] = 0
    if marks_apart:
        kinds[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
    return kinds


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        up = np.full(size, _BASE, np.uint64)
        down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _cut(data: np.ndarray, offsets: np.ndarray, low: int, high: int) -> int:
    """The last place up to ``high`` where no word is broken, or the first one after it."""
    spaces = np.flatnonzero(_kinds(False)[data[low:high]] == 0)
    text = int(offsets[np.searchsorted(offsets, high, "right") - 1])
    cut = max(text, low + int(spaces[-1]) + 1 if len(spaces) else low)
    if cut > low:
        return cut
    end = int(offsets[np.searchsorted(offsets, high, "right")])
    for at in range(high, end, WINDOW):
        spaces = np.flatnonzero(_kinds(False)[data[at : min(at + WINDOW, end)]] == 0)
        if len(spaces):
            return at + int(spaces[0]) + 1
    return end


def find_words(data: np.ndarray, offsets: np.ndarray, marks_apart: bool = False) -> Words:
    """All words of the texts; with ``marks_apart``, runs of ASCII punctuation are words of their own."""
    kinds, values = _kinds(marks_apart), _byte_values()
    parts, low, end = [], int(offsets[0]), int(offsets[-1])
    while low < end:
        high = low + WINDOW
        high = _cut(data, offsets, low, high) if high < end else end
        own = kinds[data[low:high]]
        new = np.empty(high - low, bool)
        new[0], new[1:] = True, own[1:] != own[:-1]
        new[offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low] = True
        bounds = np.flatnonzero(new)
        word = own[bounds] > 0
        starts, ends = bounds[word], np.append(bounds[1:], high - low)[word]
        up, down = _powers(max(WINDOW, 1 << (high - low - 1).bit_length()))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * up[: high - low], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        parts.append((hashes, starts + low, ends + low))
        low = high
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Words(hashes, starts, ends, np.searchsorted(offsets, starts, "right") - 1)


def shingles(words: Words, texts: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the n+1 offsets of the texts in them.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    hashes, counts = words.hashes, np.bincount(words.texts, minlength=texts)
    first = np.concatenate(([0], np.cumsum(counts)))
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(made)))
    at = np.repeat(first[:-1] - offsets[:-1], made) + np.arange(offsets[-1])
    length = np.repeat(np.minimum(counts, size), made)
    total = length.astype(np.uint64)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    for k in range(size):
        total = mix(total + np.where(k < length, padded[at + k], np.uint64(0)) + np.uint64(k))
    return total, offsets


def pieces_of(batches, column: str, size: int):
    """Arrow batches cut so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high


def cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given stretches of the texts as binary values, with A-Z lower-cased."""
    lengths = ends - starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    found = data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    found = np.where((found >= ord("A")) & (found <= ord("Z")), found + 32, found).astype(np.uint8)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(found)])
