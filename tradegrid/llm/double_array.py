"""A trie of word sequences in two flat arrays, followed from many text positions at once.

A node is a slot. The child of ``node`` for a symbol is the slot ``base[node] +
symbol``, which belongs to it if ``check`` of that slot is ``node``. A word is a
symbol for each byte of its number in the vocabulary; first words are the slots
0, 1, 2 and so on themselves.
"""

from __future__ import annotations

import numpy as np

#: Nodes with so many children get a row of 256 slots of their own.
MANY = 16


def _place(groups: np.ndarray, symbols: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """A base for each group of sibling symbols so that no two children share a slot, from slot ``size`` on.

    ``groups`` are numbered from 0 in rising order. Groups try random bases all
    at once, the large ones first; those that find all their slots free keep them.
    """
    counts = np.bincount(groups)
    bases = np.zeros(len(counts), np.int64)
    many = counts >= MANY
    bases[many] = size + 256 * np.arange(many.sum())
    size += 256 * int(many.sum())
    few = ~many
    room = 256 + max(8 * int(counts[few & (counts > 1)].sum()), 2 * int(counts[few].sum()))
    owner, drawn = np.full(room + 256, -1, np.int64), np.random.default_rng(len(groups))
    for low, high in ((8, MANY), (4, 8), (2, 4), (1, 2)):
        left = np.flatnonzero((counts >= low) & (counts < high))
        mine = np.flatnonzero(np.isin(groups, left)) if len(left) else left
        while len(left):
            bases[left] = drawn.integers(0, room, len(left))
            slots = bases[groups[mine]] + symbols[mine]
            free = owner[slots] < 0
            owner[slots[free]] = groups[mine][free]
            got = owner[slots] == groups[mine]
            lost = np.zeros(len(counts), bool)
            lost[groups[mine][~(got & free)]] = True
            back = lost[groups[mine]] & got & free
            owner[slots[back]] = -1
            left, mine = left[lost[left]], mine[lost[groups[mine]]]
    bases[few] += size
    return bases, size + room + 256


class Trie:
    """Sequences of ``depth`` words each, given as rows of 64-bit word hashes."""

    def __init__(self, sequences: np.ndarray):
        self.depth = sequences.shape[1]
        self.vocabulary, codes = np.unique(sequences, return_inverse=True)
        codes = codes.reshape(sequences.shape)
        self.bytes = max(1, (int(len(self.vocabulary)).bit_length() + 7) // 8)
        size = len(self.vocabulary) + 256
        parts, nodes = [], codes[:, 0].astype(np.int64)
        for level in range(1, self.depth):
            for symbols in self._symbols(codes[:, level]):
                edges = np.unique(nodes * 256 + symbols)
                parents, groups = np.unique(edges >> 8, return_inverse=True)
                bases, size = _place(groups, edges & 255, size)
                parts.append((parents, bases, bases[groups] + (edges & 255), edges >> 8))
                nodes = bases[np.searchsorted(parents, nodes)] + symbols
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        for parents, bases, slots, owners in parts:
            self.base[parents], self.check[slots] = bases, owners

    def _symbols(self, codes: np.ndarray) -> list[np.ndarray]:
        return [codes >> 8 * i & 255 for i in reversed(range(self.bytes))]

    def states(self, words: np.ndarray, linked: np.ndarray) -> np.ndarray:
        """For each position the node that accepts the words from there on, or -1.

        ``linked`` tells of each word whether the next one follows it. All
        positions take a step together, and those without a child drop out.
        """
        accepted = np.full(len(words), -1, np.int64)
        if not len(self.vocabulary):
            return accepted
        codes = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[codes] == words
        at = np.flatnonzero(known)
        nodes = codes[at]
        for level in range(1, self.depth):
            onward = (at + level < len(words)) & linked[at + level - 1]
            at, nodes = at[onward], nodes[onward]
            onward = known[at + level]
            at, nodes = at[onward], nodes[onward]
            for i in reversed(range(self.bytes)):
                child = self.base[nodes] + (codes[at + level] >> 8 * i & 255)
                onward = self.check[child] == nodes
                at, nodes = at[onward], child[onward]
        accepted[at] = nodes
        return accepted
