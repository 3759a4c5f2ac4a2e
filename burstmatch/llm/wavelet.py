"""A compressed full-text index over sequences of words, searched for many
patterns at once."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A packed bit vector that counts the ones before any positions."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        packed = np.concatenate((packed, np.zeros(8 - len(packed) % 8, np.uint8)))
        self.words = packed.view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class PassageIndex:
    """The FM-index of a list of passages, each an array of word numbers below
    ``n_words``; patterns may have words that no passage has.

    The Burrows-Wheeler transform of the passages lies in a wavelet tree of
    packed bit vectors, one for each bit of a word number. ``passage[i]`` tells
    where the suffix of rank ``i`` belongs.
    """

    def __init__(self, passages: list[np.ndarray], n_words: int):
        # Separators are numbered apart, which makes all suffixes distinct.
        n = len(passages)
        lengths = np.array([len(p) for p in passages])
        text = np.concatenate([part for i, p in enumerate(passages) for part in (p + n, np.array([i]))])
        rank = self._suffix_ranks(text, int(lengths.max()) + 1)
        order = np.empty(len(text), np.int64)
        order[rank] = np.arange(len(text))
        self.passage = np.repeat(np.arange(n), lengths + 1)[order]
        self.first_word, self.size = n, len(text)
        symbols = n + n_words
        smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))[:-1]))
        current = text[order - 1]
        self.levels: list[tuple[int, _Bits]] = []
        for shift in range(symbols.bit_length() - 1, -1, -1):
            bits = (current >> shift & 1).astype(bool)
            self.levels.append((shift, _Bits(bits)))
            current = np.concatenate((current[~bits], current[bits]))
        every = np.arange(symbols)
        self.offset = smaller - self._descend(every, np.zeros(symbols, np.int64))

    @staticmethod
    def _suffix_ranks(text: np.ndarray, longest: int) -> np.ndarray:
        """Ranks of all suffixes, by prefixes of doubled length."""
        rank, width = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
        while width < longest and rank.max() < len(text) - 1:
            follows = np.concatenate((rank[width:] + 1, np.zeros(min(width, len(text)), np.int64)))
            rank = np.unique(rank * (len(text) + 1) + follows[:len(text)], return_inverse=True)[1]
            width *= 2
        return rank

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits in self.levels:
            ones = bits.ones(at)
            at = np.where(symbols >> shift & 1, bits.zeros + ones, at - ones)
        return at

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: the suffix ranges of the patterns with
        ``words`` put in front."""
        symbols = words + self.first_word
        return self._descend(symbols, low) + self.offset[symbols], self._descend(symbols, high) + self.offset[symbols]

    def search(self, text: np.ndarray, ends: np.ndarray, length: int,
               least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Searches the ``length`` words before each of ``ends`` in ``text``.

        A pattern is given up as soon as fewer than ``least`` suffixes match.
        Returns the numbers of the patterns found and their suffix ranges.
        """
        found = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        for step in range(1, length + 1):
            low, high = self.extend(text[ends[found] - step], low, high)
            go_on = high - low >= least
            if not go_on.all():
                found, low, high = found[go_on], low[go_on], high[go_on]
        return found, low, high
