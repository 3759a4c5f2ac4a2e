"""Stretches of text in which a sequence of words repeats back to back.

The words of many documents are compressed together by Re-Pair: in each round,
pairs of neighbours that recur become new symbols, the more frequent of two that
overlap. When hardly any pair recurs, what is left of each document is joined
pairwise until one symbol stands for it. Every run lies across the middle of
exactly one symbol that holds all of it. So runs are computed once for each
symbol, at the place where its two halves meet, and then carried over to all
places of the symbol; those that a word beside them extends are parts of a
longer run, which a larger symbol holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 12  # words in a run, at least
_SLICE_WORDS = 200_000  # words compressed together; a longer document stands alone
_BLOCK = 1 << 18  # periods tried at once
_SURE = 6  # word pairs that agree in every run, at least: SHORTEST less a period up to half of it


def _stretch(words: np.ndarray, at: int, period: int, last: int, step: int) -> int:
    """How many words from ``at`` on, in the direction of ``step`` and up to
    ``last``, equal the word ``period`` later."""
    done, size = 0, 64
    left = (last - at) * step + 1
    while done < left:
        size = min(size, left - done)
        here = at + step * done
        own = slice(here, here + size) if step > 0 else slice(here - size + 1, here + 1)
        differs = words[own] != words[own.start + period:own.stop + period]
        if differs.any():
            return done + int(differs.argmax() if step > 0 else differs[::-1].argmax())
        done, size = done + size, size * 4
    return done


def _runs_across(words: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The runs inside each stretch ``start..end`` that lie across its
    ``middle``: rows of stretch, first word, end and period.

    A run with period q has q words on one side of the middle. So either the
    word before the middle equals the one q later, or the word after the middle
    equals the one q earlier; every q is tried on both sides.
    """
    found: list[tuple[int, int, int, int]] = []
    known: dict[int, list[tuple[int, int, int]]] = {}
    for side, fixed, room in ((1, middle - 1, end - middle), (-1, middle, middle - start)):
        tries = np.minimum((end - start) // 2, room)
        ends = np.cumsum(tries)
        # The word q away from the fixed one, for try number t of all: base + side * t.
        base = fixed + side * (1 - ends + tries)
        for at in range(0, int(ends[-1]) if len(ends) else 0, _BLOCK):
            to = min(at + _BLOCK, int(ends[-1]))
            first, last = np.searchsorted(ends, [at, to - 1], "right")
            own = slice(first, last + 1)
            sizes = np.minimum(ends[own], to) - np.maximum(ends[own] - tries[own], at)
            other = np.repeat(base[own], sizes) + np.arange(side * at, side * to, side)
            agree = np.flatnonzero(words[other] == np.repeat(words[fixed[own]], sizes))
            node = first + np.searchsorted(np.cumsum(sizes), agree, "right")
            other = other[agree]
            _extend(words, start, end, node, np.abs(other - fixed[node]), np.minimum(other, fixed[node]), known, found)
    return np.array(found, np.int64).reshape(-1, 4)


def _extend(words: np.ndarray, start: np.ndarray, end: np.ndarray, node: np.ndarray, period: np.ndarray,
            anchor: np.ndarray, known: dict[int, list[tuple[int, int, int]]],
            found: list[tuple[int, int, int, int]]) -> None:
    """Adds the runs in which the word at ``anchor`` equals the one a period later."""
    down, up = np.ones(len(node), bool), np.ones(len(node), bool)
    pairs = np.ones(len(node), int)
    for k in range(1, _SURE):
        below, above = anchor - k, anchor + k
        down &= below >= start[node]
        down[down] = words[below[down]] == words[(below + period)[down]]
        up &= above + period < end[node]
        up[up] = words[above[up]] == words[(above + period)[up]]
        pairs += down.astype(int) + up
    for n, q, x in zip(*(c[pairs >= _SURE].tolist() for c in (node, period, anchor))):
        own = known.setdefault(n, [])
        # A multiple of a known run's period gives that run again.
        if any(q % p == 0 and i <= x and x + q < j and j - i >= 2 * q for i, j, p in own):
            continue
        i = x + 1 - _stretch(words, x, q, int(start[n]), -1)
        j = x + q + _stretch(words, x, q, int(end[n]) - q - 1, 1)
        if j - i >= max(SHORTEST, 2 * q):
            own.append((i, j, q))
            found.append((n, i, j, q))


class _Grammar:
    """The symbols that stand for the words of a slice of documents, and the
    runs found so far, as rows of first word, end and period."""

    def __init__(self, words: np.ndarray, document: np.ndarray):
        self.words, self.document = words, document
        self.symbol, self.start = words.astype(np.int64), np.arange(len(words))
        self.size = np.ones(len(words), np.int64)
        self.next_symbol = int(words.max(initial=0)) + 1
        self.runs: list[np.ndarray] = []

    def within(self) -> np.ndarray:
        """Which symbols have a right neighbour in the same document."""
        own = self.document[self.start]
        return np.append(own[:-1] == own[1:], False)

    def join(self, chosen: np.ndarray, name: np.ndarray) -> None:
        """Makes one symbol of each chosen place and its right neighbour; equal
        names stand for equal words."""
        start, middle = self.start[chosen], self.start[chosen + 1]
        end = middle + self.size[chosen + 1]
        large = end - start >= SHORTEST
        _, first, place = np.unique(name[large], return_index=True, return_inverse=True)
        start, middle, end = start[large], middle[large], end[large]
        self.carry_over(_runs_across(self.words, start[first], middle[first], end[first]), start, first, place)
        self.symbol, self.size = self.symbol.copy(), self.size.copy()
        self.symbol[chosen] = self.next_symbol + name
        self.size[chosen] += self.size[chosen + 1]
        self.next_symbol += int(name.max(initial=-1)) + 1
        rest = np.ones(len(self.symbol), bool)
        rest[chosen + 1] = False
        self.symbol, self.start, self.size = self.symbol[rest], self.start[rest], self.size[rest]

    def carry_over(self, runs: np.ndarray, start: np.ndarray, first: np.ndarray, place: np.ndarray) -> None:
        """Keeps the runs of each symbol at all its places, but for those that a
        neighbouring word extends."""
        if not len(runs):
            return
        order = np.argsort(place, kind="stable")
        places = np.bincount(place)
        begins = np.cumsum(places) - places
        times = places[runs[:, 0]]
        row = np.repeat(np.arange(len(runs)), times)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
        symbol = runs[row, 0]
        shift = start[order[begins[symbol] + nth]] - start[first[symbol]]
        i, j, q = runs[row, 1] + shift, runs[row, 2] + shift, runs[row, 3]
        before, after = np.maximum(i - 1, 0), np.minimum(j, len(self.words) - 1)
        longer = (i > 0) & (self.document[before] == self.document[i]) & (self.words[before] == self.words[before + q])
        longer |= (j < len(self.words)) & (self.document[after] == self.document[i]) & (
            self.words[after] == self.words[after - q])
        self.runs.append(np.column_stack([i, j, q])[~longer])

    def compress(self) -> None:
        """Rounds of Re-Pair, as long as they shorten the text noticeably."""
        while len(self.symbol) > 1:
            within = self.within()
            pair = np.where(within, self.symbol * self.next_symbol + np.append(self.symbol[1:], 0), -1)
            _, name, count = np.unique(pair, return_inverse=True, return_counts=True)
            rank = np.empty(len(count), np.int64)
            rank[np.argsort(count, kind="stable")] = np.arange(len(count))
            weight = np.where(within & (count[name] > 1), rank[name], -1)
            wins = (weight >= 0) & (weight >= np.append(-1, weight[:-1])) & (weight >= np.append(weight[1:], -1))
            # Neighbours that both win are equal pairs, as in "a a a": every second one.
            place = np.arange(len(wins))
            begins = np.maximum.accumulate(np.where(wins & ~np.append(False, wins[:-1]), place, 0))
            chosen = np.flatnonzero(wins & ((place - begins) % 2 == 0))
            if len(chosen) * 50 < len(self.symbol):
                return
            used = np.zeros(len(count), np.int64)
            used[name[chosen]] = 1
            self.join(chosen, (np.cumsum(used) - 1)[name[chosen]])

    def close(self) -> None:
        """Joins neighbours until each document is one symbol."""
        while (within := self.within()).any():
            place = np.arange(len(within))
            begins = np.maximum.accumulate(np.where(np.append(True, ~within[:-1]), place, 0))
            chosen = np.flatnonzero(within & ((place - begins) % 2 == 0))
            self.join(chosen, np.arange(len(chosen)))


def word_runs(documents: Sequence[Sequence[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each document as ``start, length, period``, by start and period.

    A run is a stretch of at least ``SHORTEST`` words that repeats with a
    smallest period of at most half its length, and that no word beside it
    extends.
    """
    sizes = np.array([len(d) for d in documents], np.int64)
    flat = pa.array([w for d in documents for w in d], pa.binary())
    runs: list[list[tuple[int, int, int]]] = [[] for _ in documents]
    if not len(flat):
        return runs
    words = flat.dictionary_encode().indices.to_numpy()
    grammar = _Grammar(words, np.repeat(np.arange(len(sizes)), sizes))
    grammar.compress()
    grammar.close()
    first = np.cumsum(sizes) - sizes
    smallest: dict[tuple[int, int], int] = {}
    for i, j, q in (np.concatenate(grammar.runs).tolist() if grammar.runs else []):
        smallest[i, j] = min(q, smallest.get((i, j), q))
    for i, j, q in sorted((i, j, q) for (i, j), q in smallest.items()):
        own = int(grammar.document[i])
        runs[own].append((i - int(first[own]), j - i, q))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def collapse(words: Sequence[bytes], runs: Sequence[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats: of each run, its first
    period stays unless another run repeats it."""
    kept, dropped_to = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        if start > dropped_to:
            kept += words[dropped_to:start]
        dropped_to = max(dropped_to, end)
    return [*kept, *words[dropped_to:]] if runs else list(words)


def find_word_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_words``, ``runs`` (an array of
    ``start, length, period`` in words, by start and period) and ``collapsed``,
    the words without repetition, joined by one space.

    Words are what stands between the white space of ASCII. Whole texts are
    read; a null or empty text has no words and no runs. Rows with equal keys
    are treated each on its own; other columns are ignored. Tasks hold a slice
    of their documents at a time, or one document that is longer.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def result(keys: pa.Array, documents: list[list[bytes]]) -> pa.RecordBatch:
        runs = word_runs(documents)
        spans = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
        collapsed = [b" ".join(collapse(d, r)) for d, r in zip(documents, runs)]
        return pa.RecordBatch.from_arrays(
            [keys, pa.array([len(d) for d in documents], pa.int64()), pa.array(spans, pa.list_(run_type)),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["key", "n_words", "runs", "collapsed"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents: list[list[bytes]] = []
            first = n_words = 0
            for i in range(batch.num_rows):
                own = (batch.column(1)[i].as_py() or "").encode().split()
                if documents and n_words + len(own) > _SLICE_WORDS:
                    yield result(batch.column(0).slice(first, len(documents)), documents)
                    documents, first, n_words = [], i, 0
                documents.append(own)
                n_words += len(own)
            if documents:
                yield result(batch.column(0).slice(first, len(documents)), documents)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(find, f"key {kind}, n_words long, runs array<struct<start: long, length: long, "
                                 "period: long>>, collapsed string").withColumnRenamed("key", key)
