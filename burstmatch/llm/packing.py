"""Packing tokenised documents into training windows of one length.

Documents are cut at window length; what is left over of each is collected in
groups of a few hundred windows and divided by Karmarkar-Karp differencing:
partial partitions are merged so that the fullest windows of one meet the
emptiest of the other, the pair with the largest imbalances first. That gives
near-equal windows. If one still exceeds the capacity, the group is divided
anew into one window more.

Every task packs the documents that it reads, so nothing is shuffled and a lost
task is repeated alone with the same result.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstmatch.llm.byte_tokens import byte_tokenizer

# Sequence numbers of one task; the task's number stands above them.
_TASK_SHIFT = 40


def difference(sizes: Sequence[int], windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Divides ``sizes`` among ``windows``: the window of each size, and the
    sum of each window. Karmarkar-Karp differencing with ``windows`` parts."""
    n = len(sizes)
    joined = np.arange(n)  # an item's part leads to the part that took it in
    agenda: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    for i, size in enumerate(sizes):
        sums, parts = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], parts[0] = size, i
        agenda.append((-int(size), i, sums, parts))
    heapq.heapify(agenda)
    serial = n
    while len(agenda) > 1:
        _, _, sums, parts = heapq.heappop(agenda)
        _, _, other_sums, other_parts = heapq.heappop(agenda)
        sums, other_parts = sums + other_sums[::-1], other_parts[::-1]
        both = (parts >= 0) & (other_parts >= 0)
        joined[other_parts[both]] = parts[both]
        parts = np.where(parts >= 0, parts, other_parts)
        order = np.argsort(-sums, kind="stable")
        sums, parts = sums[order], parts[order]
        heapq.heappush(agenda, (-int(sums[0] - sums[-1]), serial, sums, parts))
        serial += 1
    _, _, sums, parts = agenda[0]
    while not np.array_equal(joined, joined[joined]):
        joined = joined[joined]
    window_of = np.full(n, -1)
    window_of[parts[parts >= 0]] = np.flatnonzero(parts >= 0)
    return window_of[joined], sums


def divide(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """The window of each size, no window above ``capacity``: the fewest that
    could hold all, then one more as long as the fullest is too full."""
    windows = max(1, -(-int(sum(sizes)) // capacity))
    while True:
        window_of, sums = difference(sizes, windows)
        if sums[0] <= capacity:
            return window_of
        windows += 1


class _Packer:
    """Cuts and packs one task's documents."""

    COLUMNS = ("key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")

    def __init__(self, first_sequence: int, capacity: int, group: int, largest: int, with_ids: bool):
        self.next_sequence, self.capacity = first_sequence, capacity
        # A little room in every window, so that the fullest one fits.
        self.group_tokens = group * (capacity - max(1, capacity // 256))
        self.largest, self.with_ids = largest, with_ids
        self.waiting: list[tuple] = []
        self.waiting_tokens = 0
        self.out: list[tuple] = []

    def _piece(self, key, ids: bytes, start: int, length: int) -> tuple:
        own = ids[4 * start:4 * (start + length)]
        return key, start, length, zlib.crc32(own), len(ids) // 4, own if self.with_ids else None

    def _place(self, piece: tuple, sequence: int, offset: int) -> None:
        self.out.append((*piece[:5], sequence, offset, piece[5]))

    def add(self, key, ids: bytes) -> None:
        start, end = 0, len(ids) // 4
        while end - start >= self.capacity:
            self._place(self._piece(key, ids, start, self.capacity), self.next_sequence, 0)
            self.next_sequence += 1
            start += self.capacity
        while start < end:
            length = min(self.largest, end - start, self.group_tokens - self.waiting_tokens)
            self.waiting.append(self._piece(key, ids, start, length))
            self.waiting_tokens += length
            start += length
            if self.waiting_tokens == self.group_tokens:
                self.pack()

    def pack(self) -> None:
        """Packs the pieces that wait."""
        if self.waiting:
            windows = divide([p[2] for p in self.waiting], self.capacity)
            _, windows = np.unique(windows, return_inverse=True)
            filled = [0] * (int(windows.max()) + 1)
            for piece, window in zip(self.waiting, windows.tolist()):
                self._place(piece, self.next_sequence + window, filled[window])
                filled[window] += piece[2]
            self.next_sequence += len(filled)
        self.waiting, self.waiting_tokens = [], 0

    def take(self) -> list[tuple]:
        out, self.out = self.out, []
        return out


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0,
                   text: str = "text", key: str = "doc_id", group: int = 256,
                   largest_piece: int | None = None, with_ids: bool = True) -> DataFrame:
    """Packs the tokens of every row of ``docs`` into sequences.

    One row per piece: ``key, start`` (tokens of its document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian unsigned 32-bit
    numbers), ``doc_tokens`` (of its whole document), ``sequence_id, offset``
    (its place there) and, unless ``with_ids`` is off, ``ids`` as those bytes.
    Each document ends with ``end_id``; a null or empty text is only that. Rows
    with equal keys are packed each on its own; other columns are ignored.

    What is left of a document after its full windows is cut into pieces of at
    most ``largest_piece`` tokens (a quarter of the capacity if not given):
    smaller pieces leave less padding but cut more. ``group`` windows are
    divided at a time, which bounds a task's memory. ``tokenizer_file`` must be
    readable on every executor.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_field = rows.schema["key"]
    end = int(end_id).to_bytes(4, "little")
    largest = largest_piece or max(1, capacity // 4)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_tokenizer(tokenizer_file)
        packer = _Packer(TaskContext.get().partitionId() << _TASK_SHIFT, capacity, group, largest,
                         with_ids)
        key_type = pa.int64()

        def rows_out() -> Iterator[pa.RecordBatch]:
            if placed := packer.take():
                columns = list(zip(*placed))
                types = [key_type, *[pa.int64()] * 6, pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], list(_Packer.COLUMNS))

        for batch in batches:
            key_type = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for k, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    packer.add(k, encoder.ids(t).astype("<u4").tobytes() + end)
                yield from rows_out()
        packer.pack()
        yield from rows_out()

    out = rows.mapInArrow(run, f"key {key_field.dataType.simpleString()}, start long, length long, "
                               "ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")
    return (out if with_ids else out.drop("ids")).withColumnRenamed("key", key)
