"""Which tokens of one tokenizer correspond to which of another.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte,
they are linked, and these places cut both sequences into groups of equal text.
The common ends are found by galloping: each end in the shorter list is sought
in the longer one from the last place on, in steps that double, then by binary
search between the last two steps.

How often two ids are linked is counted over all documents. Few pairs of ids make
up most links; the counts of those, at most ``FREQUENT`` pairs, go to every task.
The links of all other pairs are joined with their counts: no such pair has more
than one link in ``FREQUENT``, so no key of that join is hot.
"""

from __future__ import annotations

import functools
import hashlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstmatch.llm.byte_tokens import byte_tokenizer
from burstmatch.session import job_folder

FREQUENT = 100_000
_TASK_SHIFT = 40  # row numbers of one task; the task's number stands above them
_DISTINCT = 1 << 20  # pairs of ids counted in a task before it passes them on


def common_ends(shorter: Sequence[int], longer: Sequence[int]) -> tuple[list[int], list[int]]:
    """The places of the values that two ascending lists share, in each list."""
    here, there = [], []
    low, n = 0, len(longer)
    for i, end in enumerate(shorter):
        high, step = low, 1
        while high < n and longer[high] < end:
            low = high + 1
            high += step
            step *= 2
        if low < high:
            low = bisect_left(longer, end, low, min(high, n))
        if low < n and longer[low] == end:
            here.append(i)
            there.append(low)
            low += 1
    return here, there


class PieceTokenizer:
    """Ids of a SentencePiece file, and the bytes that each stands for."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        self.library = SentencePieceProcessor(model_file=model_file)
        self.size = self.library.get_piece_size()
        self.entries = [bytes([int(piece[3:5], 16)]) if self.library.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(self.size) for piece in [self.library.id_to_piece(i)]]


def _as_text(size: int, last: str) -> np.ndarray:
    """Each id in decimal with a comma, then each with ``last``; as bytes, padded with 0."""
    rows = [f"{i}{mark}".encode() for mark in (",", last) for i in range(size)]
    return np.array(rows).view(np.uint8).reshape(len(rows), -1)


class TokenPairs:
    """Aligns the tokens of a byte-level and a SentencePiece tokenizer."""

    def __init__(self, byte_file: str, piece_file: str):
        self.bytes_, self.pieces = byte_tokenizer(byte_file), PieceTokenizer(piece_file)
        self.byte_sizes = np.array([len(self.bytes_.entries.get(i, b"")) for i in range(self.bytes_.size)])
        self.piece_sizes = np.array([len(e) for e in self.pieces.entries])
        texts = _as_text(self.bytes_.size, "|"), _as_text(self.pieces.size, ";")
        width = max(t.shape[1] for t in texts)
        self.texts = np.concatenate([np.pad(t, ((0, 0), (0, width - t.shape[1]))) for t in texts])

    def align(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of both tokenizers for a space and ``text``, and the places
        in each where tokens of both end. All are empty without a text, and if
        the pieces don't spell it, as with characters that they replace."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none, none, none
        pieces = self.pieces.library.encode(text)
        if b"".join(map(self.pieces.entries.__getitem__, pieces)) != b" " + text.encode():
            return none, none, none, none
        a, b = self.bytes_.ids(" " + text, special=False).astype(np.int64), np.array(pieces, np.int64)
        a_ends, b_ends = np.cumsum(self.byte_sizes[a]).tolist(), np.cumsum(self.piece_sizes[b]).tolist()
        if len(a) <= len(b):
            a_at, b_at = common_ends(a_ends, b_ends)
        else:
            b_at, a_at = common_ends(b_ends, a_ends)
        return a, b, np.array(a_at, np.int64), np.array(b_at, np.int64)

    def groups(self, a: np.ndarray, b: np.ndarray, a_at: np.ndarray, b_at: np.ndarray) -> bytes:
        """The groups as text: ``a1,a2|b1;a3|b2,b3``, ids in decimal."""
        if not len(a_at):
            return b""
        # A group's ranges of tokens, from the distance to the last common end.
        a_sizes, b_sizes = np.diff(a_at, prepend=-1), np.diff(b_at, prepend=-1)
        row = np.empty(len(a) + len(b), np.int64)
        a_row, b_row = a.copy(), b + 2 * self.bytes_.size
        a_row[a_at] += self.bytes_.size
        b_row[b_at] += self.pieces.size
        row[np.arange(len(a)) + np.repeat(b_at - b_sizes + 1, a_sizes)] = a_row
        row[np.arange(len(b)) + np.repeat(a_at + 1, b_sizes)] = b_row
        text = self.texts[row].ravel()
        return text[text != 0].tobytes()[:-1]


@functools.lru_cache(maxsize=1)
def token_pairs(byte_file: str, piece_file: str) -> TokenPairs:
    """The two tokenizers, loaded once in each worker."""
    return TokenPairs(byte_file, piece_file)


def _flat(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All pairs in a column of lists, and the row of each."""
    sizes = np.diff(links.offsets.to_numpy())
    return links.flatten().to_numpy(), np.repeat(np.arange(len(links)), sizes)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each pair of ids in a task with its number of links; a pair comes again
    once the task has met very many others."""
    pairs, links = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], ["pair", "links"])

    for batch in batches:
        own, times = np.unique(_flat(batch.column(0))[0], return_counts=True)
        merged, place = np.unique(np.concatenate([pairs, own]), return_inverse=True)
        sums = np.zeros(len(merged), np.int64)
        np.add.at(sums, place, np.concatenate([links, times]))
        pairs, links = merged, sums
        if len(pairs) > _DISTINCT:
            yield counted()
            pairs, links = pairs[:0], links[:0]
    yield counted()


def link_tokens(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text", key: str = "doc_id",
                with_groups: bool = True) -> DataFrame:
    """One row per row of ``docs``: ``key``; ``n_a`` and ``n_b``, the tokens of
    the byte-level and of the SentencePiece tokenizer; ``n_groups`` and
    ``n_links``; ``n_best``, the links whose pair of ids is linked most often
    over all documents among the pairs with its second id, ties included;
    ``count_sum``, the sum of the pair's count over all links; ``groups_sha256``
    and, unless ``with_groups`` is off, ``groups``.

    The byte-level tokenizer gets a space before the text, which the other adds
    itself. Whole texts are read. A null or empty text, and one that the pieces
    don't spell, has no tokens: all numbers are 0, both texts ''. Rows with
    equal keys are treated each on its own; other columns are ignored. Both
    files must be readable on every executor.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = (f"row long, key {rows.schema['key'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
              "groups_sha256 string, groups string, links array<long>")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_pairs(byte_file, piece_file)
        row = TaskContext.get().partitionId() << _TASK_SHIFT
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                out = []
                for t in part.column(1):
                    a, b, a_at, b_at = tokens.align(t.as_py())
                    groups = tokens.groups(a, b, a_at, b_at)
                    out.append((len(a), len(b), len(a_at), hashlib.sha256(groups).hexdigest() if groups else "",
                                groups.decode() if with_groups else None, a[a_at] * tokens.pieces.size + b[b_at]))
                *numbers, digests, groups, links = zip(*out)
                offsets = np.cumsum([0, *map(len, links)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(out))), part.column(0), *(pa.array(c, pa.int64()) for c in numbers),
                     pa.array(digests, pa.string()), pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(links)))],
                    ["row", "key", "n_a", "n_b", "n_groups", "groups_sha256", "groups", "links"])
                row += len(out)

    path = job_folder(spark, "token_links")
    rows.mapInArrow(align, schema).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.schema(schema).parquet(path)

    n_pieces = PieceTokenizer(piece_file).size
    counts_path = job_folder(spark, "token_pair_counts")
    (aligned.select("links").mapInArrow(_count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
     .withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy(F.col("pair") % n_pieces)))
     .write.parquet(counts_path))
    counts = spark.read.schema("pair long, links long, best boolean").parquet(counts_path)
    total = counts.agg(F.sum("links")).first()[0] or 0
    often = F.col("links") * FREQUENT > total
    frequent = np.array([tuple(r) for r in counts.where(often).orderBy("pair").collect()], np.int64).reshape(-1, 3)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row's sums over frequent pairs, under a key that no pair has, and
        its other pairs with their number of links."""
        pairs, links, best = (np.append(c, [-1]) for c in frequent.T)
        for batch in batches:
            own, place = _flat(batch.column(1))
            at = np.searchsorted(pairs[:-1], own)
            known = pairs[at] == own
            row = batch.column(0).to_numpy()
            sums = [np.zeros(len(row), np.int64) for _ in range(2)]
            for column, values in zip(sums, (best, links)):
                np.add.at(column, place[known], values[at[known]])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (row, -1 - row, *sums)], ["row", "pair", "best", "links"])
            rare, times = np.unique(np.column_stack([row[place[~known]], own[~known]]), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (rare[:, 0], rare[:, 1], times, times)],
                                             ["row", "pair", "best", "links"])

    parts = aligned.select("row", "links").mapInArrow(add_up, "row long, pair long, best long, links long")
    others = counts.where(~often).select("pair", F.col("links").alias("count"), F.col("best").cast("long").alias("is_best"))
    sums = parts.join(others, "pair", "left").groupBy("row").agg(
        F.sum(F.col("best") * F.coalesce("is_best", F.lit(1))).alias("n_best"),
        F.sum(F.col("links") * F.coalesce("count", F.lit(1))).alias("count_sum"))
    return aligned.join(sums, "row").select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
        "groups_sha256", *(["groups"] if with_groups else []))
