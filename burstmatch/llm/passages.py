"""Removal of passages that occur in an earlier document.

Every window of words has an anchor: the run of words in it with the smallest
hash. Equal windows have equal anchors, so only windows whose anchor occurs
again have to be compared. Stretches of text around such anchors are gathered
in shards. Each shard builds a compressed FM-index of its stretches and streams
them against it by backward search.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstmatch.session import stored
from burstmatch.llm.wavelet import PassageIndex

WINDOW = 50
_ANCHOR_WORDS = 20
# Stretches of text that one shard holds, about 70 words each.
SHARD_STRETCHES = 20_000
WHITE_SPACE = r"[\x20\x09-\x0D]+"
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_rng = np.random.default_rng(11)
_MIX = _rng.integers(1, 1 << 63, 4, np.uint64) | np.uint64(1)
_SHIFT = np.uint64(29)
_STRETCH = "anchor long, stretch long, first int, windows int"


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words of a text, unchanged."""
    words = (text or "").encode(errors="replace").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def anchors(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of a text grouped by their anchors: hash of the anchor, first
    window and number of windows of each group, in order."""
    n = len(words) - WINDOW + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    # Hashes of runs of 1, 2, 4, 8, 16 words give those of 20 words.
    runs, four, width = words * _MIX[0], words, 1
    while width < 16:
        runs = runs[:-width] * _MIX[1] + (runs[width:] ^ (runs[width:] >> _SHIFT))
        width *= 2
        if width == 4:
            four = runs
    runs = runs[:len(runs) - 4] * _MIX[2] + four[16:16 + len(runs) - 4] * _MIX[3]
    runs ^= runs >> _SHIFT
    runs = runs * _MIX[1]
    # The position of the smallest run of each window, leftmost of equals.
    per_window = WINDOW - _ANCHOR_WORDS + 1
    at = np.arange(n) + np.lib.stride_tricks.sliding_window_view(runs, per_window).argmin(axis=1)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    return runs[at[first]].view(np.int64), first, np.diff(np.append(first, n))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, body`` and one row per anchor group from ``key, body, text``."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for row, text in enumerate(part.column(2).to_pylist()):
                words = word_hashes(text)
                anchor, first, windows = anchors(words)
                whole = words.tobytes()
                stretch = [xxhash.xxh3_64_intdigest(whole[8 * a:8 * (a + n + WINDOW - 1)])
                           for a, n in zip(first.tolist(), windows.tolist())]
                for column, values in zip(columns, (np.full(len(anchor), row), anchor,
                                                    np.array(stretch, np.uint64).view(np.int64), first, windows)):
                    column.append(values)
            row, anchor, stretch, first, windows = map(np.concatenate, columns)
            row = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(row), part.column(1).take(row), pa.array(anchor, pa.int64()),
                 pa.array(stretch, pa.int64()), pa.array(first, pa.int32()), pa.array(windows, pa.int32())],
                ["key", "body", "anchor", "stretch", "first", "windows"])


def _words_of_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the word hashes to stretches listed by document."""
    for batch in batches:
        for row in range(batch.num_rows):
            part = batch.slice(row, 1)
            whole = word_hashes(part.column(2)[0].as_py()).tobytes()
            listed = part.column(3).flatten()
            first, windows = listed.field("first").to_numpy(), listed.field("windows").to_numpy()
            words = [whole[8 * a:8 * (a + n + WINDOW - 1)] for a, n in zip(first.tolist(), windows.tolist())]
            same = pa.array(np.zeros(len(words), np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(same), part.column(1).take(same), listed.field("shard"),
                 listed.field("blocks"), listed.field("first"), pa.array(words, pa.binary())],
                ["key", "body", "shard", "blocks", "first", "words"])


def find_earlier(words: list[np.ndarray], order: np.ndarray, indexed: np.ndarray) -> list[np.ndarray]:
    """For each passage, which of its windows also occur in an ``indexed``
    passage of smaller ``order``."""
    lengths = np.array([len(w) for w in words])
    known, text = np.unique(np.concatenate(words), return_inverse=True)
    passages = np.split(text, np.cumsum(lengths)[:-1])
    chosen = np.flatnonzero(indexed)
    index = PassageIndex([passages[i] for i in chosen], len(known))
    order_of_suffix = order[chosen][index.passage]
    windows = lengths - WINDOW + 1
    owner = np.repeat(np.arange(len(words)), windows)
    starts = np.arange(len(owner)) + np.repeat((WINDOW - 1) * np.arange(len(words)), windows)
    earlier = np.zeros(len(owner), bool)
    for own in (True, False):  # an indexed passage also finds itself
        asked = np.flatnonzero(indexed[owner] == own)
        found, low, high = index.search(text, starts[asked] + WINDOW, WINDOW, 2 if own else 1)
        if len(found):
            # Ranges of equal length are the same or apart: one minimum each.
            lows, which = np.unique(low, return_inverse=True)
            highs = np.empty(len(lows), np.int64)
            highs[which] = high
            bounds = np.column_stack((lows, highs)).ravel()
            least = np.minimum.reduceat(np.append(order_of_suffix, order_of_suffix[-1]), bounds)[::2]
            earlier[asked[found]] = least[which] < order[owner[asked[found]]]
    return np.split(earlier, np.cumsum(windows)[:-1])


def _spans(earlier: np.ndarray) -> list[tuple[int, int]]:
    """The ranges of words that the marked windows cover."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], earlier.view(np.int8), [0]))))
    return [(int(a), int(b) + WINDOW - 1) for a, b in zip(edges[::2], edges[1::2])]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``key, body, start, stop``: ranges of words covered by windows that occur
    in a document with a smaller key, from ``key, body, text``. ``body`` tells
    rows of equal keys apart. Ranges may overlap."""
    docs = docs.where(F.col("key").isNotNull() & F.col("text").isNotNull())
    kind = docs.schema["key"].dataType.simpleString()
    rows = stored(docs.mapInArrow(_stretches, f"key {kind}, body long, {_STRETCH}"), "text-anchors")
    stretches = rows.groupBy("anchor", "stretch").agg(F.min("key").alias("first_key"), F.count("*").alias("n"))
    shared = stretches.groupBy("anchor").agg(F.count("*").alias("n_stretches"), F.sum("n").alias("n_rows")) \
        .where("n_rows > 1")
    found = stored(rows.join(shared, "anchor").join(stretches.select("anchor", "stretch", "first_key"),
                                                    ["anchor", "stretch"]), "shared-anchors")
    # A stretch that an earlier document has too is repeated as a whole.
    whole = found.where("key > first_key").select(
        "key", "body", F.col("first").alias("start"), (F.col("first") + F.col("windows") + WINDOW - 1).alias("stop"))

    # The first document of a stretch may share a part of it with other stretches.
    partly = found.where("key = first_key and n_stretches > 1")
    shards = max(1, partly.count() // SHARD_STRETCHES)
    blocks = F.ceil(F.col("n_stretches") / SHARD_STRETCHES).cast("int")
    listed = partly.groupBy("key", "body").agg(F.collect_list(F.struct(
        F.when(blocks > 1, F.col("anchor")).otherwise(F.pmod(F.xxhash64("anchor"), F.lit(shards))).alias("shard"),
        blocks.alias("blocks"), "first", "windows")).alias("listed"))
    words = docs.join(listed, ["key", "body"]).select("key", "body", "text", "listed").mapInArrow(
        _words_of_stretches, f"key {kind}, body long, shard long, blocks int, first int, words binary")
    # A very common anchor has several blocks; each stretch is indexed in one
    # of them and searched in all.
    home = F.pmod(F.xxhash64("key", "first"), F.col("blocks"))
    sharded = words.withColumn("home", home).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def search(shard: pa.Table) -> pa.Table:
        keys = shard["key"].combine_chunks()
        order = keys.rank("min") if hasattr(keys, "rank") else pa.compute.rank(keys, tiebreaker="min")
        indexed = np.array([h == b for h, b in zip(shard["home"].to_pylist(), shard["block"].to_pylist())])
        out: list[tuple[int, int, int]] = []
        if indexed.any():
            words = [np.frombuffer(w, np.uint64) for w in shard["words"].to_pylist()]
            first = shard["first"].to_pylist()
            for i, earlier in enumerate(find_earlier(words, order.to_numpy().astype(np.int64), indexed)):
                out += [(i, first[i] + a, first[i] + b) for a, b in _spans(earlier)]
        row = pa.array([x[0] for x in out], pa.int64())
        return pa.table({"key": keys.take(row), "body": shard["body"].combine_chunks().take(row),
                         "start": pa.array([x[1] for x in out], pa.int32()),
                         "stop": pa.array([x[2] for x in out], pa.int32())})

    parts = sharded.groupBy("shard", "block").applyInArrow(search, f"key {kind}, body long, start int, stop int")
    return whole.union(parts)


def cut_words(text: str, spans: list[int]) -> tuple[str, int, int]:
    """``text`` without the words in ``spans`` (start, stop, start, ...), how many
    words it had, and how many were cut. White space around the rest stays."""
    data = text.encode(errors="replace")
    if not len(spans):
        return text, len(data.split()), 0
    places = [m.span() for m in _WORD.finditer(data)]
    cut = np.zeros(len(places) + 1, np.int64)
    np.add.at(cut, spans[0::2], 1)
    np.add.at(cut, spans[1::2], -1)
    gone = np.cumsum(cut)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.view(np.int8), [0])))).tolist()
    parts, at = [], 0
    for a, b in zip(edges[::2], edges[1::2]):
        parts.append(data[at:places[a][0]])
        at = places[b][0] if b < len(places) else len(data)
    parts.append(data[at:])
    return b"".join(parts).decode(), len(places), int(gone.sum())


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the words covered by any 50 consecutive words that also
    occur in a document with a smaller key; adds ``n_words`` (before) and
    ``n_words_removed``.

    Windows are judged on the input, not on what is left. Words are separated
    by ASCII white space and compared unchanged. Null texts stay null and have
    no words; documents without a key are left as they are. Rows with equal keys
    don't count as earlier than each other. Other columns stay as they are.
    """
    added = ("n_words", "n_words_removed")
    body = F.xxhash64(F.col(text))
    spans = stored(
        repeated_spans(docs.select(F.col(key).alias("key"), body.alias("body"), F.col(text).alias("text")))
        .groupBy("key", "body").agg(F.flatten(F.collect_list(F.array("start", "stop"))).alias("spans")),
        "repeated-spans")

    @F.pandas_udf("text string, n_words long, n_words_removed long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        done = [(None, 0, 0) if t is None else cut_words(t, () if s is None else s) for t, s in zip(texts, spans)]
        return pd.DataFrame(done, columns=["text", *added])

    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("key"), body.alias("body")) \
        .join(spans, ["key", "body"], "left").select("doc", cut(F.col("doc")[text], F.col("spans")).alias("cut"))
    return rows.select(*[(F.col("cut.text") if c == text else F.col("doc")[c]).alias(c)
                         for c in docs.columns if c not in added], *[F.col("cut")[c].alias(c) for c in added])
