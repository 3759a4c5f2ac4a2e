"""Near copies among documents: links by the Jaccard similarity of their word
shingles, and the components that the links form.

Documents with equal shingle sets are one node. Nodes are partitioned into
groups of similar ones by their min-hashes. Of each group, the task that holds
it stores the union of its shingles: a row of the token-group matrix. How much
of a query lies in that union bounds its similarity to every member, so that
only groups which can hold a link are opened and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstmatch.session import stored
from burstmatch.operators.graph import connected_components

SHINGLE_WORDS = 5
# A link of similarity 0.8 shares none of 16 pairs of min-hashes with a
# probability of (1 - 0.8 ** 2) ** 16, less than one in ten million.
BANDS, BAND_ROWS = 16, 2
# Nodes and bytes of text that one task compares at once.
BLOCK_NODES, BLOCK_BYTES = 4000, 32 << 20
_REMEMBERED_WORDS = 250_000

_rng = np.random.default_rng(7)
_MIX = _rng.integers(1, 1 << 63, SHINGLE_WORDS + 1, np.uint64) | np.uint64(1)
_ORDERS = _rng.integers(1, 1 << 63, BANDS * BAND_ROWS, np.uint64) | np.uint64(1)
_SHIFT = np.uint64(31)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > _REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, word_hashes: _WordHashes) -> np.ndarray:
    """The sorted 64-bit hashes of the distinct shingles of a text: five words
    each, A-Z in lower case; a shorter text is one shingle, an empty one has none.
    ``word_hashes`` serves the texts of one task and goes with it."""
    words = (text or "").encode(errors="replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))
    n = len(words) - SHINGLE_WORDS + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        mixed += hashes[i:i + n] * _MIX[i]
        mixed ^= mixed >> _SHIFT
    return np.unique(mixed * _MIX[-1])


def _node(own: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(own.tobytes())


def _bands(own: np.ndarray) -> list[int]:
    """Hashes of pairs of min-hashes, one for each band."""
    least = np.full(len(_ORDERS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(own), 4096):
        np.minimum(least, (own[at:at + 4096, None] * _ORDERS).min(axis=0), out=least)
    rows = least.reshape(BANDS, BAND_ROWS)
    value = rows[:, 0] * _MIX[0] + (rows[:, 1] ^ (rows[:, 1] >> _SHIFT)) * _MIX[1]
    return (value + np.arange(BANDS, dtype=np.uint64) * _MIX[2]).astype(np.int64).tolist()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word_hashes = _WordHashes()
    for batch in batches:
        sizes, nodes, bands, lengths = [], [], [], []
        for text in batch.column(2).to_pylist():
            own = shingles(text, word_hashes)
            sizes.append(len(own))
            nodes.append(_node(own) if len(own) else None)
            bands.append(_bands(own) if len(own) else None)
            lengths.append(len(text or ""))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(lengths, pa.int64())],
            ["key", "body", "n_shingles", "node", "bands", "length"])


class _Group:
    """Shingle sets of one group, and which members are linked so far."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
        self.union, self.tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Of each set, the shingles that any other set has too.
        self.common = np.add.reduceat((counts > 1)[self.tokens], self.starts, dtype=np.int64)
        self.weight = np.add.reduceat(counts[self.tokens], self.starts, dtype=np.int64) / self.sizes
        self.component = np.arange(len(sets))
        self.percent = percent
        self.asked = np.zeros(len(sets), bool)

    def may_link(self, i: int) -> bool:
        """Whether the union holds enough of set ``i`` for any link."""
        return 100 * self.common[i] >= self.percent * self.sizes[i]

    def ask(self, i: int) -> None:
        """Compares set ``i`` with all others and joins the components of those
        that it links to."""
        self.asked[i] = True
        if not self.may_link(i):
            return
        held = np.zeros(len(self.union), bool)
        held[self.tokens[self.starts[i]:self.starts[i] + self.sizes[i]]] = True
        shared = np.add.reduceat(held[self.tokens], self.starts, dtype=np.int64)
        linked = 100 * shared >= self.percent * (self.sizes + self.sizes[i] - shared)
        joined = np.unique(self.component[linked])
        if len(joined) > 1:
            self.component[np.isin(self.component, joined)] = joined[0]

    def link(self) -> np.ndarray:
        """The component of each set. The most typical sets are asked first;
        in the end all outside the largest component have been asked, so that
        no link between two components is missed."""
        for i in np.argsort(-self.weight, kind="stable")[:8]:
            self.ask(i)
        while True:
            largest = np.bincount(self.component).argmax()
            left = np.flatnonzero((self.component != largest) & ~self.asked)
            if not len(left):
                return self.component
            for i in left[:64]:
                self.ask(i)


def _groups(nodes: DataFrame) -> DataFrame:
    """``group, block, node, key`` of the nodes to compare, from
    ``node, key, bands, length``.

    The home of a node is the most frequent of its bands, where most nodes like
    it are. Nodes that share a band but have different homes meet in the greater
    home. A large group is cut into blocks, and each node visits them all.
    """
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = stored(bands.join(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"),
                    "shared-bands")
    homes = stored(shared.groupBy("node").agg(F.max(F.struct("n", "band"))["band"].alias("home")), "homes")
    housed = shared.select("band", "node").join(homes, "node")
    guests = (housed.join(housed.select("band", F.col("home").alias("group")).distinct(), "band")
              .where(F.col("group") > F.col("home")).select("node", "group"))
    members = homes.select("node", F.col("home").alias("group")).union(guests).distinct() \
        .join(nodes.select("node", "key", "length"), "node")
    sizes = members.groupBy("group").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_NODES, F.sum("length") / BLOCK_BYTES)).cast("int").alias("blocks"),
        F.count("*").alias("n")).where("n > 1")
    # A pair of blocks is one comparison; with one block there is just that.
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    return members.join(sizes, "group").select("group", F.explode(pairs).alias("block"), "node", "key")


def _components(rows: DataFrame, percent: int) -> DataFrame:
    """``key, body, n_shingles, component_id`` of rows of ``key, body, text``."""
    kind = rows.schema["key"].dataType.simpleString()
    signed = stored(rows.mapInArrow(
        _signatures, f"key {kind}, body long, n_shingles long, node binary, bands array<long>, length long"), "shingle-sets")
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("key").alias("key"), F.first("bands").alias("bands"), F.first("length").alias("length"))

    def compare(group: pa.Table) -> pa.Table:
        found: dict[bytes, np.ndarray] = {}
        word_hashes = _WordHashes()
        for node, text in zip(group["node"].to_pylist(), group["text"].to_pylist()):
            own = shingles(text, word_hashes)
            if node not in found and len(own) and _node(own) == node:  # a key may have several texts
                found[node] = own
        names = list(found)
        links: list[tuple[bytes, bytes]] = []
        if len(names) > 1:
            component = _Group(list(found.values()), percent).link()
            first: dict[int, bytes] = {}
            links = [(name, first[c]) for name, c in zip(names, component.tolist())
                     if first.setdefault(c, name) != name]
        return pa.table({"a": pa.array([x[0] for x in links], pa.binary()),
                         "b": pa.array([x[1] for x in links], pa.binary())})

    links = (_groups(nodes).join(rows.select("key", "text"), "key").select("group", "block", "node", "text")
             .groupBy("group", "block").applyInArrow(compare, "a binary, b binary"))
    linked = connected_components(stored(links, "links"), "a", "b")
    component = F.coalesce("component", "node")
    named = nodes.select("node", "key").join(linked, "node", "left").select("node", "key", component.alias("component"))
    names = named.groupBy("component").agg(F.min("key").alias("component_id"))
    named = named.join(names, "component").select("node", "component_id")
    return signed.select("key", "body", "n_shingles", "node").join(named, "node", "left").select(
        "key", "body", "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def _rows(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``body`` tells rows of equal keys apart."""
    return docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("body"), F.col(text).alias("text"))


def near_copy_components(docs: DataFrame, percent: int = 80, text: str = "text",
                         key: str = "doc_id") -> DataFrame:
    """``key, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when their shingle sets share at least ``percent`` of
    their union. ``component_id`` is the smallest key that links lead to, the
    own one included. Null and blank texts have no shingles and link with
    nothing. Rows with equal keys are judged each by its own text; other columns
    are ignored. Components are complete, but links inside them aren't listed.
    """
    return _components(_rows(docs, text, key), percent).select(
        F.col("key").alias(key), "n_shingles", "component_id")


def drop_near_copies(docs: DataFrame, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each component of near copies: the one with
    the smallest key. Repeated rows count as copies; documents without words
    stay, as they are alike to nothing. All columns stay as they are."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("body"))
    first = _components(_rows(docs, text, key), percent).where(F.col("key").eqNullSafe(F.col("component_id"))) \
        .select(F.col("key").alias("first_key"), F.col("body").alias("first_body")).distinct()
    same = F.col("key").eqNullSafe(F.col("first_key")) & (F.col("body") == F.col("first_body"))
    return rows.join(first, same, "left_semi").dropDuplicates(["key", "body"]).select("doc.*")
