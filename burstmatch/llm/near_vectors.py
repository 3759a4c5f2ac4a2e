"""Near duplicates among embeddings, by product quantisation.

Coarse centroids divide the vectors into inverted lists; centroids whose vectors
mostly link with each other share one, so that a large group of near copies isn't
scattered. What the centre of a list leaves of a vector is stored as one code for
each subspace. A query probes the nearest lists: sums of table look-ups give its
distance to every coded vector there, and only those that could be close enough
are compared exactly.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstmatch.session import stored
from burstmatch.operators.graph import connected_components

# Vectors that the centroids and codes are fitted on, at most.
TRAINING_VECTORS = 20_000
# Aimed size of an inverted list, and the most lists.
LIST_VECTORS, MOST_LISTS = 500, 4096
# Vectors and queries of a list that one task compares.
BLOCK = 4096
# Two centroids share a list if this share of their sampled vectors' pairs link.
SHARED_LIST_LINKS = 0.1
_SUBSPACES, _CODES = 8, 256


def _nearest(points: np.ndarray, centres: np.ndarray, n: int = 1, starts: np.ndarray | None = None) -> np.ndarray:
    """The ``n`` nearest centres of each point, nearest first; with ``starts``,
    the nearest runs of centres that begin there."""
    out = []
    for at in range(0, len(points), 4096):
        far = (centres ** 2).sum(1) - 2 * points[at:at + 4096] @ centres.T
        if starts is not None:
            far = np.minimum.reduceat(far, starts, axis=1)
        some = np.argpartition(far, n - 1, axis=1)[:, :n]
        out.append(np.take_along_axis(some, np.take_along_axis(far, some, 1).argsort(1, kind="stable"), 1))
    return np.concatenate(out) if out else np.empty((0, n), np.int64)


def _k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.random.default_rng(5).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        own = _nearest(points, centres)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _linked(sample: np.ndarray, own: np.ndarray, threshold: float) -> np.ndarray:
    """A number for each centroid, equal for those that belong in one list.

    Judged by the sampled unit vectors, whose centroids ``own`` names: centroids
    are close to each other wherever vectors share a direction, linked or not.
    """
    sizes = np.bincount(own)
    order, ends = own.argsort(kind="stable"), sizes.cumsum()
    numbers = np.full(len(sizes), -1)
    for first in range(len(sizes)):
        if numbers[first] < 0:
            numbers[first] = number = numbers.max() + 1
            reached = [first]
            while reached:
                c = reached.pop()
                links = np.zeros(len(sample))
                for member in np.array_split(order[ends[c] - sizes[c]:ends[c]], sizes[c] // 256 + 1):
                    links += (sample @ sample[member].T >= threshold).sum(1)
                between = np.bincount(own, links, len(sizes))
                new = np.flatnonzero((numbers < 0) & (between > 0) & (between >= SHARED_LIST_LINKS * sizes[c] * sizes))
                numbers[new] = number
                reached += new.tolist()
    return numbers


@dataclasses.dataclass(frozen=True)
class Quantiser:
    """``centroids`` lie in the order of their lists, which begin at ``starts``
    and have their middle in ``centres``."""

    centroids: np.ndarray
    starts: np.ndarray
    centres: np.ndarray
    codebooks: list[np.ndarray]
    bounds: list[int]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, threshold: float) -> Quantiser:
        centroids = _k_means(sample, min(lists, len(sample)))
        used, own = np.unique(_nearest(sample, centroids)[:, 0], return_inverse=True)
        centroids, numbers = centroids[used], _linked(sample, own, threshold)
        centroids = centroids[numbers.argsort(kind="stable")]
        sizes = np.bincount(numbers)
        starts = sizes.cumsum() - sizes
        centres = np.add.reduceat(centroids, starts) / sizes[:, None]
        rest = sample - centres[_nearest(sample, centroids, 1, starts)[:, 0]]
        bounds = np.linspace(0, sample.shape[1], min(_SUBSPACES, sample.shape[1]) + 1).astype(int).tolist()
        books = [_k_means(rest[:, a:b], min(_CODES, len(rest))) for a, b in zip(bounds, bounds[1:])]
        return cls(centroids, starts, centres, books, bounds)

    def nearest_lists(self, points: np.ndarray, n: int) -> np.ndarray:
        return _nearest(points, self.centroids, n, self.starts)

    def encode(self, points: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of what the centres leave, and how far off the codes are."""
        rest = points - self.centres[home]
        codes = np.empty((len(points), len(self.codebooks)), np.uint8)
        off = np.zeros(len(points))
        for i, (book, a, b) in enumerate(zip(self.codebooks, self.bounds, self.bounds[1:])):
            codes[:, i] = _nearest(rest[:, a:b], book)[:, 0]
            off += ((rest[:, a:b] - book[codes[:, i]]) ** 2).sum(1)
        return codes, np.sqrt(off)

    def distances(self, query: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Distances of a query to coded vectors of one list."""
        rest, total = query - self.centres[home], np.zeros(len(codes))
        for i, (book, a, b) in enumerate(zip(self.codebooks, self.bounds, self.bounds[1:])):
            total += ((book - rest[a:b]) ** 2).sum(1)[codes[:, i]]
        return np.sqrt(total)


def _units(column: pa.Array) -> np.ndarray:
    points = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return points / np.linalg.norm(points / np.abs(points).max(1, keepdims=True), axis=1, keepdims=True) \
        / np.abs(points).max(1, keepdims=True)


def _links(nodes: DataFrame, n_nodes: int, threshold: float, probes: int) -> DataFrame:
    """``node, links, to`` of distinct vectors of one length: rows with how many
    other rows a node links with, and rows with a node of the same component."""
    sample = nodes.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(TRAINING_VECTORS).toArrow()
    lists = min(MOST_LISTS, max(1, n_nodes // LIST_VECTORS))
    quantiser = Quantiser.fit(_units(sample["vector"].combine_chunks()), lists, threshold)
    probes = min(probes, len(quantiser.centres))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _units(batch.column(0))
                near = quantiser.nearest_lists(points, probes)
                codes, off = quantiser.encode(points, near[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1), batch.column(2), batch.column(0),
                     pa.array(near.tolist(), pa.list_(pa.int32())),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(off, pa.float64())],
                    ["node", "n", "vector", "near", "codes", "off"])

    indexed = stored(nodes.select("vector", "node", "n").mapInArrow(
        index, "node long, n long, vector array<double>, near array<int>, codes binary, off double"), "inverted-lists")
    asked = indexed.select("*", F.explode("near").alias("list"))
    homes = indexed.withColumn("list", F.get("near", F.lit(0)))
    # Large lists are cut into blocks of vectors and of queries. There are at most
    # MOST_LISTS sizes, so they go to every task.
    sizes = homes.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).join(
        asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks")), "list")

    def in_blocks(side: DataFrame, own: str, other: str) -> DataFrame:
        number = F.pmod(F.xxhash64("node"), F.col(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return side.join(F.broadcast(sizes), "list").withColumn(own[:-1], number).withColumn(other[:-1], every) \
            .withColumn("query", F.lit(own == "query_blocks")) \
            .select("list", "block", "query_block", "query", *indexed.columns)

    tasks = in_blocks(homes, "blocks", "query_blocks").union(in_blocks(asked, "query_blocks", "blocks"))

    def compare(group: pa.Table) -> pa.Table:
        is_query = group["query"].to_numpy()
        members, queries = group.filter(pa.array(~is_query)), group.filter(pa.array(is_query))
        if not members.num_rows or not queries.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("node", "links", "to")})
        home = group["list"][0].as_py()
        points, asking = (_units(t["vector"].combine_chunks()) for t in (members, queries))
        codes = np.frombuffer(b"".join(members["codes"].to_pylist()), np.uint8).reshape(len(points), -1)
        reach = math.sqrt(2 - 2 * threshold) + members["off"].to_numpy() + 1e-9
        node, n = members["node"].to_numpy(), members["n"].to_numpy()
        near = np.array(members["near"].to_pylist())
        asker = queries["node"].to_numpy()
        found, back = np.zeros(len(asking), np.int64), np.zeros(len(points), np.int64)
        # Positions of members: one for each component, and one that each query links with.
        component, partner = np.arange(len(points)), np.full(len(asking), -1)
        for i, (q, own_n, own_near) in enumerate(zip(asking, queries["n"].to_pylist(), queries["near"].to_pylist())):
            close = np.flatnonzero(quantiser.distances(q, home, codes) <= reach)
            # Picking rows out costs more than comparing some too many.
            cosines = (points @ q)[close] if 4 * len(close) > len(points) else points[close] @ q
            close = close[(cosines >= threshold) & (node[close] != asker[i])]
            if not len(close):
                continue
            found[i], partner[i] = n[close].sum(), close[0]
            if own_near[0] != home:
                # Those that don't probe the query's list can't find it themselves.
                back[close[~(near[close] == own_near[0]).any(axis=1)]] += own_n
            joined = component[close]
            if (joined != joined[0]).any():
                component[np.isin(component, joined)] = joined.min()
        asks = partner >= 0
        pairs = np.concatenate((np.stack((node, node[component]), 1),
                                np.stack((asker[asks], node[component[partner[asks]]]), 1)))
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        counted = np.concatenate((asker[asks], node[back > 0]))
        nothing = pa.nulls(len(pairs), pa.int64()), pa.nulls(len(counted), pa.int64())
        return pa.table({"node": np.concatenate((counted, pairs[:, 0])),
                         "links": pa.chunked_array([pa.array(np.concatenate((found[asks], back[back > 0]))), nothing[0]]),
                         "to": pa.chunked_array([nothing[1], pa.array(pairs[:, 1])])})

    return stored(tasks.groupBy("list", "block", "query_block").applyInArrow(
        compare, "node long, links long, to long"), "vector-links")


def near_vector_components(vectors: DataFrame, threshold: float = 0.9, probes: int = 8,
                           vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors link when their cosine, in double precision, is at least
    ``threshold``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest key that links lead to, and ``kept`` tells
    whether that is the own one. Every link returned is exact; links are missed
    only between vectors none of which has the other's list among its
    ``probes``. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing. Vectors of different lengths don't link; each
    length has an index of its own. Equal vectors are compared once. The
    centroids and codes are fitted on at most 20,000 vectors of a length, chosen
    by hash; all vectors are indexed.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))) \
        & F.exists("vector", lambda x: x != 0)
    rows = stored(rows.withColumn("vector", F.when(sound, F.col("vector"))), "sound-vectors")
    nodes = stored(rows.where("vector is not null").groupBy("vector").agg(
        F.min("key").alias("key"), F.count("*").alias("n"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    found = nodes.select("node", F.lit(None).cast("long").alias("links"), F.lit(None).cast("long").alias("to")).limit(0)
    lengths = nodes.groupBy(F.size("vector").alias("length")).count().where("count > 1").orderBy("length")
    for length, n_nodes in lengths.collect():
        found = found.union(_links(nodes.where(F.size("vector") == length), n_nodes, threshold, probes))
    component = connected_components(found.where("to is not null"), "node", "to")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(component, "node", "left").join(counts, "node", "left").select(
        "vector", "key", F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    names = named.groupBy("component").agg(F.min("key").alias("component_id"))
    named = named.join(names, "component").select("vector", "n_links", "component_id")
    return rows.join(named, "vector", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce(F.col("key") == F.col("component_id"), F.lit(True)).alias("kept"))
