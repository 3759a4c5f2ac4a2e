"""Approximate operators for very large networks.

``approx_active_elements`` counts distinct elements per bucket with
HyperLogLog++ sketches, which merge on the map side in fixed memory.

``approx_pair_join`` replaces the prefix join by MinHash banding (locality
sensitive hashing; Broder 1997, Indyk and Motwani 1998). Each signature gets
``bands * rows`` min-hashes computed with built-in expressions; a band key is
the hash of ``rows`` of them, and signatures meet only on equal band keys.
Two sets of Jaccard similarity s meet in some band with probability
``1 - (1 - s**rows)**bands``: with the defaults (2 rows, 14 bands) 0.914 at
s = 0.4 and 0.998 at s = 0.6. Band keys are far more selective than single
onset buckets, so storm buckets no longer produce candidates. Every candidate
is then scored exactly, so no false pair or wrong score is returned; pairs
are only ever missed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstmatch.layout import SCORE_CUT
from burstmatch.operators.similarity import GATE, gate_holds


def approx_active_elements(bucketed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``bucket, elements``: approximate distinct element keys per bucket."""
    return bucketed.groupBy("bucket").agg(
        F.approx_count_distinct("element_key", rsd).cast("long").alias("elements"))


def _hasher(seed: int):
    return lambda x: F.xxhash64(x, F.lit(seed))


def band_keys(onsets: str, bands: int, rows: int, seed: int = 17) -> Column:
    """Array of ``bands`` band hashes of the onset set ``onsets``: min-hash
    ``i`` is the smallest seeded hash of any onset, for seeds ``seed + i``."""
    mins = [F.array_min(F.transform(onsets, _hasher(seed + i))) for i in range(bands * rows)]
    return F.array(*[F.xxhash64(F.lit(b), *mins[b * rows:(b + 1) * rows]) for b in range(bands)])


def approx_pair_join(signatures: DataFrame, unit: Sequence[str], order: Column,
                     cut: tuple[int, int] = SCORE_CUT, gate: tuple[int, int] = GATE,
                     bands: int = 24, rows: int = 2, seed: int = 17) -> DataFrame:
    """Unordered pairs as in ``prefix_join``, found by MinHash banding.

    Each candidate is emitted at its first colliding band only, so no
    ``distinct`` is needed, then scored exactly and cut.
    """
    num, den = cut
    unit = list(unit)
    prepared = signatures.select(
        *unit, order.alias("_order"), F.col("n_onsets").cast("long").alias("n"), "onsets",
        band_keys("onsets", bands, rows, seed).alias("_bands"))
    prepared = prepared.select("*", F.posexplode("_bands").alias("_band", "_key"))
    a = prepared.select(*[F.col(c).alias(f"{c}_a") for c in prepared.columns])
    b = prepared.select(*[F.col(c).alias(f"{c}_b") for c in prepared.columns])
    first_hit = F.array_position(
        F.zip_with(a["_bands_a"], b["_bands_b"], lambda x, y: x == y), True) - 1
    cond = [a["_band_a"] == b["_band_b"], a["_key_a"] == b["_key_b"],
            a["_order_a"] > b["_order_b"], gate_holds(a["n_a"], b["n_b"], gate),
            first_hit == a["_band_a"]]
    joined = a.join(b, cond, "inner")
    shared = F.size(F.array_intersect("onsets_a", "onsets_b")).cast("long")
    scored = (joined.withColumn("shared", shared)
              .withColumn("union_size", F.col("n_a") + F.col("n_b") - F.col("shared"))
              .where(F.lit(den) * F.col("shared") > F.lit(num) * F.col("union_size"))
              .withColumn("score", (F.col("shared") / F.col("union_size")).cast("double")))
    return scored.select(*[f"{c}_a" for c in unit], *[f"{c}_b" for c in unit],
                         "n_a", "n_b", "shared", "union_size", "score")
