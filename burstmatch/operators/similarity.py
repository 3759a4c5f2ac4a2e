"""Exact Jaccard similarity joins over onset signatures.

Two join strategies, both plain DataFrame equi-joins (never a cartesian
product or nested-loop join):

``prefix_join`` -- for a score cut t > 0 (the correlated pairs). A pair with
Jaccard above t shares more than ``t * (n + m) / (1 + t)`` onsets, with ``m`` the
smallest partner that passes the size gate, so under any global token order the
prefixes that leave all but two of these out share two buckets. The join is on two
buckets at once: among many elements, chance alone puts many pairs in one common
bucket, but few in two. Tokens are ordered rarest first, so alarm-storm
buckets sit at the end of the prefixes and rarely enter the join. Each pair is
verified exactly once, at its first two common tokens, from the signature
arrays carried along, so no ``distinct`` over candidates is needed.
(Prefix filtering: Chaudhuri, Ganti and Kaushik, ICDE 2006; Bayardo, Ma and
Srikant, WWW 2007; the token-replicating form follows Vernica, Carey and Li,
SIGMOD 2010.)

``size_band_join`` -- for jobs that keep every size-gated pair, zero scores
included. Each signature on the left is replicated once per admissible partner
size and equi-joined on (block, size), which enumerates exactly the gated pairs
and splits a hot block into one join key per size. An optional salt spreads an
unblocked join over more keys.

Sizes and scores are compared in integers: the size gate ``|nA - nB| / n <
num/den`` is ``den * |nA - nB| < num * n`` and the cut ``shared / union >
num/den`` is ``den * shared > num * union``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstmatch.functions import floor_div
from burstmatch.layout import BAND_HIGH, BAND_LOW, SCORE_CUT

GATE = (1, 5)

# Words of 64 bits in which signatures mark their onsets, see ``_with_marks``.
MARK_WORDS = 16


def _suffixed(df: DataFrame, suffix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{c}{suffix}") for c in df.columns])


def gate_holds(n_self: Column, n_other: Column, gate: tuple[int, int] = GATE,
               directed: bool = False) -> Column:
    """Size gate. Directed: ``|nA - nB| / nA < gate``; undirected: either
    direction passes, i.e. divide by the larger size."""
    num, den = gate
    base = n_self if directed else F.greatest(n_self, n_other)
    return F.lit(den) * F.abs(n_self - n_other) < F.lit(num) * base


def _div(value: Column, by: int) -> Column:
    return F.call_function("div", value, F.lit(by).cast("long"))


def _by_order(pairs: DataFrame, unit: Sequence[str], order: Column, columns: Sequence[str],
              keep: Sequence[str] = ()) -> DataFrame:
    """Swaps the sides of pairs where needed, so that A has the larger ``order``.
    ``columns`` have a value for each side, ``keep`` names those of the pair."""
    for side in "ab":
        pairs = (pairs.withColumnsRenamed({f"{c}_{side}": c for c in unit}).withColumn(f"_order_{side}", order)
                 .withColumnsRenamed({c: f"{c}_{side}" for c in unit}))
    right = F.col("_order_a") > F.col("_order_b")
    return pairs.select(*keep, *[F.when(right, F.col(f"{c}_{x}")).otherwise(F.col(f"{c}_{y}")).alias(f"{c}_{x}")
                                 for c in columns for x, y in (("a", "b"), ("b", "a"))])


def _shared() -> Column:
    return F.size(F.array_intersect("onsets_a", "onsets_b")).cast("long")


def _with_marks(signatures: DataFrame) -> DataFrame:
    """Adds ``MARK_WORDS`` numbers in which each onset sets one bit."""
    none = F.lit(0).cast("long")

    def word(i: int) -> Column:
        own = F.filter("onsets", lambda x: F.pmod(x, F.lit(64 * MARK_WORDS)).between(64 * i, 64 * i + 63))
        return F.coalesce(F.aggregate(own, none, lambda bits, x: bits.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(x, F.lit(64)).cast("int")))), none)

    return signatures.select("*", *[word(i).alias(f"_marks_{i}") for i in range(MARK_WORDS)])


def _shared_if_marked() -> Column:
    """As ``_shared``, for pairs that mostly share nothing: onsets are compared only
    where both sides set the same bit, as equal onsets always do."""
    common = [F.col(f"_marks_{i}_a").bitwiseAND(F.col(f"_marks_{i}_b")) for i in range(MARK_WORDS)]
    return F.when(reduce(Column.bitwiseOR, common) == 0, F.lit(0).cast("long")).otherwise(_shared())


def _scored(pairs: DataFrame, cut: tuple[int, int] | None) -> DataFrame:
    """Adds ``union_size`` and ``score`` to pairs with ``n_a, n_b, shared``."""
    out = pairs.withColumn("union_size", F.col("n_a") + F.col("n_b") - F.col("shared"))
    if cut is not None:
        num, den = cut
        out = out.where(F.lit(den) * F.col("shared") > F.lit(num) * F.col("union_size"))
    return out.withColumn("score", (F.col("shared") / F.col("union_size")).cast("double"))


def _least_shared(total: Column, cut: tuple[int, int], least: int = 1) -> Column:
    """The fewest onsets that two signatures of ``total`` onsets together share if
    they score above the cut: ``shared / (total - shared) > num / den``."""
    num, den = cut
    return F.greatest(_div(total * num, num + den) + 1, F.lit(least).cast("long"))


def _with_lookups(signatures: DataFrame, cut: tuple[int, int], gate: tuple[int, int], least: int = 1) -> DataFrame:
    """One row per lookup of a signature of ``n`` onsets: two onsets, ``_first`` and
    ``_second``, that a partner above the cut can share before any other.

    Partners have at least ``smallest`` onsets, by the size gate. Of the onsets shared
    with them, the first two lie in a prefix that leaves all but two of the others
    out. Where a partner may share one onset only, each onset is also looked up on
    its own, as both.
    """
    smallest = _div(F.col("n") * (gate[1] - gate[0]), gate[1]) + 1
    fewest = _least_shared(F.col("n") + smallest, cut, least)
    none = F.expr("CAST(array() AS array<struct<_first: bigint, _second: bigint>>)")

    def lookup(x: Column, y: Column) -> Column:
        return F.struct(x.alias("_first"), y.alias("_second"))

    length = F.greatest(F.col("n") - F.greatest(fewest, F.lit(2)) + 2, F.lit(0)).cast("int")
    prefixed = signatures.withColumn("_prefix", F.slice("onsets", F.lit(1), length))
    alone = F.when(fewest == 1, F.transform("onsets", lambda x: lookup(x, x))).otherwise(none)
    two = F.flatten(F.transform("_prefix", lambda x, i: F.transform(
        F.slice("_prefix", i + 2, F.size("_prefix")), lambda y: lookup(x, y))))
    # With no cut, no pair is sure to share two.
    lookups = alone if cut[0] == 0 and least == 1 else F.concat(alone, two)
    return prefixed.select(*signatures.columns, F.inline(lookups))


def _after(a: DataFrame, b: DataFrame, unit: Sequence[str]) -> Column:
    """Whether the unit of side A comes after that of side B, column by column."""
    later = F.lit(False)
    for c in reversed(unit):
        later = (a[f"{c}_a"] > b[f"{c}_b"]) | ((a[f"{c}_a"] == b[f"{c}_b"]) & later)
    return later


def _meeting(signatures: DataFrame, keys: Sequence[str], block: Sequence[str], cut: tuple[int, int],
             gate: tuple[int, int], carry: Sequence[str], touching: str | None, least: int) -> DataFrame:
    """Pairs of signatures above the cut, each once, in either order: ``keys`` with
    ``_a`` and ``_b``, ``n_a, n_b, shared``."""
    ids = list(dict.fromkeys([*keys, *carry]))
    tokens = signatures.select(*ids, F.explode("onsets").alias("bucket"))
    freq = tokens.groupBy("bucket").agg(F.count("*").alias("freq"))
    ranked = (tokens.join(freq, "bucket")
              .groupBy(*ids)
              .agg(F.array_sort(F.collect_list(F.struct("freq", "bucket"))).alias("_ranked")))
    prepared = _with_lookups(ranked.select(*ids, F.size("_ranked").cast("long").alias("n"),
                                           F.col("_ranked.bucket").alias("onsets")), cut, gate, least)
    a = _suffixed(prepared if touching is None else prepared.where(touching), "_a")
    b = _suffixed(prepared, "_b")
    once = _after(a, b, keys)
    if touching is not None:  # of two units that are both touched, one asks
        once = once | (~b[f"{touching}_b"] & ~F.equal_null(F.struct(*[a[f"{c}_a"] for c in keys]),
                                                           F.struct(*[b[f"{c}_b"] for c in keys])))
    needed = _least_shared(a["n_a"] + b["n_b"], cut, least)
    common = F.array_intersect(a["onsets_a"], b["onsets_b"])
    # A pair meets at any two onsets that it shares; the first two count.
    first = [F.get(common, F.lit(0)) == a["_first_a"]]
    if cut[0] > 0 or least > 1:
        first = [(a["_first_a"] == a["_second_a"]) == (needed == 1), F.size(common) >= needed,
                 *first, F.get(common, F.least(needed, F.lit(2)) - 1) == a["_second_a"]]
    joined = a.join(b, [a[f"{c}_a"] == b[f"{c}_b"] for c in block] + [
        a["_first_a"] == b["_first_b"], a["_second_a"] == b["_second_b"], once,
        gate_holds(a["n_a"], b["n_b"], gate), *first])
    return joined.select(*[f"{c}_{side}" for side in "ab" for c in [*keys, "n"]], _shared().alias("shared"))


class LinkedClasses(NamedTuple):
    """Correlated units without a row for each pair.

    Units with equal onsets form a class, such as the ports of a card that fails as a
    whole; what holds for one of them holds for all. ``units`` has the unit columns,
    their ``_order`` and their ``_class``. ``links`` has the pairs of classes whose units
    correlate, each once: ``_class_a, _class_b, n_a, n_b, shared``. A class of several
    units is linked with itself.
    """
    units: DataFrame
    links: DataFrame

    def neighbours(self) -> DataFrame:
        """``_class, _other, score``: the links of each class, seen from its side."""
        def seen(a: str, b: str) -> Column:
            return F.struct(F.col(f"_class_{a}").alias("_class"), F.col(f"_class_{b}").alias("_other"), "score")

        return _scored(self.links, None).select(F.inline(F.array_distinct(F.array(seen("a", "b"), seen("b", "a")))))


def linked_classes(signatures: DataFrame, keys: Sequence[str], order: Column, block: Sequence[str] = (),
                   cut: tuple[int, int] = SCORE_CUT, gate: tuple[int, int] = GATE, carry: Sequence[str] = (),
                   touching: str | None = None, least: int = 1) -> LinkedClasses:
    """Compares one unit of each class; parameters as in ``prefix_join``."""
    marks = [] if touching is None else [touching]
    alike = Window.partitionBy(*dict.fromkeys([*block, *marks]), "onsets")
    units = (signatures.select(*dict.fromkeys([*keys, *carry]), F.array_sort("onsets").alias("onsets"), order.alias("_order"))
             .withColumn("_class", F.min(F.struct(*keys)).over(alike)))
    met = _meeting(units.where(F.struct(*keys) == F.col("_class")), keys, block, cut, gate, carry, touching, least)
    between = met.select(*[F.struct(*[F.col(f"{c}_{side}").alias(c) for c in keys]).alias(f"_class_{side}") for side in "ab"],
                         "n_a", "n_b", "shared")
    n = F.size("onsets").cast("long")
    within = (units.where(F.lit(True) if touching is None else F.col(touching)).where((n >= least) & F.lit(cut[0] < cut[1]))
              .groupBy("_class").agg(F.count("*").alias("units"), F.max(n).alias("n")).where("units > 1")
              .select("_class", "_class", "n", "n", "n").toDF(*between.columns))
    return LinkedClasses(units.select(*keys, "_order", "_class"), between.unionByName(within))


def _meeting_by_class(signatures: DataFrame, keys: Sequence[str], *how) -> DataFrame:
    """As ``_meeting``, with A the unit of the larger order: a pair of units costs a
    row and not a comparison at every lookup that they share."""
    units, pairs = linked_classes(signatures, keys, *how)
    for side in "ab":
        pairs = pairs.join(units.select(*[F.col(c).alias(f"{c}_{side}") for c in [*keys, "_order", "_class"]]), f"_class_{side}")
    right = F.col("_order_a") > F.col("_order_b")
    return pairs.where((F.col("_class_a") != F.col("_class_b")) | right).select("shared", *[
        F.when(right, F.col(f"{c}_{x}")).otherwise(F.col(f"{c}_{y}")).alias(f"{c}_{x}")
        for c in [*keys, "n"] for x, y in (("a", "b"), ("b", "a"))])


def prefix_join(signatures: DataFrame, unit: Sequence[str], order: Column,
                block: Sequence[str] = (), cut: tuple[int, int] = SCORE_CUT,
                gate: tuple[int, int] = GATE, carry: Sequence[str] = (),
                touching: str | None = None, least: int = 1) -> DataFrame:
    """Unordered pairs (A, B) of distinct units with Jaccard above ``cut``.

    ``signatures`` has the ``unit`` and ``block`` columns and ``onsets``.
    ``order`` is a sortable expression over the unit columns that is unique
    per unit; A is the unit with the larger order. Pairs must be in the same
    block and pass the undirected size gate. Output: the id columns with
    suffixes ``_a`` and ``_b``, ``n_a, n_b, shared, union_size, score``.
    ``cut=(0, 1)`` keeps every pair sharing at least one onset, or ``least``.

    ``carry`` names columns that depend on the unit only and are kept along;
    with ``touching`` (a boolean among them) only pairs in which at least one
    side has it set are produced.
    """
    keys = list(dict.fromkeys(list(unit) + list(block)))
    if cut[0] == 0 and least == 1:  # hardly any pair is left out, so classes would save nothing
        pairs = _by_order(_meeting(signatures, keys, block, cut, gate, carry, touching, least), keys, order, [*keys, "n"], ["shared"])
    else:
        pairs = _meeting_by_class(signatures, keys, order, block, cut, gate, carry, touching, least)
    return _scored(pairs, None).select(*[f"{c}_a" for c in keys], *[f"{c}_b" for c in unit if c not in block],
                                       "n_a", "n_b", "shared", "union_size", "score")


def lagged_join(signatures: DataFrame, unit: Sequence[str], order: Column, max_lag: int,
                cut: tuple[int, int] = SCORE_CUT, gate: tuple[int, int] = GATE) -> DataFrame:
    """Pairs whose onsets agree above ``cut`` once one side is moved by a constant
    lag of up to ``max_lag`` buckets; each pair once, at its best lag.

    A lag moves onsets but not the gaps between them, nor their order in time. So
    signatures look each other up by the gap between two of their earliest onsets
    and by the stretch of ``max_lag + 1`` buckets in which the first lies; the later
    unit also asks in the stretch before. Output: the unit columns with ``_a`` and
    ``_b``, A having the larger ``order``; ``lag``, positive if B starts later;
    ``n_a, n_b, shared, score``. Of lags with equal scores the one nearest 0 wins,
    then the positive one.
    """
    looked_up = _with_lookups(signatures.select(*unit, F.size("onsets").cast("long").alias("n"),
                                                F.array_sort("onsets").alias("onsets")), cut, gate)
    # Seen from the first of the two, onsets that agree are equal. Those before it are
    # left out: a pair finds all that it shares from the first shared one on.
    first = F.col("_first")
    stretch = floor_div(first, max_lag + 1)
    prepared = looked_up.select(
        *unit, "n", "_first", stretch.alias("_stretch"), (F.col("_second") - first).alias("_gap"),
        F.transform(F.slice("onsets", F.array_position("onsets", first).cast("int"), F.size("onsets")), lambda x: x - first).alias("onsets"))
    a = _suffixed(prepared, "_a")
    b = _suffixed(prepared.withColumn("_stretch", F.explode(F.array("_stretch", F.col("_stretch") - 1))), "_b")
    lag = b["_first_b"] - a["_first_a"]
    needed = _least_shared(a["n_a"] + b["n_b"], cut)
    other = ~F.equal_null(F.struct(*[a[f"{c}_a"] for c in unit]), F.struct(*[b[f"{c}_b"] for c in unit]))
    joined = a.join(b, [
        a["_stretch_a"] == b["_stretch_b"], a["_gap_a"] == b["_gap_b"],
        lag.between(0, max_lag), (lag > 0) | _after(a, b, unit), gate_holds(a["n_a"], b["n_b"], gate),
        (a["_gap_a"] == 0) == (needed == 1), F.size(F.array_intersect(a["onsets_a"], b["onsets_b"])) >= needed, other])
    found = joined.select("*", _shared().alias("shared"), *[
        (sign * (F.col("_first_b") - F.col("_first_a"))).alias(f"_lag_{side}") for side, sign in (("a", 1), ("b", -1))])
    pairs = _by_order(found, unit, order, [*unit, "n", "_lag"], ["shared"])
    best = pairs.groupBy(*[f"{c}_{side}" for side in "ab" for c in [*unit, "n"]]).agg(
        F.max(F.struct("shared", (-F.abs("_lag_a")).alias("near"), F.col("_lag_a").alias("lag"))).alias("best"))
    return _scored(best.select("*", "best.shared", "best.lag"), None).select(
        *[f"{c}_{side}" for side in "ab" for c in unit], "lag", "n_a", "n_b", "shared", "score")


def size_band_join(signatures: DataFrame, unit: Sequence[str], order: Column,
                   block: Sequence[str] = (), gate: tuple[int, int] = GATE,
                   directed: bool = False, cut: tuple[int, int] | None = None,
                   low: int = BAND_LOW, high: int = BAND_HIGH, salts: int = 1) -> DataFrame:
    """Size-gated pairs of distinct units in the same block, all scored.

    Undirected (default): each unordered pair once, A being the unit with the
    smaller ``order``, under the undirected gate. Directed: every ordered pair
    passing the directed gate of A. No score cut unless ``cut`` is given.
    Output columns as in ``prefix_join``.
    """
    ids = list(dict.fromkeys(list(unit) + list(block)))
    base = _with_marks(signatures.select(*ids, order.alias("_order"),
                                         F.col("n_onsets").cast("long").alias("n"), "onsets"))
    sizes = F.filter(F.sequence(F.lit(low).cast("long"), F.lit(high).cast("long")),
                     lambda x: gate_holds(F.col("n"), x, gate, directed))
    left = base.select("*", F.explode(sizes).alias("_partner_n"))
    right = base
    if salts > 1:
        left = left.select("*", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
        right = right.withColumn("_salt", F.pmod(F.xxhash64(*unit), F.lit(salts)).cast("int"))
    a = _suffixed(left, "_a")
    b = _suffixed(right, "_b")
    cond = [a[f"{c}_a"] == b[f"{c}_b"] for c in block] + [a["_partner_n_a"] == b["n_b"]]
    if salts > 1:
        cond.append(a["_salt_a"] == b["_salt_b"])
    if directed:  # cheaper than comparing their orders
        cond.append(reduce(Column.__or__, [~a[f"{c}_a"].eqNullSafe(b[f"{c}_b"]) for c in unit if c not in block]))
    else:
        cond.append(a["_order_a"] < b["_order_b"])
    scored = _scored(a.join(b, cond, "inner").withColumn("shared", _shared_if_marked()), cut)
    return scored.select(*[f"{c}_a" for c in ids], *[f"{c}_b" for c in unit if c not in block],
                         "n_a", "n_b", "shared", "union_size", "score")


def directed_pairs(pairs: DataFrame, unit: Sequence[str], block: Sequence[str] = (),
                   gate: tuple[int, int] = GATE) -> DataFrame:
    """Expands unordered pairs into the orientations that pass the directed
    gate of their first unit; same columns, A and B swapped where needed."""
    side = [c for c in unit if c not in block]
    shared_cols = [f"{c}_a" for c in block] + ["shared", "union_size", "score"]

    def orient(first: str, second: str) -> Column:
        fields = [F.col(f"{c}_{first}").alias(f"{c}_a") for c in side]
        fields += [F.col(f"{c}_{second}").alias(f"{c}_b") for c in side]
        fields += [F.col(f"n_{first}").alias("n_a"), F.col(f"n_{second}").alias("n_b")]
        fields.append(gate_holds(F.col(f"n_{first}"), F.col(f"n_{second}"), gate, True).alias("_ok"))
        return F.struct(*fields)

    both = F.filter(F.array(orient("a", "b"), orient("b", "a")), lambda s: s["_ok"])
    exploded = pairs.select(*shared_cols, F.explode(both).alias("_o"))
    return exploded.select(*[F.col(c) for c in shared_cols[: len(block)]],
                           *[F.col(f"_o.{c}_a").alias(f"{c}_a") for c in side],
                           *[F.col(f"_o.{c}_b").alias(f"{c}_b") for c in side],
                           F.col("_o.n_a").alias("n_a"), F.col("_o.n_b").alias("n_b"),
                           "shared", "union_size", "score")
