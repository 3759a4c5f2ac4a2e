"""The correlation jobs, composed from the operators.

Three jobs share one core -- clean, bucket, onsets, activity band, size gate,
Jaccard -- and differ in the unit they compare, the blocking, the score cut
and the direction of the pairs:

=======================  =====================  ==========  =========  ==========
job                      unit                   pairs in    cut        direction
=======================  =====================  ==========  =========  ==========
correlated_pairs         element (id, class)    network     > 0.4      unordered
equipment_class_report   element on equipment   equipment   none       unordered
same_equipment_report    id on equipment        equipment   > 0.4      directed
=======================  =====================  ==========  =========  ==========
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstmatch.functions import bucket_index, display_key, floor_div, parse_event_time
from burstmatch.functions import rank_order, text_order
from burstmatch.layout import BAND_HIGH, BAND_LOW, BUCKET_MINUTES, ORIGIN, REPORT_CLASSES, SCORE_CUT
from burstmatch.operators import significance
from burstmatch.operators.cleaning import clean_alarms, filter_classes, filter_time_length
from burstmatch.operators.reports import equipment_class_label
from burstmatch.operators.signatures import ELEMENT, element_signatures, unit_signatures
from burstmatch.operators.similarity import (
    GATE,
    LinkedClasses,
    directed_pairs,
    gate_holds,
    lagged_join,
    linked_classes,
    prefix_join,
    size_band_join,
)

EQUIPMENT_UNIT = ["eqp_id", "eqp_object_class", "int_id", "object_class"]
EQUIPMENT_BLOCK = ["eqp_id", "eqp_object_class"]
SAME_EQUIPMENT_UNIT = ["eqp_id", "int_id"]


def element_order() -> F.Column:
    """Pair orientation of the global report: larger numeric rank first."""
    return rank_order(display_key("int_id", "object_class"), "int_id", "object_class")


def _element_keys(df: DataFrame) -> list[F.Column]:
    return [display_key("int_id_a", "object_class_a").alias("key_a"),
            display_key("int_id_b", "object_class_b").alias("key_b")]


def global_pairs(signatures: DataFrame, cut: tuple[int, int] = SCORE_CUT,
                 gate: tuple[int, int] = GATE, block: tuple[str, ...] = ()) -> DataFrame:
    """Prefix-filtered similarity join of element signatures, oriented by rank."""
    unit = ELEMENT + [c for c in block if c not in ELEMENT]
    return prefix_join(signatures, unit, element_order(), block=block, cut=cut, gate=gate)


def correlated_pairs(alarms: DataFrame, cut: tuple[int, int] = SCORE_CUT,
                     gate: tuple[int, int] = GATE, low: int = BAND_LOW,
                     high: int = BAND_HIGH, origin: str = ORIGIN,
                     width_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """``key_a, key_b, score``: pairs of elements whose onsets agree.

    Units are (int_id, object_class) of the cleaned log with ``low`` to
    ``high`` onsets; a pair needs the undirected size gate and a Jaccard
    score strictly above ``cut``. ``key_a`` has the larger numeric rank.
    """
    sig = element_signatures(clean_alarms(alarms), low, high,
                             origin=origin, width_minutes=width_minutes)
    return pairs_of_signatures(sig, cut, gate)


def pairs_of_signatures(signatures: DataFrame, cut: tuple[int, int] = SCORE_CUT,
                        gate: tuple[int, int] = GATE) -> DataFrame:
    """``key_a, key_b, score`` from element signatures that are already at
    hand, for example a materialized signature table."""
    pairs = global_pairs(signatures, cut, gate)
    return pairs.select(*_element_keys(pairs), "score")


def correlated_classes(signatures: DataFrame, cut: tuple[int, int] = SCORE_CUT,
                       gate: tuple[int, int] = GATE) -> LinkedClasses:
    """The correlated pairs as linked classes of elements, for what can be told
    without a row for each pair; ``units`` also has the ``element_key``."""
    classes = linked_classes(signatures, ELEMENT, element_order(), cut=cut, gate=gate)
    return classes._replace(units=classes.units.withColumn("element_key", display_key(*ELEMENT)))


def lagged_pairs(signatures: DataFrame, max_lag: int = 6, cut: tuple[int, int] = SCORE_CUT,
                 gate: tuple[int, int] = GATE) -> DataFrame:
    """``key_a, key_b, lag, shared, score``: pairs of elements where one starts
    its bursts a constant number of buckets after the other, with the lag at which
    they agree best. With ``max_lag=0`` these are the correlated pairs."""
    pairs = lagged_join(signatures, ELEMENT, element_order(), max_lag, cut, gate)
    return pairs.select(*_element_keys(pairs), "lag", "shared", "score")


def significant_pairs(signatures: DataFrame, false_share: float = 0.05) -> DataFrame:
    """``key_a, key_b, shared, expected, p_value``: pairs of elements that start
    bursts together more often than chance and network-wide storms explain."""
    pairs = significance.significant_pairs(signatures, ELEMENT, element_order(), false_share)
    return pairs.select(*_element_keys(pairs), "shared", "expected", "p_value")


def shared_onset_pairs(alarms: DataFrame, **params) -> DataFrame:
    """Every gated global pair sharing at least one onset, for tuning the cut."""
    sig = element_signatures(clean_alarms(alarms), **params)
    pairs = global_pairs(sig, cut=(0, 1))
    return pairs.select(*_element_keys(pairs), "shared", "score")


def strong_directed_pairs(alarms: DataFrame, cut: tuple[int, int] = SCORE_CUT,
                          **params) -> DataFrame:
    """Directed candidates scoring above the cut: both orientations of a pair
    whenever the directed size gate of the first element passes."""
    sig = element_signatures(clean_alarms(alarms), **params)
    pairs = directed_pairs(global_pairs(sig, cut), ELEMENT)
    return pairs.select(*_element_keys(pairs), "score")


def size_band_candidates(signatures: DataFrame, low: int = BAND_LOW,
                         high: int = BAND_HIGH, salts: int = 8) -> DataFrame:
    """All directed pairs passing the asymmetric size gate, scored.

    Output is quadratic by definition. The join key is the partner's size
    (at most ``high - low + 1`` values), so it is salted to spread each size
    over ``salts`` join keys.
    """
    return size_band_join(signatures, ELEMENT, element_order(), directed=True,
                          low=low, high=high, salts=salts)


def windowed_correlated_pairs(alarms: DataFrame, window_buckets: int = 2160,
                              cut: tuple[int, int] = SCORE_CUT, low: int = BAND_LOW,
                              high: int = BAND_HIGH, origin: str = ORIGIN,
                              width_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Correlated pairs recomputed inside each tumbling window of buckets.

    The window index joins the unit, so onsets restart at a window border,
    and it blocks the similarity join.
    """
    cleaned = clean_alarms(alarms)
    b = bucket_index(parse_event_time("event_time"), origin, width_minutes)
    windowed = (cleaned.select(*ELEMENT, b.alias("_bucket"))
                .withColumn("window_index", floor_div(F.col("_bucket"), window_buckets)))
    unit = ELEMENT + ["window_index"]
    sig = unit_signatures(windowed, unit, low, high, bucket="_bucket")
    pairs = prefix_join(sig, unit, element_order(), block=["window_index"], cut=cut)
    return pairs.select(F.col("window_index_a").alias("window_index"),
                        *_element_keys(pairs), "score")


def persistent_pairs(windowed: DataFrame, min_windows: int = 2) -> DataFrame:
    """``key_a, key_b, n_windows, windows, min_score, max_score``: correlated
    pairs found in at least ``min_windows`` tumbling windows.

    ``windowed`` is the output of ``windowed_correlated_pairs``; a pair keeps
    one orientation in every window, so grouping on the keys is exact. The
    window list of a pair is bounded by the number of windows in the log.
    """
    grouped = windowed.groupBy("key_a", "key_b").agg(
        F.count("*").alias("n_windows"),
        F.array_sort(F.collect_list("window_index")).alias("windows"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))
    return grouped.where(F.col("n_windows") >= min_windows)


# -- equipment class job -------------------------------------------------------

def equipment_class_rows(alarms: DataFrame, classes=REPORT_CLASSES,
                         time_length: int = 19) -> DataFrame:
    """Cleaned rows with a raw time of ``time_length`` characters, an allowed
    class, and an equipment (id and class not NULL; '' is an ordinary id)."""
    rows = filter_classes(filter_time_length(clean_alarms(alarms), time_length), classes)
    return rows.where(F.col("eqp_id").isNotNull() & F.col("eqp_object_class").isNotNull())


def equipment_class_signatures(alarms: DataFrame, low: int = BAND_LOW, high: int = BAND_HIGH,
                               **time_args) -> DataFrame:
    """Signatures of the in-band class 706/10011 elements of each equipment."""
    return unit_signatures(equipment_class_rows(alarms), EQUIPMENT_UNIT, low, high, **time_args)


def _class_pairs(sig: DataFrame, low: int, high: int, directed: bool) -> DataFrame:
    order = F.struct(display_key("int_id", "object_class").alias("k"),
                     F.col("int_id"), F.col("object_class"))
    pairs = size_band_join(sig, EQUIPMENT_UNIT, order, block=EQUIPMENT_BLOCK,
                           directed=directed, low=low, high=high)
    return pairs.withColumnsRenamed({"eqp_id_a": "eqp_id", "eqp_object_class_a": "eqp_object_class"})


def equipment_pair_load(alarms: DataFrame, low: int = BAND_LOW, high: int = BAND_HIGH,
                        gate: tuple[int, int] = GATE, **time_args) -> DataFrame:
    """``eqp_id, eqp_object_class, in_band_units, candidate_pairs``: how much
    work each equipment puts on the blocked join of the class report.

    ``candidate_pairs`` is the number of unordered gated pairs of in-band
    units on the equipment, counted from a histogram of onset counts per
    equipment (at most ``high - low + 1`` sizes), so no pair is enumerated:
    ``c1 * c2`` for two admissible sizes and ``c * (c - 1) / 2`` within one.
    """
    sig = equipment_class_signatures(alarms, low, high, **time_args)
    hist = sig.groupBy(*EQUIPMENT_BLOCK, "n_onsets").agg(F.count("*").alias("c"))
    a = hist.select(*EQUIPMENT_BLOCK, F.col("n_onsets").alias("n1"), F.col("c").alias("c1"))
    b = hist.select(*[F.col(c).alias(f"{c}_b") for c in EQUIPMENT_BLOCK],
                    F.col("n_onsets").alias("n2"), F.col("c").alias("c2"))
    cond = [a[c] == b[f"{c}_b"] for c in EQUIPMENT_BLOCK] + [a["n1"] <= b["n2"]]
    joined = a.join(b, cond).where(gate_holds(F.col("n1"), F.col("n2"), gate))
    pairs = F.when(F.col("n1") == F.col("n2"), F.col("c1") * (F.col("c1") - 1) / 2) \
        .otherwise(F.col("c1") * F.col("c2"))
    load = joined.groupBy(*EQUIPMENT_BLOCK).agg(F.sum(pairs).cast("long").alias("candidate_pairs"))
    units = hist.groupBy(*EQUIPMENT_BLOCK).agg(F.sum("c").cast("long").alias("in_band_units"))
    return units.join(load, EQUIPMENT_BLOCK, "left").fillna(0, ["candidate_pairs"]).select(
        *EQUIPMENT_BLOCK, "in_band_units", "candidate_pairs")


def equipment_pair_scores(alarms: DataFrame, low: int = BAND_LOW, high: int = BAND_HIGH,
                          **time_args) -> DataFrame:
    """Directed scores of in-band class 706/10011 elements within each
    equipment, with no score cut."""
    pairs = _class_pairs(equipment_class_signatures(alarms, low, high, **time_args), low, high, True)
    return pairs.select("eqp_id", "eqp_object_class", *_element_keys(pairs), "score")


def unordered_pairs(directed: DataFrame) -> DataFrame:
    """Merges mirror rows (A, B) and (B, A) of one equipment into one pair,
    ``key_a < key_b`` as text; self-pairs are dropped."""
    lo = F.least("key_a", "key_b")
    hi = F.greatest("key_a", "key_b")
    merged = directed.where(F.col("key_a") != F.col("key_b")).select(
        "eqp_id", "eqp_object_class", lo.alias("key_a"), hi.alias("key_b"), "score")
    return merged.dropDuplicates(["eqp_id", "eqp_object_class", "key_a", "key_b"])


def equipment_class_report(alarms: DataFrame, low: int = BAND_LOW, high: int = BAND_HIGH,
                           **time_args) -> DataFrame:
    """``label, eqp_id, eqp_object_class, key_a, key_b, score``.

    Every size-gated pair of in-band units on one equipment, zero scores
    kept, ``key_a < key_b`` as text, labelled by the equipment key and the
    classes present in its pairs. The labels come from the signatures, so the
    pairs are joined once.
    """
    sig = equipment_class_signatures(alarms, low, high, **time_args)
    pairs = _class_pairs(sig, low, high, False)
    out = pairs.join(equipment_class_label(sig), EQUIPMENT_BLOCK, "inner")
    return out.select("label", "eqp_id", "eqp_object_class", *_element_keys(out), "score")


# -- same-equipment job --------------------------------------------------------

def same_equipment_rows(alarms: DataFrame) -> DataFrame:
    """Cleaned rows with an equipment id ('' is an ordinary id)."""
    return clean_alarms(alarms).where(F.col("eqp_id").isNotNull())


def same_equipment_report(alarms: DataFrame, cut: tuple[int, int] = SCORE_CUT,
                          low: int = BAND_LOW, high: int = BAND_HIGH,
                          **time_args) -> DataFrame:
    """``eqp_id, int_id_a, int_id_b, score``: directed pairs of ids on one
    equipment, classes merged, scoring above the cut.

    The prefix join is blocked on eqp_id and keyed on (eqp_id, token), so an
    equipment holding many elements (such as the empty id of unknown parents)
    is spread over its tokens.
    """
    sig = unit_signatures(same_equipment_rows(alarms), SAME_EQUIPMENT_UNIT, low, high, **time_args)
    pairs = prefix_join(sig, SAME_EQUIPMENT_UNIT, text_order("int_id"),
                        block=["eqp_id"], cut=cut)
    directed = directed_pairs(pairs, SAME_EQUIPMENT_UNIT, block=["eqp_id"])
    return directed.select(F.col("eqp_id_a").alias("eqp_id"), "int_id_a", "int_id_b", "score")
