"""Which alarm codes occur together, as a basis for suppressing the ones that
others explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstmatch.functions import bucket_index, parse_event_time
from burstmatch.layout import BUCKET_MINUTES, ORIGIN
from burstmatch.session import stored

BASKET = ["eqp_id", "eqp_object_class", "bucket"]
_SLICE = 64  # codes of a basket that one row pairs with all its codes


def code_baskets(cleaned: DataFrame, origin: str = ORIGIN, width_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """``codes, baskets``: each distinct set of codes that a piece of equipment
    raises in one bucket, sorted, and in how many baskets it is the whole set.

    Rows without a code or equipment are left out; '' is an ordinary value.
    Duplicates go before a basket is collected, so a value has at most one entry
    per code of the network.
    """
    present = [F.col(c).isNotNull() for c in ("standard_alarm_id", "eqp_id", "eqp_object_class")]
    rows = cleaned.where(present[0] & present[1] & present[2]).select(
        "eqp_id", "eqp_object_class", bucket_index(parse_event_time("event_time"), origin, width_minutes).alias("bucket"),
        F.col("standard_alarm_id").alias("code"))
    sets = rows.distinct().groupBy(*BASKET).agg(F.array_sort(F.collect_list("code")).alias("codes"))
    return sets.groupBy("codes").agg(F.count("*").alias("baskets"))


def code_rules(baskets: DataFrame) -> DataFrame:
    """``code_a, code_b, together, confidence, lift`` for every ordered pair of
    different codes that share a basket; ``baskets`` is that of ``code_baskets``.

    Most baskets hold one of few sets, so pairs are made once per distinct set
    and weighted. A large set is paired in slices that go to different tasks.
    """
    sets = stored(baskets, "code_baskets")
    holders = sets.select(F.explode("codes").alias("code"), "baskets").groupBy("code").agg(
        F.sum("baskets").alias("holders"))
    all_baskets = sets.agg(F.sum("baskets")).first()[0]
    slices = (sets.where(F.size("codes") > 1)
              .select("codes", "baskets", F.explode(F.sequence(F.lit(1), F.size("codes"), F.lit(_SLICE))).alias("first"))
              .repartition("codes", "first"))
    pairs = (slices.select("codes", "baskets", F.explode(F.slice("codes", F.col("first"), F.lit(_SLICE))).alias("code_a"))
             .select("code_a", "baskets", F.explode("codes").alias("code_b")).where("code_a < code_b")
             .groupBy("code_a", "code_b").agg(F.sum("baskets").alias("together")))
    both = pairs.select("together", F.inline(F.array(
        F.struct(F.col("code_a"), F.col("code_b")), F.struct(F.col("code_b").alias("code_a"), F.col("code_a").alias("code_b")))))
    for side in "ab":
        both = both.join(holders.select(F.col("code").alias(f"code_{side}"), F.col("holders").alias(f"n_{side}")),
                         f"code_{side}")
    return both.select("code_a", "code_b", "together", (F.col("together") / F.col("n_a")).alias("confidence"),
                       (F.col("together") * F.lit(float(all_baskets or 0)) / (F.col("n_a").cast("double") * F.col("n_b")))
                       .alias("lift"))
