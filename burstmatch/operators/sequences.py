"""Which alarm codes typically follow one another while an element alarms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstmatch.functions import bucket_index, floor_div, parse_event_time
from burstmatch.functions.times import wall_clock_micros
from burstmatch.layout import BUCKET_MINUTES, ORIGIN
from burstmatch.operators.incidents import run_starts
from burstmatch.operators.signatures import ELEMENT, bucket_flags
from burstmatch.session import stored

BURST = ["unit", "burst"]


def burst_codes(cleaned: DataFrame, origin: str = ORIGIN, width_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """``unit, burst, code, at``: the codes that each element raises in each of its
    bursts (unbroken runs of buckets), and in which second, without repeats."""
    time = parse_event_time("event_time")
    rows = cleaned.select(F.struct(*ELEMENT).alias("unit"), bucket_index(time, origin, width_minutes).alias("bucket"),
                          F.col("standard_alarm_id").alias("code"),
                          floor_div(wall_clock_micros(time), 1_000_000).alias("at"))
    runs = run_starts(bucket_flags(rows, ["unit"], bucket="bucket"), "unit")
    return (rows.where(F.col("code").isNotNull()).distinct().join(runs, ["unit", "bucket"])
            .select("unit", F.col("first_bucket").alias("burst"), "code", "at"))


def next_codes(events: DataFrame) -> DataFrame:
    """``unit, burst, at, code, next_at``: for every second with an alarm, when
    each code of the burst comes next after it. A long burst is dealt by code."""
    moments, codes = events.select(*BURST, "at").distinct(), events.select(*BURST, "code").distinct()
    asked = moments.join(codes, BURST).select(*BURST, "code", "at", F.lit(None).cast("long").alias("raised"))
    raised = events.select(*BURST, "code", "at", F.col("at").alias("raised"))
    # From late to early, so that the window only ever grows.
    later = Window.partitionBy(*BURST, "code").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    return (asked.union(raised).withColumn("next_at", F.min("raised").over(later))
            .where(F.col("raised").isNull() & F.col("next_at").isNotNull()).select(*BURST, "at", "code", "next_at"))


def frequent_code_sequences(events: DataFrame, min_elements: int = 3, min_permille: int = 5) -> DataFrame:
    """``codes, n_elements``: ordered lists of two or more different codes that at
    least ``min_elements`` elements, and ``min_permille`` thousandths of all, raise
    one after the other within a burst, other alarms in between or not.

    ``events`` is that of ``burst_codes``. Sequences grow by one code a pass, and
    only frequent ones grow further, since a sequence is never more frequent than
    its beginning. Of all places where a burst holds a sequence only the one that
    ends first is kept: whatever follows another follows it too.
    """
    events = stored(events, "burst_codes")
    elements = events.select("unit").distinct().count()

    def frequent(rows: DataFrame) -> DataFrame:
        n = F.col("n_elements")
        return rows.groupBy("codes").agg(F.count_distinct("unit").alias("n_elements")).where(
            (n >= min_elements) & (n * 1000 >= min_permille * elements))

    single = events.groupBy(*BURST, "code").agg(F.min("at").alias("at")).select(*BURST, F.array("code").alias("codes"), "at")
    common = frequent(single).select(F.col("codes")[0].alias("code"))
    following = stored(next_codes(events.join(common, "code", "left_semi")), "next_codes")
    held, found = single, []
    while True:
        longer = stored(held.join(following, [*BURST, "at"]).where(~F.array_contains("codes", F.col("code"))).select(
            *BURST, F.array_append("codes", F.col("code")).alias("codes"), F.col("next_at").alias("at")), "sequences")
        counts = stored(frequent(longer), "frequent_sequences")
        found.append(counts)
        if counts.isEmpty():
            return reduce(DataFrame.union, found)
        held = longer.join(counts, "codes", "left_semi")
