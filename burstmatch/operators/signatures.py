"""From alarms to per-unit bucket series and burst onsets.

A *unit* is whatever the job compares: an element (int_id, object_class), an
element on one equipment, or an id on one equipment. Every operator takes the
unit columns as a parameter.

Onsets are found without ordering anything: each alarm marks its own bucket
(bit 1) and the next bucket (bit 2); a ``bit_or`` aggregation on
(unit, bucket) combines the marks on the map side. A bucket is active when bit
1 is set and an onset when the mark is exactly 1 (active, previous bucket
quiet). One shuffle, partial aggregation, and no per-unit list: a chattering
element is spread over its buckets instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstmatch.functions import bucket_index, display_key, parse_event_time
from burstmatch.layout import BAND_HIGH, BAND_LOW, BUCKET_MINUTES, ORIGIN

ELEMENT = ["int_id", "object_class"]


def bucket_alarms(cleaned: DataFrame, origin: str = ORIGIN,
                  width_minutes: int = BUCKET_MINUTES,
                  keep: Sequence[str] = ("alarm_id",),
                  with_key: bool = True) -> DataFrame:
    """Adds the tumbling bucket index of each cleaned alarm.

    Returns ``keep`` columns, ``element_key`` (when ``with_key``) and
    ``bucket``. Rows must already carry a valid event_time.
    """
    cols = [F.col(c) for c in keep]
    if with_key:
        cols.append(display_key("int_id", "object_class").alias("element_key"))
    return cleaned.select(
        *cols, bucket_index(parse_event_time("event_time"), origin, width_minutes).alias("bucket"))


def bucket_flags(cleaned: DataFrame, unit: Sequence[str] = ELEMENT,
                 origin: str = ORIGIN, width_minutes: int = BUCKET_MINUTES,
                 bucket: str | None = None) -> DataFrame:
    """``unit..., bucket, onset``: one row per active bucket of each unit.

    ``bucket`` names a column that already holds the bucket index; by
    default it is computed from ``event_time``.
    """
    unit = list(unit)
    # The bucket is projected once, then referenced by both marks: inlining
    # the parse twice into the generator makes its generated code too large
    # for whole-stage codegen.
    b = F.col(bucket) if bucket else bucket_index(parse_event_time("event_time"), origin, width_minutes)
    bucketed = cleaned.select(*unit, b.alias("_b"))
    marks = F.explode(F.array(
        F.struct(F.col("_b").alias("bucket"), F.lit(1).alias("mark")),
        F.struct((F.col("_b") + 1).alias("bucket"), F.lit(2).alias("mark")),
    )).alias("m")
    exploded = bucketed.select(*unit, marks).select(*unit, "m.bucket", "m.mark")
    combined = exploded.groupBy(*unit, "bucket").agg(F.bit_or("mark").alias("mark"))
    return (combined.where((F.col("mark") % 2) == 1)
            .select(*unit, "bucket", (F.col("mark") == 1).alias("onset")))


def _series(rows: DataFrame, unit: Sequence[str], name: str, count: str) -> DataFrame:
    return rows.groupBy(*unit).agg(
        F.array_sort(F.collect_list("bucket")).alias(name),
        F.count("*").alias(count))


def active_buckets(cleaned: DataFrame, unit: Sequence[str] = ELEMENT,
                   **time_args) -> DataFrame:
    """Sorted distinct buckets of each unit: ``element_key, int_id,
    object_class, buckets, n_buckets`` for the default element unit."""
    s = _series(bucket_flags(cleaned, unit, **time_args), unit, "buckets", "n_buckets")
    return _with_element_key(s, unit)


def alarm_onsets(cleaned: DataFrame, unit: Sequence[str] = ELEMENT,
                 **time_args) -> DataFrame:
    """The first bucket of every run of consecutive buckets of each unit."""
    flags = bucket_flags(cleaned, unit, **time_args).where("onset")
    return _with_element_key(_series(flags, unit, "onsets", "n_onsets"), unit)


def onset_counts(flags: DataFrame, unit: Sequence[str]) -> DataFrame:
    """``unit..., n_onsets`` from bucket flags (a partial-aggregated count)."""
    return flags.where("onset").groupBy(*unit).agg(F.count("*").alias("n_onsets"))


def in_band(n: str = "n_onsets", low: int = BAND_LOW, high: int = BAND_HIGH):
    return F.col(n).between(low, high)


def filter_activity_band(onsets: DataFrame, low: int = BAND_LOW,
                         high: int = BAND_HIGH) -> DataFrame:
    """Units with more than ``low - 1`` and fewer than ``high + 1`` onsets."""
    return onsets.where(in_band("n_onsets", low, high)).select(
        "element_key", "int_id", "object_class", "n_onsets")


def unit_signatures(cleaned: DataFrame, unit: Sequence[str] = ELEMENT,
                    low: int = BAND_LOW, high: int = BAND_HIGH,
                    **time_args) -> DataFrame:
    """``unit..., onsets, n_onsets`` for the units inside the activity band.

    Onset counts are aggregated first and only in-band units are collected,
    so no list ever exceeds ``high`` entries, however noisy a unit is.
    """
    unit = list(unit)
    onset_rows = bucket_flags(cleaned, unit, **time_args).where("onset")
    counts = onset_counts(onset_rows, unit).where(in_band("n_onsets", low, high))
    kept = onset_rows.join(counts.select(*unit), unit, "left_semi")
    return _series(kept, unit, "onsets", "n_onsets")


def element_signatures(cleaned: DataFrame, low: int = BAND_LOW,
                       high: int = BAND_HIGH, **time_args) -> DataFrame:
    """In-band element signatures: ``element_key, int_id, object_class,
    onsets, n_onsets`` -- the input of every global similarity join."""
    return _with_element_key(unit_signatures(cleaned, ELEMENT, low, high, **time_args), ELEMENT)


def element_activity_profile(cleaned: DataFrame, low: int = BAND_LOW,
                             high: int = BAND_HIGH, **time_args) -> DataFrame:
    """Alarms, active buckets and onsets per element, with its band."""
    alarms = cleaned.groupBy(*ELEMENT).agg(F.count("*").alias("alarms"))
    flags = bucket_flags(cleaned, ELEMENT, **time_args)
    series = flags.groupBy(*ELEMENT).agg(
        F.count("*").alias("buckets"),
        F.count_if(F.col("onset")).alias("onsets"))
    prof = alarms.join(series, ELEMENT)
    band = (F.when(F.col("onsets") < low, "quiet")
            .when(F.col("onsets") > high, "noisy").otherwise("band"))
    return prof.select(
        display_key("int_id", "object_class").alias("element_key"), *ELEMENT,
        "alarms", "buckets", "onsets", band.alias("band"))


def onset_storms(cleaned: DataFrame, low: int = BAND_LOW, high: int = BAND_HIGH,
                 **time_args) -> DataFrame:
    """Per bucket: how many units start a burst there, and how many of those
    are in the activity band."""
    onset_rows = bucket_flags(cleaned, ELEMENT, **time_args).where("onset")
    counts = onset_counts(onset_rows, ELEMENT)
    tagged = onset_rows.join(counts, ELEMENT)
    return tagged.groupBy("bucket").agg(
        F.count("*").alias("units"),
        F.count_if(in_band("n_onsets", low, high)).alias("in_band_units"))


def equipment_members(rows: DataFrame, **time_args) -> DataFrame:
    """Element bucket series grouped under their equipment.

    ``rows`` are the rows of the equipment class job. One row per
    (eqp_id, eqp_object_class) with ``members`` sorted by element_key.
    """
    unit = ["eqp_id", "eqp_object_class", "int_id", "object_class"]
    series = _series(bucket_flags(rows, unit, **time_args), unit, "buckets", "n_buckets")
    member = F.struct(display_key("int_id", "object_class").alias("element_key"),
                      F.col("buckets").alias("buckets"))
    grouped = series.groupBy("eqp_id", "eqp_object_class").agg(
        F.array_sort(F.collect_list(member)).alias("members"))
    return grouped.select("eqp_id", "eqp_object_class", "members",
                          F.size("members").cast("long").alias("n_members"))


def _with_element_key(df: DataFrame, unit: Sequence[str]) -> DataFrame:
    if list(unit) != ELEMENT:
        return df
    rest = [c for c in df.columns if c not in ELEMENT]
    return df.select(display_key("int_id", "object_class").alias("element_key"),
                     *ELEMENT, *rest)
