"""Row filters and projections over the alarm log.

All of them are narrow (no shuffle) except ``filter_element``, a semi-join,
and ``dedupe_redelivered_alarms``, a map-side-combined aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstmatch.functions import display_key, parse_event_time
from burstmatch.layout import EXCLUDED_CLASSES, HISTORY_FIELDS, REPORT_CLASSES

REASONS = ["missing_field", "scientific_id", "excluded_class", "bad_time"]


def exclusion_reason(excluded_classes: Sequence[str] = EXCLUDED_CLASSES) -> Column:
    """The first reason that cleaning excludes a row for, or NULL if kept.

    Ids are compared as text: an upper-case 'E' marks an id written in
    scientific notation; a lower-case 'e' passes.
    """
    return (
        F.when(F.col("int_id").isNull() | F.col("object_class").isNull()
               | F.col("event_time").isNull(), F.lit("missing_field"))
        .when(F.col("int_id").contains("E"), F.lit("scientific_id"))
        .when(F.col("object_class").isin(list(excluded_classes)), F.lit("excluded_class"))
        .when(parse_event_time("event_time").isNull(), F.lit("bad_time"))
    )


def kept_by_cleaning(excluded_classes: Sequence[str] = EXCLUDED_CLASSES) -> Column:
    """The cleaning predicate as a plain conjunction, so that the null checks
    and the class test reach the Parquet scan as pushed filters."""
    return (F.col("int_id").isNotNull() & F.col("object_class").isNotNull()
            & F.col("event_time").isNotNull()
            & ~F.col("int_id").contains("E")
            & ~F.col("object_class").isin(list(excluded_classes))
            & parse_event_time("event_time").isNotNull())


def clean_alarms(alarms: DataFrame,
                 excluded_classes: Sequence[str] = EXCLUDED_CLASSES) -> DataFrame:
    """Rows with a key and a valid time, no scientific-notation id and no
    excluded class; all columns unchanged, repeated rows kept."""
    return alarms.where(kept_by_cleaning(excluded_classes))


def rejected_alarm_rows(alarms: DataFrame,
                        excluded_classes: Sequence[str] = EXCLUDED_CLASSES) -> DataFrame:
    """Every row that ``clean_alarms`` drops, with the first reason for it."""
    return (alarms.withColumn("reason", exclusion_reason(excluded_classes))
            .where(F.col("reason").isNotNull())
            .select("alarm_id", "int_id", "object_class", "event_time", "reason"))


def filter_time_length(df: DataFrame, length: int = 19) -> DataFrame:
    """Rows whose raw, untrimmed event_time is exactly ``length`` characters."""
    return df.where(F.length("event_time") == length)


def filter_classes(df: DataFrame, classes: Sequence[str] = REPORT_CLASSES) -> DataFrame:
    """Rows whose object_class is one of ``classes``, compared as exact text."""
    return df.where(F.col("object_class").isin(list(classes)))


def request_keys(requests: DataFrame) -> DataFrame:
    """``request_id, element_key``: the distinct non-null keys of each request."""
    keys = requests.select(
        "request_id", F.explode(F.array("key_a", "key_b")).alias("element_key"))
    return keys.where(F.col("element_key").isNotNull()).distinct()


def filter_element(alarms: DataFrame, requests: DataFrame) -> DataFrame:
    """The raw rows of the elements named by any request, each row once.

    A left-semi join on the exact element key; no other cleaning.
    """
    wanted = request_keys(requests).select("element_key").distinct()
    keyed = alarms.withColumn("_key", display_key("int_id", "object_class"))
    kept = keyed.join(wanted.withColumnRenamed("element_key", "_key"), "_key", "left_semi")
    return kept.select(*alarms.columns)


def element_keys(alarms: DataFrame) -> DataFrame:
    """``alarm_id, element_key, equipment_key`` for every row."""
    return alarms.select(
        "alarm_id",
        display_key("int_id", "object_class").alias("element_key"),
        display_key("eqp_id", "eqp_object_class").alias("equipment_key"),
    )


def alarm_details(cleaned: DataFrame) -> DataFrame:
    """Each cleaned row as its element key and the 14 report history fields."""
    return cleaned.select(display_key("int_id", "object_class").alias("element_key"),
                          *HISTORY_FIELDS)


def dedupe_redelivered_alarms(alarms: DataFrame, key: str = "alarm_id",
                              order: str = "received_at") -> DataFrame:
    """One row per alarm serial number: its first delivery.

    ``min_by`` over a struct of the row is a partial aggregate, so a serial
    number delivered very often is reduced on the map side, never in one task.
    """
    cols = [c for c in alarms.columns if c != key]
    first = alarms.groupBy(key).agg(
        F.min_by(F.struct(*cols), F.col(order)).alias("_row"))
    return first.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*alarms.columns)
