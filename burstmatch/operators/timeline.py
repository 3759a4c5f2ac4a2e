"""Alarm-code timelines: 10-second slots, a 10-minute day grid per request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstmatch.functions import display_key, floor_to, parse_event_time, slot_index
from burstmatch.layout import SLOT_SECONDS, SPINE_STEP_MINUTES, SPINE_STEPS
from burstmatch.operators.cleaning import request_keys


def timed_alarms(alarms: DataFrame) -> DataFrame:
    """Rows with an id, a class and a valid time, with no id or class
    exclusion; adds ``element_key`` and the parsed ``event_ts``."""
    return (alarms.where(F.col("int_id").isNotNull() & F.col("object_class").isNotNull())
            .withColumn("event_ts", parse_event_time("event_time"))
            .where(F.col("event_ts").isNotNull())
            .withColumn("element_key", display_key("int_id", "object_class")))


def slot_alarms(alarms: DataFrame, seconds: int = SLOT_SECONDS) -> DataFrame:
    """``alarm_id, element_key, slot``: the time floored to ``seconds``."""
    return timed_alarms(alarms).select(
        "alarm_id", "element_key", floor_to("event_ts", seconds).alias("slot"))


def _coded(alarms: DataFrame) -> DataFrame:
    return timed_alarms(alarms).where(F.col("standard_alarm_id").isNotNull())


def _codes(col: str = "standard_alarm_id") -> list[F.Column]:
    s = F.array_sort(F.collect_set(col))
    return [F.array_join(s, "+").alias("codes"), F.size(s).cast("long").alias("n_codes")]


def codes_per_slot(alarms: DataFrame, seconds: int = SLOT_SECONDS) -> DataFrame:
    """``element_key, slot, codes, n_codes``: distinct codes of every element
    in every slot, ascending and joined by '+'. ``collect_set`` merges on the
    map side, so repeated rows cost nothing after the first stage."""
    rows = _coded(alarms).select("element_key", floor_to("event_ts", seconds).alias("slot"),
                                 "standard_alarm_id")
    return rows.groupBy("element_key", "slot").agg(*_codes())


def alarm_timeline(alarms: DataFrame, requests: DataFrame,
                   seconds: int = SLOT_SECONDS) -> DataFrame:
    """``request_id, element_key, slot, codes`` for every key of every request.

    Codes are aggregated per (element, slot) for the requested elements only
    (a semi-join), then fanned out to the requests that name each element.
    """
    keys = request_keys(requests)
    wanted = keys.select("element_key").distinct()
    rows = _coded(alarms).join(wanted, "element_key", "left_semi")
    # Dealt by slot as well before grouping: a chattering element then leaves the
    # join in many parts, and the join itself can be split where it is skewed.
    codes = (rows.select("element_key", floor_to("event_ts", seconds).alias("slot"),
                         "standard_alarm_id").repartition("element_key", "slot")
             .groupBy("element_key", "slot").agg(*_codes()))
    return keys.join(codes, "element_key").select("request_id", "element_key", "slot", "codes")


def time_spine(requests: DataFrame, steps: int = SPINE_STEPS,
               step_minutes: int = SPINE_STEP_MINUTES) -> DataFrame:
    """``request_id, element_key, slot``: ``steps`` slots after each request's
    start, one every ``step_minutes``, the start itself excluded."""
    starts = requests.select("request_id", "start_time").join(request_keys(requests), "request_id")
    k = F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("k")
    return starts.select("request_id", "element_key", "start_time", k).select(
        "request_id", "element_key",
        F.timestamp_add("MINUTE", F.col("k") * F.lit(step_minutes), F.col("start_time")).alias("slot"))


def dense_timeline(alarms: DataFrame, requests: DataFrame, steps: int = SPINE_STEPS,
                   step_minutes: int = SPINE_STEP_MINUTES) -> DataFrame:
    """The spine of every request and key, with the codes of each slot
    ``[slot, slot + step)`` or NULL when quiet.

    Alarm rows meet requests on (element_key, calendar day), the days that a
    request's window touches, so an element with a long history is only
    compared with requests over the days they cover.
    """
    keys = request_keys(requests)
    reqs = requests.select("request_id", "start_time").join(keys, "request_id")
    first = F.timestamp_add("MINUTE", F.lit(step_minutes), F.col("start_time"))
    last = F.timestamp_add("MINUTE", F.lit(step_minutes * (steps + 1)), F.col("start_time"))
    days = F.sequence(F.to_date(first), F.to_date(last))
    req_days = reqs.select("request_id", "element_key", "start_time",
                           F.explode(days).alias("day"))
    wanted = keys.select("element_key").distinct()
    rows = (_coded(alarms).join(wanted, "element_key", "left_semi")
            .select("element_key", "event_ts", "standard_alarm_id",
                    F.to_date("event_ts").alias("day")))
    matched = rows.join(req_days, ["element_key", "day"]).withColumn(
        "k", slot_index("event_ts", "start_time", step_minutes))
    matched = matched.where(F.col("k").between(1, steps))
    codes = matched.groupBy("request_id", "element_key", "k").agg(
        F.array_join(F.array_sort(F.collect_set("standard_alarm_id")), "+").alias("codes"))
    spine = reqs.select("request_id", "element_key", "start_time",
                        F.explode(F.sequence(F.lit(1).cast("long"), F.lit(steps).cast("long"))).alias("k"))
    out = spine.join(codes, ["request_id", "element_key", "k"], "left")
    return out.select(
        "request_id", "element_key",
        F.timestamp_add("MINUTE", F.col("k") * F.lit(step_minutes), F.col("start_time")).alias("slot"),
        "codes")
