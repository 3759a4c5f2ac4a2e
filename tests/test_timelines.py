"""Timelines against results worked out by hand."""

from __future__ import annotations

import datetime as dt

from burstmatch.operators.timeline import alarm_timeline, dense_timeline
from tests.helpers import alarm_rows

REQUESTS = "request_id long, key_a string, key_b string, start_time timestamp_ntz"


def _alarm(int_id: str, time: str, code: str | None) -> dict:
    return dict(int_id=int_id, object_class="706", event_time=f"2014-11-05 {time}", standard_alarm_id=code)


def _slot(minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2014, 11, 5, 0, minute, second)


def test_codes_of_requested_elements(spark):
    alarms = alarm_rows(spark, [
        _alarm("1", "00:01:03", "b"), _alarm("1", "00:01:09", "a"), _alarm("1", "00:01:09", "a"),
        _alarm("1", "00:01:10", "c"), _alarm("1", "00:02:00", None), _alarm("2", "00:01:00", "d"),
        _alarm("3", "00:01:00", "e")])
    requests = spark.createDataFrame([(7, "1_706", "2_706", _slot(0)), (8, "1_706", None, _slot(0)),
                                      (9, "4_706", None, _slot(0))], REQUESTS)
    got = sorted((r.request_id, r.element_key, r.slot, r.codes) for r in alarm_timeline(alarms, requests).collect())
    assert got == [(7, "1_706", _slot(1), "a+b"), (7, "1_706", _slot(1, 10), "c"), (7, "2_706", _slot(1), "d"),
                   (8, "1_706", _slot(1), "a+b"), (8, "1_706", _slot(1, 10), "c")]


def test_every_slot_of_the_spine_is_listed(spark):
    alarms = alarm_rows(spark, [_alarm("1", "00:20:04", "a")])
    requests = spark.createDataFrame([(7, "1_706", None, _slot(0))], REQUESTS)
    got = dense_timeline(alarms, requests, steps=3, step_minutes=10).collect()
    assert sorted((r.slot, r.codes or "") for r in got) == [(_slot(10), ""), (_slot(20), "a"), (_slot(30), "")]
