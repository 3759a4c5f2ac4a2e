"""A hand-built log that pins thresholds, gate asymmetry, zero scores and
pair orientation for the three pair jobs and the global report.

Each element alarms once per listed bucket; ``even(n, s)`` is the n buckets
s, s+2, ... (all isolated, so every bucket is an onset).
"""

from __future__ import annotations

import pytest

from burstmatch.operators.cleaning import clean_alarms
from burstmatch.plans import correlation
from tests.helpers import alarm_rows, element_rows, even, multiset

ELEMENTS = [
    ("101", "706", "9", even(12, 0) + [22, 23, 24]),  # a repeat and a run: 12 onsets
    ("102", "10011", "9", even(12, 4)),   # 10 of 14 onsets shared with 101
    ("103", "706", "9", even(12, 100)),   # zero scores, kept only by the class report
    ("104", "706", "9", even(15, 0)),     # a size ratio of exactly 0.2 against 101 fails
    ("105", "706", "9", even(18, 0)),     # the gate passes only from 105 to 104
    ("106", "706", "9", even(10, 0)),     # 10 onsets: below the band
    ("107", "706", "9", even(50, 0)),     # 50 onsets: above the band
    ("108", "201", "8", even(12, 0)),     # pairs across equipment, global job only
    ("109", "706", "7", even(14, 200)),   # score exactly 0.4 with 110
    ("110", "706", "7", even(14, 212)),
    ("1.1E9", "706", "9", even(12, 0)),   # scientific-notation id: cleaned away
    ("111", "150111", "9", even(12, 0)),  # excluded class
]


@pytest.fixture(scope="module")
def alarms(spark):
    rows = []
    for int_id, cls, eqp, buckets in ELEMENTS:
        rows += element_rows(int_id, cls, buckets, eqp_id=eqp, eqp_class="1")
    return alarm_rows(spark, rows)


def test_global_pairs(alarms):
    got = multiset(correlation.correlated_pairs(alarms).collect())
    assert got == multiset([
        ("102_10011", "101_706", 10 / 14),
        ("102_10011", "108_201", 10 / 14),
        ("105_706", "104_706", 15 / 18),
        ("108_201", "101_706", 1.0),
    ])


def test_same_equipment_pairs_are_directed(alarms):
    got = multiset(correlation.same_equipment_report(alarms).collect())
    assert got == multiset([
        ("9", "101", "102", 10 / 14),
        ("9", "102", "101", 10 / 14),
        ("9", "105", "104", 15 / 18),
    ])


def test_equipment_class_report_keeps_zero_scores(alarms):
    got = multiset(correlation.equipment_class_report(alarms).collect())
    assert got == multiset([
        ("7_1+706", "7", "1", "109_706", "110_706", 0.4),
        ("9_1+10011+706", "9", "1", "101_706", "102_10011", 10 / 14),
        ("9_1+10011+706", "9", "1", "101_706", "103_706", 0.0),
        ("9_1+10011+706", "9", "1", "102_10011", "103_706", 0.0),
        ("9_1+10011+706", "9", "1", "104_706", "105_706", 15 / 18),
    ])
