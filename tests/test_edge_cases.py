"""Edge cases of parsing, time handling, onsets, orientation and outputs."""

from __future__ import annotations

import datetime as dt
import os

from burstmatch.layout import RECORD_SEP
from burstmatch.operators.cleaning import clean_alarms, rejected_alarm_rows
from burstmatch.operators.signatures import alarm_onsets, bucket_alarms
from burstmatch.operators.timeline import codes_per_slot, time_spine
from burstmatch.plans import correlation
from burstmatch.sources import parse_alarm_fields, read_alarm_dump
from tests.helpers import alarm_rows, element_rows, even, multiset


def _record(fields: dict, n: int = 175) -> str:
    vals = [""] * n
    for pos, v in fields.items():
        vals[pos] = v
    return "_|".join(vals)


def test_dump_reader_keeps_newlines_pipes_and_open_end(spark, workdir):
    # Made-up dump text for the test.
    a = _record({13: "1", 14: "706", 17: "2014-11-03 00:00:00", 18: "line\nbreak | pipe"})
    b = _record({13: "2", 14: "706", 17: "2014-11-03 00:10:00"})
    with open(os.path.join(workdir, "x.dat"), "wb") as fh:
        fh.write((a + RECORD_SEP + b).encode())           # last record without terminator
    with open(os.path.join(workdir, "y.dat"), "wb") as fh:
        fh.write((b + RECORD_SEP).encode())
    df = read_alarm_dump(spark, workdir)
    assert multiset(df.collect()) == multiset([("x.dat", a), ("x.dat", b), ("y.dat", b)])
    parsed = parse_alarm_fields(df.select("record")).collect()
    assert sorted(r.f18 for r in parsed) == ["", "", "line\nbreak | pipe"]
    assert {r.n_fields for r in parsed} == {175}


def test_time_parsing_and_buckets(spark):
    times = {
        "2014-11-03 00:09:59": 0, "2014-11-03 00:10:00": 1, "2014-11-02 23:59:59": -1,
        "2014-12-31 23:50:00": 8495, "2015-01-01 00:00:00": 8496, "2014-11-03 00:09:59.0": 0,
        " 2014-11-03 00:10 ": 1,
    }
    bad = ["2014-11-31 00:00:00", "", "-", "NULL", "2014/11/05 10:00:00", "2014-11-03 24:00:00",
           "2014-11-03", "2014-11-03T00:10:00"]
    rows = [dict(alarm_id=i, int_id="1", object_class="706", event_time=t)
            for i, t in enumerate(list(times) + bad)]
    df = alarm_rows(spark, rows)
    got = {r.alarm_id: r.bucket for r in bucket_alarms(clean_alarms(df)).collect()}
    assert got == {i: b for i, b in enumerate(times.values())}
    reasons = {r.event_time: r.reason for r in rejected_alarm_rows(df).collect()}
    assert reasons == {t: "bad_time" for t in bad}


def test_buckets_ignore_the_session_time_zone(spark):
    rows = [dict(int_id="1", object_class="706", event_time="2024-03-10 02:30:00"),
            dict(int_id="1", object_class="706", event_time="2014-11-03 00:00:00")]
    df = alarm_rows(spark, rows)
    before = sorted(r.bucket for r in bucket_alarms(df).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = sorted(r.bucket for r in bucket_alarms(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    # 3415 days and 2.5 hours after the origin.
    assert before == after == [0, 3415 * 144 + 15]


def test_onsets_of_runs(spark):
    df = alarm_rows(spark, element_rows("1", "706", [1, 2, 3, 7, 9, 10, 8495, 8496, -1]))
    row = alarm_onsets(df).collect()[0]
    assert row.onsets == [-1, 1, 7, 9, 8495] and row.n_onsets == 5


def test_lower_case_e_passes_and_upper_case_is_dropped(spark):
    df = alarm_rows(spark, [dict(int_id="1e5", object_class="706", event_time="2014-11-03 00:00:00"),
                            dict(int_id="1E5", object_class="706", event_time="2014-11-03 00:00:00")])
    assert [r.int_id for r in clean_alarms(df).collect()] == ["1e5"]


def test_equal_ranks_put_the_larger_text_first(spark):
    rows = element_rows("12", "3", even(12, 0)) + element_rows("1", "23", even(12, 0)) \
        + element_rows("9999999999999999999", "706", even(12, 100)) \
        + element_rows("1e5", "706", even(12, 100))
    got = multiset(correlation.correlated_pairs(alarm_rows(spark, rows)).collect())
    assert got == multiset([("1_23", "12_3", 1.0), ("9999999999999999999_706", "1e5_706", 1.0)])


def test_one_id_under_two_classes(spark):
    rows = element_rows("5", "706", even(12, 0)) + element_rows("5", "10011", even(12, 1)) \
        + element_rows("6", "706", even(12, 0), eqp_id="9")
    df = alarm_rows(spark, rows)
    units = correlation.same_equipment_rows(df)
    # The id-on-equipment unit merges both classes: buckets 0..23 form one run.
    from burstmatch.operators.signatures import unit_signatures
    assert unit_signatures(units, ["eqp_id", "int_id"], low=1).where("int_id = '5'").first().n_onsets == 1
    assert correlation.correlated_pairs(df).count() == 1


def test_codes_per_ten_second_slot(spark):
    rows = [dict(int_id="1", object_class="706", event_time=t, standard_alarm_id=c)
            for t, c in [("2014-11-03 10:17:31", "b"), ("2014-11-03 10:17:35", "a"),
                         ("2014-11-03 10:17:38.0", "a"), ("2014-11-03 10:17:40", "c")]]
    got = {r.slot: (r.codes, r.n_codes) for r in codes_per_slot(alarm_rows(spark, rows)).collect()}
    assert got == {dt.datetime(2014, 11, 3, 10, 17, 30): ("a+b", 2),
                   dt.datetime(2014, 11, 3, 10, 17, 40): ("c", 1)}


def test_spine_covers_the_next_day(spark):
    req = spark.createDataFrame([(1, "1_706", "1_706", dt.datetime(2014, 11, 3))],
                                "request_id long, key_a string, key_b string, start_time timestamp_ntz")
    slots = sorted(r.slot for r in time_spine(req).collect())
    assert len(slots) == 144
    assert slots[0] == dt.datetime(2014, 11, 3, 0, 10) and slots[-1] == dt.datetime(2014, 11, 4)
