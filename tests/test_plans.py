"""Physical plan checks: the pair joins are equi-joins that stay in the JVM,
and filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from burstmatch.plans import correlation
from burstmatch.plans import queries as q
from burstmatch.sources import read_alarms

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", [
    "correlated_pairs", "filter_strong_pairs", "shared_onset_pairs", "windowed_correlated_pairs",
    "equipment_pair_scores", "unordered_pairs", "size_band_candidates", "jaccard_scores",
    "alarm_timeline", "dense_timeline", "codes_per_slot", "approx_correlated_pairs",
     "dedupe_redelivered_alarms",
])
def test_no_cartesian_or_python_in_plan(spark, sf_small, name):
    text = plan_text(getattr(q, name)(spark, sf_small))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(q.correlated_pairs(spark, sf_small))
    schemas = [ln for ln in text.splitlines() if ln.startswith("ReadSchema:")]
    assert schemas and all(ln == "ReadSchema: struct<int_id:string,object_class:string,event_time:string>"
                           for ln in schemas)
    pushed = [ln for ln in text.splitlines() if ln.startswith("PushedFilters:")]
    assert pushed and all("IsNotNull(int_id)" in ln and "Not(EqualTo(object_class,150111))" in ln
                          for ln in pushed)


@pytest.mark.parametrize("name", ["parse_alarm_fields", "correlated_pairs_from_dump", "alarm_timeline_from_dump"])
def test_a_dump_record_is_split_once_per_scan(spark, sf_small, name):
    text = plan_text(getattr(q, name)(spark, sf_small))
    splits = sum("split(record" in line for line in text.splitlines() if line.startswith(("Condition", "Output", "Arg")))
    repeated = [line for line in text.splitlines() if line.count("split(record") > 1]
    assert not repeated and splits <= text.count("Scan parquet")


def test_requested_alarms_are_dealt_by_slot_before_grouping(spark, sf_small):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(q.alarm_timeline(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert any("hashpartitioning(element_key" in line and "slot" in line and "REPARTITION" in line
               for line in text.splitlines())


def test_class_report_joins_its_pairs_once(spark, sf_small):
    text = plan_text(correlation.equipment_class_report(read_alarms(spark, sf_small)))
    assert sum(line.startswith("Left keys") and "_partner_n_a" in line for line in text.splitlines()) == 1


@pytest.mark.parametrize("name", ["correlated_pairs", "partner_counts", "filter_strong_pairs"])
def test_correlated_elements_meet_on_two_buckets(spark, sf_small, name):
    text = plan_text(getattr(q, name)(spark, sf_small))
    assert any(line.startswith("Left keys") and "_first_a" in line and "_second_a" in line for line in text.splitlines())


def test_lagged_elements_meet_on_a_gap(spark, sf_small):
    text = plan_text(correlation.lagged_pairs(q.element_signatures(spark, sf_small)))
    assert any(line.startswith("Left keys") and "_gap_a" in line and "_stretch_a" in line for line in text.splitlines())
