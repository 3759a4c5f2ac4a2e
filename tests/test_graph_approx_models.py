"""Clusters against union-find, approximate operators against their error
bounds, and the learned views against held-out data."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from burstmatch.operators import approx, graph, models
from burstmatch.operators.cleaning import clean_alarms
from burstmatch.operators.signatures import bucket_alarms, element_signatures
from burstmatch.plans import correlation
from burstmatch.plans import queries as q
from burstmatch.sources import read_alarms
from tests.conftest import data_root


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    return {x: (min(m), len(m)) for m in comps.values() for x in m}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [tuple(rng.sample(nodes, 2)) for _ in range(90)]
    edges += [(f"c{i}", f"c{i + 1}") for i in range(40)]  # a long chain
    df = spark.createDataFrame([(a, b, 0.5) for a, b in edges], "key_a string, key_b string, score double")
    got = {r.element_key: (r.cluster, r.cluster_size) for r in graph.correlation_clusters(df).collect()}
    assert got == union_find(edges)


def test_partner_counts_sum_to_twice_the_pairs(spark, sf_medium):
    pairs = q.correlated_pairs(spark, sf_medium)
    counts = graph.partner_counts(pairs)
    assert counts.agg(F.sum("partners")).first()[0] == 2 * pairs.count()


def test_approx_pairs_are_exact_and_recall_is_bounded(spark):
    for sf in ("sf0.01", "sf0.1"):
        folder = os.path.join(data_root(), sf)
        exact = {(r.key_a, r.key_b): r.score for r in q.correlated_pairs(spark, folder).collect()}
        found = {(r.key_a, r.key_b): r.score for r in q.approx_correlated_pairs(spark, folder).collect()}
        assert all(k in exact and abs(exact[k] - v) < 1e-12 for k, v in found.items())
        assert len(found) >= 0.9 * len(exact)
        strong = [k for k, v in exact.items() if v >= 0.6]
        assert sum(k in found for k in strong) >= 0.95 * len(strong)


def test_approx_active_elements_within_bound(spark, sf_medium):
    b = bucket_alarms(clean_alarms(read_alarms(spark, sf_medium)))
    exact = {r.bucket: r.n for r in b.groupBy("bucket").agg(F.count_distinct("element_key").alias("n")).collect()}
    est = {r.bucket: r.elements for r in approx.approx_active_elements(b).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)


def test_forecast_beats_the_majority_class_on_held_out_days(spark):
    cleaned = clean_alarms(read_alarms(spark, os.path.join(data_root(), "sf0.1")))
    forecast, evaluation = models.onset_forecast(cleaned)
    ev = evaluation.first()
    assert ev.n_test > 0 and ev.accuracy >= ev.base_rate + 0.03
    assert forecast.where(~F.col("probability").between(0, 1)).count() == 0


def test_signature_clusters_group_identical_patterns(spark):
    from tests.helpers import alarm_rows, element_rows, even
    rows = []
    for i in range(4):
        rows += element_rows(str(10 + i), "706", even(30, 0))       # bursts in the first days
        rows += element_rows(str(20 + i), "706", even(30, 2000))    # bursts two weeks later
    clusters = models.signature_clusters(clean_alarms(alarm_rows(spark, rows)), k=2)
    by = {r.int_id: r.cluster for r in clusters.collect()}
    assert len({by[str(10 + i)] for i in range(4)}) == 1
    assert len({by[str(20 + i)] for i in range(4)}) == 1
    assert by["10"] != by["20"]


def test_one_odd_date_adds_one_day(spark):
    from tests.helpers import alarm_rows, element_rows, even
    rows = element_rows("1", "706", even(3, 0)) + element_rows("2", "706", [0]) + [
        dict(int_id="1", object_class="706", event_time="1970-01-01 00:00:00")]
    cleaned = clean_alarms(alarm_rows(spark, rows))
    daily = {(r.int_id, r.day): r.onsets for r in models.daily_onsets(cleaned).collect()}
    assert daily == {("1", -16377): 1, ("1", 0): 3, ("2", 0): 1}
    clusters = models.signature_clusters(cleaned, k=2).collect()
    assert {r.int_id: r.n_onsets for r in clusters} == {"1": 4, "2": 1}


def test_silent_days_count_in_the_features(spark):
    daily = spark.createDataFrame([("1", "706", d, n) for d, n in ((0, 4), (1, 2), (7, 3), (8, 0))],
                                  "int_id string, object_class string, day long, onsets long")
    got = {r.day: (r.last_3d, r.last_7d, r.rate_so_far, r.burst_next) for r in models.forecast_features(daily).collect()}
    assert got == {0: (4, 4, 4, 1), 1: (6, 6, 3, 0), 7: (3, 5, 9 / 8, 0), 8: (3, 3, 1, None)}


def test_size_band_candidates_are_the_directed_gate(spark, sf_small):
    sig = element_signatures(clean_alarms(read_alarms(spark, sf_small))).collect()
    expected = {(a.element_key, b.element_key) for a in sig for b in sig
                if (a.int_id, a.object_class) != (b.int_id, b.object_class)
                and 5 * abs(a.n_onsets - b.n_onsets) < a.n_onsets}
    got = {(r.key_a, r.key_b) for r in q.size_band_candidates(spark, sf_small).collect()}
    assert got == expected


def test_pairs_without_a_common_mark_are_not_compared(spark):
    # 1024 buckets apart, onsets set the same bit; the last element shares none with the others.
    onsets = {"1": range(0, 22, 2), "2": range(1024, 1046, 2), "3": range(20, 42, 2), "4": range(101, 123, 2)}
    signatures = spark.createDataFrame([(k, "706", list(v), 11) for k, v in onsets.items()],
                                       "int_id string, object_class string, onsets array<long>, n_onsets long")
    pairs = correlation.size_band_candidates(signatures)
    assert "_marks_0" in pairs._jdf.queryExecution().executedPlan().toString()
    got = {(r.int_id_a, r.int_id_b): r.shared for r in pairs.collect()}
    assert got == {(a, b): len(set(onsets[a]) & set(onsets[b])) for a in onsets for b in onsets if a != b}


def test_windowed_pairs_restart_onsets_at_the_border(spark):
    from tests.helpers import alarm_rows, element_rows
    # Runs crossing bucket 2160 restart there: 2159 and 2160 are both onsets.
    buckets = [2159 + 0, 2160] + [2162 + 2 * i for i in range(11)]
    rows = element_rows("1", "706", buckets) + element_rows("2", "706", buckets)
    got = correlation.windowed_correlated_pairs(alarm_rows(spark, rows)).collect()
    assert [(r.window_index, r.key_a, r.key_b, r.score) for r in got] == [(1, "2_706", "1_706", 1.0)]
