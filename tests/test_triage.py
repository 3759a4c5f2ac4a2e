"""Incidents, burst leaders and code rules against plain models, on logs made up
for the tests: repeated and redelivered rows, ties, and runs longer than a day."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from burstmatch.operators.cleaning import clean_alarms
from burstmatch.operators.code_rules import code_baskets, code_rules
from burstmatch.operators.equipment import fill_missing_equipment, known_equipment
from burstmatch.plans.correlation import lagged_pairs, pairs_of_signatures, significant_pairs
from tests.helpers import alarm_rows, bucket_time, element_rows


def runs_of(buckets) -> list[list[int]]:
    ordered = sorted(set(buckets))
    return [[b for _, b in g] for _, g in groupby(enumerate(ordered), lambda x: x[1] - x[0])]


def random_log(rng: random.Random, elements: int, span: int, rows: int) -> list[dict]:
    log = []
    for i in range(rows):
        element = min(int(rng.expovariate(0.4)), elements - 1)  # the first ones hold most rows
        log.append(dict(alarm_id=i, int_id=str(element), object_class="706", second=rng.choice([0, 0, 7, 599]),
                        bucket=rng.randrange(-5, span), eqp_id=rng.choice(["", "", "4", None]), eqp_object_class="2",
                        standard_alarm_id=rng.choice(["a", "A", "a ", "", "b", None, "c", str(rng.randrange(200))])))
    log += rng.sample(log, rows // 10)  # repeated
    log += [r | {"bucket": r["bucket"] + 3} for r in rng.sample(log, rows // 20)]  # redelivered with another time
    return [r | {"event_time": bucket_time(r["bucket"], r["second"])} for r in log]


def test_code_rules_equal_a_plain_count(spark):
    rng = random.Random(7)
    log = random_log(rng, 12, 20, 1500)
    # One basket of unknown equipment with far more codes than one row pairs.
    log += [dict(alarm_id=10_000 + i, int_id="1", object_class="706", event_time=bucket_time(3), eqp_id="",
                 eqp_object_class="", standard_alarm_id=f"s{i}", bucket=3) for i in range(150)]
    baskets = defaultdict(set)
    for r in log:
        if r["eqp_id"] is not None and r["standard_alarm_id"] is not None:
            baskets[r["eqp_id"], r["eqp_object_class"], r["bucket"]].add(r["standard_alarm_id"])
    holders = Counter(c for own in baskets.values() for c in own)
    together = Counter((a, b) for own in baskets.values() for a in own for b in own if a != b)
    got = {(r.code_a, r.code_b): r for r in code_rules(code_baskets(clean_alarms(alarm_rows(spark, log)))).collect()}
    assert {k: r.together for k, r in got.items()} == together
    for (a, b), r in got.items():
        assert r.confidence == r.together / holders[a] and r.lift == got[b, a].lift
        assert r.lift == pytest.approx(r.together * len(baskets) / holders[a] / holders[b])
    assert code_rules(code_baskets(alarm_rows(spark, log).limit(0))).collect() == []


def test_lagged_pairs_equal_a_plain_search(spark):
    rng = random.Random(11)
    units = {}
    for i in range(40):
        if i % 4 and rng.random() < 0.8:  # follows the unit before it, and misses some of its bursts
            lag = rng.randint(-7, 7)
            own = {b + lag for b in units[str(i - 1)] if rng.random() < 0.9} | {rng.randrange(900)}
        else:
            own = set(rng.sample(range(0, 900, 2), rng.randint(11, 49)))
        units[str(i)] = own
    units["50"], units["51"] = {*range(0, 60, 4)}, {*range(2, 62, 4)}  # equally good at -2 and 2
    signatures = spark.createDataFrame([(u, "706", sorted(b)) for u, b in units.items()],
                                       "int_id string, object_class string, onsets array<long>")
    expected = {}
    for a, x in units.items():
        for b, y in units.items():
            if int(a) > int(b) and 5 * abs(len(x) - len(y)) < max(len(x), len(y)):
                options = [(len({t + lag for t in x} & y), -abs(lag), lag) for lag in range(-6, 7)]
                shared, _, lag = max(options)
                if 5 * shared > 2 * (len(x) + len(y) - shared):
                    expected[f"{a}_706", f"{b}_706"] = (lag, shared, shared / (len(x) + len(y) - shared))
    got = {(r.key_a, r.key_b): tuple(r)[2:] for r in lagged_pairs(signatures).collect()}
    assert got == expected and len({lag for lag, _, _ in got.values()}) > 6
    unmoved = {(r.key_a, r.key_b, r.score) for r in lagged_pairs(signatures, max_lag=0).collect()}
    assert unmoved == {tuple(r) for r in pairs_of_signatures(signatures).collect()}


@pytest.mark.parametrize("span", [50, 86_400])
def test_known_equipment_in_spans(spark, span):
    rng = random.Random(span)
    rows = [(u, "1", at, rng.choice([None, None, None, "p", "q"]) if u != "none" else None)
            for u in ("busy", "none") for at in rng.sample(range(-300, 900), 400)]
    seconds = spark.createDataFrame(rows, "int_id string, object_class string, at long, known string")
    for r in known_equipment(seconds, span).collect():
        own = sorted((at, k) for u, _, at, k in rows if u == r.int_id and k)
        earlier, later = [k for at, k in own if at <= r["at"]], [k for at, k in own if at >= r["at"]]
        assert (r.earlier, r.later) == (earlier[-1] if earlier else None, later[0] if later else None)


def test_missing_equipment_equals_a_plain_search(spark):
    log = random_log(random.Random(13), 8, 40, 500)
    for i, r in enumerate(log):
        r["eqp_object_class"] = None if i % 17 == 0 else "2"
        r["eqp_id"] = r["eqp_id"] and f"{r['eqp_id']}{i % 3}"
    rows = fill_missing_equipment(clean_alarms(alarm_rows(spark, log))).collect()
    known = defaultdict(list)
    for r in log:
        if r["eqp_id"] and r["eqp_object_class"] is not None:
            known[r["int_id"]].append((r["event_time"], r["eqp_id"], r["eqp_object_class"]))
    expected = Counter()
    for r in log:
        place, source = (r["eqp_id"], r["eqp_object_class"]), "own"
        if not place[0] or place[1] is None:
            before = [k for k in known[r["int_id"]] if k[0] <= r["event_time"]]
            after = [k for k in known[r["int_id"]] if k[0] > r["event_time"]]
            nearest = min((k for k in before if k[0] == max(before)[0]), default=None) or min(after, default=None)
            source = "earlier" if before else "later" if after else "none"
            place = nearest[1:] if nearest else place
        expected[r["alarm_id"], f"{r['int_id']}_706", *place, source] += 1
    assert Counter((r.alarm_id, r.element_key, r.eqp_id, r.eqp_object_class, r.source) for r in rows) == expected


def test_significant_pairs_equal_a_plain_test_of_all_pairs(spark):
    rng = random.Random(17)
    units = {str(i): {*rng.sample(range(2000), rng.randint(11, 49)), *rng.sample(range(3), 2)} for i in range(60)}
    for i in range(0, 12, 2):  # planted pairs
        units[str(i + 1)] = {b if rng.random() < 0.3 else rng.randrange(2000) for b in units[str(i)]}
    units = {u: b for u, b in units.items() if 11 <= len(b) <= 49}
    total = sum(map(len, units.values()))
    chance = sum((n / total) ** 2 for n in Counter(b for own in units.values() for b in own).values())
    judged = {}
    for a, x in units.items():
        for b, y in units.items():
            if int(a) > int(b) and 5 * abs(len(x) - len(y)) < max(len(x), len(y)):
                mean, shared = len(x) * len(y) * chance, len(x & y)
                p = math.fsum(math.exp(i * math.log(mean) - mean - math.lgamma(i + 1)) for i in range(shared, shared + 150))
                judged[f"{a}_706", f"{b}_706"] = (shared, mean, p if shared else 1.0)
    limit = max((p for _, _, p in judged.values()
                 if p <= 0.05 * sum(q <= p * (1 + 1e-9) for _, _, q in judged.values()) / len(judged)), default=-1)
    expected = {k: v for k, v in judged.items() if v[2] <= limit * (1 + 1e-9)}
    signatures = spark.createDataFrame([(u, "706", sorted(b), len(b)) for u, b in units.items()],
                                       "int_id string, object_class string, onsets array<long>, n_onsets long")
    got = {(r.key_a, r.key_b): tuple(r)[2:] for r in significant_pairs(signatures).collect()}
    assert got.keys() == expected.keys() and 3 <= len(got) < 12
    for key, values in got.items():
        assert values == pytest.approx(expected[key], rel=1e-9)
    assert significant_pairs(signatures.limit(0)).collect() == []


def test_equipment_windows_grow_by_a_row_at_a_time(spark, capsys):
    fill_missing_equipment(clean_alarms(alarm_rows(spark, element_rows("1", "706", [1, 5])))).explain()
    plan = capsys.readouterr().out
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
