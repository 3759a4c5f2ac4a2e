"""Daily changes of pairs, frequent code sequences and storm alerts, against plain
models on logs made up for the tests, with repeated rows and stops in between."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import groupby

import pytest

from burstmatch.operators.cleaning import clean_alarms
from burstmatch.operators.sequences import burst_codes, frequent_code_sequences
from burstmatch.plans.correlation import correlated_pairs
from burstmatch.sources.tables import ALARM_SCHEMA
from burstmatch.streaming.storm_alerts import StreamingStormAlerts
from tests.helpers import alarm_rows, bucket_time

NOON = dt.datetime(2014, 12, 5, 12)


def test_sequences_equal_a_plain_search(spark):
    rng = random.Random(19)
    log = [dict(int_id=str(rng.randrange(9)), object_class="706", standard_alarm_id=rng.choice(["a", "b", "c", "D", "", None]),
                event_time=bucket_time(rng.randrange(60), rng.choice([0, 0, 30, 599]))) for _ in range(500)]
    bursts = defaultdict(list)
    for unit in {r["int_id"] for r in log}:
        own = sorted((r["event_time"], r["standard_alarm_id"]) for r in log if r["int_id"] == unit and r["standard_alarm_id"] is not None)
        slots = sorted({r["event_time"][:15] for r in log if r["int_id"] == unit})
        numbers = [(dt.datetime.fromisoformat(s + "0:00") - NOON) // dt.timedelta(minutes=10) for s in slots]
        for _, run in groupby(enumerate(zip(slots, numbers)), lambda x: x[1][1] - x[0]):
            times = {slot for _, (slot, _) in run}
            bursts[unit].append([(at, code) for at, code in own if at[:15] in times])

    def grow(rows, codes, after):
        for at, code in rows:
            if at > after and code not in codes:
                yield (*codes, code)
                yield from grow(rows, (*codes, code), at)

    holders = defaultdict(set)
    for unit, own in bursts.items():
        for rows in own:
            for codes in set(grow(sorted(set(rows)), (), "")):
                holders[codes].add(unit)
    expected = {codes: len(units) for codes, units in holders.items() if len(codes) > 1 and len(units) >= 4}
    got = frequent_code_sequences(burst_codes(clean_alarms(alarm_rows(spark, log + log[:50]))), 4).collect()
    assert len(got) == len(expected) and {tuple(r.codes): r.n_elements for r in got} == expected
    assert max(map(len, expected)) > 2
    assert frequent_code_sequences(burst_codes(alarm_rows(spark, []))).collect() == []


@pytest.mark.parametrize("parts", [1, 4])
def test_storms_equal_a_plain_search_whatever_the_batches(spark, workdir, parts):
    rng = random.Random(23)
    log, minute = [], 0.0
    for i in range(400):
        minute += rng.choice([0, 0, 0.5, 2, 10]) if i % 40 else 21
        log.append(dict(alarm_id=i, int_id=str(min(int(rng.expovariate(0.3)), 9)), object_class="706", event_time=bucket_time(1),
                        eqp_id=rng.choice(["", "", "", "7", None]), eqp_object_class="2", received_at=NOON + dt.timedelta(minutes=minute)))
    # One element that never stops alarming is no storm.
    log += [dict(alarm_id=1000 + i, int_id="1", object_class="706", event_time=bucket_time(1), eqp_id="8", eqp_object_class="2",
                 received_at=NOON + dt.timedelta(minutes=i)) for i in range(100)]
    log = sorted(log + log[::9], key=lambda r: r["received_at"])
    expected, ten = set(), dt.timedelta(minutes=10)
    for eqp in ("", "7", "8"):
        runs = []
        for r in (r for r in log if r["eqp_id"] == eqp):
            if not runs or r["received_at"] - runs[-1][-1]["received_at"] > ten:
                runs.append([])
            runs[-1].append(r)
        for run in runs:
            crowded = [r["received_at"] for r in run if len(
                {o["int_id"] for o in run if r["received_at"] - ten < o["received_at"] <= r["received_at"]}) >= 5]
            if crowded:
                expected.add((eqp, "2", crowded[0], run[-1]["received_at"], len({r["int_id"] for r in run}),
                              len({r["alarm_id"] for r in run})))
    job = StreamingStormAlerts(f"{workdir}/job")
    for i in range(parts):
        rows = log[len(log) * i // parts:len(log) * (i + 1) // parts]
        alarm_rows(spark, rows).write.mode("append").parquet(f"{workdir}/in")
        job.start(spark.readStream.schema(ALARM_SCHEMA).parquet(f"{workdir}/in")).awaitTermination()
        # An alert is out as soon as the batch that fills its ten minutes.
        raised, last = [tuple(r) for r in job.alerts(spark).collect()], rows[-1]["received_at"]
        assert len(raised) == len(set(raised))
        assert {e[:3] for e in expected if e[2] < last} <= set(raised) <= {e[:3] for e in expected if e[2] <= last}
    got = [tuple(r) for r in job.storms(spark).collect()]
    assert len(got) == len(expected) > 4 and set(got) == expected
