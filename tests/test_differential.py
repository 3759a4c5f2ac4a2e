"""The pair jobs against a direct nested-loop model on random logs.

Logs are made up for the test: elements share incidents so that pairs form,
and dirty rows are mixed in (scientific-notation ids, the excluded class,
bad and suffixed times, missing fields, repeated rows, empty equipment ids).
"""

from __future__ import annotations

import datetime as dt
import random
import re
from itertools import combinations

import pytest

from burstmatch.plans import correlation
from tests.helpers import ORIGIN, alarm_rows, multiset

VALID = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$")


def parse(t):
    if t is None:
        return None
    s = t.strip()
    if not VALID.match(s):
        return None
    fmt = "%Y-%m-%d %H:%M:%S" if len(s) >= 19 else "%Y-%m-%d %H:%M"
    try:
        return dt.datetime.strptime(s[:19], fmt)
    except ValueError:
        return None


def bucket(t):
    return int((parse(t) - ORIGIN).total_seconds() // 600)


def random_log(seed: int, elements: int = 40):
    rng = random.Random(seed)
    incidents = [rng.randrange(-20, 4000) for _ in range(60)]
    rows = []
    for e in range(elements):
        int_id = rng.choice([str(100 + e), f"00{e}", f"{e}_7", f"1.{e}E9" if e % 9 == 0 else str(200 + e)])
        cls = rng.choice(["706", "10011", "201", "150111" if e % 11 == 0 else "706"])
        eqp = rng.choice(["5", "6", ""])
        mine = rng.sample(incidents, rng.randrange(8, 40))
        for inc in mine:
            for rep in range(rng.choice([1, 1, 2, 3])):
                b = inc + rep
                t = ORIGIN + dt.timedelta(minutes=10 * b, seconds=rng.randrange(600))
                text = t.strftime("%Y-%m-%d %H:%M:%S")
                roll = rng.random()
                if roll < 0.03:
                    text += ".0"
                elif roll < 0.05:
                    text = "2014-11-31 00:00:00"
                elif roll < 0.06:
                    text = None
                elif roll < 0.07:
                    text = text[:16]
                row = dict(int_id=int_id, object_class=cls, event_time=text, eqp_id=eqp,
                           eqp_object_class="200", standard_alarm_id="x")
                rows.append(row)
                if roll > 0.97:
                    rows.append(dict(row))
    return rows


def cleaned(rows):
    return [r for r in rows if r["int_id"] is not None and r["object_class"] is not None
            and r["event_time"] is not None and "E" not in r["int_id"]
            and r["object_class"] != "150111" and parse(r["event_time"]) is not None]


def onset_sets(rows, unit):
    buckets = {}
    for r in rows:
        buckets.setdefault(unit(r), set()).add(bucket(r["event_time"]))
    ons = {u: {b for b in s if b - 1 not in s} for u, s in buckets.items()}
    return {u: s for u, s in ons.items() if 11 <= len(s) <= 49}


def rank(key):
    d = key.replace("_", "")
    if d.isdigit() and d.isascii():
        s = d.lstrip("0")
        return (True, len(s), s, key)
    return (False, 0, "", key)


def model_global(rows):
    sig = onset_sets(cleaned(rows), lambda r: (r["int_id"], r["object_class"]))
    out = []
    for a, b in combinations(sig, 2):
        sa, sb = sig[a], sig[b]
        na, nb = len(sa), len(sb)
        if not 5 * abs(na - nb) < max(na, nb):
            continue
        sh = len(sa & sb)
        un = na + nb - sh
        if 5 * sh > 2 * un:
            ka, kb = "_".join(a), "_".join(b)
            if (rank(ka), a) < (rank(kb), b):
                ka, kb = kb, ka
            out.append((ka, kb, sh / un))
    return out


def model_same_equipment(rows):
    rows = [r for r in cleaned(rows) if r["eqp_id"] is not None]
    sig = onset_sets(rows, lambda r: (r["eqp_id"], r["int_id"]))
    out = []
    for a in sig:
        for b in sig:
            if a[0] != b[0] or a[1] == b[1]:
                continue
            sa, sb = sig[a], sig[b]
            na, nb = len(sa), len(sb)
            sh = len(sa & sb)
            un = na + nb - sh
            if 5 * abs(na - nb) < na and 5 * sh > 2 * un:
                out.append((a[0], a[1], b[1], sh / un))
    return out


def model_class_report(rows):
    rows = [r for r in cleaned(rows) if len(r["event_time"]) == 19
            and r["object_class"] in ("706", "10011") and r["eqp_id"] is not None]
    sig = onset_sets(rows, lambda r: (r["eqp_id"], r["eqp_object_class"], r["int_id"], r["object_class"]))
    pairs = []
    for a, b in combinations(sig, 2):
        if a[:2] != b[:2]:
            continue
        sa, sb = sig[a], sig[b]
        na, nb = len(sa), len(sb)
        if not 5 * abs(na - nb) < max(na, nb):
            continue
        ka, kb = f"{a[2]}_{a[3]}", f"{b[2]}_{b[3]}"
        if (ka, a) > (kb, b):
            a, b, ka, kb = b, a, kb, ka
        sh = len(sa & sb)
        pairs.append((a, b, ka, kb, sh / (na + nb - sh)))
    classes = {}
    for a, b, *_ in pairs:
        classes.setdefault(a[:2], set()).update({a[3], b[3]})
    return [(f"{a[0]}_{a[1]}+" + "+".join(sorted(classes[a[:2]])), a[0], a[1], ka, kb, s)
            for a, b, ka, kb, s in pairs]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_global_pairs_match_the_model(spark, seed):
    rows = random_log(seed)
    got = multiset(correlation.correlated_pairs(alarm_rows(spark, rows)).collect())
    expected = multiset(model_global(rows))
    assert got == expected
    assert seed != 1 or len(expected) > 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_same_equipment_pairs_match_the_model(spark, seed):
    rows = random_log(seed)
    got = multiset(correlation.same_equipment_report(alarm_rows(spark, rows)).collect())
    assert got == multiset(model_same_equipment(rows))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_class_report_matches_the_model(spark, seed):
    rows = random_log(seed)
    got = multiset(correlation.equipment_class_report(alarm_rows(spark, rows)).collect())
    assert got == multiset(model_class_report(rows))


def test_pairs_do_not_depend_on_row_order_partitioning_or_repeats(spark):
    rows = random_log(4)
    base = multiset(correlation.correlated_pairs(alarm_rows(spark, rows)).collect())
    shuffled = list(rows) + rows[::3]
    random.Random(0).shuffle(shuffled)
    df = alarm_rows(spark, shuffled).repartition(13)
    assert multiset(correlation.correlated_pairs(df).collect()) == base
