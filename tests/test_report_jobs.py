"""The writing jobs: one folder per key, stage counts beside them, sizes
reported by the daily run equal to what was written."""

from __future__ import annotations

import json
import os

from burstmatch.operators.cleaning import clean_alarms
from burstmatch.plans import correlation
from burstmatch.sources import read_alarms


def key_folders(path: str, key: str) -> list[str]:
    return [d for d in os.listdir(path) if d.startswith(f"{key}=")]


def stage_counts_file(path: str) -> dict:
    folder = os.path.join(path, "_stage_counts")
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder)
                   if f.startswith("part-"))
    return json.loads(text)


def test_pair_load_counts_the_class_report_pairs(spark, sf_medium):
    from pyspark.sql import functions as F
    alarms = read_alarms(spark, sf_medium)
    load = correlation.equipment_pair_load(alarms)
    total = load.agg(F.sum("candidate_pairs")).first()[0]
    assert total == correlation.equipment_class_report(alarms).count() > 0
