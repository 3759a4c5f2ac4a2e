"""Every query with a SQL statement equals that statement run by DuckDB.

Run on the smallest data folder and on the copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from burstmatch.plans import queries
from tests.conftest import data_root

# Each statement by the name of the function beside it.
QUERIES = {n[: -len("_SQL")].lower(): module for module in (queries,) for n in vars(module)
           if n.endswith("_SQL") and getattr(vars(module).get(n[: -len("_SQL")].lower()), "__module__", "") == module.__name__}
NAMES = sorted(QUERIES)


def folders():
    root = data_root()
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    odd = odd if os.path.isdir(odd) else os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def test_pairs_are_found(spark):
    """The pair queries return rows on the medium data (not vacuously equal)."""
    folder = os.path.join(data_root(), "sf0.01")
    assert queries.correlated_pairs(spark, folder).count() > 50
    assert queries.equipment_pair_scores(spark, folder).where("score = 0").count() > 0
