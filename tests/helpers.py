"""Test helpers: building alarm rows, comparing results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from burstmatch.layout import ALARM_FIELDS
from burstmatch.sources.tables import ALARM_SCHEMA

ORIGIN = dt.datetime(2014, 11, 3)


def bucket_time(b: int, second: int = 0) -> str:
    """Wall-clock text of bucket ``b`` (10 minutes each from the origin)."""
    return (ORIGIN + dt.timedelta(minutes=10 * b, seconds=second)).strftime("%Y-%m-%d %H:%M:%S")


def alarm_rows(spark, rows):
    """An alarm table from dicts; missing fields are NULL, received_at is a
    fixed time, alarm_id counts up."""
    out = []
    for i, r in enumerate(rows):
        vals = [r.get("alarm_id", i + 1)] + [r.get(c) for c in ALARM_FIELDS]
        vals.append(r.get("received_at", dt.datetime(2014, 12, 5)))
        out.append(tuple(vals))
    return spark.createDataFrame(out, ALARM_SCHEMA)


def element_rows(int_id, object_class, buckets, eqp_id="9", eqp_class="1", code="c"):
    """One alarm row per listed bucket of one element."""
    return [dict(int_id=int_id, object_class=object_class, event_time=bucket_time(b),
                 eqp_id=eqp_id, eqp_object_class=eqp_class, standard_alarm_id=code)
            for b in buckets]


def even(n: int, start: int) -> list[int]:
    """The ``n`` buckets ``start, start + 2, ...``."""
    return [start + 2 * i for i in range(n)]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset(rows) -> list:
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def duck_views(folder: str):
    con = duckdb.connect()
    for t in ("alarm_records", "dump_records", "timeline_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def same_as_sql(df, con, sql: str) -> tuple[bool, str]:
    """Compares a DataFrame with a DuckDB statement: columns and rows."""
    got = df.collect()
    res = con.execute(sql)
    exp = res.fetchall()
    cols = [d[0] for d in res.description]
    if cols != df.columns:
        return False, f"columns {df.columns} != {cols}"
    g, e = multiset(got), multiset(exp)
    if g != e:
        gs, es = set(g), set(e)
        return False, (f"rows spark={len(g)} sql={len(e)} only spark {list(gs - es)[:3]} "
                       f"only sql {list(es - gs)[:3]}")
    return True, f"{len(g)} rows"
