"""Shared SQL text for the DuckDB statements of what each query returns.

These statements restate the queries' results in plain SQL over the tables
``alarm_records``, ``dump_records`` and ``timeline_requests``; the tests
compare the Spark plans with them. They are written for clarity (self-joins,
NOT EXISTS) rather than speed. Builders take the name of the relation that
holds alarm rows, so the same text serves the parsed dump.
"""

from burstmatch.layout import HISTORY_FIELDS

# Valid alarm time, on the trimmed text ``t``: the pattern, a real date, and an
# hour below 24 (DuckDB would roll '24:00:00' over to the next day).
VALID_TIME = r"""(regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]+)?)?')
      AND try_cast({t} AS TIMESTAMP) IS NOT NULL
      AND coalesce(try_cast(substr({t}, 12, 2) AS INTEGER) < 24, false))"""

TRIMMED_TIME = r"regexp_replace(event_time, '^\s+|\s+$', '', 'g')"

# 10-minute bucket from 2014-11-03 00:00:00 of a parsed time.
BUCKET = "CAST(floor(date_diff('microsecond', TIMESTAMP '2014-11-03 00:00:00', {ts}) / 600000000.0) AS BIGINT)"

# 10-second slot of a parsed time.
SLOT = "time_bucket(INTERVAL '10 seconds', {ts})"

# The 16 named fields of a dump record by 0-based position (lists are 1-based).
DUMP_FIELDS = {
    "int_id": 13, "object_class": 14, "event_time": 17, "standard_alarm_id": 134,
    "eqp_id": 153, "eqp_object_class": 154, "f18": 18, "f37": 37, "f56": 56, "f58": 58,
    "f63": 63, "f125": 125, "f133": 133, "f156": 156, "f157": 157, "f174": 174,
}

DUMP_ALARMS_CTE = """
dump_alarms AS (
  SELECT record_id AS alarm_id, {fields}, NULL::TIMESTAMP AS received_at
  FROM (SELECT record_id, string_split(record, '_|') AS f FROM dump_records)
)""".format(fields=", ".join(f"f[{p + 1}] AS {c}" for c, p in DUMP_FIELDS.items()))


def timed_cte(src: str = "alarm_records", name: str = "timed") -> str:
    """Rows with an id, a class and a valid time, with parsed ``ts``."""
    return f"""
{name} AS (
  SELECT r.*, try_cast(tt AS TIMESTAMP) AS ts
  FROM (SELECT *, {TRIMMED_TIME} AS tt FROM {src}) r
  WHERE int_id IS NOT NULL AND object_class IS NOT NULL AND event_time IS NOT NULL
    AND {VALID_TIME.format(t='tt')}
)"""


def cleaned_cte(src: str = "alarm_records", name: str = "cleaned") -> str:
    """Rows kept by cleaning, with parsed ``ts``."""
    return f"""
{name} AS (
  SELECT r.*, try_cast(tt AS TIMESTAMP) AS ts
  FROM (SELECT *, {TRIMMED_TIME} AS tt FROM {src}) r
  WHERE int_id IS NOT NULL AND object_class IS NOT NULL AND event_time IS NOT NULL
    AND NOT contains(int_id, 'E') AND object_class <> '150111'
    AND {VALID_TIME.format(t='tt')}
)"""


def onsets_cte(src: str, unit: list[str], name: str = "onset") -> str:
    """Onsets of units from distinct (unit..., bucket) rows named ``src``."""
    join = " AND ".join(f"p.{c} = b.{c}" for c in unit)
    cols = ", ".join(f"b.{c}" for c in unit)
    return f"""
{name} AS (
  SELECT {cols}, b.bucket FROM {src} b
  WHERE NOT EXISTS (SELECT 1 FROM {src} p WHERE {join} AND p.bucket = b.bucket - 1)
)"""


def rank_row(key: str, *ties: str) -> str:
    """Sortable rank of a display key: numeric once '_' is removed, by digit
    count then digits; non-numeric keys below every integer; ties by key."""
    d = f"replace({key}, '_', '')"
    num = f"regexp_full_match({d}, '[0-9]+')"
    stripped = f"ltrim({d}, '0')"
    extra = "".join(f", {t}" for t in ties)
    return (f"row({num}, CASE WHEN {num} THEN length({stripped}) ELSE 0 END, "
            f"CASE WHEN {num} THEN {stripped} ELSE '' END, {key}{extra})")


def signature_ctes(rows: str, unit: list[str], bucket: str = "bucket") -> str:
    """CTEs ``active``, ``onset``, ``sig`` (in-band units with ``n``) and
    ``so`` (in-band onset rows with ``n``) over the relation ``rows``."""
    u = ", ".join(unit)
    return f"""
active AS (SELECT DISTINCT {u}, {bucket} AS bucket FROM {rows}),
{onsets_cte('active', unit).strip()},
sig AS (SELECT {u}, count(*) AS n FROM onset GROUP BY {u} HAVING count(*) BETWEEN 11 AND 49),
so AS (SELECT o.*, s.n FROM onset o JOIN sig s USING ({u}))"""


def element_pairs_sql(src: str = "alarm_records", prelude: str = "") -> str:
    """``WITH`` text ending in ``gated``: every gated, oriented global pair
    of in-band elements sharing at least one onset, with ``sh``, ``na``,
    ``nb``, ``score``."""
    head = f"{prelude.strip()},\n" if prelude else ""
    return f"""
WITH {head}{cleaned_cte(src).strip()},
bucketed AS (SELECT *, {BUCKET.format(ts='ts')} AS bucket FROM cleaned),
{signature_ctes('bucketed', ['int_id', 'object_class']).strip()},
shared AS (
  SELECT a.int_id || '_' || a.object_class AS key_a, b.int_id || '_' || b.object_class AS key_b,
         a.int_id AS ia, a.object_class AS ca, b.int_id AS ib, b.object_class AS cb,
         a.n AS na, b.n AS nb, count(*) AS sh
  FROM so a JOIN so b ON a.bucket = b.bucket
   AND (a.int_id <> b.int_id OR a.object_class <> b.object_class)
  GROUP BY ALL
),
gated AS (
  SELECT *, sh / (na + nb - sh) AS score FROM shared
  WHERE 5 * abs(na - nb) < greatest(na, nb)
    AND {rank_row('key_a', 'ia', 'ca')} > {rank_row('key_b', 'ib', 'cb')}
)"""


def flat_report_sql(src: str = "alarm_records", prelude: str = "") -> str:
    """The global report, one row per history entry of a reported element."""
    return element_pairs_sql(src, prelude) + f""",
pairs AS (SELECT key_a, CAST(score AS DOUBLE) AS score FROM gated WHERE 5 * sh > 2 * (na + nb - sh))
SELECT d.element_key, d.score, {', '.join('c.' + f for f in HISTORY_FIELDS)}
FROM (SELECT DISTINCT key_a AS element_key, score FROM pairs) d
JOIN cleaned c ON c.int_id || '_' || c.object_class = d.element_key"""


def correlated_pairs_sql(src: str = "alarm_records", prelude: str = "") -> str:
    return element_pairs_sql(src, prelude) + """
SELECT key_a, key_b, CAST(score AS DOUBLE) AS score FROM gated
WHERE 5 * sh > 2 * (na + nb - sh)"""


CLASS_REPORT_FINAL = """
SELECT l.label, p.eqp_id, p.eqp_object_class, p.key_a, p.key_b,
       CAST(sh AS DOUBLE) / (na + nb - sh) AS score
FROM pairs p JOIN labels l USING (eqp_id, eqp_object_class)"""

# Directed orientations of the unordered class pairs.
CLASS_PAIRS_DIRECTED_FINAL = """
SELECT eqp_id, eqp_object_class, key_a, key_b, CAST(sh AS DOUBLE) / (na + nb - sh) AS score
FROM pairs WHERE 5 * abs(na - nb) < na
UNION ALL
SELECT eqp_id, eqp_object_class, key_b, key_a, CAST(sh AS DOUBLE) / (na + nb - sh)
FROM pairs WHERE 5 * abs(na - nb) < nb"""


def class_report_sql(src: str = "alarm_records", prelude: str = "",
                     final: str = CLASS_REPORT_FINAL) -> str:
    head = f"{prelude.strip()},\n" if prelude else ""
    unit = ["eqp_id", "eqp_object_class", "int_id", "object_class"]
    return f"""
WITH {head}{cleaned_cte(src).strip()},
rows AS (
  SELECT *, {BUCKET.format(ts='ts')} AS bucket FROM cleaned
  WHERE length(event_time) = 19 AND object_class IN ('706', '10011')
    AND eqp_id IS NOT NULL AND eqp_object_class IS NOT NULL
),
{signature_ctes('rows', unit).strip()},
bsets AS (SELECT {', '.join(unit)}, n, list(bucket) AS bs FROM so GROUP BY ALL),
pairs AS (
  SELECT a.eqp_id, a.eqp_object_class,
         a.int_id || '_' || a.object_class AS key_a, b.int_id || '_' || b.object_class AS key_b,
         a.object_class AS ca, b.object_class AS cb,
         len(list_intersect(a.bs, b.bs)) AS sh, a.n AS na, b.n AS nb
  FROM bsets a JOIN bsets b
    ON a.eqp_id = b.eqp_id AND a.eqp_object_class = b.eqp_object_class
   AND row(a.int_id || '_' || a.object_class, a.int_id, a.object_class)
     < row(b.int_id || '_' || b.object_class, b.int_id, b.object_class)
  WHERE 5 * abs(a.n - b.n) < greatest(a.n, b.n)
),
labels AS (
  SELECT eqp_id, eqp_object_class,
         eqp_id || '_' || eqp_object_class || '+' || string_agg(DISTINCT c, '+' ORDER BY c) AS label
  FROM (SELECT eqp_id, eqp_object_class, ca AS c FROM pairs
        UNION ALL SELECT eqp_id, eqp_object_class, cb FROM pairs)
  GROUP BY eqp_id, eqp_object_class
)""" + final


def same_equipment_sql(src: str = "alarm_records", prelude: str = "") -> str:
    head = f"{prelude.strip()},\n" if prelude else ""
    unit = ["eqp_id", "int_id"]
    return f"""
WITH {head}{cleaned_cte(src).strip()},
rows AS (SELECT *, {BUCKET.format(ts='ts')} AS bucket FROM cleaned WHERE eqp_id IS NOT NULL),
{signature_ctes('rows', unit).strip()},
shared AS (
  SELECT a.eqp_id, a.int_id AS int_id_a, b.int_id AS int_id_b, a.n AS na, b.n AS nb, count(*) AS sh
  FROM so a JOIN so b ON a.eqp_id = b.eqp_id AND a.bucket = b.bucket AND a.int_id <> b.int_id
  GROUP BY ALL
)
SELECT eqp_id, int_id_a, int_id_b, CAST(sh AS DOUBLE) / (na + nb - sh) AS score FROM shared
WHERE 5 * abs(na - nb) < na AND 5 * sh > 2 * (na + nb - sh)"""


def timeline_sql(src: str = "alarm_records", prelude: str = "") -> str:
    head = f"{prelude.strip()},\n" if prelude else ""
    return f"""
WITH {head}{timed_cte(src).strip()},
keys AS (
  SELECT DISTINCT request_id, k AS element_key FROM (
    SELECT request_id, key_a AS k FROM timeline_requests
    UNION ALL SELECT request_id, key_b FROM timeline_requests) WHERE k IS NOT NULL
),
codes AS (
  SELECT int_id || '_' || object_class AS element_key, {SLOT.format(ts='ts')} AS slot,
         string_agg(DISTINCT standard_alarm_id, '+' ORDER BY standard_alarm_id) AS codes
  FROM timed WHERE standard_alarm_id IS NOT NULL
  GROUP BY ALL
)
SELECT k.request_id, k.element_key, c.slot, c.codes
FROM keys k JOIN codes c USING (element_key)"""
