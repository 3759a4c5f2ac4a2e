"""The catalogue of runnable queries: each takes ``(spark, folder)``.

``folder`` holds the Parquet tables ``alarm_records``, ``dump_records`` and
``timeline_requests``. Each function returns a DataFrame. Jobs that write
outputs (reports, ingestion, incremental and streaming jobs) write them in a
fresh folder under the session's shared ``spark.checkpoint.dir`` and return
the rows read back from what they wrote.

Where a query's result can be restated in SQL, a ``*_SQL`` constant beside it
does so for DuckDB over views of the same tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstmatch.operators import approx, cleaning, graph, models, signatures, timeline
from burstmatch.operators.similarity import LinkedClasses
from burstmatch.plans import correlation
from burstmatch.plans.sql_text import (
    BUCKET,
    CLASS_PAIRS_DIRECTED_FINAL,
    DUMP_ALARMS_CTE,
    DUMP_FIELDS,
    SLOT,
    class_report_sql,
    cleaned_cte,
    correlated_pairs_sql,
    element_pairs_sql,
    flat_report_sql,
    onsets_cte,
    rank_row,
    TRIMMED_TIME,
    VALID_TIME,
    same_equipment_sql,
    signature_ctes,
    timed_cte,
    timeline_sql,
)
from burstmatch.session import job_folder, stored
from burstmatch.sources import read_alarms, read_dump_records, read_requests
from burstmatch.sources.dump import parse_alarm_fields as split_dump_records

ALARM_COLS = ("alarm_id, int_id, object_class, event_time, standard_alarm_id, eqp_id, "
              "eqp_object_class, f18, f37, f56, f58, f63, f125, f133, f156, f157, f174, received_at")
HISTORY_COLS = ("event_time, f58, f18, f63, standard_alarm_id, f133, f156, f157, f174, f56, "
                "f37, eqp_id, eqp_object_class, f125")


def _dump_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Dump records split into alarm rows (``alarm_id`` is the record id)."""
    parsed = split_dump_records(read_dump_records(spark, folder))
    return parsed.withColumnRenamed("record_id", "alarm_id").drop("n_fields")


# == global correlation =========================================================

CORRELATED_PAIRS_SQL = correlated_pairs_sql()


def correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Global pairs of elements whose burst onsets agree above 0.4 Jaccard."""
    return correlation.correlated_pairs(read_alarms(spark, folder))


def _correlated_classes(spark: SparkSession, folder: str) -> LinkedClasses:
    """The correlated pairs as linked classes of elements, for results that have
    fewer rows than there are pairs."""
    return correlation.correlated_classes(stored(element_signatures(spark, folder), "signatures"))


CORRELATED_PAIRS_FROM_DUMP_SQL = correlated_pairs_sql("dump_alarms", DUMP_ALARMS_CTE)


def correlated_pairs_from_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The global correlated pairs computed from the raw dump records."""
    return correlation.correlated_pairs(_dump_alarms(spark, folder))


SHARED_ONSET_PAIRS_SQL = element_pairs_sql() + """
SELECT key_a, key_b, sh AS shared, CAST(score AS DOUBLE) AS score FROM gated"""


def shared_onset_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every gated global pair sharing at least one onset, with its score."""
    return correlation.shared_onset_pairs(read_alarms(spark, folder))


FILTER_STRONG_PAIRS_SQL = element_pairs_sql() + """
SELECT key_a, key_b, CAST(score AS DOUBLE) AS score FROM gated
WHERE 5 * sh > 2 * (na + nb - sh) AND 5 * abs(na - nb) < na
UNION ALL
SELECT key_b, key_a, CAST(score AS DOUBLE) FROM gated
WHERE 5 * sh > 2 * (na + nb - sh) AND 5 * abs(na - nb) < nb"""


def filter_strong_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Directed candidates scoring strictly above 0.4, both orders kept."""
    return correlation.strong_directed_pairs(read_alarms(spark, folder))


DISTINCT_SCORES_SQL = f"""
SELECT DISTINCT key_a AS element_key, score FROM ({CORRELATED_PAIRS_SQL})"""


CORRELATION_REPORT_FLAT_SQL = flat_report_sql()


PARTNER_COUNTS_SQL = f"""
WITH pairs AS ({CORRELATED_PAIRS_SQL}),
sides AS (SELECT key_a AS element_key, key_b AS partner, score, 1 AS first FROM pairs
          UNION ALL SELECT key_b, key_a, score, 0 FROM pairs)
SELECT element_key, count(DISTINCT partner) AS partners, max(score) AS max_score,
       CAST(sum(first) AS BIGINT) AS as_first
FROM sides GROUP BY element_key"""


def partner_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct partners, best score and leading count of each paired element."""
    return graph.class_partner_counts(_correlated_classes(spark, folder))


CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE pairs AS ({CORRELATED_PAIRS_SQL}),
edges AS (SELECT key_a AS u, key_b AS v FROM pairs UNION SELECT key_b, key_a FROM pairs),
reach(node, other) AS (
  SELECT u, u FROM edges
  UNION
  SELECT r.node, e.v FROM reach r JOIN edges e ON r.other = e.u
),
comp AS (SELECT node, min(other) AS cluster FROM reach GROUP BY node)
SELECT node AS element_key, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM comp"""


def correlation_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the correlated-pair graph."""
    return graph.correlation_clusters(graph.linking_pairs(_correlated_classes(spark, folder)))


WINDOWED_CORRELATED_PAIRS_SQL = f"""
WITH {cleaned_cte().strip()},
bucketed AS (
  SELECT *, {BUCKET.format(ts='ts')} AS bucket,
         CAST(floor({BUCKET.format(ts='ts')} / 2160.0) AS BIGINT) AS window_index FROM cleaned
),
{signature_ctes('bucketed', ['window_index', 'int_id', 'object_class']).strip()},
shared AS (
  SELECT a.window_index, a.int_id || '_' || a.object_class AS key_a, b.int_id || '_' || b.object_class AS key_b,
         a.int_id AS ia, a.object_class AS ca, b.int_id AS ib, b.object_class AS cb,
         a.n AS na, b.n AS nb, count(*) AS sh
  FROM so a JOIN so b ON a.window_index = b.window_index AND a.bucket = b.bucket
   AND (a.int_id <> b.int_id OR a.object_class <> b.object_class)
  GROUP BY ALL
)
SELECT window_index, key_a, key_b, CAST(sh AS DOUBLE) / (na + nb - sh) AS score FROM shared
WHERE 5 * abs(na - nb) < greatest(na, nb) AND 5 * sh > 2 * (na + nb - sh)
  AND {rank_row('key_a', 'ia', 'ca')} > {rank_row('key_b', 'ib', 'cb')}"""


def windowed_correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Correlated pairs within each 15-day tumbling window from the origin."""
    return correlation.windowed_correlated_pairs(read_alarms(spark, folder))


PERSISTENT_PAIRS_SQL = f"""
SELECT key_a, key_b, count(*) AS n_windows, list(window_index ORDER BY window_index) AS windows,
       min(score) AS min_score, max(score) AS max_score
FROM ({WINDOWED_CORRELATED_PAIRS_SQL})
GROUP BY key_a, key_b HAVING count(*) >= 2"""


def persistent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Correlated pairs that recur in at least two 15-day windows."""
    return correlation.persistent_pairs(windowed_correlated_pairs(spark, folder))


def approx_correlated_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Correlated pairs found by MinHash banding: exact scores, no false pairs,
    a bounded share of pairs missed."""
    alarms = read_alarms(spark, folder)
    sig = signatures.element_signatures(cleaning.clean_alarms(alarms))
    pairs = approx.approx_pair_join(sig, signatures.ELEMENT, correlation.element_order())
    return pairs.select(F.concat("int_id_a", F.lit("_"), "object_class_a").alias("key_a"),
                        F.concat("int_id_b", F.lit("_"), "object_class_b").alias("key_b"), "score")


# == signatures and their stages ================================================

CLEAN_ALARMS_SQL = f"""
WITH {cleaned_cte().strip()}
SELECT {ALARM_COLS} FROM cleaned"""


def clean_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned alarm log."""
    return cleaning.clean_alarms(read_alarms(spark, folder))




REJECTED_ALARM_ROWS_SQL = f"""
SELECT alarm_id, int_id, object_class, event_time, reason FROM (
  SELECT *, CASE
    WHEN int_id IS NULL OR object_class IS NULL OR event_time IS NULL THEN 'missing_field'
    WHEN contains(int_id, 'E') THEN 'scientific_id'
    WHEN object_class = '150111' THEN 'excluded_class'
    WHEN NOT coalesce({VALID_TIME.format(t='tt')}, false) THEN 'bad_time'
  END AS reason
  FROM (SELECT *, {TRIMMED_TIME} AS tt FROM alarm_records))
WHERE reason IS NOT NULL"""


def rejected_alarm_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that cleaning excludes, with the first reason for it."""
    return cleaning.rejected_alarm_rows(read_alarms(spark, folder))


DEDUPE_REDELIVERED_ALARMS_SQL = f"""
SELECT {ALARM_COLS} FROM alarm_records
QUALIFY row_number() OVER (PARTITION BY alarm_id ORDER BY received_at) = 1"""


def dedupe_redelivered_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """One row per alarm serial number: its first delivery."""
    return cleaning.dedupe_redelivered_alarms(read_alarms(spark, folder))


FILTER_TIME_LENGTH_SQL = f"""
WITH {cleaned_cte().strip()}
SELECT {ALARM_COLS} FROM cleaned WHERE length(event_time) = 19"""


def filter_time_length(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows whose raw time text has exactly 19 characters."""
    return cleaning.filter_time_length(cleaning.clean_alarms(read_alarms(spark, folder)))


FILTER_CLASSES_SQL = f"""
WITH {cleaned_cte().strip()}
SELECT {ALARM_COLS} FROM cleaned WHERE object_class IN ('706', '10011')"""


def filter_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows of the classes 706 and 10011."""
    return cleaning.filter_classes(cleaning.clean_alarms(read_alarms(spark, folder)))


FILTER_ELEMENT_SQL = f"""
SELECT {ALARM_COLS} FROM alarm_records
WHERE int_id || '_' || object_class IN (
  SELECT key_a FROM timeline_requests WHERE key_a IS NOT NULL
  UNION SELECT key_b FROM timeline_requests WHERE key_b IS NOT NULL)"""


def filter_element(spark: SparkSession, folder: str) -> DataFrame:
    """The raw rows of the elements named in the timeline requests."""
    return cleaning.filter_element(read_alarms(spark, folder), read_requests(spark, folder))


ELEMENT_KEYS_SQL = """
SELECT alarm_id, int_id || '_' || object_class AS element_key,
       eqp_id || '_' || eqp_object_class AS equipment_key
FROM alarm_records"""


def element_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The element and equipment display keys of every alarm row."""
    return cleaning.element_keys(read_alarms(spark, folder))


ALARM_DETAILS_SQL = f"""
WITH {cleaned_cte().strip()}
SELECT int_id || '_' || object_class AS element_key, {HISTORY_COLS} FROM cleaned"""


def alarm_details(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned alarm as its element key and 14 history fields."""
    return cleaning.alarm_details(cleaning.clean_alarms(read_alarms(spark, folder)))


BUCKET_ALARMS_SQL = f"""
WITH {cleaned_cte().strip()}
SELECT alarm_id, int_id || '_' || object_class AS element_key, {BUCKET.format(ts='ts')} AS bucket
FROM cleaned"""


def bucket_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The 10-minute bucket of every cleaned alarm."""
    return signatures.bucket_alarms(cleaning.clean_alarms(read_alarms(spark, folder)))


ACTIVE_BUCKETS_SQL = f"""
WITH {cleaned_cte().strip()},
active AS (SELECT DISTINCT int_id, object_class, {BUCKET.format(ts='ts')} AS bucket FROM cleaned)
SELECT int_id || '_' || object_class AS element_key, int_id, object_class,
       list(bucket ORDER BY bucket) AS buckets, count(*) AS n_buckets
FROM active GROUP BY int_id, object_class"""


def active_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """The sorted distinct buckets of each element."""
    return signatures.active_buckets(cleaning.clean_alarms(read_alarms(spark, folder)))


ALARM_ONSETS_SQL = f"""
WITH {cleaned_cte().strip()},
active AS (SELECT DISTINCT int_id, object_class, {BUCKET.format(ts='ts')} AS bucket FROM cleaned),
{onsets_cte('active', ['int_id', 'object_class']).strip()}
SELECT int_id || '_' || object_class AS element_key, int_id, object_class,
       list(bucket ORDER BY bucket) AS onsets, count(*) AS n_onsets
FROM onset GROUP BY int_id, object_class"""


def alarm_onsets(spark: SparkSession, folder: str) -> DataFrame:
    """The burst onsets of each element."""
    return signatures.alarm_onsets(cleaning.clean_alarms(read_alarms(spark, folder)))


FILTER_ACTIVITY_BAND_SQL = f"""
SELECT element_key, int_id, object_class, n_onsets FROM ({ALARM_ONSETS_SQL})
WHERE n_onsets BETWEEN 11 AND 49"""


def filter_activity_band(spark: SparkSession, folder: str) -> DataFrame:
    """Elements with 11 to 49 onsets."""
    onsets = alarm_onsets(spark, folder)
    return signatures.filter_activity_band(onsets)


ELEMENT_SIGNATURES_SQL = f"""
SELECT * FROM ({ALARM_ONSETS_SQL}) WHERE n_onsets BETWEEN 11 AND 49"""


def element_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """In-band element onset signatures, the input of the global joins."""
    return signatures.element_signatures(cleaning.clean_alarms(read_alarms(spark, folder)))


ELEMENT_ACTIVITY_PROFILE_SQL = f"""
WITH {cleaned_cte().strip()},
b AS (SELECT int_id, object_class, {BUCKET.format(ts='ts')} AS bucket FROM cleaned),
active AS (SELECT DISTINCT int_id, object_class, bucket FROM b),
{onsets_cte('active', ['int_id', 'object_class']).strip()},
a AS (SELECT int_id, object_class, count(*) AS alarms FROM b GROUP BY ALL),
k AS (SELECT int_id, object_class, count(*) AS buckets FROM active GROUP BY ALL),
o AS (SELECT int_id, object_class, count(*) AS onsets FROM onset GROUP BY ALL)
SELECT int_id || '_' || object_class AS element_key, int_id, object_class, alarms, buckets, onsets,
       CASE WHEN onsets <= 10 THEN 'quiet' WHEN onsets >= 50 THEN 'noisy' ELSE 'band' END AS band
FROM a JOIN k USING (int_id, object_class) JOIN o USING (int_id, object_class)"""


def element_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms, active buckets, onsets and activity band of every element."""
    return signatures.element_activity_profile(cleaning.clean_alarms(read_alarms(spark, folder)))


ONSET_STORMS_SQL = f"""
WITH o AS ({ALARM_ONSETS_SQL}),
e AS (SELECT unnest(onsets) AS bucket, n_onsets FROM o)
SELECT bucket, count(*) AS units, count(*) FILTER (WHERE n_onsets BETWEEN 11 AND 49) AS in_band_units
FROM e GROUP BY bucket"""


def onset_storms(spark: SparkSession, folder: str) -> DataFrame:
    """Per bucket, the number of elements starting a burst there."""
    return signatures.onset_storms(cleaning.clean_alarms(read_alarms(spark, folder)))


def approx_active_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct alarming elements per bucket (HyperLogLog++)."""
    return approx.approx_active_elements(bucket_alarms(spark, folder))


_SIZE_GATED_SQL = f"""
WITH sig AS ({ELEMENT_SIGNATURES_SQL}),
cand AS (
  SELECT a.element_key AS key_a, b.element_key AS key_b, a.n_onsets AS n_a, b.n_onsets AS n_b,
         len(list_intersect(a.onsets, b.onsets)) AS shared
  FROM sig a JOIN sig b ON 5 * abs(a.n_onsets - b.n_onsets) < a.n_onsets
   AND (a.int_id <> b.int_id OR a.object_class <> b.object_class)
)"""

SIZE_BAND_CANDIDATES_SQL = _SIZE_GATED_SQL + "\nSELECT key_a, key_b, n_a, n_b FROM cand"


def size_band_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """All directed in-band pairs passing the asymmetric 20% size gate."""
    sig = element_signatures(spark, folder)
    pairs = correlation.size_band_candidates(sig)
    return pairs.select(F.concat("int_id_a", F.lit("_"), "object_class_a").alias("key_a"),
                        F.concat("int_id_b", F.lit("_"), "object_class_b").alias("key_b"),
                        "n_a", "n_b")


JACCARD_SCORES_SQL = _SIZE_GATED_SQL + """
SELECT key_a, key_b, shared, n_a + n_b - shared AS union_size,
       CAST(shared AS DOUBLE) / (n_a + n_b - shared) AS score FROM cand"""


def jaccard_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every size-gate candidate with its shared onsets and Jaccard score."""
    sig = element_signatures(spark, folder)
    pairs = correlation.size_band_candidates(sig)
    return pairs.select(F.concat("int_id_a", F.lit("_"), "object_class_a").alias("key_a"),
                        F.concat("int_id_b", F.lit("_"), "object_class_b").alias("key_b"),
                        "shared", "union_size", "score")


# == equipment jobs =============================================================

EQUIPMENT_CLASS_REPORT_SQL = class_report_sql()


EQUIPMENT_CLASS_REPORT_FROM_DUMP_SQL = class_report_sql("dump_alarms", DUMP_ALARMS_CTE)


EQUIPMENT_PAIR_SCORES_SQL = class_report_sql(final=CLASS_PAIRS_DIRECTED_FINAL)


UNORDERED_PAIRS_SQL = f"""
SELECT eqp_id, eqp_object_class, key_a, key_b, score FROM ({EQUIPMENT_CLASS_REPORT_SQL})"""


def equipment_pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Directed pair scores of class 706/10011 elements within equipment."""
    return correlation.equipment_pair_scores(read_alarms(spark, folder))


def unordered_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Equipment pair scores with mirror pairs merged."""
    return correlation.unordered_pairs(equipment_pair_scores(spark, folder))


EQUIPMENT_CLASS_LABEL_SQL = f"""
SELECT DISTINCT eqp_id, eqp_object_class, label FROM ({EQUIPMENT_CLASS_REPORT_SQL})"""


EQUIPMENT_MEMBERS_SQL = f"""
WITH {cleaned_cte().strip()},
rows AS (
  SELECT *, {BUCKET.format(ts='ts')} AS bucket FROM cleaned
  WHERE length(event_time) = 19 AND object_class IN ('706', '10011')
    AND eqp_id IS NOT NULL AND eqp_object_class IS NOT NULL
),
units AS (
  SELECT eqp_id, eqp_object_class, int_id || '_' || object_class AS element_key,
         list(DISTINCT bucket ORDER BY bucket) AS buckets
  FROM rows GROUP BY eqp_id, eqp_object_class, int_id, object_class
)
SELECT eqp_id, eqp_object_class,
       list({{'element_key': element_key, 'buckets': buckets}} ORDER BY element_key, buckets) AS members,
       count(*) AS n_members
FROM units GROUP BY eqp_id, eqp_object_class"""


EQUIPMENT_PAIR_LOAD_SQL = f"""
WITH {cleaned_cte().strip()},
rows AS (
  SELECT *, {BUCKET.format(ts='ts')} AS bucket FROM cleaned
  WHERE length(event_time) = 19 AND object_class IN ('706', '10011')
    AND eqp_id IS NOT NULL AND eqp_object_class IS NOT NULL
),
{signature_ctes('rows', ['eqp_id', 'eqp_object_class', 'int_id', 'object_class']).strip()},
cand AS (
  SELECT a.eqp_id, a.eqp_object_class, count(*) AS candidate_pairs
  FROM sig a JOIN sig b ON a.eqp_id = b.eqp_id AND a.eqp_object_class = b.eqp_object_class
   AND row(a.int_id, a.object_class) < row(b.int_id, b.object_class)
   AND 5 * abs(a.n - b.n) < greatest(a.n, b.n)
  GROUP BY ALL
)
SELECT s.eqp_id, s.eqp_object_class, count(*) AS in_band_units,
       CAST(coalesce(max(c.candidate_pairs), 0) AS BIGINT) AS candidate_pairs
FROM sig s LEFT JOIN cand c USING (eqp_id, eqp_object_class)
GROUP BY s.eqp_id, s.eqp_object_class"""


def equipment_pair_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per equipment: in-band units and gated candidate pairs of the class report."""
    return correlation.equipment_pair_load(read_alarms(spark, folder))


def equipment_members(spark: SparkSession, folder: str) -> DataFrame:
    """Element bucket series grouped under their equipment."""
    rows = correlation.equipment_class_rows(read_alarms(spark, folder))
    return signatures.equipment_members(rows)


SAME_EQUIPMENT_REPORT_SQL = same_equipment_sql()


SAME_EQUIPMENT_REPORT_FROM_DUMP_SQL = same_equipment_sql("dump_alarms", DUMP_ALARMS_CTE)


WRITE_BY_KEY_SQL = SAME_EQUIPMENT_REPORT_SQL


PAIRS_BY_EQUIPMENT_SQL = f"""
SELECT eqp_id,
       list({{'int_id_a': int_id_a, 'int_id_b': int_id_b, 'score': score}}
            ORDER BY int_id_a, int_id_b) AS pairs,
       count(*) AS n_pairs
FROM ({SAME_EQUIPMENT_REPORT_SQL}) GROUP BY eqp_id"""


STAGE_COUNTS_SQL = f"""
WITH c AS ({CORRELATED_PAIRS_SQL}),
r AS ({REJECTED_ALARM_ROWS_SQL}),
o AS ({ALARM_ONSETS_SQL})
SELECT (SELECT count(*) FROM alarm_records) AS raw_rows,
       (SELECT count(*) FROM r WHERE reason = 'missing_field') AS missing_field,
       (SELECT count(*) FROM r WHERE reason = 'scientific_id') AS scientific_id,
       (SELECT count(*) FROM r WHERE reason = 'excluded_class') AS excluded_class,
       (SELECT count(*) FROM r WHERE reason = 'bad_time') AS bad_time,
       (SELECT count(*) FROM alarm_records) - (SELECT count(*) FROM r) AS cleaned_rows,
       (SELECT count(*) FROM o) AS units,
       (SELECT count(*) FROM o WHERE n_onsets BETWEEN 11 AND 49) AS in_band,
       (SELECT count(*) FROM c) AS pairs,
       (SELECT count(*) FROM (SELECT DISTINCT key_a, score FROM c)) AS report_rows,
       (SELECT count(DISTINCT key_a) FROM c) AS report_keys"""


# == timelines ==================================================================

SLOT_ALARMS_SQL = f"""
WITH {timed_cte().strip()}
SELECT alarm_id, int_id || '_' || object_class AS element_key, {SLOT.format(ts='ts')} AS slot FROM timed"""


def slot_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The 10-second slot of every alarm with a valid time."""
    return timeline.slot_alarms(read_alarms(spark, folder))


CODES_PER_SLOT_SQL = f"""
WITH {timed_cte().strip()}
SELECT int_id || '_' || object_class AS element_key, {SLOT.format(ts='ts')} AS slot,
       string_agg(DISTINCT standard_alarm_id, '+' ORDER BY standard_alarm_id) AS codes,
       count(DISTINCT standard_alarm_id) AS n_codes
FROM timed WHERE standard_alarm_id IS NOT NULL GROUP BY ALL"""


def codes_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct alarm codes of every element in every 10-second slot."""
    return timeline.codes_per_slot(read_alarms(spark, folder))


ALARM_TIMELINE_SQL = timeline_sql()


def alarm_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Code timelines in 10-second slots for the requested elements."""
    return timeline.alarm_timeline(read_alarms(spark, folder), read_requests(spark, folder))


ALARM_TIMELINE_FROM_DUMP_SQL = timeline_sql("dump_alarms", DUMP_ALARMS_CTE)


def alarm_timeline_from_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Code timelines in 10-second slots read from the raw dump records."""
    return timeline.alarm_timeline(_dump_alarms(spark, folder), read_requests(spark, folder))


TIME_SPINE_SQL = """
WITH keys AS (
  SELECT DISTINCT request_id, start_time, k AS element_key FROM (
    SELECT request_id, start_time, key_a AS k FROM timeline_requests
    UNION ALL SELECT request_id, start_time, key_b FROM timeline_requests) WHERE k IS NOT NULL
)
SELECT request_id, element_key, start_time + i * INTERVAL '10 minutes' AS slot
FROM keys, range(1, 145) t(i)"""


def time_spine(spark: SparkSession, folder: str) -> DataFrame:
    """The 144 ten-minute slots after each request's start, per key."""
    return timeline.time_spine(read_requests(spark, folder))


DENSE_TIMELINE_SQL = f"""
WITH {timed_cte().strip()},
spine AS ({TIME_SPINE_SQL}),
hits AS (
  SELECT s.request_id, s.element_key, s.slot,
         string_agg(DISTINCT t.standard_alarm_id, '+' ORDER BY t.standard_alarm_id) AS codes
  FROM spine s JOIN timed t
    ON t.int_id || '_' || t.object_class = s.element_key
   AND t.ts >= s.slot AND t.ts < s.slot + INTERVAL '10 minutes'
   AND t.standard_alarm_id IS NOT NULL
  GROUP BY ALL
)
SELECT s.request_id, s.element_key, s.slot, h.codes
FROM spine s LEFT JOIN hits h USING (request_id, element_key, slot)"""


def dense_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """A 24-hour grid of 144 ten-minute slots per request and key, with
    codes per slot and quiet slots kept."""
    return timeline.dense_timeline(read_alarms(spark, folder), read_requests(spark, folder))


# == dumps and ingestion ========================================================

PARSE_ALARM_FIELDS_SQL = f"""
SELECT record_id, CAST(len(f) AS BIGINT) AS n_fields,
       {', '.join(f'f[{p + 1}] AS {c}' for c, p in DUMP_FIELDS.items())}
FROM (SELECT record_id, string_split(record, '_|') AS f FROM dump_records)"""


def parse_alarm_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 named fields of every dump record, by position."""
    return split_dump_records(read_dump_records(spark, folder))


INGEST_ALARM_DUMP_SQL = f"""
WITH p AS (
  SELECT record_id, file_name, len(f) AS n,
         {', '.join(f'f[{p + 1}] AS {c}' for c, p in DUMP_FIELDS.items())}
  FROM (SELECT record_id, file_name, string_split(record, '_|') AS f FROM dump_records)
),
t AS (SELECT *, {TRIMMED_TIME} AS tt FROM p WHERE n >= 18)
SELECT record_id, file_name, int_id, object_class, event_time, try_cast(tt AS TIMESTAMP) AS event_ts,
       standard_alarm_id, eqp_id, eqp_object_class, f18, f37, f56, f58, f63, f125, f133, f156, f157, f174
FROM t WHERE {VALID_TIME.format(t='tt')}"""


APPEND_DUMP_FILES_SQL = INGEST_ALARM_DUMP_SQL


MERGE_DAILY_SIGNATURES_SQL = ACTIVE_BUCKETS_SQL


# == learned views ==============================================================

def onset_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day burst forecast per element from a model of past onsets."""
    forecast, _ = models.onset_forecast(cleaning.clean_alarms(read_alarms(spark, folder)))
    return forecast


def signature_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Families of elements whose bursts start on the same days."""
    return models.signature_clusters(cleaning.clean_alarms(read_alarms(spark, folder)))
