"""Readers for the Parquet alarm tables, with fixed schemas.

Schemas are given explicitly so that ids stay text ('007' is not 7) and no
inference pass runs over the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from burstmatch.layout import ALARM_FIELDS

ALARM_SCHEMA = T.StructType(
    [T.StructField("alarm_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ALARM_FIELDS]
    + [T.StructField("received_at", T.TimestampNTZType())]
)

DUMP_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("record", T.StringType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("key_a", T.StringType()),
    T.StructField("key_b", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed alarm log ``alarm_records`` of a data folder."""
    return spark.read.schema(ALARM_SCHEMA).parquet(table_path(folder, "alarm_records"))


def read_dump_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw dump records ``dump_records`` of a data folder."""
    return spark.read.schema(DUMP_SCHEMA).parquet(table_path(folder, "dump_records"))


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The timeline requests ``timeline_requests`` of a data folder."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(folder, "timeline_requests"))
