"""Sources and sinks: alarm tables, raw dumps, per-key outputs."""

from burstmatch.sources.dump import parse_alarm_fields, read_alarm_dump
from burstmatch.sources.tables import (
    ALARM_SCHEMA,
    DUMP_SCHEMA,
    REQUEST_SCHEMA,
    read_alarms,
    read_dump_records,
    read_requests,
)

__all__ = [
    "parse_alarm_fields",
    "read_alarm_dump",
    "ALARM_SCHEMA",
    "DUMP_SCHEMA",
    "REQUEST_SCHEMA",
    "read_alarms",
    "read_dump_records",
    "read_requests",
]
