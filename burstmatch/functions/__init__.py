"""Column expressions shared by the operators; all are Spark built-ins."""

from burstmatch.functions.keys import display_key, rank_order, text_order
from burstmatch.functions.times import (
    bucket_index,
    floor_div,
    floor_to,
    micros_between,
    parse_event_time,
    slot_index,
    strip_space,
)

__all__ = [
    "display_key",
    "rank_order",
    "text_order",
    "bucket_index",
    "floor_div",
    "floor_to",
    "micros_between",
    "parse_event_time",
    "slot_index",
    "strip_space",
]
