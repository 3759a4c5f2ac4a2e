"""Record layout of the alarm dump and the column sets derived from it."""

# Raw dump delimiters: each record ends in the four bytes backslash, space,
# pipe, LF; fields are separated by the two characters underscore, pipe.
RECORD_SEP = "\\ |\n"
FIELD_SEP = "_|"
FIELD_REGEX = r"_\|"

# 0-based field positions of the named alarm columns in a dump record.
FIELD_POSITIONS = {
    "int_id": 13,
    "object_class": 14,
    "event_time": 17,
    "f18": 18,
    "f37": 37,
    "f56": 56,
    "f58": 58,
    "f63": 63,
    "f125": 125,
    "f133": 133,
    "standard_alarm_id": 134,
    "eqp_id": 153,
    "eqp_object_class": 154,
    "f156": 156,
    "f157": 157,
    "f174": 174,
}

# Named alarm columns in table order (the order of the parsed alarm tables).
ALARM_FIELDS = [
    "int_id", "object_class", "event_time", "standard_alarm_id", "eqp_id",
    "eqp_object_class", "f18", "f37", "f56", "f58", "f63", "f125", "f133",
    "f156", "f157", "f174",
]

ALARM_COLUMNS = ["alarm_id"] + ALARM_FIELDS + ["received_at"]

# The 14 fields of a report history entry, in report order.
HISTORY_FIELDS = [
    "event_time", "f58", "f18", "f63", "standard_alarm_id", "f133", "f156",
    "f157", "f174", "f56", "f37", "eqp_id", "eqp_object_class", "f125",
]

# Default job parameters.
ORIGIN = "2014-11-03 00:00:00"
BUCKET_MINUTES = 10
EXCLUDED_CLASSES = ["150111"]
REPORT_CLASSES = ["706", "10011"]
BAND_LOW = 11
BAND_HIGH = 49
SCORE_CUT = (2, 5)
SLOT_SECONDS = 10
SPINE_STEP_MINUTES = 10
SPINE_STEPS = 144
