"""Raw alarm dumps: multi-byte record delimiter, fields by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstmatch.layout import ALARM_FIELDS, FIELD_POSITIONS, FIELD_REGEX, RECORD_SEP


def read_alarm_dump(spark: SparkSession, path: str | list[str],
                    record_sep: str = RECORD_SEP) -> DataFrame:
    """One row per dump record: ``file_name, record``.

    Records end in ``record_sep`` (backslash, space, pipe, LF by default) and
    may hold newlines or lone pipes; the text source splits files on the
    literal delimiter, so large files are read in parallel splits. A file's
    last record may lack its terminator. ``file_name`` is the base name of the
    file that holds the record.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.option("lineSep", record_sep).text(paths)
    return raw.select(F.col("_metadata.file_name").alias("file_name"),
                      F.col("value").alias("record"))


def split_fields(record: str = "record") -> F.Column:
    """The fields of a record: split at every '_|', trailing empties kept."""
    return F.split(F.col(record), FIELD_REGEX, -1)


def parse_alarm_fields(records: DataFrame, record: str = "record",
                       keep: list[str] | None = None) -> DataFrame:
    """Splits raw records into the 16 named alarm fields by fixed position.

    A missing position gives NULL and an empty field ''. ``n_fields`` is the
    number of fields. Columns in ``keep`` (default: ``record_id`` when present)
    are carried along in front.
    """
    if keep is None:
        keep = [c for c in ("record_id",) if c in records.columns]
    fields = records.select(*keep, split_fields(record).alias("_fields"))
    # A generator keeps later filters from repeating the split for each field.
    return fields.select(*keep, F.inline(F.array(F.struct(
        F.size("_fields").cast("long").alias("n_fields"),
        *[F.get("_fields", FIELD_POSITIONS[c]).alias(c) for c in ALARM_FIELDS],
    ))))
