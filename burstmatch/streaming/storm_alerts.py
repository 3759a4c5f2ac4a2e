"""Alerts on alarm storms, raised while alarms stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from burstmatch.operators.cleaning import clean_alarms
from burstmatch.operators.storms import (
    EQUIPMENT,
    MIN_ELEMENTS,
    PAUSE,
    cell_of,
    sightings,
    storms,
    stretches,
    wall_clock,
)
from burstmatch.streaming.jobs import _read_batches, _start


def _schema(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in EQUIPMENT]
                        + [T.StructField(name, kind) for name, kind in fields.items()])


SEEN_SCHEMA = _schema(element_key=T.StringType(), alarm_id=T.LongType(), at=T.LongType())
OPEN_SCHEMA = _schema(element_key=T.StringType(), at=T.LongType(), alerted=T.BooleanType())
ALERTS_SCHEMA = _schema(raised_at=T.LongType())


class StreamingStormAlerts:
    """One alert per storm: as soon as ``min_elements`` elements of one piece of
    equipment alarm within ten minutes, until it is quiet for longer than that.

    Alarms must arrive in the order of ``received_at``; within a batch any order
    will do. Between batches the job keeps, for equipment that alarmed in the last
    ten minutes, when each element last did, and whether its storm has been
    alerted. A batch reads this and its own rows, never the history. Every batch
    writes folders named after its id, so one that runs again after a failure
    replaces its own output and repeats no alert.
    """

    def __init__(self, root: str, min_elements: int = MIN_ELEMENTS):
        self.root = root.rstrip("/")
        self.min_elements = min_elements
        self.seen_path = self.root + "/seen"
        self.open_path = self.root + "/open"
        self.alerts_path = self.root + "/alerts"
        self.checkpoint = self.root + "/_checkpoint"

    def start(self, alarms: DataFrame, available_now: bool = True) -> StreamingQuery:
        return _start(alarms, self._alert, self.checkpoint, "append", available_now)

    def _alert(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def written(rows: DataFrame, path: str, schema: T.StructType) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
            return spark.read.schema(schema).parquet(f"{path}/batch_id={batch_id}")

        new = written(sightings(clean_alarms(batch)), self.seen_path, SEEN_SCHEMA)
        known = (spark.read.schema(OPEN_SCHEMA).parquet(f"{self.open_path}/batch_id={batch_id - 1}") if batch_id
                 else spark.createDataFrame([], OPEN_SCHEMA))
        rows = known.drop("alerted").unionByName(new.drop("alarm_id"))
        # Known equipment was active within ten minutes before the batch before
        # ended, so its alerted storm goes on if its first stretch is that old.
        alerted = known.where("alerted").groupBy(*EQUIPMENT).agg(F.min("at").alias("started"), F.lit(True).alias("alerted"))
        current = storms(rows, self.min_elements).join(alerted, [*EQUIPMENT, "started"], "left")
        raised = F.col("raised_at").isNotNull()
        written(current.where(raised & F.col("alerted").isNull()).select(*EQUIPMENT, "raised_at"),
                self.alerts_path, ALERTS_SCHEMA)
        newest = rows.agg(F.max("at")).first()[0] or 0
        latest = rows.where(F.col("at") >= newest - PAUSE).groupBy(*EQUIPMENT, "element_key").agg(F.max("at").alias("at"))
        still_open = current.where(F.col("last_at") >= newest - PAUSE).select(
            *EQUIPMENT, (raised | F.col("alerted").isNotNull()).alias("alerted"))
        written(latest.join(still_open, EQUIPMENT), self.open_path, OPEN_SCHEMA)

    def alerts(self, spark: SparkSession) -> DataFrame:
        """``eqp_id, eqp_object_class, raised_at`` of all alerts so far."""
        return _read_batches(spark, self.alerts_path, ALERTS_SCHEMA).select(*EQUIPMENT, wall_clock("raised_at").alias("raised_at"))

    def storms(self, spark: SparkSession) -> DataFrame:
        """The alerts so far with the size of their storms: ``eqp_id,
        eqp_object_class, raised_at, last_at, n_elements, n_alarms``."""
        seen = _read_batches(spark, self.seen_path, SEEN_SCHEMA).withColumn("cell", cell_of("at"))
        cells = stretches(seen).select(*EQUIPMENT, "cell", "started")
        alerts = _read_batches(spark, self.alerts_path, ALERTS_SCHEMA).select(*EQUIPMENT, "raised_at", cell_of("raised_at").alias("cell"))
        alerted = alerts.join(cells, [*EQUIPMENT, "cell"]).drop("cell")
        rows = seen.join(cells.join(alerted, [*EQUIPMENT, "started"]), [*EQUIPMENT, "cell"])
        return rows.groupBy(*EQUIPMENT, "raised_at").agg(
            F.max("at").alias("last_at"), F.count_distinct("element_key").alias("n_elements"),
            F.count_distinct("alarm_id").alias("n_alarms")).select(
            *EQUIPMENT, wall_clock("raised_at").alias("raised_at"), wall_clock("last_at").alias("last_at"), "n_elements", "n_alarms")
