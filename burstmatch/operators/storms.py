"""Alarm storms: many elements of one piece of equipment alarming together.

Times are those at which alarms were received, as microseconds on the wall
clock. They are cut into cells as long as the pause that ends a storm, so that
whatever is said about a moment needs the rows of its own cell and the one
before only: equipment with a third of all alarms is dealt by time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstmatch.functions import display_key, floor_div
from burstmatch.functions.times import wall_clock_micros

EQUIPMENT = ["eqp_id", "eqp_object_class"]
PAUSE = 10 * 60 * 1_000_000
MIN_ELEMENTS = 5


def cell_of(at: str) -> Column:
    return floor_div(at, PAUSE)


def wall_clock(micros: str) -> Column:
    """The ``timestamp_ntz`` that lies so many microseconds after 1970."""
    return F.timestamp_add("MICROSECOND", F.col(micros), F.lit("1970-01-01").cast("timestamp_ntz"))


def sightings(cleaned: DataFrame) -> DataFrame:
    """``eqp_id, eqp_object_class, element_key, alarm_id, at`` of the alarms with
    known equipment, without repeats; '' is an ordinary id."""
    known = cleaned.where(F.col("eqp_id").isNotNull() & F.col("eqp_object_class").isNotNull())
    return known.select(*EQUIPMENT, display_key("int_id", "object_class").alias("element_key"), "alarm_id",
                        wall_clock_micros("received_at").alias("at")).distinct()


def stretches(rows: DataFrame) -> DataFrame:
    """``eqp_id, eqp_object_class, cell, last_at, started``: for each cell in which
    equipment alarms, its last alarm there, and when the stretch without a longer
    pause began that the cell belongs to."""
    cells = rows.groupBy(*EQUIPMENT, cell_of("at").alias("cell")).agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    in_order = Window.partitionBy(*EQUIPMENT).orderBy("cell")
    quiet = F.col("first_at") - F.lag("last_at").over(in_order)
    marked = cells.withColumn("start", F.when(quiet.isNull() | (quiet > PAUSE), F.col("first_at")))
    return marked.select(*EQUIPMENT, "cell", "last_at", F.max("start").over(in_order).alias("started"))


def crowded_moments(rows: DataFrame, min_elements: int = MIN_ELEMENTS) -> DataFrame:
    """``eqp_id, eqp_object_class, cell, raised_at``: when in a cell the number of
    elements that alarmed within the last ten minutes rises to ``min_elements`` or
    above.

    An element counts from its first alarm in a cell to the cell's end, and from
    the start of the next cell until ten minutes after its last one. These few
    steps up and down, added up in order, give the number at every moment.
    """
    spans = rows.groupBy(*EQUIPMENT, "element_key", cell_of("at").alias("cell")).agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    no_time = F.lit(None).cast("long")
    halves = spans.select(*EQUIPMENT, "element_key", F.inline(F.array(
        F.struct(F.col("cell"), F.col("first_at").alias("comes"), no_time.alias("goes")),
        F.struct((F.col("cell") + 1).alias("cell"), no_time.alias("comes"), (F.col("last_at") + PAUSE).alias("goes")))))
    present = halves.groupBy(*EQUIPMENT, "cell", "element_key").agg(F.min("comes").alias("comes"), F.min("goes").alias("goes"))

    def step(at: Column, change: int, alarm: bool) -> Column:
        return F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(alarm).alias("alarm"))

    comes, goes, start = F.col("comes"), F.col("goes"), F.col("cell") * PAUSE
    steps = (F.when(goes.isNull(), F.array(step(comes, 1, True)))
             .when(comes.isNull(), F.array(step(start, 1, False), step(goes, -1, False)))
             .when(comes <= goes, F.array(step(start, 1, False)))
             .otherwise(F.array(step(start, 1, False), step(goes, -1, False), step(comes, 1, True))))
    so_far = Window.partitionBy(*EQUIPMENT, "cell").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    counted = present.select(*EQUIPMENT, "cell", F.inline(steps)).withColumn("elements", F.sum("change").over(so_far))
    return (counted.where(F.col("alarm") & (F.col("elements") >= min_elements))
            .groupBy(*EQUIPMENT, "cell").agg(F.min("at").alias("raised_at")))


def storms(rows: DataFrame, min_elements: int = MIN_ELEMENTS) -> DataFrame:
    """``eqp_id, eqp_object_class, started, last_at, raised_at`` of every stretch;
    ``raised_at`` is null if it is no storm."""
    return (stretches(rows).join(crowded_moments(rows, min_elements), [*EQUIPMENT, "cell"], "left")
            .groupBy(*EQUIPMENT, "started").agg(F.max("last_at").alias("last_at"), F.min("raised_at").alias("raised_at")))
