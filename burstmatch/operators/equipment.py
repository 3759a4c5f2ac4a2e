"""The equipment that an element sat on when it raised an alarm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstmatch.functions import display_key, floor_div, micros_between, parse_event_time
from burstmatch.layout import ORIGIN
from burstmatch.operators.signatures import ELEMENT


def known_equipment(seconds: DataFrame, span: int = 86_400) -> DataFrame:
    """For each second in which a unit alarms, the equipment known last, up to
    and including it (``earlier``), and known first after it (``later``).

    ``seconds`` has the unit columns, ``at`` and ``known``, null where the alarms
    of that second don't tell. The time line is cut into spans: each is searched
    on its own, and what spans pass on to each other is one row per span. So an
    element with a large part of all alarms is spread over many tasks.
    """
    spans = seconds.withColumn("span", floor_div("at", span))
    own = Window.partitionBy(*ELEMENT, "span")
    # Both ways, the window runs from its start to the row at hand: it then grows by a
    # row at a time. One that runs to its end would be read anew for every row.
    seen = [own.orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow) for at in (F.asc("at"), F.desc("at"))]
    within = spans.withColumns({c: F.last("known", True).over(w) for c, w in zip(("earlier", "later"), seen)})
    time_if_known = F.when(F.col("known").isNotNull(), F.col("at"))
    line = Window.partitionBy(*ELEMENT)
    before, after = [line.orderBy(span).rowsBetween(Window.unboundedPreceding, -1) for span in (F.asc("span"), F.desc("span"))]
    passed = spans.groupBy(*ELEMENT, "span").agg(
        F.max_by("known", time_if_known).alias("last"), F.min_by("known", time_if_known).alias("first")).select(
        *ELEMENT, "span",
        F.last("last", True).over(before).alias("before"), F.last("first", True).over(after).alias("after"))
    return within.join(passed, [*ELEMENT, "span"]).select(
        *ELEMENT, "at", F.coalesce("earlier", "before").alias("earlier"), F.coalesce("later", "after").alias("later"))


def fill_missing_equipment(cleaned: DataFrame, origin: str = ORIGIN) -> DataFrame:
    """``alarm_id, received_at, element_key, eqp_id, eqp_object_class, source``,
    one row per cleaned alarm.

    An alarm without equipment (a null part, or an empty id) gets the one that its
    element was last seen on, source 'earlier'; failing that, the next one, 'later';
    failing that, it keeps its two values, 'none'. All others keep their 'own'. If
    alarms of one second name several, the smallest as text counts.
    """
    # The time is parsed in a projection of its own: written into the arithmetic, it
    # would be parsed at each of its many mentions.
    timed = cleaned.withColumn("_time", parse_event_time("event_time"))
    at = floor_div(micros_between(F.lit(origin).cast("timestamp_ntz"), "_time"), 1_000_000)
    has_own = F.coalesce(F.col("eqp_id") != "", F.lit(False)) & F.col("eqp_object_class").isNotNull()
    rows = timed.select("alarm_id", "received_at", *ELEMENT, "eqp_id", "eqp_object_class", at.alias("at"),
                          has_own.alias("has_own"))
    own = F.when(F.col("has_own"), F.struct("eqp_id", "eqp_object_class"))
    seconds = rows.groupBy(*ELEMENT, "at").agg(F.min(own).alias("known"))
    lacking = rows.where(~F.col("has_own")).join(known_equipment(seconds), [*ELEMENT, "at"])
    found = F.coalesce("earlier", "later", F.struct("eqp_id", "eqp_object_class"))
    source = (F.when(F.col("earlier").isNotNull(), "earlier").when(F.col("later").isNotNull(), "later").otherwise("none"))
    keys = ["alarm_id", "received_at", display_key("int_id", "object_class").alias("element_key")]
    filled = lacking.select(*keys, found.alias("equipment"), source.alias("source"))
    kept = rows.where("has_own").select(*keys, F.struct("eqp_id", "eqp_object_class").alias("equipment"),
                                        F.lit("own").alias("source"))
    return kept.union(filled).select("alarm_id", "received_at", "element_key", "equipment.eqp_id",
                                     "equipment.eqp_object_class", "source")
