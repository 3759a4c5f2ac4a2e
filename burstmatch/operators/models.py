"""Learned views of onsets: next-day burst forecast and onset-pattern clusters.

Both train Spark ML estimators on features built with DataFrame operations;
training and scoring run on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstmatch.functions import display_key, floor_div
from burstmatch.operators.signatures import ELEMENT, bucket_flags

BUCKETS_PER_DAY = 144
FEATURES = ["today", "last_3d", "last_7d", "rate_so_far", "days_since_onset"]


def daily_onsets(cleaned: DataFrame, **time_args) -> DataFrame:
    """``int_id, object_class, day, onsets``: onset counts per element and
    day (day 0 starts at the bucket origin), zero days included: from
    the element's first day on, every day on which any element has an onset. A
    single odd date in the log therefore adds one day, not all up to it."""
    per_day = onsets_per_day(cleaned, **time_args)
    days = active_days(per_day)
    if not days:
        return per_day
    firsts = per_day.groupBy(*ELEMENT).agg(F.min("day").alias("first_day"))
    grid = firsts.select(*ELEMENT, F.explode(F.filter(
        F.array(*map(F.lit, days)), lambda d: d >= F.col("first_day"))).alias("day"))
    return grid.join(per_day, [*ELEMENT, "day"], "left").fillna(0, ["onsets"])


def active_days(per_day: DataFrame) -> list[int]:
    """The days with onsets, in order: a few hundred for a year of alarms."""
    return sorted(r["day"] for r in per_day.select("day").distinct().collect())


def onsets_per_day(cleaned: DataFrame, **time_args) -> DataFrame:
    """``int_id, object_class, day, onsets`` for days with onsets only."""
    flags = bucket_flags(cleaned, ELEMENT, **time_args).where("onset")
    return (flags.withColumn("day", floor_div(F.col("bucket"), BUCKETS_PER_DAY))
               .groupBy(*ELEMENT, "day").agg(F.count("*").alias("onsets")))


def forecast_features(daily: DataFrame) -> DataFrame:
    """Per element and day: features from that day and before, and the label
    ``burst_next`` (an onset on the following day; NULL for the last day)."""
    w = Window.partitionBy(*ELEMENT).orderBy("day")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    # Days without any onset have no row.
    next_day = F.lead("day").over(w)
    seen = F.when(F.col("onsets") > 0, F.col("day"))
    out = (daily
           .withColumn("today", F.col("onsets").cast("double"))
           .withColumn("last_3d", F.sum("onsets").over(w.rangeBetween(-2, 0)).cast("double"))
           .withColumn("last_7d", F.sum("onsets").over(w.rangeBetween(-6, 0)).cast("double"))
           .withColumn("rate_so_far", F.sum("onsets").over(so_far) / (F.col("day") - F.min("day").over(so_far) + 1))
           .withColumn("_last_seen", F.max(seen).over(so_far))
           .withColumn("days_since_onset", (F.col("day") - F.col("_last_seen")).cast("double"))
           .withColumn("burst_next", ((next_day == F.col("day") + 1) & (F.lead("onsets").over(w) > 0)).cast("double")))
    return out.drop("_last_seen")


def onset_forecast(cleaned: DataFrame, holdout_days: int = 3, **time_args):
    """Trains a logistic model of next-day bursts and forecasts the day after
    the log ends for every element.

    Days whose next day lies in the last ``holdout_days`` days of the log are
    held out of training. Returns ``(forecast, evaluation)``: the forecast has
    ``element_key, int_id, object_class, day, probability, burst_expected``;
    the evaluation has the held-out ``accuracy`` and ``base_rate`` (the
    accuracy of always predicting the majority class).
    """
    feats = forecast_features(daily_onsets(cleaned, **time_args))
    feats = feats.withColumn("days_since_onset", F.coalesce("days_since_onset", F.lit(999.0)))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(feats)
    last = assembled.agg(F.max("day")).first()[0]
    labelled = assembled.where(F.col("burst_next").isNotNull())
    train = labelled.where(F.col("day") < last - holdout_days)
    test = labelled.where(F.col("day") >= last - holdout_days)
    model = LogisticRegression(featuresCol="features", labelCol="burst_next",
                               maxIter=50, regParam=0.01).fit(train)
    scored_test = model.transform(test)
    evaluation = scored_test.agg(
        F.avg((F.col("prediction") == F.col("burst_next")).cast("double")).alias("accuracy"),
        F.greatest(F.avg("burst_next"), 1 - F.avg("burst_next")).alias("base_rate"),
        F.count("*").alias("n_test"))
    latest = assembled.where(F.col("day") == last)
    scored = model.transform(latest)
    prob = F.element_at(vector_to_array("probability"), 2)
    forecast = scored.select(
        display_key("int_id", "object_class").alias("element_key"), *ELEMENT,
        (F.col("day") + 1).cast("long").alias("day"),
        prob.alias("probability"), (F.col("prediction") > 0).alias("burst_expected"))
    return forecast, evaluation


def signature_clusters(cleaned: DataFrame, k: int = 8, seed: int = 7,
                       **time_args) -> DataFrame:
    """Clusters elements by when their bursts start.

    Each element with an onset becomes a vector of its onset counts, one for
    each day on which any element has an onset; k-means with cosine distance groups
    elements whose bursts fall on the same days, including families whose
    pairwise Jaccard stays under any cut. Returns ``element_key, int_id,
    object_class, n_onsets, cluster``.
    """
    daily = onsets_per_day(cleaned, **time_args)
    per_elem = daily.groupBy(*ELEMENT).agg(
        F.map_from_entries(F.collect_list(F.struct("day", "onsets"))).alias("m"),
        F.sum("onsets").alias("n_onsets"))
    vec = F.transform(F.array(*map(F.lit, active_days(daily))),
                      lambda d: F.coalesce(F.col("m")[d], F.lit(0)).cast("double"))
    data = per_elem.select(*ELEMENT, F.col("n_onsets").cast("long").alias("n_onsets"),
                           array_to_vector(vec).alias("features"))
    model = KMeans(k=k, seed=seed, distanceMeasure="cosine", featuresCol="features",
                   predictionCol="cluster").fit(data)
    return model.transform(data).select(
        display_key("int_id", "object_class").alias("element_key"), *ELEMENT,
        "n_onsets", F.col("cluster").cast("long").alias("cluster"))
