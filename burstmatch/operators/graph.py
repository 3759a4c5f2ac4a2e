"""Graph measures over correlated pairs: degrees and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burstmatch.operators.similarity import LinkedClasses
from burstmatch.session import ensure_checkpoint_dir


def _both_sides(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array(
        F.struct(F.col("key_a").alias("element_key"), F.col("key_b").alias("partner"),
                 F.col("score").alias("score"), F.lit(1).alias("first")),
        F.struct(F.col("key_b").alias("element_key"), F.col("key_a").alias("partner"),
                 F.col("score").alias("score"), F.lit(0).alias("first")),
    )).alias("e")).select("e.*")


def partner_counts(pairs: DataFrame) -> DataFrame:
    """``element_key, partners, max_score, as_first`` for every paired key."""
    return _both_sides(pairs).groupBy("element_key").agg(
        F.count_distinct("partner").alias("partners"),
        F.max("score").alias("max_score"),
        F.sum("first").cast("long").alias("as_first"))


def class_partner_counts(classes: LinkedClasses) -> DataFrame:
    """As ``partner_counts``, from linked classes.

    The elements of a class have the same partners, each other included, so these are
    counted once a class; how many of them an element leads is a running count in
    their order. Elements whose keys read the same are one node, counted on its own.
    """
    units = classes.units.withColumn("_own", F.count("*").over(Window.partitionBy("element_key")) > 1)
    partners = classes.neighbours().join(
        classes.units.select(F.col("_class").alias("_other"), F.col("element_key").alias("partner"), "_order"), "_other")
    alone = units.where("_own").select("_class", F.col("element_key").alias("_node"), F.col("_order").alias("_self"))
    measures = [F.count_distinct("partner").alias("partners"), F.max("score").alias("max_score")]
    by_class = partners.groupBy("_class").agg(*measures, F.max(F.col("_class") == F.col("_other")).cast("long").alias("_within"))
    by_node = partners.join(alone, "_class").where(F.col("_order") != F.col("_self")).groupBy("_node").agg(*measures)
    before = Window.partitionBy("_class").orderBy("_order", "_partner").rowsBetween(Window.unboundedPreceding, -1)
    led = (units.select("_class", "_order", "element_key", "_own", F.lit(0).alias("_partner"))
           .unionByName(partners.select("_class", "_order", F.lit(1).alias("_partner")), allowMissingColumns=True)
           .withColumn("as_first", F.coalesce(F.sum("_partner").over(before), F.lit(0))).where("_partner = 0"))
    single = led.where(~F.col("_own")).join(by_class, "_class").select(
        "element_key", (F.col("partners") - F.col("_within")).alias("partners"), "max_score", "as_first")
    several = led.where("_own").groupBy("element_key").agg(F.sum("as_first").alias("as_first")).join(
        by_node.withColumnRenamed("_node", "element_key"), "element_key")
    return single.unionByName(several)


def count_pairs(classes: LinkedClasses) -> int:
    """How many pairs of units the linked classes stand for."""
    pairs, sizes = classes.links, classes.units.groupBy("_class").agg(F.count("*").alias("size"))
    for side in "ab":
        pairs = pairs.join(sizes.toDF(f"_class_{side}", f"size_{side}"), f"_class_{side}")
    within = F.expr("size_a * (size_a - 1) div 2")
    number = F.when(F.col("_class_a") == F.col("_class_b"), within).otherwise(F.col("size_a") * F.col("size_b"))
    return pairs.agg(F.coalesce(F.sum(number), F.lit(0))).first()[0]


def linking_pairs(classes: LinkedClasses) -> DataFrame:
    """``key_a, key_b``: pairs that hold the same clusters together as all correlated
    pairs do. Each element is tied to the smallest key of its class, and these to
    each other where classes are linked."""
    smallest = classes.units.groupBy("_class").agg(F.min("element_key").alias("key"))
    within = classes.units.join(smallest, "_class").select(F.col("element_key").alias("key_a"), F.col("key").alias("key_b"))
    between = classes.links
    for side in "ab":
        between = between.join(smallest.toDF(f"_class_{side}", f"key_{side}"), f"_class_{side}")
    return within.unionByName(between.select("key_a", "key_b"))


def connected_components(edges: DataFrame, src: str = "key_a", dst: str = "key_b",
                         checkpoint: bool = True) -> DataFrame:
    """``node, component``: the smallest node of each connected component.

    Alternates the large-star and small-star steps of Kiveris et al.
    ("Connected Components in MapReduce and Beyond", SoCC 2014), which
    converge in O(log^2 n) rounds on any graph, as joins and aggregations
    over the edge table. Every round is checkpointed to the shared checkpoint
    folder so lineage stays short and a lost executor costs one round. The
    loop stops when a round changes no edge; the driver only sees counts.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(F.col("u") != F.col("v"))
    e = e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    if checkpoint:
        ensure_checkpoint_dir(edges.sparkSession)
        e = e.checkpoint()
    while True:
        # Large star: each node links its larger neighbours to its smallest
        # neighbourhood member (itself included).
        both = e.select("u", "v").union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.join(m, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        # Small star: each node links itself and its smaller neighbours to the
        # smallest of them.
        oriented = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        m2 = oriented.groupBy("u").agg(F.min("v").alias("m"))
        small = (oriented.join(m2, "u")
                 .select(F.explode(F.array(
                     F.struct(F.col("v").alias("a"), F.col("m").alias("b")),
                     F.struct(F.col("u").alias("a"), F.col("m").alias("b")))).alias("x"))
                 .select("x.a", "x.b").where(F.col("a") != F.col("b"))
                 .select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
                 .distinct())
        nxt = small.checkpoint() if checkpoint else small.cache()
        changed = nxt.join(e, ["u", "v"], "left_anti").limit(1).count() + \
            e.join(nxt, ["u", "v"], "left_anti").limit(1).count()
        e = nxt
        if changed == 0:
            break
    # Converged: every edge is (component minimum, member).
    members = e.select(F.col("v").alias("node"), F.col("u").alias("component"))
    roots = e.select(F.col("u").alias("node"), F.col("u").alias("component"))
    return members.union(roots).distinct()


def correlation_clusters(pairs: DataFrame, checkpoint: bool = True) -> DataFrame:
    """``element_key, cluster, cluster_size``: the connected component of
    each paired element, named after its smallest key as text."""
    comp = connected_components(pairs, checkpoint=checkpoint)
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("element_key"), F.col("component").alias("cluster"), "cluster_size")
