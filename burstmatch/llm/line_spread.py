"""Removal of boilerplate lines that many sites share.

The sites of every distinct line are counted with HyperLogLog sketches, which
merge by aggregation. Lines whose estimate is close to the threshold are
counted exactly. Lines on enough sites are cut out, unless they only occur in
copies of a page that many sites carry: what surrounds a line tells these apart.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstmatch.session import stored

_SKETCH_BITS = 9


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _line_hashes(text: Column) -> Column:
    """The distinct hashes of the lines of ``text`` that are not blank."""
    return F.array_distinct(F.transform(
        F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""), _line_hash))


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line`` of all ``line, site`` rows that occur on ``min_sites`` sites."""
    error = 3 * 1.04 / math.sqrt(1 << _SKETCH_BITS)
    low, high = min(min_sites - 1, min_sites * (1 - error)), max(min_sites + 1, min_sites * (1 + error))
    estimates = stored(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", _SKETCH_BITS)).alias("sites"))
        .where(F.col("sites") >= math.floor(low)), "line-estimates")
    near = estimates.where(F.col("sites") <= math.ceil(high)).select("line")
    exact = (lines.join(near, "line", "left_semi").distinct().groupBy("line").agg(F.count("*").alias("sites"))
             .where(F.col("sites") >= min_sites))
    return estimates.where(F.col("sites") > math.ceil(high)).select("line").union(exact.select("line"))


def _places(docs: DataFrame, site: str, text: str, key: str) -> DataFrame:
    """``of, site, size, line, chars, before, after`` of all lines that are not
    blank, with the lines around them; ``size`` is that of the document."""
    lines = F.filter(F.split(F.col(text), "\n"), lambda x: F.trim(x) != "")
    hashes = F.transform(lines, _line_hash)
    around = F.arrays_zip(
        hashes.alias("line"), F.transform(lines, lambda x: F.length(x) + 1).alias("chars"),
        F.concat(F.array(F.lit(None).cast("long")), hashes).alias("before"),
        F.slice(hashes, F.lit(2), F.size(hashes)).alias("after"))
    return docs.where(F.col(text).isNotNull()).select(
        F.col(key).alias("of"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.length(text).alias("size"), F.explode(around).alias("at")).select(
        "of", "site", "size", "at.*")


def boilerplate_lines(places: DataFrame, min_sites: int, max_share: float) -> DataFrame:
    """``line`` of those shared lines that aren't just part of copied pages.

    Either ``min_sites`` different lines stand before and after it (at the edge of
    a page the one neighbour counts for both), or ``min_sites`` sites have it in
    documents of which shared lines make up ``max_share`` at most.
    """
    found = None
    for side, other in (("before", "after"), ("after", "before")):
        varied = (places.select("line", F.coalesce(side, other).alias("next")).where("next is not null").distinct()
                  .groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_sites).select("line"))
        found = varied if found is None else found.join(varied, "line", "left_semi")
    in_pages = (places.groupBy("of", "site", "size").agg(F.sum("chars").alias("chars"), F.collect_set("line").alias("lines"))
                .where(F.col("chars") <= max_share * F.col("size"))
                .select("site", F.explode("lines").alias("line")).distinct()
                .groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= min_sites).select("line"))
    return found.union(in_pages).distinct()


def remove_spread_lines(docs: DataFrame, min_sites: int = 8, max_share: float = 0.5, site: str = "source",
                        text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the lines that at least ``min_sites`` sites share, and
    ``n_lines_removed``.

    A document that consists of such lines for more than ``max_share`` of its
    characters may be a copy of a page that many sites carry. It loses only lines
    that are boilerplate elsewhere, too (see ``boilerplate_lines``); copied pages
    stay whole and are left to document deduplication.
    Lines are compared without surrounding spaces; blank lines stay. Null texts
    stay null; documents without a site count as one site. All other columns are
    returned as they are.
    """
    lines = docs.select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                        F.explode(_line_hashes(F.col(text))).alias("line"))
    spread = stored(spread_lines(lines, min_sites), "spread-lines")
    places = stored(_places(docs, site, text, key).join(spread, "line", "left_semi"), "spread-places")
    always = stored(boilerplate_lines(places, min_sites, max_share), "boilerplate-lines")
    hits = stored(
        places.select("of", "line").join(always.select("line", F.col("line").alias("always")), "line", "left")
        .groupBy("of").agg(F.collect_set("line").alias("spread"), F.collect_set("always").alias("always")),
        "lines-to-remove")
    # The row travels as one value, so that no column name can clash. The hits grow
    # with the documents: merging them keeps the plan alike at every size.
    rows = docs.select(F.struct("*").alias("doc")).join(
        hits.hint("merge"), F.col("doc")[key].eqNullSafe(F.col("of")), "left")
    whole = F.col("doc")[text]
    parts = F.split(whole, "\n")

    def without(lines: str) -> Column:
        return F.when(F.col(lines).isNotNull(), F.filter(
            parts, lambda x: (F.trim(x) == "") | ~F.array_contains(lines, _line_hash(x))))

    rows = rows.withColumn("own", without("spread")).withColumn("most", without("always"))
    is_page = F.length(F.array_join("own", "\n")) >= (1 - max_share) * F.length(whole)
    rows = rows.withColumn("stays", F.when(is_page, F.col("own")).otherwise(F.col("most")))
    cut = F.col("stays").isNotNull()
    return rows.select(
        *[(F.when(cut, F.array_join("stays", "\n")).otherwise(whole) if c == text else F.col("doc")[c]).alias(c)
          for c in docs.columns if c != "n_lines_removed"],
        F.when(cut, F.size(parts) - F.size("stays")).otherwise(0).cast("long").alias("n_lines_removed"))
