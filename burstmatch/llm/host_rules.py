"""Quality rules on documents and on the domains that they come from.

Each document is measured and judged by base rules. The share of failures of a
domain is then shrunk towards the corpus by an empirical beta prior, so that a
domain with few documents is not judged by chance, and all documents of a
domain that mostly fails are given up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstmatch.session import ensure_checkpoint_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _covered(starts: Column, width: int) -> Column:
    """How many positions the windows of ``width`` at sorted ``starts`` cover."""
    steps = F.transform(starts, lambda s, i: F.least(
        F.lit(width), F.coalesce(F.get(starts, i + 1) - s, F.lit(width))))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)


def measure_documents(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and the measures of every row: ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words``.

    Repeated words are those in windows of three words that occur twice or more
    in the document, the first one included. A null text has no words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(*[F.col(c).alias(f"key_{i}") for i, c in enumerate(keep)], body.alias("body"))
    rows = rows.select(
        "*",
        F.filter(F.split("body", WHITE_SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    words = F.col("words")
    windows = F.when(F.size(words) >= 3, F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))
    rows = rows.select(
        *[f"key_{i}" for i in range(len(keep))],
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"))
    # Equal windows become neighbours when sorted; most documents have none.
    windows = F.col("windows")
    rows = rows.withColumn("sorted", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))))))
    ordered = F.col("sorted")
    rows = rows.withColumn("starts", F.sort_array(F.transform(
        F.filter(ordered, lambda w, i: (w["window"] == F.get(ordered, i + 1)["window"])
                 | (w["window"] == F.get(ordered, i - 1)["window"])),
        lambda w: w["start"])))
    return rows.select(
        *[F.col(f"key_{i}").alias(c) for i, c in enumerate(keep)],
        "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(_covered(F.col("starts"), 3), F.lit(0)).cast("long").alias("n_repeat_words"))


def domain_failure_rates(judged: DataFrame, domain: str, failed: str) -> DataFrame:
    """``domain, n_docs, failure_rate``: each domain's share of failures, shrunk
    towards all domains by a beta prior with their mean and spread."""
    rates = judged.groupBy(domain).agg(F.count("*").alias("n_docs"),
                                       F.sum(F.col(failed).cast("long")).alias("n_failed"))
    share = F.col("n_failed") / F.col("n_docs")
    total = rates.agg(F.sum("n_docs"), F.sum("n_failed"), F.count("*"),
                      F.sum(F.col("n_docs") * share * share)).first()
    n, n_failed, n_domains, squares = (float(x or 0) for x in total)
    mean = min(max(n_failed / n if n else 0.0, 1e-6), 1 - 1e-6)
    noise = mean * (1 - mean)
    # The spread between domains is what sampling within them does not explain.
    between = max((squares / n if n else 0.0) - mean * mean - noise * n_domains / max(n, 1.0), 1e-6)
    strength = max(noise / between - 1, 1.0)
    return rates.select(domain, "n_docs", (
        (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)).alias("failure_rate"))


def judge_documents(docs: DataFrame, domain: str = "source", max_failure_rate: float = 0.5,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """The measures of every row, ``base_failed``, the ``domain_failure_rate``
    and ``kept``.

    A document fails with fewer than 50 words or with more than half of its
    words in repeated windows. It is kept if neither it nor its domain fails; a
    domain fails above ``max_failure_rate``. Documents without a domain count
    as one domain, rows with equal keys each on their own. The texts are read
    once: the measures are checkpointed, as the domain rates and the result
    both need them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(domain).alias("domain"), F.col(text).alias("text"))
    judged = measure_documents(rows, keep=("key", "domain")).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).checkpoint()
    rates = domain_failure_rates(judged, "domain", "base_failed").withColumnRenamed("domain", "of")
    return (judged.join(rates, F.col("domain").eqNullSafe(F.col("of")), "left")
            .select(F.col("key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", F.col("failure_rate").alias("domain_failure_rate"),
                    (~F.col("base_failed") & (F.col("failure_rate") <= max_failure_rate)).alias("kept")))
