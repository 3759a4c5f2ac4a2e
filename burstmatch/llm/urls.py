"""URL filters: host and path rules, and a classifier for all other URLs.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained on a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
N_FEATURES = 1 << 14


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty without a ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _ngrams(column: str, mark: str, width: int) -> Column:
    """From a column of letters; an expression would be computed anew for each."""
    letters = F.col(column)
    return F.transform(
        F.slice(letters, 1, F.greatest(F.size(letters) - (width - 1), F.lit(0))),
        lambda x, i: F.concat(F.lit(mark), x, *[F.get(letters, i + k) for k in range(1, width)]))


def _features(urls: DataFrame) -> DataFrame:
    """Adds ``features``: hashed n-grams of 3 to 5 characters of host and path."""
    letters = urls.withColumns({f"{c}_letters": F.split(F.concat(F.lit("^"), c, F.lit("$")), "")
                                for c in ("host", "path")})
    grams = letters.withColumn("ngrams", F.concat(*[
        _ngrams(f"{c}_letters", c[0], width) for c in ("host", "path") for width in (3, 4, 5)]))
    hashing = HashingTF(numFeatures=N_FEATURES, binary=True, inputCol="ngrams", outputCol="features")
    return hashing.transform(grams).drop("ngrams", "host_letters", "path_letters")


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fits the classifier on ``url, blocked`` (0 or 1); rows without a label
    are left out."""
    rows = labelled.where(F.col("blocked").isNotNull()).select(
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.col("blocked").cast("double").alias("label"))
    return LogisticRegression(regParam=0.01, maxIter=50).fit(_features(rows))


def _rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct."""
    table = F.array(*[F.struct(
        F.lit(len(host + path)).alias("length"), F.lit(host + path).alias("rule"),
        F.lit(verdict).alias("verdict"), F.lit(host).alias("host"), F.lit(path).alias("path"))
        for host, path, verdict in rules])
    fits = F.filter(table, lambda r: F.endswith(F.concat(F.lit("."), F.col("host")), F.concat(F.lit("."), r["host"]))
                    & F.startswith(F.col("path"), r["path"]))
    return F.array_max(fits)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], model: LogisticRegressionModel,
               url: str = "url", key: str = "page_id") -> DataFrame:
    """``key, host, path, rule, verdict, block_probability`` for every row.

    ``rules`` are a few hundred (host, path, verdict) at most. A rule fits its
    host and all subdomains where the path starts with the rule's; the longest
    that fits decides. Without one, ``rule`` is null and the model decides. A
    null URL, or one without ``://``, has an empty host and path.
    """
    rows = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"),
                        url_path(F.col(url)).alias("path"))
    fit = _rule(rules) if rules else F.lit(None).cast("struct<rule:string,verdict:string>")
    scored = model.transform(_features(rows)).withColumn("fit", fit)
    return scored.select(
        F.col("key").alias(key), "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow")).alias("verdict"),
        vector_to_array("probability")[1].alias("block_probability"))
