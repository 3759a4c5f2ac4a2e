"""Key expressions: display keys and the orderings that orient pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_key(left: str | Column, right: str | Column) -> Column:
    """``left + '_' + right``; NULL when either part is NULL, '' kept as is."""
    return F.concat(F.col(left) if isinstance(left, str) else left, F.lit("_"),
                    F.col(right) if isinstance(right, str) else right)


def rank_order(key: str | Column, *tie_breaks: str | Column) -> Column:
    """A sortable struct that ranks keys numerically once '_' is removed.

    The key without underscores is read as an integer of any length: leading
    zeros are dropped and integers compare by digit count, then digit by digit,
    so no cast can overflow. Keys that are not all digits rank below every
    integer. Ties between equal ranks go to the larger key as text; further
    columns make the order total when display keys collide.
    """
    k = F.col(key) if isinstance(key, str) else key
    digits = F.regexp_replace(k, "_", "")
    numeric = digits.rlike(r"^[0-9]+\z")
    stripped = F.regexp_replace(digits, "^0+", "")
    return F.struct(
        numeric.alias("numeric"),
        F.when(numeric, F.length(stripped)).otherwise(F.lit(0)).alias("width"),
        F.when(numeric, stripped).otherwise(F.lit("")).alias("digits"),
        k.alias("key"),
        *[(F.col(c) if isinstance(c, str) else c).alias(f"tie{i}")
          for i, c in enumerate(tie_breaks)],
    )


def text_order(key: str | Column, *tie_breaks: str | Column) -> Column:
    """A sortable struct ordering keys as text, made total by tie breaks."""
    k = F.col(key) if isinstance(key, str) else key
    return F.struct(
        k.alias("key"),
        *[(F.col(c) if isinstance(c, str) else c).alias(f"tie{i}")
          for i, c in enumerate(tie_breaks)],
    )
