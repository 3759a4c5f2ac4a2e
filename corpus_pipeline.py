"""From crawled documents to packed training sequences.

``run`` applies the stages in order. Each stage takes a session, the documents
that the stage before it kept, and the folder of the tables; its result is
written to the shared folder and read again by the next. All stages but the last
return documents with the columns of the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstmatch.llm.line_spread import remove_spread_lines
from burstmatch.llm.near_copies import drop_near_copies
from burstmatch.llm.packing import pack_documents
from burstmatch.llm.passages import remove_repeated_passages
from burstmatch.llm.queries import read_table, tokenizer_path
from burstmatch.session import stored
from burstmatch.llm.toxicity import score_toxicity, train_toxicity


def _with_length(docs: DataFrame, n_removed: str) -> DataFrame:
    """Brings ``n_chars`` up to date where something was removed."""
    n_chars = F.when(F.col(n_removed) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    model = train_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).where(F.col("toxicity") < 0.5).drop("toxicity")


def cut_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts boilerplate lines that many sources share."""
    return _with_length(remove_spread_lines(docs), "n_lines_removed").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document has, and drops documents of which
    nothing is left."""
    cut = remove_repeated_passages(docs)
    emptied = (F.col("n_words_removed") > 0) & (F.col("n_words_removed") == F.col("n_words"))
    return _with_length(cut.where(~emptied), "n_words_removed").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 1024."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", cut_shared_lines),
    ("near_copies", keep_one_copy),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents in ``folder``.

    Null and empty texts are packed as their end token alone. Of documents that
    are near copies one stays, and none stays that consists of passages of earlier
    ones. An empty table gives an empty result.
    """
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
