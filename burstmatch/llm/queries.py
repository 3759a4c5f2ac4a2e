"""The operators on whole tables: each function takes a session and the folder
that holds the Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstmatch.llm.byte_network import score_quality, train_byte_network
from burstmatch.llm.host_rules import judge_documents
from burstmatch.llm.line_spread import remove_spread_lines
from burstmatch.llm.near_copies import near_copy_components
from burstmatch.llm.near_vectors import near_vector_components
from burstmatch.llm.packing import pack_documents
from burstmatch.llm.page_text import extract_main_text
from burstmatch.llm.passages import WHITE_SPACE, remove_repeated_passages
from burstmatch.llm.pieces import encode_documents
from burstmatch.llm.token_links import link_tokens
from burstmatch.llm.toxicity import score_toxicity, train_toxicity
from burstmatch.llm.word_runs import find_word_runs


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id"):
    """A fixed fifth of all keys, never used for training."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of each document's SentencePiece ids and of their decoded text."""
    encoded = encode_documents(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out())
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without boilerplate lines that many sources share."""
    return remove_spread_lines(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts of each document and of its source."""
    return judge_documents(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                          with_ids=False)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that are near copies of each other."""
    return near_copy_components(read_table(spark, folder, "documents"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with a cosine of at least 0.9."""
    return near_vector_components(read_table(spark, folder, "embeddings"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of the documents without passages that an earlier one has."""
    docs = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.filter(F.split(F.coalesce("text", F.lit("")), WHITE_SPACE), lambda w: w != "")
    return docs.select("doc_id", "n_words", F.col("n_words_removed").alias("n_removed"),
                       F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, by a network that never saw the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out())
    scored = score_quality(docs.select("doc_id", "text"), train_byte_network(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def word_run_report(docs: DataFrame) -> DataFrame:
    """The number of repeating stretches in each document, the longest of them,
    and checksums of all of them and of the text without repetition."""
    found = find_word_runs(docs)
    # Of the longest runs the first by start, then by period: the runs come in that order.
    longest = F.element_at(F.filter("runs", lambda r: r["length"] == F.array_max("runs.length")), 1)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("longest", F.when(F.size("runs") > 0, longest)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    return link_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"),
                       tokenizer_path("piece_bpe_32k.model"), with_groups=False).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
