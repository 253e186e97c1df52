"""Ready corpus jobs: functions of (spark, data_dir) over ``documents`` and its companion tables.

``data_dir`` holds the tables as ``<name>.parquet``. Tokenizer files are found in the folder that
the environment variable TOKENIZER_DIR names, which every worker must be able to read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.conversations import format_conversations
from civicflow.llm.language import detect_language, learn
from civicflow.llm.main_text import extract_main_text
from civicflow.llm.mixing import mix
from civicflow.llm.ngram_join import join_similar
from civicflow.llm.packing import pack
from civicflow.llm.quality_model import score_quality
from civicflow.llm.quality_rules import vote_on_quality
from civicflow.llm.ranked_search import search
from civicflow.llm.suffix_dedup import remove_repeats
from civicflow.llm.token_counts import count_tokens
from civicflow.llm.vector_dedup import link_vectors


#: Rows of text that reach a Python worker at once, unless the session has a setting of its own.
BATCH_ROWS = 1000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the corpus; makes the session hand texts to Python in small batches.

    Spark's default of 10,000 rows suits numbers; as many long texts would fill a worker's memory.
    """
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(batch) == "10000":
        spark.conf.set(batch, str(BATCH_ROWS))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    counted = count_tokens(table(spark, data_dir, "documents"), tokenizer_file())
    return counted.select(
        "row.doc_id",
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 2048).alias("over_limit"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 4,096 tokens."""
    pieces = pack(table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights of 5, 2 and 1 in turn for the sources in code point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(F.lit(5.0), F.lit(2.0), F.lit(1.0)), (place % 3 + 1).cast("int"))
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed to source weights of 5, 2 and 1 in turn, sharing 150% of all words."""
    docs = table(spark, data_dir, "documents")
    return mix(docs, source_weights(docs)).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats"
    )


def documents_by_quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, a basic length and repetition rule, and the verdict of all votes."""
    voted = vote_on_quality(table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return voted.select("doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "good")


def _remainder(key: str, divisor: int) -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside a fifth that is held out."""
    labels = table(spark, data_dir, "labels").filter(_remainder("doc_id", 5) != 0)
    scored = score_quality(table(spark, data_dir, "documents"), labels).select("row.doc_id", "score")
    held_out = _remainder("doc_id", 5) == 0
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from labelled documents outside a third that is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = _remainder("doc_id", 3) == 1
    model = learn(docs.filter(~held_out).select("text", "lang"))
    found = detect_language(docs, model).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that no longer log continues, rendered as one training text."""
    return format_conversations(table(spark, data_dir, "conversations"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings of one label at a cosine of 0.98 or more."""
    linked = link_vectors(table(spark, data_dir, "embeddings"))
    return linked.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word 5-grams."""
    return join_similar(table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the strings of 400 bytes that occur more than once in the corpus."""
    found = remove_repeats(table(spark, data_dir, "documents"))
    return found.select(
        "row.doc_id",
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_main_text(table(spark, data_dir, "pages"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to look for leaked items."""
    return search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
