"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Every stage is a function of (spark, docs, data_dir), where ``docs`` has the columns of the
``documents`` table and is all that the stage before kept. Stages but the last return those
columns again; the last returns pieces of training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.jobs import source_weights, table, tokenizer_file
from civicflow.llm.mixing import mix, repeated
from civicflow.llm.ngram_join import join_similar
from civicflow.llm.packing import pack
from civicflow.llm.quality_model import score_quality
from civicflow.llm.suffix_dedup import remove_repeats

LEAST_SCORE = 0.3
#: Repeated passages of this many bytes (some 35 words) are cut out.
PASSAGE_BYTES = 200


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from all labels, does not reject."""
    scored = score_quality(docs, table(spark, data_dir, "labels"))
    return scored.filter(F.col("score") >= LEAST_SCORE).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, whatever the documents' own ids.

    Rows get numbers of their own, which are stored before use, so that they stay the same.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).checkpoint()
    similar = join_similar(rows.select("row", "doc.text"), key="row")
    return rows.join(similar.filter("row = component_id").select("row"), "row", "left_semi").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that other documents share; those left empty go.

    A shared passage is taken for boilerplate: it goes from every document that has it.
    """
    found = remove_repeats(docs, PASSAGE_BYTES, characters=True)
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.col("kept").cast("string"))
    changed = found.select("row.*", text.alias("new text"), F.col("n_removed").alias("bytes removed"))
    changed = changed.filter("`bytes removed` = 0 OR length(trim(`new text`)) > 0")
    changed = changed.withColumns({"text": F.col("new text"), "n_chars": F.when(F.col("bytes removed") > 0, F.length("new text")).otherwise(F.col("n_chars"))})
    return changed.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return repeated(mix(docs, source_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences of 4,096 tokens with their token ids."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written below spark.checkpoint.dir and read again."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    place = f"{folder.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
