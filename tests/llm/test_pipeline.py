"""The stages from documents to training sequences."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs tokenizer files")
def test_stages_hand_on_documents(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, odd_dir).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        counts.append(docs.count())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert docs.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 4096").count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0), odd_dir).count() == 0


def test_cuts_inside_characters_keep_the_rest(spark):
    # Texts made up for the test; the characters beside the passage share a byte.
    passage = "".join(f" word{i}" for i in range(60))
    texts = ["one \ufffd \u00e9" + passage + "\u00e9 first", "two \u0129" + passage + "\u00e8 second", "alone"]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    found = corpus_pipeline.cut_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in found] == ["one \ufffd  first", "two  second", "alone"]
    assert [r.n_chars for r in found] == [len(r.text) for r in found]


def test_texts_that_share_an_id_both_stay(spark):
    texts = [(1, "a b c d e f g h"), (1, "i j k l m n o p"), (None, "q r s t u v"), (None, "q r s t u v"), (2, "a b c d e f g h"), (3, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted((r.text or "")[:1] for r in found.collect()) == ["", "a", "i", "q"]
