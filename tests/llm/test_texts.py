"""Operators that look at one text at a time, on made-up rows with odd texts among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.llm import language
from civicflow.llm.conversations import format_conversations
from civicflow.llm.language import detect_language, learn
from civicflow.llm.mixing import mix, repeated
from civicflow.llm.packing import pack
from civicflow.llm.quality_model import score_quality
from civicflow.llm.quality_rules import text_statistics, vote_on_quality
from civicflow.llm.token_counts import count_tokens
from civicflow.llm.token_ids import TokenIds

ODD_TEXTS = [
    None, "", " \n\t ", "a", "don't stop'sx 's ''s !'s 're 'rex 'll", "ab<|endoftext|>CD<|startoftext|><|endoftext|>, <|ENDOFTEXT|>",
    "İΣΑΣ ς ǅ é ́a ÉÈ", "日本語 テスト 12３", "\x1c a\x85b\xa0c​d", "aaaa" * 900, "x" * 3000 + "'s", "ok… don’t", "the " * 9000,
    "line\nline\n\nline\n other", "$$$ %%% word### a|b", "éa,b.c!!, ok.", "ß" * 700,
]


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choice("abcdefghistu'  .,!éüñ012#İ\n") for _ in range(rng.randrange(600))) for _ in range(150)]
    rows = [(i, t, ["en", "fr", None][i % 3], f"s{i % 4}" if i % 7 else None) for i, t in enumerate([*texts, texts[-1]])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr(
        "*", "0 AS score", "'x' AS row", "1 AS size", "2 AS n_tokens", "3 AS key"
    )


def library_ids(path, texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_counts_equal_the_library(odd_docs, tokenizer_path):
    rows = count_tokens(odd_docs, tokenizer_path).selectExpr("row.text", "n_tokens").collect()
    assert [r.n_tokens for r in rows] == [len(i) for i in library_ids(tokenizer_path, [r.text for r in rows])]
    assert count_tokens(odd_docs.limit(0), tokenizer_path).count() == 0


def test_ids_of_marks_beside_letters_equal_the_library(tokenizer_path):
    # Made up for the test: contractions, runs of marks, accents that join a mark, special tokens.
    texts = ["can't 'street x's.y", "a\u0338=\u0338b a.\u0301 e\u0301.", "End.%%% (a)b", "a.b<|endoftext|>C.d", "FOO<|EndOfText|>.x a|>b", ""]
    found = [np.frombuffer(TokenIds(tokenizer_path).of(t.encode()), "<u4").tolist() for t in texts]
    assert found == library_ids(tokenizer_path, texts)


@pytest.mark.parametrize("segments", [3, 256])
def test_packed_pieces_give_back_every_id(odd_docs, tokenizer_path, segments):
    docs = {r.doc_id: r.text for r in odd_docs.select("doc_id", "text").collect()}
    expected = dict(zip(docs, library_ids(tokenizer_path, docs.values())))
    pieces = pack(odd_docs.repartition(2), tokenizer_path, max_tokens=512, max_segments=segments).collect()
    found, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(found.setdefault(p.doc_id, [])) and p.length == len(ids) > 0
        found[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert found == {k: [*v, 2] for k, v in expected.items()}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512 and len(parts) <= segments


def test_packing_limits_loss_bearing_tokens(spark, tokenizer_path):
    rows = [(i, "question " * 30, "answer " * (i % 40)) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, q string, text string").coalesce(1)
    pieces = pack(frame, tokenizer_path, prompt="q", max_tokens=512, max_loss_tokens=200).collect()
    loss = Counter()
    for p in pieces:
        loss[p.sequence_id] += max(0, p.start + p.length - max(p.start, 30))
    assert max(loss.values()) <= 200 and sum(p.length for p in pieces) == sum(31 + i % 40 for i in range(200))


def test_statistics_equal_plain_python(odd_docs):
    for r in text_statistics(odd_docs).select("row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times, inside = Counter(windows), set()
        for i, w in enumerate(windows):
            inside.update(range(i, i + 5) if times[w] > 1 else ())
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = sum(c in "#*$%&|<>" for c in text)
        assert tuple(r)[1:] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)), text[:50]


#: Clean and spoiled texts made up for the test.
def made_texts(count: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(4), []
    for i in range(count):
        words = ["".join(rng.choice("aeiourstln") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(40, 200))]
        words = [w + ("." if k % 11 == 10 else "") for k, w in enumerate(words)]
        bad = i % 5 == 0
        if bad:
            words = [w + "$$$" for w in words] if i % 2 else [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), int(not bad)))
    return rows


def test_quality_by_votes_and_by_classifier(spark, odd_docs):
    docs = spark.createDataFrame(made_texts(400), "doc_id long, text string, quality int")
    wrong = vote_on_quality(docs).join(docs.select("doc_id", "quality"), "doc_id").filter("kept != (quality = 1)")
    assert wrong.count() <= 8
    labels = docs.filter("doc_id % 3 > 0").select("doc_id", "quality")
    scored = score_quality(docs, labels).selectExpr("row.doc_id", "row.quality", "score")
    assert scored.filter("doc_id % 3 = 0 AND (score >= 0.3) != (quality = 1)").count() <= 3
    for labelled in (labels, labels.limit(0), labels.filter("quality = 1")):
        assert score_quality(odd_docs, labelled).filter("score BETWEEN 0 AND 1").count() == odd_docs.count()
    assert vote_on_quality(odd_docs).filter("good BETWEEN 0 AND 1").count() == odd_docs.count()
    assert vote_on_quality(odd_docs.limit(0)).count() == 0


def test_language_of_unseen_texts(spark, odd_docs):
    words = {"aa": ["tere", "mina", "olen", "kala"], "bb": ["wxyz", "qwop", "zzyx", "pqow"]}
    rng = random.Random(1)
    rows = [(lang, " ".join(rng.choice(words[lang]) for _ in range(20))) for lang in words for _ in range(30)]
    model = learn(spark.createDataFrame(rows, "lang string, text string"))
    tests = spark.createDataFrame([("aa", "Kalamina, teren!"), ("bb", "zzyxwx qwopq"), ("und", "12 + 3"), ("und", None)], "want string, text string")
    assert detect_language(tests, model).filter("lang_pred != row.want OR NOT score BETWEEN 0 AND 1").count() == 0
    assert detect_language(odd_docs, model).count() == odd_docs.count()
    none = learn(spark.createDataFrame([], "lang string, text string"))
    assert detect_language(tests, none).filter("lang_pred != 'und'").count() == 0


def test_rare_languages_stay_in_the_model(spark):
    # Texts made up for the test: one common language, one rare, and a large group of copies.
    rows = [("aa", f"tere mina {'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]} kala") for i in range(6000)]
    rows += [("aa", f"olen {chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)} mina") for i in range(6000)]
    rows += [("bb", f"wxyz qwop{chr(97 + i)}") for i in range(5)] + [("cc", "ggg hhh")] * 3000 + [("cc", "vuvu rrr")]
    model = learn(spark.createDataFrame(rows, "lang string, text string"), limit=200)
    assert model.languages == ["aa", "bb", "cc"]
    once = model.word("ggg") - model.word("vuvu")
    assert once == pytest.approx([0, 0, 0])
    tests = spark.createDataFrame([("bb", "qwopa"), ("bb", "qwope"), ("cc", "vuvu")], "want string, text string")
    assert detect_language(tests, model).filter("lang_pred != row.want").count() == 0


def test_chosen_words_count_in_every_language(spark, monkeypatch):
    monkeypatch.setattr(language, "MODEL_WORDS", 2)
    rows = [("aa", "tere tere tere mina mina kala"), ("bb", "kala kala kala wx wx")]
    model = learn(spark.createDataFrame(rows, "lang string, text string"))
    assert model.word("kala") == pytest.approx(np.log([1.5 / 8.5, 3.5 / 7.5]))


def test_mix_meets_capped_targets(spark, odd_docs):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randrange(1, 40), s) for i, s in enumerate(["a"] * 900 + ["b"] * 300 + ["c"] * 300 + [None] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS target")
    weights = spark.createDataFrame([("a", 1.0), ("b", 5.0), ("c", 0.25), (None, 5.0)], "source string, weight double")
    mixed = mix(docs, weights)
    by = {r.source: r for r in mixed.groupBy("row.source").agg(
        F.first("target").alias("target"), F.sum("size").alias("size"), F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.max("repeats").alias("most")
    ).collect()}
    total = sum(r["size"] for r in by.values())
    assert sum(r.target for r in by.values()) == pytest.approx(1.5 * total)
    assert by["b"].target == 2 * by["b"]["size"] and by[None].target == 2 * by[None]["size"]
    assert by["a"].target == pytest.approx(4 * by["c"].target)
    assert all(abs(r.taken - r.target) <= 20 and r.most <= 2 for r in by.values())
    assert repeated(mixed).count() == mixed.agg(F.sum("repeats")).first()[0]
    again = mix(docs.repartition(7), weights)
    assert again.select("row.doc_id", "repeats").exceptAll(mixed.select("row.doc_id", "repeats")).count() == 0
    assert mix(odd_docs, weights).count() == odd_docs.count() and mix(docs.limit(0), weights).count() == 0


def test_snapshots_collapse_into_the_longest_conversation(spark):
    # Chat turns made up for the test.
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", None)]
    rows = [(c, t, *talk[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "other<|im_end|>"), (5, 1, "assistant", "other<|im_end|>"), (6, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in format_conversations(frame).collect()}
    assert {k: (r.n_turns, r.n_logs) for k, r in found.items()} == {2: (4, 2), 5: (2, 1), 6: (1, 1)}
    assert found[5].rendered == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother< |im_end|><|im_end|>\n"
    assert format_conversations(frame.limit(0)).count() == 0


def test_turns_without_an_id_leave_conversations_alone(spark):
    # Chat turns made up for the test; those without an id would continue conversation 1.
    rows = [(1, 0, "user", "hi"), (None, 0, "user", "hi"), (None, 1, "assistant", "hello"), (None, 7, "assistant", "hello")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    hi, hello = "<|im_start|>user\nhi<|im_end|>\n", "<|im_start|>assistant\nhello<|im_end|>\n"
    found = sorted(map(tuple, format_conversations(frame).collect()), key=str)
    assert found == [(1, 1, 1, hi), (None, 1, 1, hi), (None, 1, 2, hello)]


def test_signs_are_no_letters(spark):
    model = learn(spark.createDataFrame([("aa", "tere mina"), ("bb", "wxyz qwop")], "lang string, text string"))
    tests = spark.createDataFrame([("12 ½", "und"), ("²", "und"), ("²tere½mina", "aa"), ("_1_", "und")], "text string, want string")
    assert detect_language(tests, model).filter("lang_pred != row.want").count() == 0


def test_no_document_is_taken_more_often_than_allowed(spark):
    docs = spark.createDataFrame([(i, "" if i % 3 else "a b c", "s" if i % 2 else "t") for i in range(60)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("s", 1.0), ("t", 1000.0)], "source string, weight double")
    assert mix(docs, weights).filter("repeats > 2").count() == 0


def test_one_weak_vote_does_not_decide(spark):
    """Made-up texts: nearly all good ones repeat no line, some do; bad ones are made of signs and capitals."""
    rng = random.Random(4)

    def line():
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 8))) for _ in range(14)).capitalize() + "."

    good = ["\n".join(line() for _ in range(8)) for _ in range(300)]
    repeated = ["\n".join([*(line() for _ in range(6)), *["Go on. See you."] * 5]) for _ in range(9)]
    bad = [" ".join(f"{w.upper()}### $$$" for w in line().split()) for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + repeated + bad)], "doc_id long, text string")
    found = {r.doc_id: r for r in vote_on_quality(docs).collect()}
    assert all(found[i].lines == 0 and found[i].kept for i in range(300, 309))
    assert all(found[i].kept for i in range(300)) and not any(found[i].kept for i in range(309, 369))


def test_scores_of_words_lie_in_one_array():
    # Made-up counts; a group of three letters weighs a third of its logarithm.
    counts = [("de", 0, "der", 3), ("en", 0, "the", 3), ("de", 3, "^de", 2), ("en", 3, "^th", 2), ("de", 1, "$", 3), ("en", 1, "$", 1)]
    known = language._Remembered(language.LanguageModel(["de", "en"], counts))
    words = ["der", "de", "²", "th²der", *(f"x{chr(97 + i % 26)}{'y' * (i // 26)}" for i in range(1100))]
    places = [known[word] for word in words]
    assert places == list(range(len(words))) and known.scores.shape == (2048, 2)
    whole = np.log([3.5 / 4.5, 0.5 / 4.5])
    group = np.log([2.5 / 3.5, 0.5 / 3.5]) / 3
    assert np.allclose(known.scores[0], whole)
    assert np.allclose(known.scores[1], group)
    assert np.allclose(known.scores[2], 0)
    assert np.allclose(known.scores[3], group[::-1] + whole)
