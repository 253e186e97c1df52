"""Deduplication operators against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicflow.llm import ngram_join, suffix_dedup
from civicflow.llm.components import connected_components
from civicflow.llm.ngram_join import join_similar
from civicflow.llm.suffix_dedup import remove_repeats
from civicflow.llm.vector_dedup import link_vectors


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 150), (1, 2)]
    frame = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(frame).collect()}
    assert found == roots({n for link in links for n in link}, links)
    assert connected_components(frame.filter("a < 0")).count() == 0


def covered(texts: list[bytes], length: int):
    times = Counter(b[p : p + length] for b in texts for p in range(len(b) - length + 1))
    for b in texts:
        marks = bytearray(len(b))
        for p in range(len(b) - length + 1):
            if times[b[p : p + length]] > 1:
                marks[p : p + length] = b"\x01" * length
        yield sum(marks), len(re.findall(b"\x01+", bytes(marks))), bytes(c for c, m in zip(b, marks) if not m)


def test_repeated_strings_equal_brute_force(spark):
    rng = random.Random(5)
    parts = ["".join(rng.choice("abcd é\n") for _ in range(rng.randrange(15, 60))) for _ in range(12)]
    texts = [None, "", "x" * 19, "x" * 20, "x" * 21, "a" * 90, "ab" * 50, "same text, twice over", "same text, twice over"]
    texts += ["".join(rng.choice(parts)[rng.randrange(9) :] for _ in range(rng.randrange(1, 7))) for _ in range(120)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS kept", "1 AS gram")
    found = remove_repeats(frame, 20).selectExpr("row.doc_id", "n_removed", "n_spans", "kept").orderBy("doc_id").collect()
    expected = list(covered([(t or "").encode() for t in texts], 20))
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == expected
    assert remove_repeats(frame.limit(0), 20).count() == 0


def test_common_short_passages_are_not_gathered(spark, monkeypatch):
    # A passage shorter than the wanted length in all texts; some also share what stands beside it.
    monkeypatch.setattr(suffix_dedup, "LONGEST_RUN", 20)
    longest, runs = spark.sparkContext.accumulator(0), suffix_dedup._repeats_in_runs

    def watched(batches, length):
        def seen():
            for batch in batches:
                longest.add(sum(n - 20 for n in Counter(batch.column("gram").to_pylist()).values() if n > 20))
                yield batch

        return runs(seen(), length)

    monkeypatch.setattr(suffix_dedup, "_repeats_in_runs", watched)
    rng = random.Random(3)
    sides = ["".join(rng.choice("abcdefgh") for _ in range(60)) for _ in range(300)]
    texts = [sides[i] + "a common passage" + sides[-1 - i // 2 if i % 5 else i] for i in range(200)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = remove_repeats(frame, 24).selectExpr("row.doc_id", "n_removed", "n_spans", "kept").orderBy("doc_id").collect()
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == list(covered([t.encode() for t in texts], 24))
    assert longest.value == 0


def test_lines_repeated_within_texts_are_one_entry(spark, monkeypatch):
    entries, repeated = [], suffix_dedup._repeated

    def watched(found, one):
        entries.append(found.count())
        return repeated(found, one)

    monkeypatch.setattr(suffix_dedup, "_repeated", watched)
    texts = [f"{i} begins. " + "The very same line again. " * 200 + f"And {i} ends." for i in range(20)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = remove_repeats(frame, 40).selectExpr("row.doc_id", "n_removed", "n_spans", "kept").orderBy("doc_id").collect()
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in found] == list(covered([t.encode() for t in texts], 40))
    assert entries[0] < 20 * 20


def test_ngram_groups_equal_brute_force(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    base = [[rng.choice(words) for _ in range(rng.randrange(20, 120))] for _ in range(12)]
    texts = [None, "", " \n\t", "One", "one", "a b c d", "a  B c\nd", "a b c", "a b c d e", "x " * 400, "x " * 9]
    for _ in range(150):
        copy = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy[rng.randrange(6) :]))
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    links = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 AS size", "1 AS bucket")
    found = {r.doc_id: r for r in join_similar(frame).collect()}
    assert {i: r.component_id for i, r in found.items()} == roots(range(len(texts)), links)
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert join_similar(frame.limit(0)).count() == 0


def test_points_of_very_long_texts_are_exact(monkeypatch):
    hashes = np.arange(70_000, dtype=np.uint64) * np.uint64(ngram_join.GROUPS)
    monkeypatch.setattr(ngram_join, "shingle_sets", lambda data, offsets: [hashes])
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["a long text"])], ["id", "text"])
    point = next(ngram_join._describe([batch])).column("point").to_pylist()
    assert ngram_join._unpacked(point).max() == 70_000


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    members = spark.range(3000).selectExpr("id % 2 AS bucket", "id")
    groups = {}
    for r in ngram_join.in_blocks(members, F.lit(1), 100).collect():
        groups.setdefault((r.bucket, r.first, r.second), set()).add(r.id)
    assert max(map(len, groups.values())) < 300
    met = {(a, b) for ids in groups.values() for a in ids if a < 20 for b in ids}
    assert met == {(a, b) for a in range(20) for b in range(a % 2, 3000, 2)}

    # Texts from one template, most of them alike but below the threshold.
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 20)
    monkeypatch.setattr(ngram_join, "BLOCK_HASHES", 2000)
    rng = random.Random(9)
    template, texts = [f"w{i}" for i in range(120)], []
    for i in range(150):
        start = rng.randrange(0, 100)
        texts.append(template[:start] + [f"x{i}n{k}" for k in range(rng.choice([4, 12, 16]))] + template[start + 10 :])
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in texts]
    links = [(i, j) for i in range(150) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    expected = roots(range(150), links)
    assert 20 < len(set(expected.values())) < 150
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in join_similar(frame).collect()} == expected


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((8, 16))
    rows = [(i, (centres[i % 8] + rng.standard_normal(16) * 0.05 * (i % 5)).tolist(), i % 3) for i in range(200)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 0), (202, rows[0][1], None), (203, [0.0] * 16, 0), (204, None, 0)]
    rows += [(205, [None, *rows[0][1][1:]], 0), (206, [float("nan")] * 16, 0), (207, rows[0][1][:5], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:202]}
    label = {i: k for i, _, k in rows}
    links = [(i, j) for i in unit for j in unit if j < i and label[i] == label[j] and unit[i] @ unit[j] >= 0.98]
    degree = Counter(n for link in links for n in link)
    top = roots(range(208), links)
    found = link_vectors(frame).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (degree[i], top[i]) for i in range(208)}


@pytest.mark.parametrize("column", ["text", "doc_id"])
def test_null_columns(spark, column):
    frame = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    frame = frame.withColumn(column, frame[column].substr(9, 1) if column == "text" else frame[column] * None)
    assert join_similar(frame).count() == 2
    assert remove_repeats(frame, 5).count() == 2
