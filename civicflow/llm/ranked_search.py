"""Ranked lexical search of many queries at once, sharing what their scores have in common.

Every query's score of a document is a sum over its terms. Pairs of terms that several queries
share are mined as in grammar compression: a repeated pair becomes a node, pairs of nodes become
larger ones, and so on until nothing repeats. For a block of documents each node's partial scores
are computed once and then combined along this graph, level by level, up to the queries.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.buffers import text_bytes

#: Queries scored in one pass over the documents; more take further passes.
QUERIES_PER_PASS = 2_000
#: Partial scores held at once, which bounds a task's memory.
BLOCK_SCORES = 1 << 20

#: Letters and digits of ASCII and all bytes beyond it are terms; A-Z are lowered, the rest are spaces.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(_TERMS).split()


@dataclass(frozen=True)
class SharedSums:
    """How the sums of all queries are built: levels of pairs of nodes, then nodes per query.

    The first nodes are the terms; each level appends one node for each of its pairs.
    """

    levels: list[np.ndarray]
    parts: list[list[int]]
    size: int

    def totals(self, scores: np.ndarray) -> np.ndarray:
        """Sums per query (rows) from scores per term (rows), for documents in columns."""
        nodes = np.empty((self.size, scores.shape[1]), np.int64)
        known = len(scores)
        nodes[:known] = scores
        for pairs in self.levels:
            np.add(nodes[pairs[:, 0]], nodes[pairs[:, 1]], out=nodes[known : known + len(pairs)])
            known += len(pairs)
        return np.array([nodes[part].sum(axis=0) for part in self.parts])


def share_sums(queries: list[set[int]], n_terms: int) -> SharedSums:
    """Mine sets of terms that queries share. Every query has a term."""
    times = Counter(term for query in queries for term in query)
    # Frequent terms first, so that what queries share lies side by side.
    parts = [sorted(query, key=lambda term: (-times[term], term)) for query in queries]
    levels, size = [], n_terms
    while True:
        pairs = Counter(pair for part in parts for pair in set(zip(part, part[1:])))
        nodes = {pair: size + i for i, pair in enumerate(p for p, n in pairs.items() if n > 1)}
        if not nodes:
            return SharedSums(levels, parts, size)
        for q, part in enumerate(parts):
            merged, at = [], 0
            while at < len(part):
                node = nodes.get(tuple(part[at : at + 2]))
                merged.append(part[at] if node is None else node)
                at += 1 if node is None else 2
            parts[q] = merged
        levels.append(np.array(list(nodes)))
        size += len(nodes)


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, length, terms, times): number of terms of each text, and the known ones it holds."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            data, lengths, found, times = memoryview(data), [], [], []
            for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                words = terms(bytes(data[first:last]))
                known = Counter(map(vocabulary.get, words))
                known.pop(None, None)
                lengths.append(len(words))
                found.append(np.fromiter(known.keys(), np.int32, len(known)).tobytes())
                times.append(np.fromiter(known.values(), np.int32, len(known)).tobytes())
            columns = [batch.column("id"), pa.array(lengths, pa.int64()), pa.array(found, pa.binary()), pa.array(times, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "length", "terms", "times"])

    return docs.mapInArrow(counted, "id long, length long, terms binary, times binary")


def _document_frequencies(postings: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term occurs; every task adds up its own documents first."""

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch.column("terms"))[0], minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    out = np.zeros(size, np.int64)
    for row in postings.select("terms").mapInArrow(added, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 32-bit numbers of all rows end to end, and how many each row has."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.int32), np.array([len(row) // 4 for row in rows], np.int64)


def _best(items: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each item's ``k`` highest scores, equal ones by the smaller id."""
    order = np.lexsort((ids, -scores, items))
    firsts = np.searchsorted(items[order], items[order], "left")
    return order[np.arange(len(order)) - firsts < k]


def _ranked(postings: DataFrame, sums: SharedSums, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """(query, id, score): each task's best documents of every query."""

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = max(1, BLOCK_SCORES // sums.size)
        held = [np.zeros(0, np.int64)] * 3
        least = np.ones(len(sums.parts), np.int64)
        for batch in batches:
            every, counts = _joined(batch.column("terms"))
            times, bounds = _joined(batch.column("times"))[0], np.append(0, np.cumsum(counts))
            ids, lengths = batch.column("id").to_numpy(), batch.column("length").to_numpy()
            for first in range(0, len(ids), width):
                last = min(first + width, len(ids))
                span = slice(bounds[first], bounds[last])
                place = np.repeat(np.arange(last - first), counts[first:last])
                spread = (50 + 50 * lengths[first:last] * n_docs // n_terms)[place]
                tf = times[span].astype(np.int64)
                scores = np.zeros((len(weights), last - first), np.int64)
                scores[every[span], place] = weights[every[span]] * (1_000_000_000 * tf // (1000 * tf + 20 * spread))
                totals = sums.totals(scores)
                query, doc = np.nonzero(totals >= least[:, None])
                new = query, ids[first + doc], totals[query, doc]
                held = [np.concatenate(pair) for pair in zip(held, new)]
                best = _best(*held, k)
                held = [column[best] for column in held]
                # Queries that have k documents need better ones from now on.
                sizes = np.bincount(held[0], minlength=len(least))
                lasts = np.cumsum(sizes) - 1
                least = np.where(sizes == k, held[2][lasts] if len(best) else 1, 1)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in held], ["query", "id", "score"])

    return postings.filter("length > 0 AND id IS NOT NULL").mapInArrow(ranked, "query long, id long, score long")


def search(
    docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", item: str = "item_id", query: str = "text"
) -> DataFrame:
    """The ``k`` best documents of every row of ``queries``: ``item``, ``rank``, ``key``, ``score``.

    Terms are runs of ASCII letters and digits and all characters beyond ASCII, with A-Z in lower
    case. A term counts more the fewer documents hold it and the more often it occurs in a document
    of less than average length; all arithmetic is in whole numbers, so scores repeat exactly.
    Documents without any term of a query are not ranked for it; equal scores go by the smaller key.

    ``key`` is a whole number; documents with a NULL one enter the statistics alone. NULL texts have
    no terms. Repeated rows, of documents and of queries, each count. The queries pass through the
    driver, ``QUERIES_PER_PASS`` at a time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(item).alias("item"), F.col(query).alias("query"))
    kind = asked.schema["item"].dataType.simpleString()
    out = spark.createDataFrame([], f"{item} {kind}, rank int, {key} long, score long")
    for rows in _in_passes(asked.toLocalIterator()):
        sets = [set(terms((row["query"] or "").encode())) for row in rows]
        items = [row["item"] for row, found in zip(rows, sets) if found]
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*sets)))}
        if not vocabulary:
            continue
        postings = _postings(texts, vocabulary).checkpoint()
        n_docs, n_terms = postings.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
        if not n_docs:
            continue
        held = _document_frequencies(postings, len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        sums = share_sums([{vocabulary[term] for term in found} for found in sets if found], len(vocabulary))
        ranked = _ranked(postings, sums, weights, n_docs, n_terms, k)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        ranked = ranked.withColumn("rank", rank).filter(F.col("rank") <= k)
        names = F.broadcast(spark.createDataFrame(list(enumerate(items)), f"query long, item {kind}"))
        out = out.union(ranked.join(names, "query").select("item", "rank", "id", "score"))
    return out


def _in_passes(rows: Iterator) -> Iterator[list]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == QUERIES_PER_PASS:
            yield held
            held = []
    if held:
        yield held
