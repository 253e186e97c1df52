"""Near-duplicate texts: pairs whose word 5-grams have a Jaccard similarity of 0.8 or more.

A text's 5-grams are hashed into groups, and the counts per group make it a point. Two sets can
overlap by no more than the sum of the smaller counts of each group, so a tree of bounding boxes
over the points rules out most pairs without looking at the sets; those left are verified exactly.

One tree over a whole corpus would be passed from task to task, and random points in many
dimensions leave few boxes apart. Texts are therefore first dealt to buckets by the smallest
hashes of their sets, so many times that a pair at the threshold meets with a chance of all but
``1e-7``, and the tree works within a bucket. Large buckets are split into blocks, each pair of which
is a task of its own. Texts with equal sets are handled as one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.buffers import RangeHashes, frugal, mix, row_groups, text_bytes
from civicflow.llm.components import connected_components
from civicflow.session import broadcast_if_small

WORDS = 5
GROUPS = 256
#: Buckets per text, and smallest hashes that make one.
BANDS, ROWS = 45, 5
#: A verified set keeps this many bytes of each hash.
KEPT_BYTES = 5
LEAF = 32
#: About so many texts of a bucket are compared by their points at once, and so many hashes of their sets.
BLOCK_TEXTS, BLOCK_HASHES = 1_000, 500_000

_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_PLACES = mix(np.arange(1000, 1000 + max(WORDS, ROWS) + 1, dtype=np.uint64)) | np.uint64(1)
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word 5-grams; of all its words if they are fewer."""
    data, offsets = _LOWER[data[offsets[0] : offsets[-1]]], offsets - offsets[0]
    inside = np.concatenate([[False], ~_SPACES[data], [False]])
    cuts = np.zeros(len(inside), bool)
    cuts[offsets] = True  # a text's first byte starts a word even if no space lies before it
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cuts[: len(data)]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cuts[1 : len(data) + 1])) + 1
    words = RangeHashes(data).of(starts, ends)
    grams = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        grams += words[k : k + len(grams)] * _PLACES[k]
    grams = mix(grams)
    bounds = np.searchsorted(starts, offsets)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= WORDS:
            yield np.unique(grams[first : last - WORDS + 1])
        elif last > first:
            few = words[first:last] * _PLACES[: last - first]
            yield mix(few.sum(keepdims=True, dtype=np.uint64) + np.uint64(last - first))
        else:
            yield words[:0]


def _buckets(hashes: np.ndarray) -> np.ndarray:
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(high), 4096):
        np.minimum(least, (high[at : at + 4096, None] * _FACTORS).min(axis=0), out=least)
    bands = least.reshape(BANDS, ROWS).astype(np.uint64) * _PLACES[:ROWS]
    return mix(bands.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, last in row_groups(offsets):
            sizes, sums, points, buckets = [], [], [], []
            for hashes in shingle_sets(data, offsets[first : last + 1]):
                sizes.append(len(hashes))
                sums.append(np.array([hashes.sum(dtype=np.uint64), mix(hashes).sum(dtype=np.uint64)]).tobytes())
                counts = np.bincount((hashes & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
                points.append(zlib.compress(counts.astype(np.uint32).tobytes(), 1))
                buckets.append(_buckets(hashes) if len(hashes) else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, last - first),
                    pa.array(sizes, pa.int64()),
                    pa.array(sums, pa.binary()),
                    pa.array(points, pa.binary()),
                    pa.array(buckets, pa.list_(pa.int64())),
                ],
                ["id", "size", "sums", "point", "buckets"],
            )


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, last in row_groups(offsets):
            # The high bytes keep the order; the lowest are left out.
            sets = [
                hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :KEPT_BYTES].tobytes()
                for hashes in shingle_sets(data, offsets[first : last + 1])
            ]
            ids = batch.column(0).slice(first, last - first)
            yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.binary())], ["id", "grams"])


def _unpacked(points: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(zlib.decompress, points)), np.uint32).reshape(-1, GROUPS).astype(np.int64)


def _possible(points: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places whose points allow the similarity: a tree of boxes over points sorted by size."""
    order = np.argsort(sizes, kind="stable")
    points, sizes = points[order], sizes[order]
    firsts = np.arange(0, len(order), LEAF)
    tops, least = np.maximum.reduceat(points, firsts), sizes[firsts]
    largest = sizes[np.minimum(firsts + LEAF, len(sizes)) - 1]

    def enough(overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        return (100 + percent) * overlap >= percent * total  # overlap / (total - overlap)

    for leaf, first in enumerate(firsts.tolist()):
        near = np.arange(leaf, len(firsts))
        near = near[100 * largest[leaf] >= percent * least[near]]
        near = near[enough(np.minimum(tops[leaf], tops[near]).sum(axis=1), least[leaf] + least[near])]
        for other in near.tolist():
            a, b = slice(first, first + LEAF), slice(firsts[other], firsts[other] + LEAF)
            overlap = np.minimum(points[a, None], points[None, b]).sum(axis=2)
            x, y = np.nonzero(enough(overlap, sizes[a, None] + sizes[None, b]))
            x, y = x + first, y + int(firsts[other])
            yield order[x[x < y]], order[y[x < y]]


def in_blocks(members: DataFrame, weight: Column, limit: int) -> DataFrame:
    """``members`` of each ``bucket`` with the pairs of blocks (``first``, ``second``) they belong to.

    Blocks weigh about ``limit``. Any two members of a bucket share at least one pair of blocks.
    """
    blocks = members.groupBy("bucket").agg(F.ceil(F.sum(weight) / limit).alias("blocks"))
    dealt = members.join(blocks, "bucket").withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")))
    partners = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("side", other).alias("first"), F.greatest("side", other).alias("second")),
    )
    return dealt.withColumn("pair", F.explode(partners)).select(*members.columns, "pair.first", "pair.second")


def _near_in_block(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Members of a block that may be similar to one of a component not yet joined with theirs."""
    points, parts = _unpacked(block["point"]), block["part"].to_numpy()
    near = np.zeros(len(block), bool)
    for a, b in _possible(points, block["size"].to_numpy(), percent):
        apart = parts[a] != parts[b]
        near[a[apart]] = near[b[apart]] = True
    return block.loc[near, ["bucket", "id", "size", "part"]]


def _links_in_block(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links of a block that join two components, verified on the whole sets: fewer than its members."""
    sizes = block["grams"].map(len).to_numpy() // KEPT_BYTES
    order = np.argsort(sizes, kind="stable")
    sizes, ids, parts = sizes[order], block["id"].to_numpy()[order], block["part"].to_numpy()[order]
    hashes = np.unique(_hashes(b"".join(block["grams"].iloc[order])), return_inverse=True)[1]
    starts = np.append(0, np.cumsum(sizes))
    lasts = np.searchsorted(sizes, 100 * sizes // percent, "right")
    own, found = np.zeros(len(hashes), bool), []
    for at, last in enumerate(lasts.tolist()):
        others = slice(at + 1, last)
        if (parts[others] == parts[at]).all():
            continue
        own[hashes[starts[at] : starts[at + 1]]] = True
        common = np.add.reduceat(own[hashes[starts[at + 1] : starts[last]]], starts[others] - starts[at + 1], dtype=np.int64)
        own[hashes[starts[at] : starts[at + 1]]] = False
        linked = (100 * common >= percent * (sizes[at] + sizes[others] - common)) & (parts[others] != parts[at])
        joined, places = np.unique(parts[others][linked], return_index=True)
        found += [(ids[at], other) for other in ids[others][linked][places]]
        parts[np.isin(parts, joined)] = parts[at]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def _hashes(kept: bytes) -> np.ndarray:
    narrow = np.frombuffer(kept, np.uint8).reshape(-1, KEPT_BYTES)
    wide = np.zeros((len(narrow), 8), np.uint8)
    wide[:, :KEPT_BYTES] = narrow
    return wide.view(">u8").ravel().astype(np.uint64)


def _sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, grams): the sets of the texts that ``ids`` names."""
    ids = broadcast_if_small(ids.distinct())
    return texts.join(ids, "id", "left_semi").mapInArrow(frugal(_grams), "id long, grams binary").checkpoint()


def _similar(pairs: DataFrame, described: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity; only texts whose points allow it are read."""

    @F.pandas_udf("boolean")
    def allowed(left: pd.Series, right: pd.Series, total: pd.Series) -> pd.Series:
        overlap = np.minimum(_unpacked(left), _unpacked(right)).sum(axis=1)
        return pd.Series((100 + percent) * overlap >= percent * total.to_numpy())

    @F.pandas_udf("boolean")
    def verified(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(left, right):
            merged = np.sort(_hashes(x + y))
            common = int((merged[1:] == merged[:-1]).sum())
            out.append(100 * common >= percent * (len(merged) - common))
        return pd.Series(out, dtype=bool)

    def side(name: str, columns: list[str], frame: DataFrame) -> DataFrame:
        return frame.select(F.col("id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    points = pairs.join(side("a", ["size", "point"], described), "a").join(side("b", ["size", "point"], described), "b")
    near = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    close = points.filter(near).filter(allowed("point_a", "point_b", F.col("size_a") + F.col("size_b")))
    close = close.select("a", "b").checkpoint()
    sets = _sets(texts, close.select(F.explode(F.array("a", "b")).alias("id")))
    both = close.join(side("a", ["grams"], sets), "a").join(side("b", ["grams"], sets), "b")
    return both.filter(verified("grams_a", "grams_b")).select("a", "b").checkpoint()


def join_similar(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (smallest key reachable by links) for each row.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Texts link
    when their sets of distinct word 5-grams have a Jaccard similarity of ``percent`` or more; a
    text of fewer words has all of them as its only element. NULL texts and those without words
    link with nothing. ``key`` is a whole number; rows that share one count as one document.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = texts.mapInArrow(
        frugal(_describe), "id long, size long, sums binary, point binary, buckets array<long>"
    ).checkpoint()
    filled = described.filter("size > 0 AND id IS NOT NULL")
    heads = filled.groupBy("sums", "size").agg(F.min("id").alias("head")).checkpoint()
    distinct = filled.join(heads.select("head", F.col("sums").alias("s"), F.col("size").alias("z")), (F.col("id") == F.col("head")) & (F.col("sums") == F.col("s")) & (F.col("size") == F.col("z")), "left_semi")
    placed = distinct.select("id", F.explode("buckets").alias("bucket"))
    first = placed.groupBy("bucket").agg(F.min("id").alias("a"), F.count("*").alias("n")).filter("n > 1")
    shared = placed.join(first, "bucket").checkpoint()
    # First each text against the first of its buckets: as many pairs as texts, whatever the group's size.
    stars = shared.filter("id != a").select("a", F.col("id").alias("b")).distinct()
    links = _similar(stars, distinct, texts, percent)
    parts = connected_components(links)
    # Then whatever else a bucket of three or more holds that is not joined yet.
    open_ = shared.filter("n > 2").join(parts, F.col("id") == F.col("node"), "left")
    open_ = open_.select("bucket", "id", F.coalesce("component", "id").alias("part"))
    split = open_.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low != high")
    members = open_.join(split.select("bucket"), "bucket").join(distinct.select("id", "size", "point"), "id")
    near = in_blocks(members, F.lit(1), BLOCK_TEXTS).groupBy("bucket", "first", "second").applyInPandas(
        lambda block: _near_in_block(block, percent), "bucket long, id long, size long, part long"
    )
    near = near.distinct().checkpoint()
    sets = _sets(texts, near.select("id")).filter("length(grams) > 0")
    compared = in_blocks(near, F.col("size"), BLOCK_HASHES).join(sets, "id").groupBy("bucket", "first", "second")
    links = links.union(compared.applyInPandas(lambda block: _links_in_block(block, percent), "a long, b long"))
    same = filled.select("id", "sums", "size").join(heads, ["sums", "size"])
    parts = connected_components(links.union(same.filter("id != head").select("id", "head")))
    return described.select("id", "size").join(parts, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
