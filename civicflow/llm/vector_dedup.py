"""Near-duplicate vectors by random-hyperplane signs, exact cosines and connected components.

In each of several tables a vector's signs against random planes form its bucket. Vectors that
share a bucket in any table are compared exactly. Tables are as many as it takes to miss a pair at
the threshold with a chance of at most ``MISS``; planes grow with the number of vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.components import connected_components

MISS = 1e-5
#: A bucket is compared in blocks of about this many vectors.
BLOCK = 1500


def _tables(count: int, least: float) -> tuple[int, int]:
    """Planes per table and tables for ``count`` vectors."""
    planes = min(24, max(4, int(math.log2(max(count, 1) / 1000 + 1))))
    hit = (1 - math.acos(least) / math.pi) ** planes
    return planes, math.ceil(math.log(MISS) / math.log(1 - hit))


def _codes(vectors: np.ndarray, planes: int, tables: int) -> np.ndarray:
    normals = np.random.default_rng(7).standard_normal((vectors.shape[1], planes * tables))
    signs = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return signs @ (1 << np.arange(planes))


def _block_links(block: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links found in one block: for each vector their weight and a vector of its component."""
    ids, sides, weights = block["id"].to_numpy(), block["side"].to_numpy(), block["weight"].to_numpy()
    vectors, codes = np.stack(block["vector"].to_numpy()).astype(float), np.stack(block["codes"].to_numpy())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table, one_side = int(block["table"].iloc[0]), block["first"].iloc[0] == block["second"].iloc[0]
    linked = vectors @ vectors.T >= least
    np.fill_diagonal(linked, False)
    if not one_side:
        linked &= sides[:, None] != sides[None, :]
    counted = linked.copy()
    for earlier in range(table):  # a pair counts in the first table that finds it
        counted &= codes[:, earlier, None] != codes[None, :, earlier]
    component = np.arange(len(ids))[np.argsort(np.argsort(ids, kind="stable"), kind="stable")]
    rank_ids = np.sort(ids, kind="stable")
    while True:
        lower = np.minimum(component, np.where(linked, component[None, :], len(ids)).min(axis=1, initial=len(ids)))
        if (lower == component).all():
            break
        component = lower
    found = pd.DataFrame({"id": ids, "links": counted @ weights, "other": rank_ids[component]})
    return found[linked.any(axis=1)]


def link_vectors(vectors: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key``, ``n_links``, ``component_id`` for each row: vectors of one label at a cosine of ``least`` or more.

    Equal vectors are compared once and count as often as they occur. Vectors that are NULL, zero or
    hold a NULL or non-finite number, and those without a label, are linked with nothing. Only
    vectors of equal length are compared. Rows that share a key get the same result.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.filter(F.col("label").isNotNull() & F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()
    usable = usable.withColumn("same", F.struct(F.xxhash64("label", "vector").alias("a"), F.xxhash64("vector", "label").alias("b")))
    distinct = usable.groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("weight"), F.first("label").alias("label"), F.first("vector").alias("vector")).checkpoint()
    planes, tables = _tables(distinct.count(), least)

    @F.pandas_udf("array<long>")
    def codes(column: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(column), dtype=object)
        for _, part in column.groupby(column.map(len)):
            found = _codes(np.stack(part.to_numpy()), planes, tables)
            out.loc[part.index] = pd.Series(list(found), index=part.index)
        return out

    coded = distinct.select("id", "weight", "label", "vector", F.size("vector").alias("size"), codes("vector").alias("codes")).checkpoint()
    bucket = ["label", "size", "table", "code"]
    placed = coded.select("*", F.posexplode("codes").alias("table", "code"))
    sizes = placed.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).filter("n > 1").drop("n")
    placed = placed.join(sizes, bucket).withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")))
    partners = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("side", other).alias("first"), F.greatest("side", other).alias("second")),
    )
    placed = placed.withColumn("pair", F.explode(partners)).select("*", "pair.first", "pair.second").drop("pair")
    found = placed.groupBy(*bucket, "first", "second").applyInPandas(lambda block: _block_links(block, least), "id long, links long, other long")
    found = found.checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    heads = distinct.select("same", F.col("id").alias("head"), "weight").join(links, F.col("head") == F.col("id"), "left").drop("id")
    members = usable.select("id", "same").join(heads, "same")
    components = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")).union(members.select("id", "head")))
    result = members.groupBy("id").agg(F.max(F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    result = result.join(components, F.col("id") == F.col("node"), "left").select("id", "n_links", "component")
    return rows.select(F.col("id").alias("row")).join(result, F.col("row") == F.col("id"), "left").select(
        F.col("row").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("component_id")
    )
