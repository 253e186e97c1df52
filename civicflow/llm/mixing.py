"""Mixing of text sources to target weights.

Target sizes come from capped water-filling: every source gets its weight's share of the budget,
sources above ``max_epochs`` times their size are clamped there, and the excess is shared among
the others by weight until none is above. A source is then taken as often as its target allows:
every document the whole number of times, and a seeded part of the documents once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import broadcast_if_small

#: Fineness of the first cut: documents of a source fall into this many hash buckets.
BUCKETS = 1 << 14


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """``sources`` (source, weight, size: one row each) with ``target``, by water-filling.

    Each step clamps the sources whose share lies above their limit; it reads two sums, not rows.
    Targets add up to ``budget`` or, if that is less, to ``max_epochs`` times all sizes.
    """
    limit = F.col("size") * F.lit(float(max_epochs))
    level, known = 0.0, -1
    while True:
        clamped = F.col("weight") * level >= limit
        free, spent, count = sources.agg(
            F.sum(F.when(~clamped, F.col("weight"))), F.sum(F.when(clamped, limit)), F.count_if(clamped)
        ).first()
        if not free or count == known:
            break
        level, known = (budget - (spent or 0.0)) / free, count
    return sources.withColumn("target", F.least(F.col("weight") * level, limit))


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_epochs: float = 1.5,
    max_epochs: float = 2.0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = 17,
) -> DataFrame:
    """How often each document enters a mix of ``budget_epochs`` times the words of all documents.

    ``weights`` has one row per source value, NULL being a source too: ``source``, ``weight``.
    Weights are positive; documents of a source
    missing there are not taken. Returns ``row`` (the input row, whatever
    its columns), ``size`` in words, ``source_size``, ``target`` and ``repeats``. Which documents
    enter once more depends on their key and text and on ``seed`` alone, so reruns agree and
    repeated rows share their fate. Documents without words are taken as often as every document of
    their source is. No rows give no rows.
    """
    chance = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    sized = docs.select(
        F.struct("*").alias("row"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
        chance.alias("chance"),
    )
    small = sized.select("source", "size", "chance", F.pmod("chance", F.lit(BUCKETS)).alias("bucket")).checkpoint()
    sizes = small.groupBy("source").agg(F.sum("size").alias("size"))
    known = weights.select(F.col("source").alias("name"), F.col("weight").cast("double").alias("weight"))
    sources = sizes.join(known, sizes["source"].eqNullSafe(known["name"])).select("source", "weight", "size").checkpoint()
    total = sizes.agg(F.sum("size")).first()[0] or 0
    shares = target_sizes(sources, budget_epochs * total, max_epochs).select(
        F.col("source").alias("name"),
        F.col("size").alias("source_size"),
        "target",
        F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0).alias("whole"),
        (F.col("target") - F.col("size") * F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)).alias("part"),
    )
    cuts = _partial_cuts(small, shares)
    # One row per source: with few sources the documents need not move.
    cuts = broadcast_if_small(cuts)
    joined = sized.join(cuts, sized["source"].eqNullSafe(cuts["name"]), "left")
    bucket = F.pmod("chance", F.lit(BUCKETS))
    again = (bucket < F.col("cut_bucket")) | ((bucket == F.col("cut_bucket")) & (F.col("chance") <= F.col("cut_chance")))
    return joined.select(
        "row",
        "size",
        F.coalesce("source_size", "size").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        F.coalesce(F.col("whole") + F.coalesce(again & (F.col("size") > 0), F.lit(False)).cast("int"), F.lit(0)).cast("int").alias("repeats"),
    )


def _partial_cuts(small: DataFrame, shares: DataFrame) -> DataFrame:
    """Per source, up to which hash its documents are taken once more so that their words come
    closest to ``part``: first the bucket in which the running sum crosses it, then the hash."""
    running = Window.partitionBy("source").orderBy("bucket")
    buckets = small.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    buckets = buckets.withColumn("upto", F.sum("words").over(running))
    crossed = buckets.join(shares, buckets["source"].eqNullSafe(shares["name"]))
    crossed = crossed.filter((F.col("upto") > F.col("part")) & (F.col("upto") - F.col("words") <= F.col("part")))
    crossed = crossed.select("name", F.col("bucket").alias("cut_bucket"), (F.col("part") - F.col("upto") + F.col("words")).alias("open"))
    inside = small.join(crossed, small["source"].eqNullSafe(crossed["name"]) & (small["bucket"] == crossed["cut_bucket"]))
    inside = inside.groupBy("name", "chance").agg(F.sum("size").alias("words"), F.first("open").alias("open"))
    order = Window.partitionBy("name").orderBy("chance")
    inside = inside.withColumn("upto", F.sum("words").over(order))
    # The document at the crossing is taken if that comes closer than leaving it.
    taken = inside.filter(F.col("upto") - F.col("open") <= F.col("open") - (F.col("upto") - F.col("words")))
    last = taken.groupBy("name").agg(F.max("chance").alias("cut_chance"))
    cuts = shares.join(crossed.withColumnRenamed("name", "crossed"), F.col("name").eqNullSafe(F.col("crossed")), "left")
    last = last.withColumnRenamed("name", "last")
    cuts = cuts.join(last, F.col("name").eqNullSafe(F.col("last")), "left")
    return cuts.select("name", "source_size", "target", "whole", "cut_bucket", "cut_chance")


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each input row as often as it is taken."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("repeats")))
    return mixed.filter("repeats > 0").select("row", times.alias("_")).select("row.*")
