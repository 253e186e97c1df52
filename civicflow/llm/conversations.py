"""Chat logs to training text: snapshots of a growing conversation collapse into the longest one.

Chat services often log the whole conversation anew after each answer. A hash that rolls over the
turns identifies every beginning of every conversation; conversations that are the beginning of a
longer one, or equal to another, are left out before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv, length, of, hash): every beginning of every conversation, without its texts."""
    said = [F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))) for seed in (1, 2)]
    rows = turns.select("conv", "turn", said[0].alias("h1"), said[1].alias("h2"))
    ordered = Window.partitionBy("conv").orderBy("turn", "h1", "h2")
    same = F.lag(F.struct("turn", "h1", "h2")).over(ordered).eqNullSafe(F.struct("turn", "h1", "h2"))
    rows = rows.withColumn("repeat", same).filter("NOT repeat").withColumn("length", F.row_number().over(ordered))
    rolling = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashes = [F.bit_xor(F.xxhash64("length", h)).over(rolling) for h in ("h1", "h2")]
    return rows.select("conv", "length", F.count("*").over(Window.partitionBy("conv")).alias("of"), F.struct(*hashes).alias("hash"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv, n_turns, n_logs) of the conversations that no other one continues.

    Of equal ones the smallest id stays; ``n_logs`` counts them. ``turns`` has conv, turn, role, text.
    """
    prefixes = _prefixes(turns).checkpoint()
    whole = prefixes.filter("length = of").groupBy("length", "hash").agg(F.min("conv").alias("conv"), F.count("*").alias("n_logs"))
    begun = prefixes.filter("length < of").select("length", "hash").distinct()
    return whole.join(begun, ["length", "hash"], "left_anti").select("conv", F.col("length").cast("long").alias("n_turns"), "n_logs")


def format_conversations(
    conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One training text per maximal conversation: ``conv``, ``n_turns``, ``n_logs``, ``rendered``.

    Turns are ordered by number, NULL first; rows repeated exactly count once, and different rows
    of one turn follow each other. A NULL role or text is rendered empty. Turn markers inside a
    text are broken up by a space, so that no text can pose as another turn. Nothing tells which turns
    without an id belong together: each is a text of its own with a NULL ``conv``, equal ones once.
    """
    turns = conversations.select(
        F.col(conv).alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    )
    kept = maximal_conversations(turns.filter("conv IS NOT NULL"))
    said = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", r"< |$1|>")
    said = F.concat(F.lit(TURN_START), F.coalesce("role", F.lit("")), F.lit("\n"), said, F.lit(TURN_END + "\n"))
    order = F.xxhash64(F.lit(1), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    parts = turns.join(kept, "conv").groupBy("conv", "n_turns", "n_logs").agg(
        F.array_sort(F.collect_set(F.struct("turn", order.alias("order"), said.alias("said")))).alias("turns")
    )
    rendered = F.array_join(F.transform("turns", lambda t: t["said"]), "")
    alone = turns.filter("conv IS NULL").select("conv", said.alias("said")).groupBy("conv", "said").agg(F.count("*").alias("n_logs"))
    alone = alone.select(F.col("conv").alias(conv), F.lit(1).cast("long").alias("n_turns"), "n_logs", F.col("said").alias("rendered"))
    return parts.select(F.col("conv").alias(conv), "n_turns", "n_logs", rendered.alias("rendered")).union(alone)
