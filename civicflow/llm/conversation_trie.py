"""The prefix trie of conversations: every distinct beginning is a node that its conversations share.

Conversations are cut into blocks of a fixed number of turns, and a digest stands for everything up
to the end of a block. Grouping by these digests first leaves one row for each distinct block. Only
where a block has siblings, blocks with the same beginning, is it refined turn by turn; elsewhere its
turns form a chain with the same members throughout.

Sums over subtrees need no walk through the tree. Every node belongs to its smallest member, so each
conversation owns the end of its own path. What it owns is summed once and added to all nodes above.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns per block.
BLOCK_TURNS = 4


class Trie(NamedTuple):
    """``nodes`` and, for every conversation, the node at which it ends (``conv``, ``node``)."""

    nodes: DataFrame
    ends: DataFrame


def _blocks(turns: DataFrame, size: int) -> DataFrame:
    """(conv, node, turns): each block's last node and its turns with their nodes in order."""
    said = [F.xxhash64(F.lit(seed), "role", "text") for seed in (1, 2)]
    rows = turns.select("conv", "turn", F.octet_length("text").cast("long").alias("bytes"), said[0].alias("h1"), said[1].alias("h2"))
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "h1", "h2")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long"))
    # A digest joins the hashes of all turns so far, each mixed with its depth.
    own = [F.xxhash64("depth", h) for h in ("h1", "h2")]
    rows = rows.select("conv", "depth", "bytes", *[h.alias(f"o{i}") for i, h in enumerate(own)])
    ordered = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"d{i}": F.bit_xor(f"o{i}").over(ordered) for i in (0, 1)})
    turn = F.struct(
        "depth",
        F.struct("d0", "d1").alias("node"),
        F.struct(*[F.col(f"d{i}").bitwiseXOR(F.col(f"o{i}")).alias(f"d{i}") for i in (0, 1)]).alias("parent"),
        "bytes",
    )
    block = F.floor((F.col("depth") - 1) / size).alias("block")
    blocks = rows.groupBy("conv", block).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return blocks.select("conv", F.element_at("turns", -1)["node"].alias("node"), "turns")


def _nodes(blocks: DataFrame) -> DataFrame:
    """(node, depth, parent, bytes, n_convs, conv) of every distinct beginning."""
    distinct = blocks.groupBy("node").agg(F.count("*").alias("n_convs"), F.min("conv").alias("conv"), F.first("turns").alias("turns"))
    distinct = distinct.withColumn("before", F.col("turns")[0]["parent"]).checkpoint()
    alone = distinct.groupBy("before").count().filter("count = 1").select("before")
    chains = distinct.join(alone, "before", "left_semi").select("n_convs", "conv", F.inline("turns"))
    forks = distinct.join(alone, "before", "left_anti").select("n_convs", "conv", F.inline("turns"))
    forks = forks.groupBy("node", "depth", "parent", "bytes").agg(F.sum("n_convs").alias("n_convs"), F.min("conv").alias("conv"))
    columns = ["node", "depth", "parent", "bytes", "n_convs", "conv"]
    return chains.select(columns).union(forks.select(columns))


def _from_below(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """(node, saved_below, leaves_below): what conversations own that pass a node without owning it."""
    owners = nodes.groupBy("conv").agg(
        F.min("depth").alias("top"), F.sum("saved").alias("saved"), F.sum(F.col("leaf").cast("long")).alias("leaves")
    ).filter("top > 1 AND (saved > 0 OR leaves > 0)")
    above = blocks.join(owners, "conv").withColumn("n", F.least(F.size("turns").cast("long"), F.col("top") - F.col("turns")[0]["depth"]))
    # Whole blocks are added up first, then spread over their turns.
    above = above.filter("n > 0").groupBy("node", "n").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"), F.first("turns").alias("turns"))
    above = above.select("saved", "leaves", F.explode(F.slice("turns", F.lit(1), F.col("n").cast("int"))).alias("turn"))
    return above.groupBy("turn.node").agg(F.sum("saved").alias("saved_below"), F.sum("leaves").alias("leaves_below"))


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    block_turns: int = BLOCK_TURNS,
) -> Trie:
    """The trie of all conversations, whose nodes are the distinct sequences of first turns.

    Turns are ordered by number, NULL first; those with equal numbers by a hash of what they say.
    A NULL role or text counts as empty, and repeated rows are turns of their own. Rows without an
    id belong to no conversation and are left out. ``conversations`` may name further ids, which have
    no turns and end at the root; those of ``turns`` may be among them. No ids give no nodes.

    Nodes have ``node`` (a digest), ``depth`` (0 for the root), ``parent``, ``conv`` (the smallest
    member), ``parent_conv``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of the
    subtree) and ``saved``: the bytes of text, summed over the subtree, that need not be processed
    again when a node's last turn is processed once for all its members.
    """
    said = [F.coalesce(c, F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    rows = turns.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), *said).filter("conv IS NOT NULL")
    blocks = _blocks(rows, block_turns).checkpoint()
    nodes = _nodes(blocks).checkpoint()

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    nodes = nodes.withColumns({"saved": (F.col("n_convs") - 1) * F.col("bytes"), "leaf": F.col("n_children") == 0}).checkpoint()
    deeper = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned = nodes.withColumns({"own_saved": F.sum("saved").over(deeper), "own_leaves": F.sum(F.col("leaf").cast("long")).over(deeper)})
    whole = owned.join(_from_below(nodes, blocks), "node", "left").fillna(0, ["saved_below", "leaves_below"])

    ends = blocks.groupBy("conv").agg(F.max(F.struct(F.element_at("turns", -1)["depth"], "node"))["node"].alias("node"))
    root = F.struct(*[F.lit(0).cast("long").alias(f"d{i}") for i in (0, 1)])
    if conversations is not None:
        silent = conversations.select(F.col(conv).alias("conv")).filter("conv IS NOT NULL").distinct().join(ends, "conv", "left_anti")
        ends = ends.union(silent.select("conv", root))
    ends = ends.checkpoint()

    first = ends.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"))
    below = nodes.agg(F.count_if(F.col("depth") == 1), F.count_if("leaf"), F.sum("saved")).first()
    top = first.filter("n_convs > 0").select(
        root.alias("node"), _long(0, "depth"), F.lit(None).cast(nodes.schema["node"].dataType).alias("parent"), "conv",
        F.lit(None).cast(nodes.schema["conv"].dataType).alias("parent_conv"), "n_convs",
        _long(below[0], "n_children"), _long(below[1] or 1, "n_leaves"), _long(below[2] or 0, "saved"),
    )
    parents = nodes.select(F.col("node").alias("above"), F.col("conv").alias("parent_conv")).union(top.select("node", "conv"))
    found = whole.join(parents, F.col("parent") == F.col("above")).select(
        "node", "depth", "parent", "conv", "parent_conv", "n_convs", "n_children",
        (F.col("own_leaves") + F.col("leaves_below")).alias("n_leaves"), (F.col("own_saved") + F.col("saved_below")).alias("saved"),
    )
    return Trie(top.union(found), ends)


def _long(value: int, name: str) -> Column:
    return F.lit(value).cast("long").alias(name)
