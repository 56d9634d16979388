"""The tree of openings that conversations share, with totals over every branch.

A node is a distinct sequence of first turns; the conversations that start
with it are its members.  The tree shows how much a corpus, or a cache of
prompts, saves by handling each opening once.

A turn is known by the hash of its place and content, and an opening by the
exclusive or of its turns' hashes, so openings of a long conversation are found
block by block.  Totals over branches come from parallel tree contraction:
every round rakes all leaves into their parents and takes every other node out
of unary chains, so a conversation of a thousand turns needs about ten more
rounds, not a thousand.  Then the rounds are undone, last first, and every node
that was taken out gets its own total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnflow.session import materialize

_BLOCK = 4096
_ROOT_LOW = 1 << 62


class Tree(NamedTuple):
    """Nodes, and for every conversation the node at which it ends (``node, conv_id``)."""

    nodes: DataFrame
    ends: DataFrame


def _key(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns in order: ``conv_id, place, said, n_chars``; ``place`` counts from 1.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Null turns come
    first, equal ones are ordered by role and text, and a null role or text is
    an empty one.  ``said`` stands for role and text.  A conversation is sorted
    over as many tasks as its size needs.
    """
    order = ["conv_id", "turn", "role", "text"]
    said = _key(F.xxhash64(F.lit(1), "role", "text"), F.xxhash64(F.lit(2), "role", "text"))
    placed = materialize(turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("conv_id", F.monotonically_increasing_id().alias("at"), said.alias("said"),
                F.length("text").cast("long").alias("n_chars"))
        .withColumn("part", F.shiftright("at", 33)))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .select("conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return placed.join(parts, ["conv_id", "part"]).select(
        "conv_id", (F.col("at") + F.col("shift")).alias("place"), "said", "n_chars")


def _openings(turns: DataFrame) -> DataFrame:
    """The node of each turn and its parent: ``conv_id, depth, node, parent, n_chars``."""
    rows = turns.select("conv_id", "place", F.floor((F.col("place") - 1) / _BLOCK).alias("block"), "n_chars",
                        F.xxhash64("place", "said.a").alias("a"), F.xxhash64("place", "said.b").alias("b"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("place")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
               .select("conv_id", "block", F.bit_xor("a").over(earlier).alias("before_a"), F.bit_xor("b").over(earlier).alias("before_b"))
               .where("block > 0"))
    own = {c: F.bit_xor(c).over(so_far).alias(f"own_{c}") for c in "ab"}
    whole = {c: F.col(f"own_{c}").bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))) for c in "ab"}
    return (rows.select("*", *own.values()).join(carried, ["conv_id", "block"], "left").select(
        "conv_id", F.col("place").alias("depth"), _key(whole["a"], whole["b"]).alias("node"),
        _key(whole["a"].bitwiseXOR(F.col("a")), whole["b"].bitwiseXOR(F.col("b"))).alias("parent"), "n_chars"))


def subtree_sums(tree: DataFrame, measures: list[str]) -> DataFrame:
    """Each node's ``measures`` summed over the node and all below it: ``node, *measures``.

    ``tree`` has ``node``, ``parent`` (null for a root), ``depth``,
    ``n_children`` and the measures, which may not be null.
    """
    def low(depth: Column) -> Column:
        return F.when(depth == 0, F.lit(_ROOT_LOW)).otherwise(depth.bitwiseAND(-depth))

    depth = F.col("depth").cast("long")
    active = materialize(tree.select(
        "node", "parent", "n_children", low(depth).alias("low"), low(depth - 1).alias("parent_low"),
        *(F.col(m).cast("long").alias(m) for m in measures), *(F.lit(0).cast("long").alias(f"up_{m}") for m in measures)))
    leaves, spliced = [], []
    while not active.isEmpty():
        done = active.where("n_children = 0")
        leaves.append(done.select("node", *measures))
        # A node with one child leaves its chain if its place in the chain is the lowest around.
        middle = active.where("n_children = 1 AND parent IS NOT NULL AND low <= parent_low")
        below = active.where("n_children > 0").select(
            F.col("node").alias("child"), F.col("parent").alias("node"), F.col("low").alias("child_low"),
            *(F.col(f"up_{m}").alias(f"child_{m}") for m in measures))
        cut = materialize(middle.join(below, "node").where("low < child_low").select(
            "node", "child", "parent", "parent_low", *((F.col(m) + F.col(f"child_{m}")).alias(m) for m in measures),
            *((F.col(m) + F.col(f"up_{m}") + F.col(f"child_{m}")).alias(f"up_{m}") for m in measures)))
        spliced.append(cut)
        news = (done.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("raked"), *(F.sum(F.col(m) + F.col(f"up_{m}")).alias(f"add_{m}") for m in measures))
            .unionByName(cut.select(F.col("child").alias("node"), F.col("parent").alias("new_parent"),
                                    F.col("parent_low").alias("new_low"), *(F.col(f"up_{m}").alias(f"new_{m}") for m in measures)),
                         allowMissingColumns=True)
            .unionByName(cut.select("node", F.lit(True).alias("gone")), allowMissingColumns=True))
        news = news.groupBy("node").agg(*(F.max(c).alias(c) for c in news.columns if c != "node"))
        active = materialize(active.where("n_children > 0").join(news, "node", "left").where("gone IS NULL").select(
            "node", F.coalesce("new_parent", "parent").alias("parent"),
            (F.col("n_children") - F.coalesce("raked", F.lit(0))).alias("n_children"), "low",
            F.coalesce("new_low", "parent_low").alias("parent_low"),
            *((F.col(m) + F.coalesce(f"add_{m}", F.lit(0))).alias(m) for m in measures),
            *(F.coalesce(f"new_{m}", f"up_{m}").alias(f"up_{m}") for m in measures)))
    totals = None
    for done, cut in zip(reversed(leaves), reversed(spliced), strict=True):
        if totals is not None and not cut.isEmpty():
            child = totals.select(F.col("node").alias("child"), *(F.col(m).alias(f"child_{m}") for m in measures))
            totals = totals.unionByName(materialize(cut.join(child, "child").select(
                "node", *((F.col(m) + F.col(f"child_{m}")).alias(m) for m in measures))))
        totals = done if totals is None else totals.unionByName(done)
    return active.select("node", *measures) if totals is None else totals


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None) -> Tree:
    """The tree of all openings of the given conversations.

    ``turns`` comes from :func:`number_turns`.  ``conversations`` (``conv_id``)
    adds conversations without any turn; they end at the root.  Node columns:
    ``node``, ``parent``, ``depth``, ``conv_id`` (the smallest member; the node's
    last text is its turn number ``depth``), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in the branch) and
    ``saved_chars``: characters that need no second copy if the branch is stored
    once.  Without conversations there are no nodes.
    """
    everyone = turns.select("conv_id").distinct() if conversations is None else \
        conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    root = _key(F.lit(0).cast("long"), F.lit(0).cast("long"))
    openings = materialize(_openings(turns))
    top = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), F.lit(0).cast("long").alias("depth"),
        "conv_id", "n_convs", F.lit(0).cast("long").alias("n_chars"))
    nodes = materialize(openings.groupBy("node", "parent").agg(
        F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.max("n_chars").alias("n_chars")).unionByName(top))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = materialize(nodes.join(children, "node", "left")
                       .join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", "left")
                       .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
                       .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                       .withColumn("saved_chars", (F.col("n_convs") - 1) * F.col("n_chars")))
    sums = subtree_sums(tree, ["n_leaves", "saved_chars"])
    last = openings.groupBy("conv_id").agg(F.max(F.struct("depth", "node"))["node"].alias("node"))
    ends = everyone.join(last, "conv_id", "left").select(F.coalesce("node", root).alias("node"), "conv_id")
    return Tree(tree.drop("n_leaves", "saved_chars", "n_chars").join(sums, "node"), ends)


def digest_members(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, ascending and joined by commas: ``node, digest``.

    A digest has to be taken in order, so one task reads all ids of a node; they
    reach it sorted and packed, and it holds one pack at a time.
    """
    packs = (ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
             .withColumn("pack", F.shiftright(F.monotonically_increasing_id(), 12))
             .groupBy("node", "pack").agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
             .select("node", "pack", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("digest", pa.string())])

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (a, b) == at:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((*at, state.hexdigest()))
                at, state = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], schema=schema)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*at, state.hexdigest())], schema=schema)

    return (packs.repartition("node").sortWithinPartitions("node", "pack").select("node.a", "node.b", "ids")
            .mapInArrow(take, "a long, b long, digest string").select(_key(F.col("a"), F.col("b")).alias("node"), "digest"))
