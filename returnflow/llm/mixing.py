"""Mix the sources of a corpus to target weights, in whole documents.

Every source gets a target number of words from its weight, but never more
than ``most_copies`` times what it has.  A document then owes a fractional
number of copies.  Pivotal rounding settles the fractions: two documents of a
source meet, words move at random from one to the other until one of them
owes a whole copy or none, and the other goes on.  Each move keeps the words
of the pair and, on average, each document's share, so a source ends at its
target.

The rounding runs as a reduction tree of grouped folds: a source's documents
are dealt into small groups by a hash, each group settles all but one
document, and those meet in the groups of the next level.  A source with a
third of the corpus is thus spread over all tasks.  Everything is a DataFrame
expression and depends only on the rows, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
_GROUP = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_copies: int) -> DataFrame:
    """Words to take from each source: ``source, source_size, documents, target``.

    ``sizes`` has ``source`` and ``size``.  Weights repeat over the sources in
    code-point order, null last.  All sources together get ``share`` times
    their words; what a source cannot give goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
               .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))),
                                           (F.row_number().over(by_name) - 1) % len(weights)))
               .withColumn("most", F.col("source_size") * float(most_copies))
               .withColumn("room", F.col("most") / F.col("weight")))
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # Sources run out in the order of their room; the first that does not sets the words per weight.
    sources = sources.withColumn("per_weight", left / open_weight)
    rate = F.min(F.when(F.col("room") >= F.col("per_weight"), F.struct("room", "per_weight"))).over(everything)
    return sources.withColumn("rate", rate["per_weight"]).select(
        "source", "source_size", "documents",
        F.when(F.col("rate").isNull(), F.col("most"))
        .otherwise(F.least("most", F.col("rate") * F.col("weight"))).alias("target"))


def _item(row: Column, part: Column) -> Column:
    return F.struct(row["doc_id"].alias("doc_id"), row["size"].alias("size"), row["whole"].alias("whole"),
                    part.cast("double").alias("part"))


def _meet(state: Column, new: Column, seed: int) -> Column:
    """Move words between the held and the new document until one of them is settled."""
    held = state["held"]
    held_in, held_room = held["part"] * held["size"], (1 - held["part"]) * held["size"]
    new_in, new_room = new["part"] * new["size"], (1 - new["part"]) * new["size"]
    up, down = F.least(held_room, new_in), F.least(held_in, new_room)
    draw = F.shiftrightunsigned(F.xxhash64(held["doc_id"], new["doc_id"], F.lit(seed)), 11) * F.lit(2.0 ** -53)
    gains = draw * (up + down) < down

    def after(settled: Column, at: int, other: Column, words: Column) -> Column:
        share = F.least(F.greatest(words / other["size"], F.lit(0.0)), F.lit(1.0))
        return F.struct(_item(other, share).alias("held"),
                        F.concat(state["done"], F.array(_item(settled, F.lit(at)))).alias("done"))

    return (F.when(gains & (held_room <= new_in), after(held, 1, new, new_in - held_room))
            .when(gains, after(new, 0, held, held_in + new_in))
            .when(held_in <= new_room, after(held, 0, new, new_in + held_in))
            .otherwise(after(new, 1, held, held_in - new_room)))


def _settle(rows: DataFrame, groups: Column, seed: int) -> DataFrame:
    """One level of the tree: all but one document of each group are settled."""
    keys = ["source", "source_size", "target"]
    items = F.array_sort(F.collect_list(F.struct("doc_id", "size", "whole", "part")))
    folded = F.aggregate(
        F.slice("items", 2, F.greatest(F.size("items") - 1, F.lit(0))),
        F.struct(F.get("items", F.lit(0)).alias("held"), F.slice("items", 1, 0).alias("done")),
        lambda state, new: _meet(state, new, seed))
    return (rows.withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(seed)), groups))
            .groupBy(*keys, "group").agg(items.alias("items"))
            .select(*keys, "group", folded.alias("fold")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                most_copies: int = 2, seed: int = 0) -> DataFrame:
    """How many words of every document the mix takes.

    ``docs`` has ``doc_id`` (unique), ``text`` and ``source``; other columns
    are ignored.  A null text has no words and is never taken; a null source
    is a source of its own.  Returns ``doc_id, source, size, source_size,
    target, taken``.  ``taken`` is a whole number of copies, except for one
    document per source that closes the gap to the target with its first words.
    """
    sizes = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = materialize(source_targets(sizes, weights, share, most_copies))
    most = targets.agg(F.max("documents")).first()[0] or 0
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("whole", F.floor(copies)).withColumn("part", copies - F.col("whole")))
    keys = ["source", "source_size", "target"]
    fields = ["doc_id", "size", "whole", "part"]
    whole = (F.col("part") <= 0) | (F.col("size") == 0)
    settled = [rows.where(whole).select(*keys, *fields)]
    rest = rows.where(~whole).select(*keys, *fields, "documents")
    level = 0
    while True:
        groups = F.ceil(F.col("documents") / float(_GROUP ** (level + 1))) if level == 0 else F.lit(
            max(1, -(-most // _GROUP ** (level + 1))))
        folded = materialize(_settle(rest, groups, seed + level))
        settled.append(folded.select(*keys, F.inline("fold.done")))
        rest = folded.select(*keys, "fold.held.*")
        level += 1
        if most <= _GROUP ** level:
            break
    settled.append(rest)
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    taken = F.round((F.col("whole") + F.col("part")) * F.col("size")).cast("long")
    return out.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def mix_documents(spark, folder: str) -> DataFrame:
    """Words taken from each of ``documents`` for a mix half as large again as the corpus."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
