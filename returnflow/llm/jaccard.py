"""Exact join of documents whose shingle sets have a high Jaccard similarity.

Every document's shingles are hashed into groups; the group counts are its
point.  For two sets the summed coordinate minima of their points is an upper
bound of their overlap, so a count-vector R-tree whose nodes hold coordinate
maxima skips whole subtrees that cannot hold a partner.  Surviving pairs are
verified on the full sets.

One R-tree over a corpus does not split over machines: in many dimensions its
boxes overlap, and every task would search all of them.  Documents therefore
first meet in *cells*.  If two sets differ in at most ``d`` shingles, all but
``d`` of their groups hold the same shingles, so among the ``d + 1`` fullest
groups of each (in one common order) at least one is shared.  Each cell is
searched with its own R-tree, linked cells form clusters, and each cluster's
texts are shuffled once for the exact check.  Nothing is sampled or capped:
cells and clusters too large for one task are split into blocks, and every
pair of blocks is searched.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnflow.llm.text import binary, by_batch, hash_words, mix, shingles
from returnflow.operators.graph import connected_components
from returnflow.session import materialize

_LEAF = 32
_BLOCK_POINTS = 4_000_000      # coordinates of one block of a cell
_BLOCK_SHINGLES = 1_000_000    # shingles of one block of a cluster

_PROFILE = ("doc_id long, n_shingles long, set_key string, level int, keys array<long>, "
            "point binary, upper_keys array<long>, upper_point binary")


class Threshold:
    """A similarity ``percent`` / 100, in whole numbers so that ties count exactly."""

    def __init__(self, percent: int):
        if not 50 <= percent <= 100:
            raise ValueError("the similarity must be between 50 and 100 percent")
        self.percent = percent

    def overlap(self, a, b):
        """Fewest common shingles of two linked sets of sizes ``a`` and ``b``."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def largest_partner(self, n: int) -> int:
        return 100 * n // self.percent

    def differing(self, a: int, b: int) -> int:
        """Most shingles that only one of two linked sets has."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)


def _level(n: int) -> int:
    return max(n - 1, 1).bit_length()


def _groups(level: int, limit: Threshold) -> int:
    top = 1 << level
    return 2 * limit.differing(top, top) + 2


def group_counts(found: np.ndarray, groups: int) -> np.ndarray:
    """How many of the sorted shingle hashes fall into each of ``groups`` equal hash ranges."""
    place = ((found >> np.uint64(40)) * np.uint64(groups)) >> np.uint64(24)
    return np.bincount(place.astype(np.int64), minlength=groups)


def _cells(found: np.ndarray, level: int, partner: int, limit: Threshold):
    """Keys of the fullest groups, enough to share one with every partner up to ``partner``."""
    groups = _groups(level, limit)
    counts = group_counts(found, groups)
    ends = np.cumsum(counts)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found), dtype=np.uint64)])
    content = sums[ends] - sums[ends - counts]
    place = np.arange(groups, dtype=np.uint64) + np.uint64(level << 32)
    keys = mix(content + mix(place * np.uint64(0x9E3779B97F4A7C15)))
    keep = limit.differing(len(found), partner) + 1
    return keys[np.lexsort((keys, -counts))[:keep]].view(np.int64), counts.astype(np.uint16).tobytes()


def _profiles(width: int, limit: Threshold):
    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for doc, hashes in zip(batch.column(0).to_pylist(), hash_words(binary(batch.column(1))), strict=True):
                found = shingles(hashes, width)
                n = len(found)
                key = xxhash.xxh3_128_hexdigest(found.tobytes()) if n else None
                largest = limit.largest_partner(n)
                row = [doc, n, key, None, None, None, None, None]
                if n and limit.differing(n, largest):
                    level = _level(n)
                    row[3:6] = [level, *_cells(found, level, min(largest, 1 << level), limit)]
                    if largest > 1 << level:
                        row[6:] = _cells(found, level + 1, largest, limit)
                rows.append(row)
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.list_(pa.int64()), pa.binary(),
                     pa.list_(pa.int64()), pa.binary()]
            names = [part.split()[0] for part in _PROFILE.split(", ")]
            return pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        return work
    return by_batch(make)


class CountTree:
    """R-tree over count vectors; a node holds the coordinate maxima of what is below it."""

    def __init__(self, points: np.ndarray, limit: Threshold):
        self.limit, self.sizes = limit, points.sum(axis=1, dtype=np.int64)
        spread = np.argsort(-points.var(axis=0))[:4]
        self.order = np.lexsort([*(points[:, k] for k in spread), self.sizes])
        self.points = points[self.order]
        self.alive = np.ones(len(points), bool)
        self.levels = []
        low, top = self.sizes[self.order], self.points
        while len(top) > _LEAF:
            starts = np.arange(0, len(top), _LEAF)
            top, low = np.maximum.reduceat(top, starts), np.minimum.reduceat(low, starts)
            self.levels.append((top, low))

    def _may_link(self, point, size, tops, lows):
        bound = np.minimum(tops, point).sum(axis=1, dtype=np.int64)
        return bound >= self.limit.overlap(size, lows)

    def search(self, row: int) -> np.ndarray:
        """Rows still in the tree whose bound allows a link with ``row``."""
        point, size = self._at(row)
        here = None
        for tops, lows in reversed(self.levels):
            here = np.arange(len(tops)) if here is None else _below(here, len(tops))
            here = here[self._may_link(point, size, tops[here], lows[here])]
        here = np.arange(len(self.points)) if here is None else _below(here, len(self.points))
        here = here[self.alive[here]]
        rows = self.order[here]
        return rows[self._may_link(point, size, self.points[here], self.sizes[rows])]

    def _at(self, row: int):
        if not hasattr(self, "_place"):
            self._place = np.argsort(self.order)
        return self.points[self._place[row]], self.sizes[row]

    def remove(self, rows: np.ndarray) -> None:
        self._at(0)
        self.alive[self._place[rows]] = False


def _below(nodes: np.ndarray, n: int) -> np.ndarray:
    found = (nodes[:, None] * _LEAF + np.arange(_LEAF)).ravel()
    return found[found < n]


def linked_groups(points: np.ndarray, limit: Threshold, verify=None) -> np.ndarray:
    """Number the connected groups of rows; ``verify(row, rows)`` keeps the true links.

    The search spreads from row to row and only looks among rows not reached
    yet, so a large group of copies costs few comparisons.
    """
    label = np.full(len(points), -1)
    tree = CountTree(points, limit)
    for start in range(len(points)):
        if label[start] >= 0:
            continue
        label[start] = start
        tree.remove(np.array([start]))
        frontier = [start]
        while frontier:
            row = frontier.pop()
            found = tree.search(row)
            if verify is not None and len(found):
                found = found[verify(row, found)]
            if len(found):
                label[found] = start
                tree.remove(found)
                frontier.extend(found.tolist())
    return label


def _stars(ids: np.ndarray, label: np.ndarray) -> pd.DataFrame:
    """A link from every row to the first of its group."""
    other = label != np.arange(len(label))
    return pd.DataFrame({"a": ids[label[other]], "b": ids[other]})


def _search_cells(limit: Threshold):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"a": np.array([], np.int64), "b": np.array([], np.int64)})]
        for _, cell in rows.groupby("unit", sort=False):
            points = np.stack([np.frombuffer(p, np.uint16) for p in cell["point"]])
            out.append(_stars(cell["doc_id"].to_numpy(), linked_groups(points, limit)))
        return pd.concat(out).drop_duplicates()
    return run


def _verify_clusters(width: int, limit: Threshold):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"a": np.array([], np.int64), "b": np.array([], np.int64)})]
        for _, cluster in rows.groupby("unit", sort=False):
            sets = [shingles(h, width) for h in hash_words([t.encode("utf-8", "surrogatepass") for t in cluster["text"]])]
            groups = _groups(_level(max(map(len, sets))), limit)
            points = np.stack([group_counts(s, groups).astype(np.uint16) for s in sets])

            def verify(row, found, sets=sets):
                own = sets[row]
                common = np.array([np.count_nonzero(own[np.searchsorted(own, s).clip(max=len(own) - 1)] == s)
                                   for s in (sets[k] for k in found)])
                sizes = np.array([len(sets[k]) for k in found])
                return 100 * common >= limit.percent * (len(own) + sizes - common)

            out.append(_stars(cluster["doc_id"].to_numpy(), linked_groups(points, limit, verify)))
        return pd.concat(out)
    return run


def _in_blocks(rows: DataFrame, group: str, weight: str, total: str, most: int) -> DataFrame:
    """Give every row its units of work: its group, or each pair of blocks its block is in.

    ``bucket`` gathers units into tasks of about ``most`` in weight.
    """
    blocks = F.ceil(F.col(total) / most).cast("int")
    rows = (rows.withColumn("_blocks", blocks)
            .withColumn("_own", F.pmod(F.xxhash64("doc_id"), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("unit", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))))
    whole = rows.agg(F.sum(weight)).first()[0] or 0
    return (rows.withColumn("bucket", F.pmod("unit", F.lit(int(whole // most) + 1)))
            .drop("_blocks", "_own", "_other"))


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of documents with similar shingle sets.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Two documents link when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``percent`` / 100.  A text with fewer
    words is one shingle; a null or blank text has none and links with nothing.

    Returns ``doc_id, n_shingles, component_id``, where the component is the
    smallest ``doc_id`` reachable over links.
    """
    limit = Threshold(percent)
    profiles = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string"))
                           .mapInArrow(_profiles(width, limit), _PROFILE))

    # Equal sets are one node from here on.
    equal = profiles.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    nodes = profiles.where("level is not null").join(equal.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")

    entries = (nodes.select("doc_id", "level", F.explode("keys").alias("key"))
               .unionByName(nodes.where("upper_keys is not null").select(
                   "doc_id", (F.col("level") + 1).alias("level"), F.explode("upper_keys").alias("key"))))
    cells = materialize(
        entries.selectExpr("doc_id", "level", "count(*) over (partition by key) as members",
                           "bit_xor(xxhash64(doc_id, level)) over (partition by key) as cell")
        .where("members > 1").distinct())  # cells with the same members are one
    points = nodes.select("doc_id", "level", "point").unionByName(
        nodes.where("upper_point is not null")
        .select("doc_id", (F.col("level") + 1).alias("level"), F.col("upper_point").alias("point")))
    placed = (cells.join(points, ["doc_id", "level"])
              .withColumn("size", F.length("point") / 2)
              .withColumn("total", F.col("size") * F.col("members")))
    placed = _in_blocks(placed, "cell", "size", "total", _BLOCK_POINTS)
    edges = placed.select("bucket", "unit", "doc_id", "point").groupBy("bucket").applyInPandas(
        _search_cells(limit), "a long, b long")

    near = connected_components(
        cells.select(F.col("doc_id").alias("id")), edges).withColumnRenamed("id", "doc_id")
    near = near.join(profiles.select("doc_id", "n_shingles"), "doc_id")
    total = near.groupBy("component").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("n")).where("n > 1")
    clusters = materialize(near.join(total, "component"))
    placed = _in_blocks(clusters, "component", "n_shingles", "total", _BLOCK_SHINGLES)
    checked = (placed.select("bucket", "unit", "doc_id")
               .join(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")), "doc_id")
               .groupBy("bucket").applyInPandas(_verify_clusters(width, limit), "a long, b long"))
    linked = connected_components(clusters.select(F.col("doc_id").alias("id")), checked)

    classes = (equal.join(linked.select(F.col("id").alias("node"), "component"), "node", "left")
               .select("set_key", F.coalesce("component", "node").alias("component_id")))
    return (profiles.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_links(spark, folder: str) -> DataFrame:
    """Components of ``documents`` that share at least 90 % of their 3-word shingles."""
    return jaccard_components(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=90)
