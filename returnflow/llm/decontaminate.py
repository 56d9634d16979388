"""Find passages of benchmark items in a corpus.

A window of an item's size slides over every text and is compared with the item
by the weighted Jaccard similarity of their five-word shingles, where a shingle
weighs as often as it occurs.  The search loses no window that is similar
enough: such a window has a known least number of shingles in common with the
item, so it holds one of the item's rarest few.  Only those are indexed.

The overlap with an item changes only where one of its shingles enters or
leaves the window, so a text is compared at these places alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnflow.llm.text import binary, by_batch, hash_words, runs

_ITEM_CHARS = 32_000_000       # of a block of the benchmark, held by every task


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, in one array."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Benchmark:
    """Items with an index of their rarest shingles."""

    def __init__(self, items: list[tuple[int, str | None]], width: int, percent: int):
        self.width, self.percent = width, percent
        hashes = hash_words([None if t is None else t.encode("utf-8", "surrogatepass") for _, t in items])
        found = [(i, runs(h, width)) for (i, _), h in zip(items, hashes, strict=True) if len(h) >= width]
        self.ids = [i for i, _ in found]
        self.known = np.unique(np.concatenate([f for _, f in found])) if found else np.zeros(0, np.uint64)
        self.bits = max(16, len(self.known).bit_length() + 4)
        self.maybe = np.zeros(1 << self.bits, bool)
        self.maybe[self._short(self.known)] = True
        self.items = [np.unique(np.searchsorted(self.known, f), return_counts=True) for _, f in found]
        self.sizes = [len(f) for _, f in found]
        self.least = [-(-percent * n // 100) for n in self.sizes]     # shingles in common
        spread = np.zeros(len(self.known), np.int64)
        for shingle, _ in self.items:
            spread[shingle] += 1
        keys, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k, (shingle, counts) in enumerate(self.items):
            order = np.argsort(spread[shingle], kind="stable")
            before = np.cumsum(counts[order]) - counts[order]
            keys.append(shingle[order[before <= self.sizes[k] - self.least[k]]])
            owners.append(np.full(len(keys[-1]), k))
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        self.owners = owners[np.argsort(keys, kind="stable")]
        self.n_owners = np.bincount(keys, minlength=len(self.known))
        self.first_owner = np.cumsum(self.n_owners) - self.n_owners

    def _short(self, shingle: np.ndarray) -> np.ndarray:
        return shingle >> np.uint64(64 - self.bits)

    def best(self, item: int, places: np.ndarray, shingle: np.ndarray, length: int) -> tuple[float, int]:
        """Similarity and start of the window most like the item, the earliest of several.

        ``places`` of a text of ``length`` shingles hold the known ones in
        ``shingle``.  Windows may reach over the ends of the text.
        """
        own, counts = self.items[item]
        size = self.sizes[item]
        at = np.minimum(np.searchsorted(own, shingle), len(own) - 1)
        mine = own[at] == shingle
        places, at = places[mine], at[mine]
        if len(places) < self.least[item]:
            return 0.0, 0
        # A shingle counts while the window holds fewer later ones of its kind than the item has.
        order = np.argsort(at, kind="stable")
        earlier = np.arange(len(at)) - counts[at[order]]
        same = (earlier >= 0) & (at[order[earlier]] == at[order])
        enter = places - size + 1
        enter[order[same]] = np.maximum(enter[order[same]], places[order[earlier[same]]] + 1)
        enter.sort()
        starts = np.union1d(enter, places)
        common = np.searchsorted(enter, starts, "right") - np.searchsorted(places, starts)
        held = np.minimum(starts + size, length) - np.maximum(starts, 0)
        alike = common / (size + held - common)
        top = int(np.argmax(alike))
        return float(alike[top]), max(int(starts[top]), 0)

    def search(self, shingle: np.ndarray, ends: np.ndarray):
        """``(text, item, similarity, place)`` of the best passage of each item in each text.

        ``shingle`` holds the shingles of several texts, ``ends`` where each text's shingles end.
        """
        places = np.flatnonzero(self.maybe[self._short(shingle)])
        if not len(self.known) or not len(places):
            return
        found = np.minimum(np.searchsorted(self.known, shingle[places]), len(self.known) - 1)
        real = self.known[found] == shingle[places]
        places, found = places[real], found[real]
        text = np.searchsorted(ends, places, "right")
        n = self.n_owners[found]
        pairs = np.unique(np.repeat(text, n) * len(self.items) + self.owners[_ranges(self.first_owner[found], n)])
        for k, item in zip(*(x.tolist() for x in np.divmod(pairs, len(self.items))), strict=True):
            low, high = np.searchsorted(text, [k, k + 1])
            start = int(ends[k - 1]) if k else 0
            alike, place = self.best(item, places[low:high] - start, found[low:high], int(ends[k]) - start)
            if 100 * alike >= self.percent:
                yield k, item, alike, place


def _search_texts(benchmark):
    def make():
        items = benchmark.value

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            docs = batch.column(0).to_pylist()
            each = [runs(h, items.width) if len(h) >= items.width else h[:0] for h in hash_words(binary(batch.column(1)))]
            rows = [(docs[text], items.ids[item], alike, place) for text, item, alike, place
                    in items.search(np.concatenate(each), np.cumsum([len(e) for e in each]))]
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.float64(), pa.int64()], strict=True)],
                ["doc_id", "item_id", "similarity", "first_word"])
        return work
    return by_batch(make)


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Texts and items with fewer than
    ``width`` words, and nulls, match nothing.  Returns one row per document
    and item: ``doc_id, item_id, similarity, first_word`` of the passage most
    like the item, the earliest of several.  A large benchmark is searched in
    blocks that fit a task.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // _ITEM_CHARS) + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        shared = spark.sparkContext.broadcast(Benchmark([tuple(r) for r in sorted(rows, key=str)], width, percent))
        part = texts.mapInArrow(_search_texts(shared), "doc_id long, item_id long, similarity double, first_word long")
        found = part if found is None else found.unionByName(part)
    return found


def leaked_documents(spark, folder: str) -> DataFrame:
    """Passages of ``benchmark`` in ``documents``."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))
