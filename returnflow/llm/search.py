"""Ranked lexical search: the best documents of a corpus for each query text.

Terms are runs of ASCII letters and digits and of all non-ASCII characters;
only A-Z are lower-cased.  Rare terms weigh more, and a term counts less in a
long document.

The corpus is searched in blocks of documents, each by one task, term at a
time and rarest term first.  A document that holds a term gets an accumulator,
until the terms still to come could not lift a new document past the k-th best
partial score.  From then on only documents that have an accumulator are
looked up, so the long lists of common terms are mostly skipped.  All scores
stay exact, and the blocks' best documents meet in one ranking per query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnflow.llm.text import binary, by_batch
from returnflow.session import materialize

_QUERY_BYTES = 4 << 20        # queries searched together; their terms are sent to all tasks
_BLOCK_POSTINGS = 4 << 20     # matches of documents with query terms that a task holds at a time
_CHUNK = 1 << 20
_CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _pieces(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, a limited number at a time."""
    clean, at = (text or b"").translate(_CLEAN), 0
    while at < len(clean):
        cut = clean.find(b" ", at + _CHUNK)
        cut = len(clean) if cut < 0 else cut
        yield clean[at:cut].split()
        at = cut


def terms(text: str | bytes | None) -> Counter:
    """How often each term occurs in a text."""
    found: Counter = Counter()
    for piece in _pieces(text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text):
        found.update(piece)
    return found


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: all terms of a text, and which of the numbered ones it holds how often."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())),
                        ("counts", pa.list_(pa.int64()))])
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def make():
        number = shared.value.get

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            sizes, held = [], []
            for text in binary(batch.column(1)):
                n, found = 0, Counter()
                for piece in _pieces(text):
                    n += len(piece)
                    found.update(map(number, piece, repeat(-1)))
                del found[-1]
                sizes.append(n)
                held.append(found)
            return pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array([list(f) for f in held], pa.list_(pa.int32())),
                pa.array([list(f.values()) for f in held], pa.list_(pa.int64()))], schema=schema)
        return work

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(by_batch(make), "doc_id long, n long, terms array<int>, counts array<long>")


class Block:
    """Lists of documents and gains for every term of a block of documents."""

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        by_id = np.argsort(doc_ids, kind="stable")
        place = np.empty(len(doc_ids), np.int64)
        place[by_id] = np.arange(len(doc_ids))
        self.doc_ids = doc_ids[by_id]
        places = np.repeat(place, sizes)
        order = np.lexsort((places, terms))
        self.terms, self.places = terms[order], places[order]
        self.gains = ((1_000_000_000 * counts) // (1000 * counts + 12 * np.repeat(lengths, sizes)))[order]

    def best(self, query: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for (term, weight) pairs, rarest first: ids and scores, equal scores by id."""
        numbers = np.array([t for t, _ in query], self.terms.dtype)
        starts, ends = np.searchsorted(self.terms, numbers), np.searchsorted(self.terms, numbers, "right")
        lists = [(self.places[a:b], weight * self.gains[a:b]) for a, b, (_, weight) in zip(starts, ends, query, strict=True) if a < b]
        most = np.array([int(gains.max()) for _, gains in lists], np.int64)
        left = most[::-1].cumsum()[::-1]           # the most that this term and all later ones can add
        scores, held = np.zeros(len(self.doc_ids), np.int64), None
        for k_term, (places, gains) in enumerate(lists):
            if held is None and 2 * left[k_term] < left[0]:
                partial = scores[scores > 0]
                if len(partial) >= k and np.partition(partial, -k)[-k] > left[k_term]:
                    held = np.flatnonzero(scores)
            if held is None:
                scores[places] += gains
            else:
                at = np.minimum(np.searchsorted(places, held), len(places) - 1)
                found = places[at] == held
                scores[held[found]] += gains[at[found]]
        found = np.flatnonzero(scores)
        if len(found) > k:
            found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
        found = found[np.lexsort((found, -scores[found]))][:k]
        return self.doc_ids[found], scores[found]


def _search_blocks(queries: list[list[tuple[int, int]]], k: int, held: int, total: int, block_postings: int):
    """A ``mapInArrow`` function: the best documents of each block for each query."""
    schema = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def search(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = pa.Table.from_batches(batches).combine_chunks()
        terms, counts = columns["terms"].combine_chunks(), columns["counts"].combine_chunks()
        n = columns["n"].to_numpy()
        block = Block(columns["doc_id"].to_numpy(), 100 - 25 + (25 * n * held) // total, np.diff(terms.offsets.to_numpy()),
                      terms.flatten().to_numpy(), counts.flatten().to_numpy())
        found = [block.best(query, k) for query in queries]
        return pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(found), dtype=np.int32), [len(ids) for ids, _ in found])),
            pa.array(np.concatenate([ids for ids, _ in found])), pa.array(np.concatenate([s for _, s in found]))], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(batch)
                size += len(batch.column(2).flatten())
            if size >= block_postings:
                yield search(waiting)
                waiting, size = [], 0
        if waiting:
            yield search(waiting)
    return run


def _in_parts(items: DataFrame, most_bytes: int) -> Iterator[list]:
    part, size = [], 0
    for row in items.toLocalIterator():
        part.append(row)
        size += len(row["text"] or "")
        if size >= most_bytes:
            yield part
            part, size = [], 0
    if part:
        yield part


def _rank(docs: DataFrame, rows: list, item_type, k: int, block_postings: int) -> DataFrame:
    spark = docs.sparkSession
    texts = [terms(row["text"]) for row in rows]
    numbers = {term: number for number, term in enumerate(sorted({t for text in texts for t in text}))}
    counted = materialize(count_terms(docs, numbers))
    held, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = {r[0]: r[1] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count()
               .toLocalIterator()}            # as many rows as the queries have terms
    queries = []
    for text in texts:
        known = sorted((holding[numbers[t]], numbers[t], n) for t, n in text.items() if numbers[t] in holding)
        queries.append([(number, n * math.floor(1000 * math.log((2 * held + 2) / (2 * df + 1)))) for df, number, n in known])
    found = (counted.where(F.size("terms") > 0)
             .mapInArrow(_search_blocks(queries, k, held, max(total, 1), block_postings), "query int, doc_id long, score long"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(number, row["item_id"]) for number, row in enumerate(rows)],
                                  f"query int, item_id {item_type}")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, k: int = 20, query_bytes: int = _QUERY_BYTES,
           block_postings: int = _BLOCK_POSTINGS) -> DataFrame:
    """The ``k`` best documents for the text of every item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  Only documents with a score above 0 are ranked,
    equal scores by ascending ``doc_id``.  Each row of ``items`` is a query of
    its own; a text without known terms gives no rows.  Documents without
    ``doc_id`` are left out.  Items are taken to the driver ``query_bytes`` at
    a time, and every such part is one pass over the corpus.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    item_type = items.schema["item_id"].dataType.simpleString()
    out = None
    for rows in _in_parts(items.select("item_id", F.col("text").cast("string").alias("text")), query_bytes):
        part = _rank(docs, rows, item_type, k, block_postings)
        out = part if out is None else out.unionByName(part)
    if out is None:
        return docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    return out


def documents_for_items(spark, folder: str) -> DataFrame:
    """The 20 best of all ``documents`` for each ``benchmark`` item."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
