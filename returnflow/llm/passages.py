"""Remove passages that other documents, or earlier parts of a document, already have.

Every run of several consecutive sentences is hashed as a span: from each
sentence on, as many sentences as it takes to reach ``min_words`` words, two
at least.  A span's first occurrence, by document and place, stays.  Sentences
covered by any later occurrence go.  A sentence with ``long_words`` words or
more is a span by itself.

Long sentences are divided at places that depend only on the words nearby, so
two copies of a passage are divided alike whatever surrounds them.  At most
``_WHOLE_WORDS`` words at either end of a passage belong to pieces that differ.
Of a passage of more than 50 words that leaves 21 at least in several equal
pieces, enough for a span of the default size.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from returnflow.llm.text import binary, by_batch
from returnflow.session import materialize

_SENTENCE = re.compile(rb"[^.!?\n]*[.!?\n]+[ \t\r]*|[^.!?\n]+")
_CLAUSE = re.compile(rb"[^,;:|]*[,;:|]+[ \t\r]*|[^,;:|]+")
_WORD = re.compile(rb"\s*\S+\s*")
_LONG_CHARS = 120
_SAMPLED, _SHARE, _FEW = 64, 2000, 20
_NEARBY = 8                        # words among which one ends a piece
_WHOLE_WORDS = 2 * _NEARBY - 1     # of a sentence or clause that need not be divided


def _divide(clause: bytes) -> list[bytes]:
    """Parts of a long clause; of any ``_NEARBY`` words in a row, the one with the least hash ends a part."""
    found = _WORD.findall(clause)
    if len(found) <= _WHOLE_WORDS:
        return [clause]
    order = [(xxhash.xxh3_64_intdigest(w.strip().lower()), -k) for k, w in enumerate(found)]
    ends = sorted({1 - min(order[k:k + _NEARBY])[1] for k in range(len(order) - _NEARBY + 1)} | {len(found)})
    return [b"".join(found[start:end]) for start, end in zip([0, *ends], ends, strict=False)]


def sentences(text: bytes | None) -> list[bytes]:
    """Pieces of the text that each end with a sentence or line; joined they are the text.

    Long sentences are divided into clauses and long clauses between words, so
    that a repeated passage which begins or ends within one is still covered
    almost whole.
    """
    out = []
    for piece in _SENTENCE.findall(text or b""):
        if len(piece) > _LONG_CHARS or len(piece) > 2 * _WHOLE_WORDS and len(piece.split()) > _WHOLE_WORDS:
            for clause in _CLAUSE.findall(piece):
                out += _divide(clause) if len(clause) > 2 * _WHOLE_WORDS else [clause]
        else:
            out.append(piece)
    return out


def spans(pieces: list[bytes], min_words: int, long_words: int) -> list[tuple[int, int, int]]:
    """``(hash, first, last)`` of the span that begins at each sentence, sentences by index.

    Case, white space and pieces without words do not count.
    """
    split = [p.lower().split() for p in pieces]
    places = [k for k, w in enumerate(split) if w]
    texts = [b" ".join(split[k]) for k in places]
    sizes = [len(split[k]) for k in places]
    out = [(xxhash.xxh3_64_intdigest(t), k, k) for t, k, n in zip(texts, places, sizes, strict=True) if n >= long_words]
    end, total = 0, 0
    for start, place in enumerate(places):
        while end < len(places) and (total < min_words or end - start < 2):
            total += sizes[end]
            end += 1
        if total < min_words or end - start < 2:
            break
        out.append((xxhash.xxh3_64_intdigest(b"\n".join(texts[start:end])), place, places[end - 1]))
        total -= sizes[start]
    return out


def _span_rows(min_words: int, long_words: int):
    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            docs, found = [], []
            for doc, text in zip(batch.column(0).to_pylist(), binary(batch.column(1)), strict=True):
                new = spans(sentences(text), min_words, long_words)
                docs.append(np.full(len(new), doc, np.int64))
                found += new
            table = np.array(found, np.uint64).reshape(-1, 3)
            return pa.RecordBatch.from_arrays(
                [pa.array(table[:, 0].view(np.int64) if len(table) else np.array([], np.int64)),
                 pa.array(np.concatenate(docs)), pa.array(table[:, 1].astype(np.int32)),
                 pa.array(table[:, 2].astype(np.int32))], ["span", "doc_id", "first", "last"])
        return work
    return by_batch(make)


def _without(text_at: int, spans_at: int, names: list[str]):
    """Rebuild the texts without their repeated spans; the span column becomes two counts."""
    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts, counts, gone = [], [], []
            for text, repeated in zip(binary(batch.column(text_at)), batch.column(spans_at).to_pylist(), strict=True):
                pieces = sentences(text)
                drop = {k for s in repeated or () for k in range(s["first"], s["last"] + 1)}
                texts.append(b"".join(p for k, p in enumerate(pieces) if k not in drop) if drop else text)
                counts.append(len(pieces))
                gone.append(len(drop))
            columns = [c for k, c in enumerate(batch.columns) if k != spans_at]
            columns[text_at] = pa.array(texts, pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(gone, pa.int64())], names)
        return work
    return by_batch(make)


def _later_spans(found: DataFrame) -> DataFrame:
    """All occurrences of a span but the first.

    Spans meet in one shuffle.  The few that hold over 1 in ``_SHARE`` of all
    rows would each fill a task; their first places are found apart and sent to
    all tasks.  A sample tells which they are, and either way is exact.
    """
    place, sample = F.struct("doc_id", "first"), F.pmod(F.xxhash64("doc_id", "first"), F.lit(_SAMPLED)) == 0
    many = max(_FEW, found.count() // (_SAMPLED * _SHARE))
    common = [r["span"] for r in found.where(sample).groupBy("span").count().where(F.col("count") > many).collect()]  # _SHARE at most
    firsts = found.where(F.col("span").isin(common)).groupBy("span").agg(F.min(place).alias("kept"))
    marked = (found.join(F.broadcast(firsts), "span", "left")
              .withColumn("later", F.when(F.col("kept").isNotNull(), place != F.col("kept"))).drop("kept"))
    same = Window.partitionBy("span", F.when(F.col("later").isNotNull(), F.xxhash64("doc_id", "first")))
    return (marked.withColumn("later", F.coalesce("later", place != F.min(place).over(same)))
            .where("later").select("doc_id", "first", "last"))


def _free(name: str, columns: list[str]) -> str:
    """A name like ``name`` that no column has."""
    while name in {c.lower() for c in columns}:
        name += "_"
    return name


def remove_repeats(docs: DataFrame, min_words: int = 20, long_words: int = 50) -> DataFrame:
    """The documents with repeated passages cut out of ``text``.

    ``docs`` has ``doc_id`` (unique) and ``text``.  All columns stay;
    ``n_sentences`` and ``removed_sentences`` are added and replace columns of
    these names.  A null text stays null; a text without ``doc_id`` stays whole.  A text whose every sentence repeats
    earlier ones becomes empty; its row stays.
    """
    docs = docs.drop("n_sentences", "removed_sentences")
    found = materialize(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                        .mapInArrow(_span_rows(min_words, long_words), "span long, doc_id long, first int, last int"))
    doc, gone = _free("_doc", docs.columns), _free("_spans", docs.columns)
    later = (_later_spans(found).groupBy(F.col("doc_id").alias(doc))
             .agg(F.collect_set(F.struct("first", "last")).alias(gone)))
    rows = docs.join(later, F.col("doc_id") == F.col(doc), "left").drop(doc)
    rows = rows.withColumn("text", F.col("text").cast("string"))
    kept = [f for f in rows.schema.fields if f.name != gone]
    schema = StructType([*kept, StructField("n_sentences", LongType()), StructField("removed_sentences", LongType())])
    return rows.mapInArrow(
        _without(rows.columns.index("text"), rows.columns.index(gone), schema.names), schema)


def documents_without_repeats(spark, folder: str) -> DataFrame:
    """Text of every one of ``documents`` without passages that an earlier place already has."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "text", "n_sentences", "removed_sentences")
