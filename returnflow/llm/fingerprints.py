"""Document fingerprints that keep every shingle hash below a fixed threshold.

A text's sketch is the set of its shingle hashes in the lowest ``1 / scale``
of the hash range.  The threshold is the same for every text, so the sketch of
two texts together is the union of their sketches, and the part of the
smaller sketch that the larger one holds estimates containment even between a
paragraph and a book.  A text without any hash below the threshold keeps its
smallest one.  Everything is built from DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from returnflow.session import materialize

_IDS = 1024


def sketch(text: Column, width: int = 5, scale: int = 8) -> Column:
    """Sorted hashes that stand for a text; empty for a text without words."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashed(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0))),
                           lambda k: F.xxhash64(*(F.get(w, k + j) for j in range(width))))

    below = F.lit(-(1 << 63) + (1 << 64) // scale)
    # The one-element array gives the split words and their hashes a name, so that they are made once.
    hashes = F.flatten(F.transform(F.array(words), hashed))
    kept = F.flatten(F.transform(F.array(hashes), lambda h: F.when(
        F.exists(h, lambda x: x < below), F.array_distinct(F.filter(h, lambda x: x < below)))
        .otherwise(F.array(F.array_min(h)))))
    return F.when(F.trim(F.translate(text, "\t\n\x0b\f\r", "     ")) == "", F.array().cast("array<bigint>")) \
        .otherwise(F.array_sort(kept))


def containment(a: Column, b: Column) -> Column:
    """Share of the smaller sketch that the other holds; two empty texts are alike."""
    least = F.least(F.size(a), F.size(b))
    return (F.when(least > 0, F.size(F.array_intersect(a, b)) / least)
            .otherwise((F.size(a) == F.size(b)).cast("double")))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the document with the next smaller id; the smallest id gets the largest's.

    Ids are unique, so a range of ids bounds the rows of a window.  The first
    document of each range also visits the range before it, where it is the
    one that follows the last.
    """
    docs = docs.withColumn("_range", F.floor(F.col("doc_id") / _IDS))
    order = Window.orderBy(F.col("_range").desc())
    firsts = materialize(docs.groupBy("_range").agg(F.max("doc_id").alias("_first"))).select(
        "_first", F.coalesce(F.lag("_range").over(order), F.min("_range").over(Window.partitionBy())).alias("_visits"))
    rows = (docs.join(firsts, F.col("doc_id") == F.col("_first"), "left")
            .withColumn("_place", F.explode(F.when(F.col("_first").isNull(), F.array(F.struct(
                F.col("_range").alias("range"), F.lit(False).alias("guest"))))
                .otherwise(F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")),
                                   F.struct(F.col("_visits").alias("range"), F.lit(True).alias("guest")))))))
    place = Window.partitionBy("_place.range").orderBy("_place.guest", F.col("doc_id").desc())
    return (rows.withColumns({f"next_{c}": F.lead(c).over(place) for c in columns})
            .where(~F.col("_place.guest")).drop("_range", "_first", "_visits", "_place"))


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, F.hex), " ")


def fingerprint_edits(docs: DataFrame, width: int = 5, scale: int = 8) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike they are.

    ``docs`` has ``doc_id`` (unique) and ``text`` (null counts as empty); other
    columns are ignored.  The edited version keeps the first half of the text
    and ends with as many characters from the start of the next document, in
    descending order of id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("own", sketch(F.col("text"), width, scale))
    rows = with_next(texts, ["text", "own"]).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half)))
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "next_own",
                       sketch(F.col("edited"), width, scale).alias("changed"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        containment(F.col("own"), F.col("changed")).alias("near_edited"),
        containment(F.col("own"), F.col("next_own")).alias("near_next"))


def fingerprint_documents(spark, folder: str) -> DataFrame:
    """Fingerprints of ``documents`` and how they change under an edit."""
    return fingerprint_edits(spark.read.parquet(f"{folder}/documents.parquet"))
