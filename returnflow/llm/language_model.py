"""Score texts with a class-based bigram model.

Words belong to classes, and a word's probability is that of its class after
the class before, times that of the word in its class.  Exchange clustering
finds the classes: a word moves to the class that raises the likelihood of the
training text most.

The thousand most frequent words shape the classes and move one at a time, on
the driver.  Every other word that occurs ``_FLOOR`` times or more then gets a
class of its own from the counts of the classes before and after it, which Spark
sums over all training texts.  Such a word is small against a class, so all of
them move at once.  Rarer words, and those never seen, take the class of their ending.

Classes are kept in a table of 2**24 places, 16 MB for every corpus.  Two words
that meet in a place share a class, but each keeps its own count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnflow.llm.text import binary, by_batch, hash_words, mix
from returnflow.session import materialize

_SEED_WORDS = 1_000
_FLOOR = 5
_CLASSES = 48                  # fewer than 64, so that a class takes six bits
_SWEEPS = 2
_HELD_WORDS = 4_000_000        # tokens that a task gathers before it counts them
_COMMON = 1_000_000            # a word of one token in so many is common; so there are no more such words than that
_FIXED = 128                   # marks a place in the table that holds one of the most frequent words

_BLANK = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_MARK = np.isin(np.arange(256), list(b".,;:!?"))
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def word_keys(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words of the texts, and the number of words of each text.

    The low 8 bits of a key stand for the word's last three letters before any
    punctuation, the others are a hash of the whole word.
    """
    hashes = hash_words(texts)
    data = np.frombuffer(b" ".join([*(t or b"" for t in texts), b""]), np.uint8)
    edges = np.flatnonzero(np.diff(_BLANK[data], prepend=True))
    starts, last = edges[::2], edges[1::2] - 1
    for _ in range(2):
        last = last - (_MARK[data[last]] & (last > starts))
    ending = np.zeros(len(starts), np.uint64)
    for back in range(3):
        ending = ending * np.uint64(256) + np.where(last - back >= starts, _LOWER[data[last - back]], np.uint64(0))
    keys = np.concatenate([np.zeros(0, np.uint64), *hashes])
    return keys & ~np.uint64(255) | mix(mix(ending)) >> np.uint64(56), np.array([len(h) for h in hashes], np.int64)


def _chain(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all texts in one row with a 0 around each text, and the place of each value."""
    places = np.arange(len(values)) + 1 + np.repeat(np.arange(len(lengths)), lengths)
    row = np.zeros(len(values) + len(lengths) + 1, np.int64)
    row[places] = values
    return row, places


def exchange_classes(bigrams: np.ndarray, classes: int = _CLASSES, sweeps: int = 6) -> np.ndarray:
    """Class of every unit, from the matrix of unit bigram counts.

    Starts from classes of about equal frequency and moves units while the
    likelihood rises.  Class 0 holds only unit 0, the end of a text.
    """
    def h(x):
        return x * np.log(np.maximum(x, 1e-12))

    n = len(bigrams)
    total = bigrams.sum(axis=1) + bigrams.sum(axis=0)
    order = np.argsort(-total, kind="stable")
    order = order[order != 0]
    of = np.zeros(n, np.int64)
    of[order] = 1 + np.arange(n - 1) % (classes - 1)
    member = np.eye(classes)[of]
    after, before = bigrams @ member, bigrams.T @ member       # counts of each unit with each class
    counts = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for unit in order:
            if not total[unit]:
                continue
            old, out, into, own = of[unit], after[unit], before[unit], bigrams[unit, unit]
            # Take the unit out of its class, then find the class that gains most by it.
            counts[old] -= out
            counts[:, old] -= into
            counts[old, old] += own
            out, into = out.copy(), into.copy()
            out[old] -= own
            into[old] -= own
            rows, columns = counts.sum(axis=1), counts.sum(axis=0)
            left = out.sum() + own, into.sum() + own
            gain = (h(counts + out) - h(counts)).sum(axis=1) + (h(counts + into[:, None]) - h(counts)).sum(axis=0)
            diagonal = np.diag(counts)
            gain += h(diagonal + out + into + own) - h(diagonal + out) - h(diagonal + into) + h(diagonal)
            gain -= h(rows + left[0]) - h(rows) + h(columns + left[1]) - h(columns)
            gain[0] = -np.inf
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            counts[new] += out
            counts[:, new] += into
            counts[new, new] += own
            if new != old:
                moved += 1
                of[unit] = new
                after[:, old] -= bigrams[:, unit]
                after[:, new] += bigrams[:, unit]
                before[:, old] -= bigrams[unit]
                before[:, new] += bigrams[unit]
        if not moved:
            break
    return of


class Classes:
    """The class of every possible word."""

    def __init__(self, table: np.ndarray, by_ending: np.ndarray):
        self.table, self.by_ending = table, by_ending

    def of(self, keys: np.ndarray) -> np.ndarray:
        own = self.table[keys >> np.uint64(40)] & 63
        return np.where(own, own, self.by_ending[keys & np.uint64(255)])


def _counted(make_values, columns: list[str]):
    """Count the values that ``make_values`` finds in a task's texts, in parts of bounded size."""
    def run(batches):
        held, size = [], 0

        def flush():
            found, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], columns)

        for batch in batches:
            held.append(make_values(*word_keys(binary(batch.column(0)))))
            size += len(held[-1])
            if size > _HELD_WORDS:
                yield flush()
                size = 0
        if held:
            yield flush()
    return run


def _bigrams(texts: DataFrame, number, size: int) -> np.ndarray:
    """Matrix of how often each number follows each other one; ``number`` gives those of words, below ``size``."""
    shared = texts.sparkSession.sparkContext.broadcast(number)

    def count(batches):
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            keys, lengths = word_keys(binary(batch.column(0)))
            row, _ = _chain(shared.value.of(keys), lengths)
            total += np.bincount(row[:-1] * size + row[1:], minlength=size * size)
            total[0] -= not len(lengths)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])

    rows = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(size * size)
    matrix[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return matrix.reshape(size, size)


class _Seeds:
    """Units that shape the classes: the end of a text, the most frequent words, and endings."""

    def __init__(self, frequent: np.ndarray):
        self.frequent = np.sort(frequent)
        self.size = 1 + len(frequent) + 256

    def of(self, keys: np.ndarray) -> np.ndarray:
        ending = 1 + len(self.frequent) + (keys & np.uint64(255)).astype(np.int64)
        if not len(self.frequent):
            return ending
        at = np.minimum(np.searchsorted(self.frequent, keys), len(self.frequent) - 1)
        return np.where(self.frequent[at] == keys, 1 + at, ending)


def _gather_neighbours(shared):
    """Classes before and after each word that is not fixed, as one row for 4096 places of the table.

    An entry has 32 bits: 12 for the place, 6 for each class and 8 for how often it occurs.
    """
    def values(keys, lengths):
        classes = shared.value
        row, places = _chain(classes.of(keys), lengths)
        free = classes.table[keys >> np.uint64(40)] < _FIXED
        places = places[free]
        around = (row[places - 1] << 6 | row[places + 1]).astype(np.uint64)
        return keys[free] >> np.uint64(40) << np.uint64(12) | around

    def run(batches):
        for part in _counted(values, ["value", "n"])(batches):
            value, n = (c.to_numpy() for c in part.columns)
            repeats = -(-n // 255)
            last = np.cumsum(repeats) - 1
            value, entry = np.repeat(value, repeats), np.full(repeats.sum(), 255)
            entry[last] = n - 255 * (repeats - 1)
            entry = ((value & 0xFFFFFF) << 8 | entry).astype(np.uint32)
            bounds = np.searchsorted(value >> 24, np.arange(4097)).astype(np.int32) * 4
            packed = pa.Array.from_buffers(pa.binary(), 4096, [None, pa.py_buffer(bounds), pa.py_buffer(entry)])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(4096, dtype=np.int32)), packed], ["block", "entries"])
    return run


def _place_words(counts: np.ndarray):
    """Best class for each place of a block, given the counts of class bigrams; 0 below the floor."""
    after = np.log(counts + 0.5)
    size = np.log(counts.sum(axis=0) + 1) + np.log(counts.sum(axis=1) + 1)

    def run(batches):
        found = {}
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                entry = np.frombuffer(packed.as_buffer(), np.uint32).astype(np.int64)
                if block not in found:
                    found[block] = np.zeros((2, 4096 * 64))
                place, n = entry >> 20 << 6, (entry & 255).astype(float)
                np.add.at(found[block][0], place | entry >> 14 & 63, n)
                np.add.at(found[block][1], place | entry >> 8 & 63, n)
        for block, sums in found.items():
            before, behind = sums.reshape(2, 4096, 64)[:, :, :len(counts)]
            total = before.sum(axis=1)
            gain = before @ after + behind @ after.T - total[:, None] * size
            gain[:, 0] = -np.inf
            best = np.where(total >= _FLOOR, np.argmax(gain, axis=1), 0).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([best.tobytes()])],
                                             ["block", "classes"])
    return run


def learn_classes(texts: DataFrame, frequent: np.ndarray) -> tuple[Classes, np.ndarray]:
    """Classes of all words, and the counts of their bigrams in ``texts`` (one column).

    ``frequent`` has the keys of the words that shape the classes.
    """
    spark = texts.sparkSession
    seeds = _Seeds(frequent)
    bigrams = _bigrams(texts, seeds, seeds.size)
    of = exchange_classes(bigrams)
    member = np.eye(_CLASSES)[of]
    counts = member.T @ bigrams @ member
    table = np.zeros(1 << 24, np.uint8)
    fixed = seeds.frequent >> np.uint64(40)
    table[fixed] = of[1:1 + len(fixed)] + _FIXED
    classes = Classes(table, of[1 + len(fixed):])
    # A task holds two numbers for each place and class of its blocks, 4 MB a block.
    tasks = max(128, int(spark.conf.get("spark.sql.shuffle.partitions")))
    for _ in range(_SWEEPS):
        shared = spark.sparkContext.broadcast(classes)
        placed = (texts.mapInArrow(_gather_neighbours(shared), "block int, entries binary")
                  .repartition(tasks, "block").mapInArrow(_place_words(counts), "block int, classes binary")).toArrow()
        table = table * (table >= _FIXED)
        for block, found in zip(placed["block"].to_pylist(), placed["classes"].to_pylist(), strict=True):
            part = table[block * 4096:(block + 1) * 4096]
            part[:] = np.where(part, part, np.frombuffer(found, np.uint8))
        classes = Classes(table, classes.by_ending)
        counts = _bigrams(texts, classes, _CLASSES)
    return classes, counts


class ClassModel:
    """Log10 probabilities of everything but a rare word's own count, which joins later."""

    def __init__(self, classes: Classes, counts: np.ndarray, distinct: np.ndarray, common: np.ndarray, n: np.ndarray):
        smoothed = counts + 0.5
        self.classes = classes
        self.transition = np.log10(smoothed / smoothed.sum(axis=1, keepdims=True))
        # A word in its class: (count + 1) / (tokens of the class + its distinct words + 1 for all unseen ones).
        self.in_class = np.log10(counts.sum(axis=0) + distinct + 1)
        self.in_class[0] = 0       # holds only the end of a text
        self.common, self.own = common, np.log10(n + 1.0)


def _score_texts(shared):
    """Per text what classes and common words give, and the words whose counts are still to join."""
    def make():
        model = shared.value

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys, lengths = word_keys(binary(batch.column(1)))
            texts = len(lengths)
            row, _ = _chain(model.classes.of(keys), lengths)
            steps = model.transition[row[:-1], row[1:]] - model.in_class[row[1:]]
            classes = np.bincount(np.repeat(np.arange(texts), lengths + 1), steps, texts)
            text = np.repeat(np.arange(texts), lengths)
            if len(model.common):
                at = np.minimum(np.searchsorted(model.common, keys), len(model.common) - 1)
                known = model.common[at] == keys
            else:
                at, known = np.zeros(0, np.int64), np.zeros(len(keys), bool)
            own = np.bincount(text[known], model.own[at[known]] if known.any() else None, texts).astype(float)
            rare = np.concatenate([[0], np.cumsum(np.bincount(text[~known], minlength=texts))]).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths + 1), pa.array(np.bincount(text[known], minlength=texts)),
                 pa.array(classes), pa.array(own),
                 pa.ListArray.from_arrays(pa.array(rare), pa.array(keys[~known].view(np.int64)))],
                ["doc_id", "n_tokens", "n_common", "classes", "common", "rare"])
        return work
    return by_batch(make)


def _class_sizes(counts: DataFrame, classes: Classes) -> np.ndarray:
    """Distinct words of each class."""
    shared = counts.sparkSession.sparkContext.broadcast(classes)

    def run(batches):
        found = np.zeros(_CLASSES, np.int64)
        for batch in batches:
            found += np.bincount(shared.value.of(batch.column(0).to_numpy().view(np.uint64)), minlength=_CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_CLASSES)), pa.array(found)], ["class", "n"])

    sizes = np.zeros(_CLASSES)
    for row in counts.select("word").mapInArrow(run, "class long, n long").groupBy("class").agg(F.sum("n")).collect():
        sizes[row[0]] = row[1]
    return sizes


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under the class model and under single words.

    ``docs`` has ``doc_id`` (unique) and ``text``; a null text is an empty one
    and still has its end as a token.  ``training`` says which rows to learn
    from.  Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        training.alias("training"))
    learned = texts.where("training").select("text")
    counts = materialize(learned.mapInArrow(_counted(lambda keys, lengths: keys, ["word", "n"]), "word long, n long")
                         .groupBy("word").agg(F.sum("n").alias("n")))
    ends = learned.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)

    def common(n="n"):
        return F.col(n) * _COMMON >= total

    top = counts.where(common()).toArrow()
    keys, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    classes, bigrams = learn_classes(learned, keys[np.argsort(-n, kind="stable")[:_SEED_WORDS]])
    model = ClassModel(classes, bigrams, _class_sizes(counts, classes), keys, n)

    scored = materialize(texts.select("doc_id", "text").mapInArrow(
        _score_texts(spark.sparkContext.broadcast(model)),
        "doc_id long, n_tokens long, n_common long, classes double, common double, rare array<long>"))
    rare = (scored.select("doc_id", F.explode("rare").alias("word")).join(counts.where(~common()), "word")
            .groupBy("doc_id").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_score"), F.count("*").alias("n_rare")))
    words = F.col("common") + F.coalesce("rare_score", F.lit(0.0))
    known = F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)
    return scored.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", known.cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (words + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("classes") + words).alias("score"))


def document_likelihoods(spark, folder: str, folds: int = 7, fold: int = 2) -> DataFrame:
    """Log10 probability of each of ``documents``, learned from those outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def held_out():
        return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold

    return score_texts(docs, ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
