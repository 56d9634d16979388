"""Quality scores from a generalised additive model with pairwise interactions.

A text is measured once: shares of letters, capitals, digits and symbols, word
and line lengths, and how much it repeats itself.  Each measure is cut into
bins.  Boosting goes round the measures again and again; each time a tree of
at most two levels, grown on that measure alone, adds a little to the
measure's table of bin values.  The pairs of measures that explain most of
what is left get tables of their own in the same way.  A score is the sum of
the bin values of a text, turned into a probability, so every table can be
read and plotted by itself.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnflow.llm.text import binary, by_batch, hash_words, runs
from returnflow.llm.toxicity import held_out
from returnflow.session import materialize

MEASURES = ["words", "letters", "capitals", "digits", "marks", "symbols", "word_length", "line_length",
            "distinct_words", "commonest_word", "doubled_words", "repeated_runs"]
_TEXTS_PER_LABEL = 20_000
_BINS, _PAIR_BINS = 48, 12
_PAIRS = 8
_ROUNDS, _PAIR_ROUNDS = 150, 60
_RATE = 0.1
_LEAST = 2.0            # shrinks the value of a leaf with little evidence
_CHUNK = 1 << 20

# Kinds of bytes: 0 blank, 1 small letter or part of a non-ASCII one, 2 capital, 3 digit, 4 mark, 5 symbol, 6 line end.
_KIND = np.full(256, 5, np.uint8)
_KIND[[0, 9, 11, 12, 13, 32]] = 0
_KIND[10] = 6
_KIND[97:123] = 1
_KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_KIND[list(b".,;:!?'\"()-")] = 4


def _measure(text: bytes | None, hashes: np.ndarray) -> list[float]:
    data = np.frombuffer(text or b"", np.uint8)
    kinds = np.zeros(7)
    for k in range(0, len(data), _CHUNK):
        kinds += np.bincount(_KIND[data[k:k + _CHUNK]], minlength=7)
    _, small, capital, digit, mark, symbol, lines = kinds.tolist()
    visible = small + capital + digit + mark + symbol
    n, size = max(len(hashes), 1), max(visible, 1.0)
    _, counts = np.unique(hashes, return_counts=True)
    triples = runs(hashes, 3)
    return [np.log1p(len(hashes)), (small + capital) / size, capital / max(small + capital, 1.0), digit / size, mark / size,
            symbol / size, visible / n, np.log(n / (lines + 1)), len(counts) / n, counts.max(initial=0) / n,
            np.count_nonzero(hashes[1:] == hashes[:-1]) / n, (len(triples) - len(np.unique(triples))) / max(len(triples), 1)]


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, measures`` of every whole text, in the order of ``MEASURES``; a null text is an empty one."""
    schema = pa.schema([("doc_id", pa.int64()), ("measures", pa.list_(pa.float32()))])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = binary(batch.column(1))
        rows = [_measure(t, h) for t, h in zip(texts, hash_words(texts), strict=True)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float32()))], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(by_batch(lambda: work), "doc_id long, measures array<float>")


def _worth(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + _LEAST)


def _split(g: np.ndarray, h: np.ndarray) -> int:
    """Place of the best cut of a row of bins; 0 for none."""
    if len(g) < 2:
        return 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = _worth(left_g, left_h) + _worth(g.sum() - left_g, h.sum() - left_h) - _worth(g.sum(), h.sum())
    best = int(np.argmax(gain))
    return best + 1 if gain[best] > 1e-9 else 0


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Bin values of a tree of two levels on one measure, from sums of gradients and weights per bin."""
    out = np.zeros(len(g))
    middle = _split(g, h)
    for start, end in ((0, middle), (middle, len(g))):
        cut = start + _split(g[start:end], h[start:end])
        for a, b in ((start, cut), (cut, end)):
            if a < b:
                out[a:b] = g[a:b].sum() / (h[a:b].sum() + _LEAST)
    return out


def _crossed(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and bin values of a tree that cuts the first measure, then each side by the second."""
    best, at = -1.0, 1
    cum_g, cum_h = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    gains = []
    for top_g, top_h in ((cum_g[:-1], cum_h[:-1]), (cum_g[-1] - cum_g[:-1], cum_h[-1] - cum_h[:-1])):
        rest = _worth(top_g[:, -1:] - top_g, top_h[:, -1:] - top_h)
        gains.append((_worth(top_g, top_h) + rest).max(axis=1))
    if len(gains[0]):
        total = gains[0] + gains[1]
        at = int(np.argmax(total)) + 1
        best = float(total[at - 1] - _worth(g.sum(), h.sum()))
    out = np.zeros(g.shape)
    for rows in (slice(0, at), slice(at, None)):
        side_g, side_h = g[rows].sum(0), h[rows].sum(0)
        cut = _split(side_g, side_h)
        for columns in (slice(0, cut), slice(cut, None)):
            out[rows, columns] = side_g[columns].sum() / (side_h[columns].sum() + _LEAST)
    return best, out


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The better of the two orders of cutting a pair of measures."""
    gain, values = _crossed(g, h)
    other, turned = _crossed(g.T, h.T)
    return (gain, values) if gain >= other else (other, turned.T)


class QualityModel:
    """Cut points and one table of bin values per measure and per chosen pair of measures."""

    def __init__(self, base: float, cuts: list[np.ndarray], coarse: list[np.ndarray]):
        self.base, self.cuts, self.coarse = base, cuts, coarse
        self.tables = [np.zeros(len(c) + 1) for c in cuts]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of measures."""
        total = np.full(len(rows), self.base)
        for k, (cuts, table) in enumerate(zip(self.cuts, self.tables, strict=True)):
            total += table[np.searchsorted(cuts, rows[:, k], "right")]
        places = {k: np.searchsorted(self.coarse[k], rows[:, k], "right") for pair in self.pairs for k in pair}
        for (a, b), table in self.pairs.items():
            total += table[places[a], places[b]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _cut_points(values: np.ndarray, bins: int) -> np.ndarray:
    points = np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))
    return points[points > values.min()].astype(np.float32)


def fit(rows: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Learn the tables; with no rows or only one label the score is that label's share."""
    rows, y = np.asarray(rows, np.float32).reshape(-1, len(MEASURES)), np.asarray(labels, float)
    rate = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(rate / (1 - rate)))
    if len(y) == 0 or y.min() == y.max():
        return QualityModel(base, [np.zeros(0, np.float32)] * len(MEASURES), [])
    model = QualityModel(base, [_cut_points(c, _BINS) for c in rows.T], [_cut_points(c, _PAIR_BINS) for c in rows.T])
    total = np.full(len(y), base)

    def slopes(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return np.bincount(places, y - p, size), np.bincount(places, p * (1 - p), size)

    fine = [np.searchsorted(c, v, "right") for c, v in zip(model.cuts, rows.T, strict=True)]
    for _ in range(_ROUNDS):
        for places, table in zip(fine, model.tables, strict=True):
            step = _RATE * _tree(*slopes(places, len(table)))
            table += step
            total += step[places]

    coarse = [np.searchsorted(c, v, "right") for c, v in zip(model.coarse, rows.T, strict=True)]
    shapes = {(a, b): (len(model.coarse[a]) + 1, len(model.coarse[b]) + 1) for a, b in combinations(range(len(MEASURES)), 2)}
    crossed = {(a, b): coarse[a] * shape[1] + coarse[b] for (a, b), shape in shapes.items()}

    def grow(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        g, h = slopes(crossed[pair], shapes[pair][0] * shapes[pair][1])
        return _pair_tree(g.reshape(shapes[pair]), h.reshape(shapes[pair]))

    gains = {pair: grow(pair)[0] for pair in shapes}
    for pair in sorted(gains, key=lambda p: (-gains[p], p))[:_PAIRS]:
        model.pairs[pair] = np.zeros(shapes[pair])
    for _ in range(_PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            step = _RATE * grow(pair)[1]
            table += step
            total += step.ravel()[crossed[pair]]
    return model


def learn(measured: DataFrame, labels: DataFrame, texts_per_label: int = _TEXTS_PER_LABEL) -> QualityModel:
    """Fit on at most ``texts_per_label`` texts of each label, chosen by a hash of their ids.

    ``measured`` comes from :func:`measure_texts`; ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1; rows with another value or none are left out).
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    chosen = None
    for value in (0, 1):
        part = labels.where(F.col("quality") == value).dropDuplicates(["doc_id"]) \
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_label)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (measured.select("doc_id", "measures").join(F.broadcast(chosen), "doc_id")    # two times texts_per_label rows at most
            .toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")]))
    flat = rows["measures"].combine_chunks().flatten() if rows.num_rows else pa.array([], pa.float32())
    return fit(flat.to_numpy(zero_copy_only=False), rows["quality"].to_numpy())


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every measured text, null and empty ones included."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def make():
        own = shared.value

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(MEASURES))
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(own.score(rows), pa.float64())], schema=schema)
        return work

    return measured.select("doc_id", "measures").mapInArrow(by_batch(make), "doc_id long, score double")


def document_quality(spark, folder: str, folds: int = 5, fold: int = 0, threshold: float = 0.3) -> DataFrame:
    """Quality of every one of ``documents``, learned from the labels outside the held-out fold."""
    measured = materialize(measure_texts(spark.read.parquet(f"{folder}/documents.parquet")))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn(measured, labels.where(~held_out(F.col("doc_id"), folds, fold)))
    return score_quality(measured, model).select(
        "doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
