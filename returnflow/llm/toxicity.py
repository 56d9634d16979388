"""Toxicity scores from a string-kernel support vector machine.

The kernel compares two words by the three-letter subsequences they share.
Letters may have others between them, each at a discount, so ``id-iot``,
``idxiot`` and ``idot`` stay close to ``idiot``; punctuation is skipped and
letters spelled out one by one are joined.  A Nyström map on a few landmark
words turns the kernel into a linear machine.

Labels are known per text, not per word, so training looks for the witness:
the word of a toxic text that the machine finds worst stands for it, and the
machine is fitted again.  A text is as toxic as its worst word.  As the
machine is linear in subsequences, landmarks and weights fold into one table
of subsequence weights, and a word costs a few look-ups.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnflow.llm.text import binary, by_batch, words

_SPAN = 7                                  # a subsequence lies within so many letters
_DISCOUNT = 0.6                            # for each letter between its first and last
_PAIRS = list(combinations(range(1, _SPAN), 2))
_LETTERS = 64
_MEMO_WORDS = 300_000
_SPELLED = re.compile(rb"(?<!\S)(?:[a-z] ){2,}[a-z](?!\S)")
_TEXTS_PER_LABEL = 2_000
_LANDMARKS = 128
_AT_ONCE = 10_000

# Codes of bytes: 0 between words, 255 for what is skipped.
_CODES = np.full(256, 255, np.uint8)
_CODES[32] = 0
_CODES[97:123] = np.arange(1, 27)
_CODES[48:58] = np.arange(27, 37)
_CODES[128:] = 37 + np.arange(128) % 27


def tokens(text: str | bytes | None) -> set[bytes]:
    """Distinct lower-cased words; letters spelled out with spaces are one word."""
    if text is None:
        return set()
    text = (text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text).lower()
    return set(words(_SPELLED.sub(lambda m: m[0].replace(b" ", b""), text)))


def _laid_out(items: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all words with room between them, and where each word begins."""
    codes = _CODES[np.frombuffer((b" " * _SPAN).join([*items, b""]), np.uint8)]
    gaps = np.fromiter(map(len, items), np.int64, len(items)) + _SPAN
    starts = np.concatenate([[0], np.cumsum(gaps)[:-1]])
    kept = codes != 255
    return codes[kept], np.concatenate([[0], np.cumsum(kept)])[starts]


def _subsequences(codes: np.ndarray):
    """For each gap pattern: table places of the subsequences at every position, and the discount."""
    codes = np.concatenate([codes, np.zeros(_SPAN, np.uint8)]).astype(np.int32)
    n = len(codes) - _SPAN
    first = codes[:n] * (_LETTERS * _LETTERS)
    for i, j in _PAIRS:
        yield first + codes[i:n + i] * _LETTERS + codes[j:n + j], _DISCOUNT ** (j - 2)


def _lengths(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(np.add.reduceat((codes > 0).astype(np.float32), starts), 1))


def weigh(items: list[bytes], table: np.ndarray) -> np.ndarray:
    """Sum of each word's subsequence weights, scaled by its length."""
    if not items:
        return np.zeros(0, np.float32)
    if len(items) > _AT_ONCE:
        return np.concatenate([weigh(items[k:k + _AT_ONCE], table) for k in range(0, len(items), _AT_ONCE)])
    codes, starts = _laid_out(items)
    total = np.zeros(len(codes), np.float32)
    for places, discount in _subsequences(codes):
        total += np.float32(discount) * table[places]
    return np.add.reduceat(total, starts) / _lengths(codes, starts)


def features(item: bytes) -> np.ndarray:
    """A word's own table; ``weigh(x, features(y))`` is the kernel of two words."""
    table = np.zeros(_LETTERS ** 3, np.float32)
    codes, starts = _laid_out([item])
    for places, discount in _subsequences(codes):
        np.add.at(table, places, np.float32(discount))
    grid = table.reshape(_LETTERS, _LETTERS, _LETTERS)
    grid[0], grid[:, 0], grid[:, :, 0] = 0, 0, 0
    return table / _lengths(codes, starts)[0]


def _fit_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss, by Newton steps on its support vectors."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        support = y * (x @ w) < 1
        s = x[support] * weight[support, None]
        new = np.linalg.solve(s.T @ x[support] + penalty * np.eye(len(w)), s.T @ y[support])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w[:-1], w[-1]


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn decisions into probabilities."""
    design, w = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2),
                               design.T @ (y - p) - 1e-3 * w)
        w += step
    return float(max(w[0], 0.0)), float(w[1])


class ToxicityModel:
    """Subsequence weights and the curve from a text's worst word to a probability."""

    def __init__(self, table: np.ndarray, offset: float, slope: float, base: float):
        self.table, self.offset, self.slope, self.base = table, offset, slope, base
        self._memo: dict[bytes, float] = {}

    def __getstate__(self):
        return self.__dict__ | {"_memo": {}}

    def worst(self, text: str | bytes | None) -> float:
        """Decision of the worst word; that of an empty word for a text without words."""
        found = tokens(text)
        new = [w for w in found if w not in self._memo]
        if len(self._memo) + len(new) > _MEMO_WORDS:
            self._memo.clear()
            new = list(found)
        self._memo.update(zip(new, weigh(new, self.table).tolist(), strict=True))
        return max(map(self._memo.__getitem__, found), default=0.0) + self.offset

    def score(self, text: str | bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.worst(text) + self.base, -30, 30))))


def fit(texts: list[str | bytes | None], toxic: list[int], rounds: int = 3, landmarks: int = _LANDMARKS) -> ToxicityModel:
    """Learn from labelled texts; with only one label the score is that label's share."""
    y = np.array(toxic)
    if not len(y) or y.min() == y.max():
        rate = (y.sum() + 1) / (len(y) + 2)
        return ToxicityModel(np.zeros(_LETTERS ** 3, np.float32), 0.0, 0.0, float(np.log(rate / (1 - rate))))
    one: dict[bytes, bytes] = {}
    bags = [{one.setdefault(w, w) for w in tokens(t)} for t in texts]
    clean = Counter(w for bag, bad in zip(bags, toxic, strict=True) if not bad for w in bag)
    dirty = Counter(w for bag, bad in zip(bags, toxic, strict=True) if bad for w in bag)
    suspects = [sorted(w for w in bag if w not in clean) for bag, bad in zip(bags, toxic, strict=True) if bad]
    witnesses = Counter(max(s, key=lambda w: (dirty[w], w)) for s in suspects if s)
    known = sorted(clean, key=lambda w: (-clean[w], w))
    harmless = known[:1500] + known[1500::max(1, len(known) // 1500)]
    model = None
    for _ in range(rounds):
        bad = sorted(witnesses, key=lambda w: (-witnesses[w], w))
        marks = bad[:landmarks // 2]
        marks += harmless[::max(1, len(harmless) // (landmarks - len(marks)))][:landmarks - len(marks)]
        between = np.stack([weigh(marks, features(m)) for m in marks], axis=1).astype(float)
        values, vectors = np.linalg.eigh((between + between.T) / 2)
        good = values > 1e-4 * values.max()
        root = vectors[:, good] / np.sqrt(values[good])
        items = bad + harmless
        x = np.stack([weigh(items, features(m)) for m in marks], axis=1) @ root
        side = np.array([1.0] * len(bad) + [-1.0] * len(harmless))
        weight = np.array([float(witnesses[w]) for w in bad] + [1.0] * len(harmless))
        w, offset = _fit_machine(x, side, weight)
        table = np.zeros(_LETTERS ** 3, np.float32)
        for value, m in zip(root @ w, marks, strict=True):
            table += np.float32(value) * features(m)
        model = ToxicityModel(table, offset, 1.0, 0.0)
        witnesses = Counter()
        for s in suspects:
            if s:
                witnesses[s[int(np.argmax(weigh(s, table)))]] += 1
        ranked = weigh(known, table)
        harmless = sorted({*harmless, *(known[k] for k in np.argsort(-ranked)[:1000])})
    worst = np.array([model.worst(t) for t in texts])
    model.slope, model.base = _fit_curve(worst, y)
    return model


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def learn(docs: DataFrame, labels: DataFrame, texts_per_label: int = _TEXTS_PER_LABEL) -> ToxicityModel:
    """Fit on at most ``texts_per_label`` texts of each label, chosen by a hash of their ids."""
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = None
    for value in (0, 1):
        part = labels.where(F.col("toxic") == value).dropDuplicates(["doc_id"]) \
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts_per_label)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .join(F.broadcast(chosen), "doc_id").toArrow())  # two times texts_per_label rows at most
    rows = rows.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
    return fit(binary(rows["text"]), rows["toxic"].to_pylist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every whole text; a null or empty text scores like a harmless word."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        own = shared.value
        return lambda batch: pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([own.score(t) for t in binary(batch.column(1))], pa.float64())], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(by_batch(make), "doc_id long, score double")


def document_toxicity(spark, folder: str, folds: int = 4, fold: int = 2, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every one of ``documents``, learned from the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn(docs, labels.where(~held_out(F.col("doc_id"), folds, fold)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
