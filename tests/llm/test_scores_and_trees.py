"""Quality scores, ranked search and conversation trees on small inputs made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from returnflow.llm import prefix_tree, quality, search
from tests.llm.test_corpus_operators import TEXTS, prose

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with extra columns whose names clash with those the operators use."""
    rows = [(3 * k, t, k, "x", k, "y") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n int, terms string, score int, measures string").repartition(3)


def junk(seed: int) -> str:
    """Bad texts of several kinds."""
    text, draw = prose(seed, 60 + seed % 90), random.Random(seed)
    return [" ".join(w + draw.choice(["###", "$$$", "%%%"]) for w in text.split()), text.upper() + "!!!",
            " ".join(text.split()[:4] * 20), text.replace(" ", " | ")][seed % 4]


def test_quality_is_learned_from_labels(spark):
    rows = [(k, junk(k) if k % 5 == 0 else prose(k, 20 + k % 200), int(k % 5 > 0)) for k in range(900)]
    texts = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q, k) for k, _, q in rows if k < 600] + [(0, 0, 1), (5, None, 1), (99_999, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    measured = quality.measure_texts(texts)
    model = quality.learn(measured, labels)
    found = {r["doc_id"]: r["score"] for r in quality.score_quality(measured, model).collect()}
    assert len(found) == 900 and all(0 <= s <= 1 for s in found.values())
    wrong = [k for k, _, q in rows if k >= 600 and (found[k] >= 0.3) != bool(q)]
    assert len(wrong) <= 6


def test_quality_of_odd_texts(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = quality.learn(quality.measure_texts(docs), labels)
    assert {r["score"] for r in quality.score_quality(quality.measure_texts(docs), model).collect()} == {0.5}
    only = quality.learn(quality.measure_texts(docs), docs.select("doc_id", F.lit(1).alias("quality")))
    assert quality.score_quality(quality.measure_texts(docs), only).where("score > 0.9").count() == len(TEXTS)
    assert quality.score_quality(quality.measure_texts(docs.where("false")), only).count() == 0
    measured = {r["doc_id"]: r["measures"] for r in quality.measure_texts(docs).collect()}
    assert measured[0] == measured[3] == [0.0] * len(quality.MEASURES)
    assert measured[27] == measured[30] and all(map(math.isfinite, (v for m in measured.values() for v in m)))


def test_pairs_of_measures_are_learned():
    """Neither measure alone tells the labels apart."""
    draw = np.random.default_rng(1)
    rows = draw.random((3000, len(quality.MEASURES)))
    labels = (rows[:, 2] > 0.5) ^ (rows[:, 7] > 0.5)
    model = quality.fit(rows[:2000], labels[:2000])
    assert (2, 7) in model.pairs
    assert np.mean((model.score(rows[2000:]) > 0.5) == labels[2000:]) > 0.93


def terms(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def ranked(texts: dict, items: dict, k: int) -> list:
    held = {d: terms(t) for d, t in texts.items()}
    n = {d: c.total() for d, c in held.items()}
    count, total = sum(v > 0 for v in n.values()), sum(n.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for d, own in held.items():
            m = 75 + 25 * n[d] * count // max(total, 1)
            score = sum(q * math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * own[t] // (1000 * own[t] + 12 * m)) for t, q in terms(text).items() if t in own)
            if score > 0:
                scores.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize(("k", "block", "part"), [(3, 1 << 20, 1 << 20), (20, 40, 1 << 20), (1, 300, 50)])
def test_search_equals_brute_force(spark, docs, k, block, part):
    items = {1: prose(1, 40), 2: "Ba ba DE, ba-x ähnlich 日本", 3: None, 4: "nothing-known-here", 5: prose(2, 900), None: "One a"}
    bench = spark.createDataFrame([(i, t, 0) for i, t in items.items()], "item_id int, text string, rank int")
    more = docs.unionByName(docs.where("doc_id = 27").withColumn("doc_id", F.lit(None).cast("long")))
    found = search.search(more, bench, k, query_bytes=part, block_postings=block).collect()
    assert sorted(map(tuple, found), key=str) == ranked({3 * i: t for i, t in enumerate(TEXTS)}, items, k)


def test_search_without_texts_or_items(spark, docs):
    bench = spark.createDataFrame([(1, "ba de")], "item_id int, text string")
    assert search.search(docs.where("false"), bench).count() == 0
    assert search.search(docs, bench.where("false")).columns == ["item_id", "rank", "doc_id", "score"]
    assert search.search(docs, bench.where("false")).count() == 0


def tree_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list:
    members: dict = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in below if m)]
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), len(children), len(leaves),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else ""))
    return sorted(out)


def grown(spark, conversations: dict[int, list[tuple[str | None, str | None]]], extra=()) -> list:
    rows = [(c, None if d == 0 else d, r, t, 7) for c, turns in conversations.items() for d, (r, t) in enumerate(turns)]
    turns = prefix_tree.number_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")
                                     .repartition(5))
    everyone = spark.createDataFrame([(c,) for c in [*conversations, *extra]], "conv_id long")
    tree = prefix_tree.opening_tree(turns, everyone)
    digests = prefix_tree.digest_members(tree.ends)
    return sorted(map(tuple, tree.nodes.join(digests, "node", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", F.lit(-1)), "n_convs", "n_children", "n_leaves", "saved_chars",
        F.coalesce("digest", F.lit(""))).collect()))


def test_tree_equals_brute_force(spark, monkeypatch):
    draw = random.Random(4)
    made = {k: [(draw.choice("us"), draw.choice(["a", "bb", "", "äöü"])) for _ in range(draw.randint(1, 7))] for k in range(120)}
    made |= {200 + k: [("u", "same"), ("s", "same")] for k in range(150)}
    long = [("u", str(k)) for k in range(45)]
    made |= {500: long, 501: long[:30] + [("s", "x")] * 9, 502: long[:44]}
    assert grown(spark, made, extra=[900, -5, 900]) == tree_by_hand(made | {900: [], -5: []})
    monkeypatch.setattr(prefix_tree, "_BLOCK", 4)
    assert grown(spark, made, extra=[900, -5]) == tree_by_hand(made | {900: [], -5: []})


def test_turn_order_and_nulls(spark):
    rows = [(1, 2, "b", "x"), (1, 2, "a", "y"), (1, None, None, None), (1, 1, "a", "y"), (1, 1, "a", "y"), (2, 5, "", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    numbered = prefix_tree.number_turns(turns).orderBy("conv_id", "place").collect()
    assert [(r["conv_id"], r["place"], r["n_chars"]) for r in numbered] == [
        (1, 1, 0), (1, 2, 1), (1, 3, 1), (1, 4, 1), (1, 5, 1), (2, 1, 0)]
    assert numbered[0]["said"] == numbered[5]["said"] and numbered[1]["said"] == numbered[2]["said"] == numbered[3]["said"]
    empty = prefix_tree.opening_tree(prefix_tree.number_turns(turns.where("false")))
    assert empty.nodes.count() == 0 and empty.ends.count() == 0
