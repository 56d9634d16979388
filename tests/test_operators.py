"""Skew-safe operators against brute-force Python on small built inputs.

Inputs include one hot group holding most rows, a NULL group and singletons.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict

from returnflow.operators.graph import connected_components
from returnflow.operators.sampling import stratified_sample
from returnflow.plans.clusters import one_edit_links


def _values():
    rng = random.Random(3)
    rows = [("hot", round(rng.lognormvariate(10, 2), 2)) for _ in range(3000)]
    rows += [("warm", float(rng.randint(-50, 50))) for _ in range(301)]
    rows += [(None, float(rng.randint(0, 9))) for _ in range(40)]
    rows += [("one", 5.0), ("two", 1.0), ("two", 2.0), ("ties", 7.0), ("ties", 7.0), ("ties", 7.0)]
    rows += [("hot", None), ("empty", None)]
    return rows


def _lower(vals, q):
    v = sorted(vals)
    return v[max(1, math.ceil(q * len(v))) - 1]


def test_stratified_sample_is_exact(spark):
    rows = [(g, i) for i, (g, _) in enumerate(_values())]
    df = spark.createDataFrame(rows, "g string, id long")
    sample = stratified_sample(df, ["g"], 0.01, seed=5).collect()
    sizes = defaultdict(int)
    for g, _ in rows:
        sizes[g] += 1
    drawn = defaultdict(list)
    for r in sample:
        drawn[r.g].append(r.id)
        assert r.stratum_rows == sizes[r.g]
    assert {g: len(v) for g, v in drawn.items()} == {g: math.ceil(n / 100) for g, n in sizes.items()}
    valid = {(g, i) for i, (g, _) in enumerate(rows)}
    assert all((r.g, r.id) in valid for r in sample)
    assert len({r.id for r in sample}) == len(sample)
    again = sorted(r.id for r in stratified_sample(df, ["g"], 0.01, seed=5).collect())
    assert again == sorted(r.id for r in sample)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for n in nodes:
        comps[find(n)].append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_connected_components_matches_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(0, 60)]          # a long chain
    edges += [("n100", f"n{i:03d}") for i in range(101, 140)]              # a star
    edges += [(rng.choice(nodes[140:]), rng.choice(nodes[140:])) for _ in range(30)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "id string"),
                               spark.createDataFrame(edges, "a string, b string"))
    assert {r.id: r.component for r in got.collect()} == _union_find(nodes, edges)


def _edit_distance_le1(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    s, t = (a, b) if len(a) < len(b) else (b, a)
    return any(t[:i] + t[i + 1:] == s for i in range(len(t)))


def test_one_edit_links_give_brute_force_components(spark):
    words = ["north", "nort", "norht", "north east", "northeast", "south", "sough", "sout",
             "mbasi", "mbassi", "a", "b", "ab", "", "x y", "xy", "amboru", "amború", "ambor"]
    nodes = spark.createDataFrame([("s", w) for w in words], "scope string, key string")
    links = [(r.a, r.b) for r in one_edit_links(nodes).collect()]
    assert all(_edit_distance_le1(a, b) for a, b in links)
    brute = [(a, b) for a in words for b in words if a < b and _edit_distance_le1(a, b)]
    assert _union_find(words, links) == _union_find(words, brute)


def _robust_python(vals, width=5):
    kept = sorted(vals)
    n0, it = len(kept), 0
    while True:
        it += 1
        m = _lower(kept, 0.5)
        d = _lower([abs(v - m) for v in kept], 0.5)
        dropped = [v for v in kept if d > 0 and abs(v - m) > width * d]
        if d == 0 or not dropped:
            return it, m - width * d, m + width * d, len(kept), n0 - len(kept)
        kept = [v for v in kept if not (abs(v - m) > width * d)]


def test_sample_counts_equal_rows_one_by_one(spark):
    from returnflow.operators.sampling import stratified_sample

    rows = spark.createDataFrame([("a", 1)] * 50 + [("b", k) for k in range(250)], "filer string, v int")
    drawn = stratified_sample(rows, ["filer"], 0.01).groupBy("filer").count().collect()
    assert {r["filer"]: r["count"] for r in drawn} == {"a": 1, "b": 3}
