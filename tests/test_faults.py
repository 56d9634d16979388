"""Faults that occur together, against a count of all subsets; rows are made up for the test."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from returnflow.plans.faults import SCHEMA, frequent_together


def test_sets_equal_a_count_of_all_subsets(spark):
    draw = Random(3)
    rows = [(f"d{k % 2}", draw.sample("ABCDEFG", draw.randint(1, 4))) for k in range(700)] + [("small", ["A", "B"])]
    counts, totals = Counter(), Counter(d for d, _ in rows)
    for dataset, items in rows:
        counts.update((dataset, found) for n in range(1, 5) for found in combinations(sorted(items), n))
    expected = {}
    for (dataset, items), n in counts.items():
        if len(items) > 1 and 25 * n >= totals[dataset]:
            lift = n / totals[dataset]
            for item in items:
                lift /= counts[dataset, (item,)] / totals[dataset]
            expected[dataset, items] = (n, pytest.approx(n / totals[dataset]), pytest.approx(lift))
    found = frequent_together(spark.createDataFrame(rows, "dataset_type string, items array<string>"), 0.04).collect()
    assert {(r.dataset_type, tuple(r["items"])): (r.rows, r.share, r.lift) for r in found} == expected
    assert len(found) == len(expected)


def test_no_rejected_rows(spark):
    assert frequent_together(spark.createDataFrame([], SCHEMA).select("dataset_type", "items"), 0.01).count() == 0
