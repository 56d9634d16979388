"""Estimated months, dates read per file, and figures on which channels disagree; rows are made up for the test."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from returnflow.plans.estimates import fill_gaps


def test_gaps_are_filled_on_a_straight_line(spark):
    rows = [("d", "m", "A", date(2024, 1, 1), Decimal(10)), ("d", "m", "A", date(2024, 4, 1), Decimal(40)),
            ("d", "m", "B", date(2024, 2, 1), Decimal(5)), ("d", "m", "B", date(2024, 3, 1), Decimal(-35)),
            ("d", "other", "A", date(2023, 12, 1), Decimal(0))]
    found = fill_gaps(spark.createDataFrame(
        rows, "dataset_type string, measure string, filer string, month date, figure decimal(20,2)"))
    assert {(r.measure, r.month.month): (r.filers, r.estimated_filers, r.reported, r.total, r.estimated_share)
            for r in found.collect()} == {
        ("m", 1): (1, 0, 10, 10.0, 0.0), ("m", 2): (1, 1, 5, 25.0, 0.8), ("m", 3): (1, 1, -35, pytest.approx(-5), pytest.approx(-6)),
        ("m", 4): (1, 0, 40, 40.0, 0.0), ("other", 12): (1, 0, 0, 0.0, None)}
