"""Shares, ratios and jumps recomputed from Silver rows in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from returnflow.contracts import ATM, CARD, INTERNET, MNO, POS
from returnflow.plans import analytics
from returnflow.plans.datasets import silver_of


def totals(spark, folder, contract, keys, measures):
    """Per key and month, the sum of each measure over its non-NULL values; None without any."""
    found = defaultdict(lambda: [None] * len(measures))
    for r in silver_of(spark, folder, contract).select(*keys, "date", *measures).collect():
        sums = found[(*(r[k] for k in keys), r.date.replace(day=1))]
        for k, m in enumerate(measures):
            if r[m] is not None:
                sums[k] = r[m] + (sums[k] or 0)
    return found


def ratio(part, whole):
    return float(part) / float(whole) if part is not None and whole else None


def plus(a, b):
    return None if a is None or b is None else a + b


def close(value):
    return None if value is None else pytest.approx(value)


def by_month(df, label, columns):
    rows = df.collect()
    found = {(r[label], r.month): tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows) > 0
    return found


def test_card_activity(spark, medium):
    want = totals(spark, medium, CARD, ["card_type"], [
        "domestic_live_card", "domestic_active_card", "int_live_card", "int_active_card"])
    got = by_month(analytics.card_activity_ratio(spark, medium), "card_type", ["dom_ratio", "int_ratio"])
    assert got == {k: (close(ratio(b, a)), close(ratio(d, c))) for k, (a, b, c, d) in want.items()}


def test_forex_share(spark, medium):
    want = totals(spark, medium, POS, ["region"], [
        "forex_amount_value", "local_amount_value", "forex_no_of_pos", "local_no_of_pos"])
    got = by_month(analytics.pos_forex_share(spark, medium), "region", ["forex_share", "terminals"])
    assert got == {k: (close(ratio(f, plus(f, v))), None if p is None and q is None else (p or 0) + (q or 0))
                   for k, (f, v, p, q) in want.items()}


def test_international_share(spark, medium):
    want = totals(spark, medium, INTERNET, ["category"], [
        "domestic_value", "int_value", "domestic_customer", "int_customer"])
    got = by_month(analytics.internet_international_share(spark, medium), "category", ["value_share", "customer_share"])
    assert got == {k: (close(ratio(i, plus(d, i))), close(ratio(j, plus(c, j)))) for k, (d, i, c, j) in want.items()}


def test_interest_rate(spark, medium):
    want = totals(spark, medium, MNO, ["company"], ["account_balance", "interest"])
    got = by_month(analytics.mno_interest_rate(spark, medium), "company", ["balance", "interest", "rate"])
    assert got == {k: (b, i, close(ratio(i, b))) for k, (b, i) in want.items()}


def test_jumps_from_the_previous_filed_month(spark, medium):
    sums = totals(spark, medium, ATM, ["institution_id", "region"], ["amount_value"])
    series = defaultdict(list)
    for (filer, region, month), (value,) in sorted(sums.items(), key=lambda x: x[0][2]):
        series[filer, region].append((month, value))
    want = {(*key, month, before, old, new)
            for key, months in series.items()
            for (before, old), (month, new) in zip(months, months[1:], strict=False)
            if old and new and old > 0 and new > 0 and (new >= 3 * old or 3 * new <= old)}
    rows = analytics.atm_month_over_month_jumps(spark, medium).collect()
    assert {tuple(r)[:6] for r in rows} == want
    assert want and all(r.ratio == pytest.approx(float(r.total_amount_value / r.prev_total)) for r in rows)
