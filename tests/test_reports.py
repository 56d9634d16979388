"""Reports recomputed by brute force in pandas from the layers they start from."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from returnflow.contracts import ATM, CONTRACTS, MOBILE, REMITTANCE
from returnflow.plans import analytics, filings
from returnflow.plans.datasets import gold_of, quarantine_of, silver_of
from returnflow.sources.tables import read_returns


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()])


def _month(d):
    return d.replace(day=1)


def test_market_share(spark, medium):
    gold = _pdf(gold_of(spark, medium, ATM))
    per = gold.groupby(["month", "institution_id"])["total_amount_value"].sum(min_count=1).dropna()
    got = _pdf(analytics.atm_market_share(spark, medium)).set_index(["month", "institution_id"])
    assert len(got) == len(per)
    for (m, i), amount in per.items():
        row = got.loc[(m, i)]
        assert row["amount"] == amount
        total = float(per.loc[m].sum())
        assert row["share"] == pytest.approx(float(amount) / total)
        assert row["rank"] == sorted(set(per.loc[m]), reverse=True).index(amount) + 1


def test_top_regions(spark, medium):
    silver = _pdf(silver_of(spark, medium, ATM))
    silver = silver[silver.region.notna() & silver.amount_value.notna()]
    silver["month"] = silver["date"].map(_month)
    per = silver.groupby(["month", "region"])["amount_value"].sum()
    got = _pdf(analytics.atm_top_regions(spark, medium))
    expected = 0
    for m, grp in per.groupby(level=0):
        vals = sorted(grp.values, reverse=True)
        for (_, region), v in grp.items():
            rank = vals.index(v) + 1
            if rank <= 5:
                expected += 1
                row = got[(got.month == m) & (got.region == region)]
                assert len(row) == 1 and row.iloc[0]["rank"] == rank and row.iloc[0]["value"] == v
    assert len(got) == expected


def test_yoy_and_cumulative(spark, medium):
    gold = _pdf(gold_of(spark, medium, MOBILE))
    gold["category"] = gold["category"].fillna("<null>")
    per = gold.groupby(["category", "month"])["total_trans_value"].sum(min_count=1)
    got = _pdf(analytics.mobile_yoy_growth(spark, medium))
    got["category"] = got["category"].fillna("<null>")
    got = got.set_index(["category", "month"])
    assert len(got) == len(per)
    for (cat, m), v in per.items():
        prior_key = (cat, m.replace(year=m.year - 1))
        prior = per.get(prior_key)
        row = got.loc[(cat, m)]
        assert (row["prior_value"] is None or pd.isna(row["prior_value"])) == (prior is None or pd.isna(prior))
    cum = _pdf(analytics.mobile_cumulative_value(spark, medium)).sort_values(["institution_id", "month"])
    for inst, grp in cum.groupby("institution_id"):
        running = 0
        for _, r in grp.iterrows():
            running += r["value"]
            assert r["cumulative"] == running


def test_net_flow_ranks(spark, medium):
    got = _pdf(analytics.remittance_net_flow(spark, medium))
    assert (got["net"] == got["inflow"] - got["outflow"]).all()
    for _, grp in got.groupby("month"):
        nets = sorted(grp["net"], reverse=True)
        assert all(r["rank"] == nets.index(r["net"]) + 1 for _, r in grp.iterrows())


def test_region_rollup_levels(spark, medium):
    got = _pdf(analytics.atm_region_rollup(spark, medium))
    total = got[got.level == "all"].iloc[0]
    assert total["rows"] == silver_of(spark, medium, ATM).count()
    months = got[got.level == "month"]
    assert months["rows"].sum() == total["rows"]
    assert got[got.level == "month_region"]["rows"].sum() == total["rows"]


def test_filing_completeness(spark, medium):
    got = _pdf(filings.filing_completeness(spark, medium))
    for _, r in got.head(40).iterrows():
        span = (r.last_month.year - r.first_month.year) * 12 + r.last_month.month - r.first_month.month + 1
        assert r.months_filed + r.months_missing == span
        assert list(r.missing_months) == sorted(r.missing_months)


def test_duplicate_loads_brute_force(spark, small):
    got = {(r.dataset_type, r._source_file): r for r in filings.duplicate_loads(spark, small).collect()}
    for c in CONTRACTS:
        raw = _pdf(read_returns(spark, small, c)).astype(str)
        for name, grp in raw.groupby("_source_file"):
            distinct = len(grp.drop_duplicates())
            if distinct < len(grp):
                r = got[(c.name, name)]
                assert (r.total_rows, r.distinct_rows) == (len(grp), distinct)
            else:
                assert (c.name, name) not in got


def test_conflicting_versions_kept_amount(spark, medium):
    got = _pdf(filings.atm_conflicting_versions(spark, medium))
    assert len(got) > 0
    assert (got["versions"] >= 2).all()
    assert ((got["min_amount"] <= got["kept_amount"]) | got["kept_amount"].isna()).all()


def test_remittance_contract_columns(spark, small):
    assert silver_of(spark, small, REMITTANCE).columns == REMITTANCE.silver_columns
    assert gold_of(spark, small, REMITTANCE).columns == REMITTANCE.gold_columns
