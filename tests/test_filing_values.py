"""Filing reports recomputed row by row in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from returnflow.contracts import ATM, CONTRACTS
from returnflow.plans import filings
from returnflow.plans.datasets import quarantine_of, silver_of
from returnflow.plans.layers import key_columns, keyed_accepted
from returnflow.sources.tables import read_returns


def test_coverage(spark, small):
    filed = defaultdict(set)
    for c in CONTRACTS:
        for r in silver_of(spark, small, c).select("institution_id", "date").distinct().collect():
            filed[r.institution_id].add((c.short, r.date.replace(day=1)))
    got = filings.institution_coverage(spark, small).collect()
    assert {r.institution_id for r in got} == set(filed) and len(got) == len(filed)
    for r in got:
        kinds = {k for k, _ in filed[r.institution_id]}
        assert {c.short for c in CONTRACTS if r[c.short]} == kinds
        assert (r.datasets, r.months) == (len(kinds), len({m for _, m in filed[r.institution_id]}))


def test_label_variants(spark, small):
    want = defaultdict(Counter)
    for c in CONTRACTS:
        for (raw,) in read_returns(spark, small, c).select(c.label_raw).collect():
            if raw is not None:
                label = " ".join(w[:1].upper() + w[1:].lower() for w in raw.strip(" ").split(" "))
                want[c.name, label][raw] += 1
    got = filings.label_variants(spark, small).collect()
    assert {(r.dataset_type, r.label): (r.variants, r.rows) for r in got} == {
        k: (sorted(v), v.total()) for k, v in want.items()}
    assert len(got) == len(want)


def test_correction_impact(spark, small):
    versions = defaultdict(list)
    for r in keyed_accepted(read_returns(spark, small, ATM), ATM).collect():
        text = (r.AMOUNT_VALUE or "").replace(",", "").strip()
        amount = (Decimal(0) if text == "-" else Decimal(text)).quantize(Decimal("0.01"), ROUND_HALF_UP) if text else None
        raw = tuple((r[c] is not None, r[c] or "") for c in ATM.data_columns)
        versions[tuple(r[k] for k in key_columns(ATM))].append(((r["_ingested_at"], r["_source_file"]), raw, amount))
    first, latest = defaultdict(Decimal), defaultdict(Decimal)
    for key, rows in versions.items():
        month = key[1].replace(day=1)
        newest = max(r[0] for r in rows)
        first[month] += min(rows)[2] or 0
        latest[month] += min(r for r in rows if r[0] == newest)[2] or 0
    got = filings.atm_correction_impact(spark, small).collect()
    assert {r.month: (r.first_total or 0, r.latest_total or 0) for r in got} == {m: (first[m], latest[m]) for m in first}
    assert all(r.delta == r.latest_total - r.first_total for r in got if None not in (r.first_total, r.latest_total))
    assert any(r.delta for r in got)
