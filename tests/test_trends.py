"""Monthly comparisons, timeliness, the analysts' table and corrections, against plain-Python versions."""

from __future__ import annotations

import hashlib
import hmac
from collections import defaultdict
from datetime import datetime
from statistics import median

from returnflow.contracts import ATM, CONTRACTS
from returnflow.plans import release, trends
from returnflow.plans.datasets import silver_of


def test_transactions_by_month(spark, small):
    got = {(r.dataset_type, r.month): r for r in trends.transactions_by_month(spark, small).collect()}
    rows = silver_of(spark, small, ATM).collect()
    want = defaultdict(lambda: [set(), 0, 0])
    for r in rows:
        cell = want[r.date.replace(day=1)]
        cell[0].add(r.institution_id)
        cell[1] += r.trans_volume or 0
        cell[2] += r.amount_value or 0
    assert {m for d, m in got if d == ATM.name} == set(want)
    for month, (filers, volume, value) in want.items():
        r = got[ATM.name, month]
        assert (r.institutions, r.volume, r.value) == (len(filers), volume, value)
    shares = defaultdict(float)
    for r in got.values():
        shares[r.month] += r.value_share or 0
    assert all(abs(s - 1) < 1e-9 for s in shares.values())


def test_label_drift(spark, small):
    got = trends.label_drift(spark, small).collect()
    for c in CONTRACTS:
        found = defaultdict(set)
        for r in silver_of(spark, small, c).select("date", c.label).distinct().collect():
            found[r[0].replace(day=1)] |= {r[1]} - {None}
        before = None
        mine = sorted((r for r in got if r.dataset_type == c.name), key=lambda r: r.month)
        assert [r.month for r in mine] == sorted(found)
        for r in mine:
            assert r.prev_month == before and r.labels == len(found[r.month])
            if before:
                assert r.appeared == sorted(found[r.month] - found[before])
                assert r.disappeared == sorted(found[before] - found[r.month])
            else:
                assert r.appeared is None and r.disappeared is None
            before = r.month


def _atm(code, day, line, loaded, name="f.csv", value="5"):
    return (name, loaded, ATM.name, code, day, line, "Lagos", "1", "2", value, None)


_ATM_SCHEMA = ", ".join(f"`{c}` {'timestamp' if c == '_ingested_at' else 'string'}" for c in ATM.raw_columns)


def test_timeliness(spark, tmp_path):
    rows = [_atm("ABC-001", "1/31/2025", "1", datetime(2025, 2, 10)), _atm("abc-001", "2025-01-30", "1", datetime(2025, 2, 5)),
            _atm("ABC-001", "2/28/2025", "1", datetime(2025, 3, 1)), _atm("XYZ-001", "1/31/2025", "1", datetime(2025, 1, 30)),
            _atm("XYZ_001", "1/31/2025", "1", datetime(2025, 5, 1)), _atm("XYZ-001", "n/a", "1", datetime(2025, 5, 1))]
    for c in CONTRACTS:
        schema = ", ".join(f"`{x}` {'timestamp' if x == '_ingested_at' else 'string'}" for x in c.raw_columns)
        spark.createDataFrame(rows if c is ATM else [], schema).write.parquet(str(tmp_path / f"{c.table}.parquet"))
    got = {tuple(r) for r in trends.filing_timeliness_by_filer(spark, str(tmp_path)).collect()}
    assert got == {(ATM.name, "ABC-001", 2, median([5, 1]), 5, 1), (ATM.name, "XYZ-001", 1, -1.0, -1, 2)}


def test_figures_under_pseudonyms(spark, small):
    silver = silver_of(spark, small, ATM)
    figures = release.long_figures(silver, ATM, b"k")
    assert "'k'" not in figures._jdf.queryExecution().toString()
    got = figures.collect()
    want = [(hmac.new(b"k", r.institution_id.encode(), hashlib.sha256).hexdigest(), r.date, r.description_no, r.region, m, r[m])
            for r in silver.collect() for m in ATM.measure_names if r[m] is not None]
    assert sorted((tuple(r)[1:] for r in got), key=repr) == sorted(want, key=repr)


def test_corrections(spark):
    early, late = datetime(2025, 2, 1), datetime(2025, 3, 1)
    rows = [_atm("ABC-001", "1/31/2025", "1", early, value="-5"), _atm("ABC-001", "2025-01-31", "1.0", late, "g.csv"),
            _atm("ABC-001", "1/31/2025", "2", late, value="-5"), _atm("ABC-001", "1/31/2025", "2", early, "g.csv"),
            _atm("ABC-001", "1/31/2025", None, early, value="-5"), _atm("ABC-001", "1/31/2025", "x", late, "g.csv"),
            _atm(None, "1/31/2025", "1", early), _atm("ABC-001", "n/a", "1", early)]
    judged = release.judge_corrections(spark.createDataFrame(rows, _ATM_SCHEMA), ATM).collect()
    got = sorted((r.INSTITUTIONCODE or "", r.REPORTINGDATE, r.DESCRIPTIONNO or "", r.corrected) for r in judged)
    assert got == [("", "1/31/2025", "1", False), ("ABC-001", "1/31/2025", "", True), ("ABC-001", "1/31/2025", "1", True),
                   ("ABC-001", "1/31/2025", "2", False), ("ABC-001", "n/a", "1", False)]
