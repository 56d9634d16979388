"""Forecast, anomaly scores and segments: exact cases, held-out accuracy, brute force."""

from __future__ import annotations

import math
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from returnflow.plans import insights


def _months(start_year: int, n: int):
    return [date(start_year + (i // 12), i % 12 + 1, 1) for i in range(n)]


def test_forecast_extends_a_straight_line(spark):
    rows = [("a", m, 100.0 + 5.0 * i) for i, m in enumerate(_months(2020, 30))]
    rows += [(None, m, 7.0) for m in _months(2021, 5)]
    got = insights.value_forecast(spark.createDataFrame(rows, "region string, month date, value double"),
                                  "region", 3).collect()
    a = sorted((r.month, r.forecast) for r in got if r.region == "a")
    assert [m for m, _ in a] == [date(2022, 7, 1), date(2022, 8, 1), date(2022, 9, 1)]
    for i, (_, f) in enumerate(a):
        assert f == pytest.approx(100.0 + 5.0 * (30 + i), rel=1e-9)
    flat = [r for r in got if r.region is None]
    assert len(flat) == 3 and all(r.forecast == pytest.approx(7.0) for r in flat)


def test_forecast_beats_naive_on_held_out_seasonal_months(spark):
    season = [1.0, 0.8, 0.9, 1.1, 1.3, 1.2, 1.0, 0.7, 0.9, 1.2, 1.4, 1.5]
    series = [(m, 1000.0 + 10.0 * i + 200.0 * (season[m.month - 1] - 1.0))
              for i, m in enumerate(_months(2019, 51))]
    history, held = series[:48], series[48:]
    df = spark.createDataFrame([("r", m, v) for m, v in history], "region string, month date, value double")
    got = sorted((r.month, r.forecast) for r in insights.value_forecast(df, "region", 3).collect())
    assert [m for m, _ in got] == [m for m, _ in held]
    model_err = sum(abs(f - v) for (_, f), (_, v) in zip(got, held))
    naive_err = sum(abs(history[-1][1] - v) for _, v in held)
    assert model_err < naive_err


def _lower_median(values):
    v = sorted(values)
    return v[max(1, math.ceil(len(v) / 2)) - 1]


def test_anomaly_scores_match_brute_force(spark, small):
    filed = insights.filings(spark, small)
    got = {(r.dataset_type, r.institution_id, r.month, r.measure): r for r in insights.anomaly_scores(filed).collect()}
    pdf = pd.DataFrame([r.asDict() for r in filed.collect()]).dropna(subset=["value"])
    pdf["lv"] = [math.copysign(math.log1p(abs(v)), v) for v in pdf["value"]]

    def robust(keys):
        out = {}
        for k, grp in pdf.groupby(keys):
            m = _lower_median(grp["lv"])
            away = [abs(x - m) for x in grp["lv"]]
            out[k] = (m, _lower_median(away) / 0.6745 or sum(away) / len(away) * 1.2533)
        return out

    own, peer = robust(["dataset_type", "measure", "institution_id"]), robust(["dataset_type", "measure", "month"])
    assert len(got) == len(pdf)
    for _, r in pdf.iterrows():
        g = got[(r.dataset_type, r.institution_id, r.month, r.measure)]
        for name, (m, sigma) in (("own_score", own[(r.dataset_type, r.measure, r.institution_id)]),
                                 ("peer_score", peer[(r.dataset_type, r.measure, r.month)])):
            want = None if sigma == 0 else (r.lv - m) / sigma
            assert (g[name] is None) == (want is None)
            if want is not None:
                assert g[name] == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_jump_after_constant_history_is_flagged(spark):
    rows = [("d", "ABC-001", m, "amount", 5.0 if i < 11 else 5e6) for i, m in enumerate(_months(2024, 12))]
    filed = spark.createDataFrame(rows, "dataset_type string, institution_id string, month date, measure string, value double")
    assert [r.value for r in insights.anomaly_scores(filed).collect() if r.flagged] == [5e6]


def test_filings_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(value: float) -> float:
        seen.add(1)
        return value
    rows = [("d", "ABC-001", m, "amount", float(i)) for i, m in enumerate(_months(2024, 12))]
    filed = spark.createDataFrame(rows, "dataset_type string, institution_id string, month date, measure string, value double")
    counted = filed.withColumn("value", F.udf(count, "double").asNondeterministic()("value"))
    assert len(insights.anomaly_scores(counted).collect()) == 12
    assert seen.value == 12


def test_segments_cover_every_filer(spark, small):
    seg = insights.filer_segments(spark, small, k=3)
    rows = seg.collect()
    filers = insights.filings(spark, small).select("institution_id").distinct().count()
    assert len(rows) == filers
    assert {r.segment for r in rows} <= {0, 1, 2}
    again = {r.institution_id: r.segment for r in insights.filer_segments(spark, small, k=3).collect()}
    assert again == {r.institution_id: r.segment for r in rows}


def test_forecast_query_covers_every_region(spark, small):
    got = insights.atm_value_forecast(spark, small)
    regions = insights.gold_of(spark, small, insights.ATM).select("region").distinct().count()
    assert got.count() == 3 * regions
    assert got.where(F.col("lower") > F.col("upper")).count() == 0
