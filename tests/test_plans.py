"""Plan shape and session independence of the layer plans."""

from __future__ import annotations

from returnflow.contracts import ATM, MNO
from returnflow.plans.layers import conformed_layer, gold_layer, quarantine_layer, silver_layer
from returnflow.sources.tables import read_returns, table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan(spark, folder, contract):
    return spark.read.parquet(table_path(folder, contract.table))


def test_validation_and_conform_stay_in_one_stage(spark, small):
    for layer in (quarantine_layer, conformed_layer):
        plan = _plan(layer(_scan(spark, small, ATM), ATM))
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan


def test_shuffles_per_layer(spark, small):
    silver = silver_layer(_scan(spark, small, ATM), ATM)
    assert _plan(silver).count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in _plan(silver)
    assert _plan(gold_layer(silver, ATM)).count("Exchange hashpartitioning") == 2


def test_scan_reads_only_needed_columns(spark, small):
    gold = gold_layer(silver_layer(_scan(spark, small, MNO), MNO), MNO)
    plan = _plan(gold.select("institution_id", "total_interest"))
    assert "ReadSchema" not in plan or "_dataset_type" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_same_results_with_ansi_off(spark, small):
    before = sorted(map(tuple, silver_layer(read_returns(spark, small, ATM), ATM).collect()), key=repr)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        after = sorted(map(tuple, silver_layer(_scan(spark, small, ATM), ATM).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert before == after
