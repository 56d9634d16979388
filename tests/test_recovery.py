"""Rollback, retention, refreshes that fail half-way and runs that never ended."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from returnflow.contracts import ATM


def rows_of(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_unfinished_runs_equal_a_plain_search(spark, medium):
    from returnflow.plans import runlog

    lines: dict = {}
    for r in runlog.parse_audit_log(spark, medium).collect():
        if r.ts is not None and r.institution is not None:
            lines.setdefault((r.log_file.split("/")[0], r.institution), []).append((r.ts, r.log_file, r.line_no, r.stage, r.message))
    expected = []
    for key, found in lines.items():
        found.sort(key=lambda x: x[:3])
        runs = [[found[0]]]
        for line in found[1:]:
            if line[0] - runs[-1][-1][0] > timedelta(minutes=30):
                runs.append([])
            runs[-1].append(line)
        expected += [(*key, run[0][0], run[-1][0], len(run), *run[-1][3:]) for run in runs
                     if not any((x[4] or "").startswith(runlog.RUN_ENDS) for x in run)]
    got = runlog.unfinished_runs(spark, medium)
    assert expected and sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_lines_exactly_the_limit_apart_are_one_run(spark):
    from returnflow.plans import runlog

    rows = [("h/a", k, datetime(2025, 1, 1, 2, 30 * k % 60) + timedelta(hours=k // 2), "x", "s", f"m{k}") for k in range(3)]
    late = [("h/b", 1, datetime(2025, 1, 1, 3, 30, 1), "x", None, None)]
    frame = spark.createDataFrame(rows + late, "log_file string, line_no int, ts timestamp, institution string, stage string, message string")
    assert sorted(r.lines for r in runlog.open_runs(frame).collect()) == [1, 3]
