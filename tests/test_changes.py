"""Headers bound by meaning, snapshot comparison and the feed of changed rows, on small inputs made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from returnflow.contracts import ATM
from returnflow.plans.layers import silver_layer
from returnflow.sources.tables import read_returns
from returnflow.streaming.changes import changed_rows, read_changes, start_change_feed


def test_change_feed_survives_restarts_and_repeats(spark, odd, tmp_path):
    rows = read_returns(spark, odd, ATM)
    draw = random.Random(2)
    days = [r[0] for r in rows.select("_ingested_at").distinct().orderBy("_ingested_at").collect()]
    cuts = [*sorted(draw.sample(days, 3)), datetime(9999, 1, 1)]
    landing, feed, state = (str(tmp_path / name) for name in ("landing", "feed", "state"))
    seen, start = {}, datetime(1, 1, 1)
    for batch, end in enumerate([*cuts, cuts[-1]]):           # the last batch comes twice
        part = rows.where((F.col("_ingested_at") >= start) & (F.col("_ingested_at") < end))
        part.write.parquet(f"{landing}/delivery={batch}")
        start_change_feed(spark.readStream.schema(rows.schema).parquet(landing), feed, ATM, state).awaitTermination()
        found = [r for r in read_changes(spark, feed, ATM).collect() if r["_batch_id"] == f"b{batch:012d}"]
        now = {tuple(r[k] for k in ATM.key): tuple(r) for r in silver_layer(rows.where(F.col("_ingested_at") < end), ATM).collect()}
        expected = {(("update" if k in seen else "insert"), *r) for k, r in now.items() if seen.get(k) != r}
        assert {tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
        assert (batch == 4) == (not expected)
        seen = now
        start = end if batch < 3 else start
    assert changed_rows(rows.where("false"), None, ATM).count() == 0
