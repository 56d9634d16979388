"""Helpers shared by the cross-dataset queries."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnflow.contracts import CONTRACTS
from returnflow.operators.validate import REASON, flag_rows
from returnflow.plans.layers import gold_layer, silver_layer
from returnflow.session import materialize_all
from returnflow.sources.tables import read_returns


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def flagged_all(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """(dataset_type, INSTITUTIONCODE, _quarantine_reason, extra...) for every input row."""
    return union_all(
        flag_rows(read_returns(spark, folder, c), c)
        .select(F.lit(c.name).alias("dataset_type"), "INSTITUTIONCODE", REASON, *extra)
        for c in CONTRACTS)


def silver_all(spark: SparkSession, folder: str,
               columns: tuple[str, ...] = ("institution_id", "date")) -> DataFrame:
    """Chosen common Silver columns of all seven datasets, with dataset_type."""
    return union_all(
        silver_layer(read_returns(spark, folder, c), c).select("dataset_type", *columns)
        for c in CONTRACTS)


def layer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """(dataset_type, layer, rows) for the four layers of every dataset."""
    parts = []
    # Silver feeds two branches; writing it once avoids deduplicating twice.
    silvers = materialize_all({c.name: silver_layer(read_returns(spark, folder, c), c)
                               for c in CONTRACTS})
    for c in CONTRACTS:
        bronze = read_returns(spark, folder, c)
        flags = flag_rows(bronze, c).agg(
            F.count(F.lit(1)).alias("b"), F.count_if(F.col(REASON) != "").alias("q"))
        parts.append(flags.select(F.lit(c.name).alias("dataset_type"),
                                  F.expr("stack(2, 'bronze', b, 'quarantine', q) AS (layer, rows)")))
        silver = silvers[c.name]
        parts.append(silver.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(c.name).alias("dataset_type"), F.lit("silver").alias("layer"), "rows"))
        parts.append(gold_layer(silver, c).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(c.name).alias("dataset_type"), F.lit("gold").alias("layer"), "rows"))
    return union_all(parts)
