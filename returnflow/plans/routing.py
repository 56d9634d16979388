"""Check where submitted files would be routed by their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnflow.contracts import DATASET_TYPE, SOURCE_FILE
from returnflow.functions.routing import route_dataset
from returnflow.plans.common import union_all
from returnflow.contracts import CONTRACTS
from returnflow.sources.tables import read_returns


def route_files(files: DataFrame) -> DataFrame:
    """Add ``routed`` and ``misrouted`` to rows of (file_name, declared)."""
    routed = route_dataset("file_name")
    return files.select("file_name", "declared", routed.alias("routed"),
                        (routed.isNull() | (routed != F.col("declared"))).alias("misrouted"))


def route_by_filename(spark: SparkSession, folder: str) -> DataFrame:
    """Every submitted file, its declared dataset and the dataset its name routes to."""
    files = union_all(read_returns(spark, folder, c).select(
        F.col(SOURCE_FILE).alias("file_name"), F.col(DATASET_TYPE).alias("declared"))
        for c in CONTRACTS).distinct()
    return route_files(files)
