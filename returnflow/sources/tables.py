"""Read stored tables from a folder that holds one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnflow.contracts import CONTRACTS, DatasetContract


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table."""
    return spark.read.parquet(table_path(folder, name))


def read_returns(spark: SparkSession, folder: str, contract: DatasetContract) -> DataFrame:
    """The Bronze rows of one dataset: raw strings plus lineage."""
    return read_table(spark, folder, contract.table)


def read_all_returns(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Bronze rows of all seven datasets, by dataset name."""
    return {c.name: read_returns(spark, folder, c) for c in CONTRACTS}
