"""Deterministic deduplication: keep one row per key by an explicit ordering.

A ``row_number() == 1`` filter over a key window lets Spark insert a partial
group limit before the shuffle, so each map task forwards at most one row per
key: a key that repeats millions of times costs one row of shuffle per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rf_rn"


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key`` (NULLs equal): the first under ``order``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def rank_within(df: DataFrame, key: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    """Add the 1-based position of each row within its key under ``order``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))

