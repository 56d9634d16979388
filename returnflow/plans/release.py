"""What leaves the house: figures for analysts and error reports for filers."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnflow.contracts import CODE, CONTRACTS, INGESTED_AT, SOURCE_FILE, DatasetContract
from returnflow.functions.parsing import normalize_label
from returnflow.operators.joins import join_on_keys
from returnflow.operators.validate import P_DATE, P_LINE, REASON, flag_rows
from returnflow.plans.common import union_all
from returnflow.plans.datasets import silver_of
from returnflow.plans.store import LayerStore
from returnflow.session import materialize_all, new_run_id
from returnflow.sources.files import ensure_importable
from returnflow.sources.tables import read_returns


def pseudonym(key: bytes):
    """Column function: keyed HMAC-SHA-256 of a text, in hex.

    The key travels inside the function and not as a literal, so it shows in
    no query plan or event log.
    """
    def digest(values: pd.Series) -> pd.Series:
        known = {v: hmac.new(key, v.encode("utf-8"), hashlib.sha256).hexdigest() for v in values.dropna().unique()}
        return values.map(known)

    return F.pandas_udf(digest, "string")


def long_figures(silver: DataFrame, contract: DatasetContract, key: bytes) -> DataFrame:
    """One row per Silver row and filled measure; filers appear under a pseudonym."""
    figures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in contract.measure_names])
    rows = silver.select(F.lit(contract.name).alias("dataset_type"), pseudonym(key)("institution_id").alias("filer"),
                         "date", "description_no", F.col(contract.label).alias("label"), figures.alias("figures"))
    return rows.select("dataset_type", "filer", "date", "description_no", "label",
                       F.inline("figures")).where("value is not null")


def analyst_release(spark: SparkSession, folder: str, key: bytes = b"release-key") -> DataFrame:
    """Publish all datasets as one table of figures without filer codes, remarks or file names."""
    ensure_importable(spark)
    figures = union_all(long_figures(silver_of(spark, folder, c), c, key) for c in CONTRACTS)
    return spark.read.parquet(LayerStore.default(spark).publish(figures, "analysts", "release", new_run_id()))


def judge_corrections(bronze: DataFrame, contract: DatasetContract) -> DataFrame:
    """Rejected rows with ``corrected``: whether a later accepted row has the same return key."""
    rows = flag_rows(bronze, contract)
    keys = [CODE, P_DATE, P_LINE]
    if contract.label_in_key:
        rows = rows.withColumn("_label", normalize_label(contract.label_raw))
        keys.append("_label")
    accepted = rows.where(F.col(REASON) == "").groupBy(*keys).agg(F.max(INGESTED_AT).alias("_accepted_at"))
    judged = join_on_keys(rows.where(F.col(REASON) != ""), accepted, keys, "left")
    corrected = F.coalesce(F.col("_accepted_at") > F.col(INGESTED_AT), F.lit(False))
    return judged.select(*contract.raw_columns, REASON, corrected.alias("corrected"))


def corrections_owed(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and rejection message, how many lines were rejected, corrected since, and are still open.

    The open lines themselves are stored per dataset, sorted by file, to be sent back to the filer.
    """
    store, version = LayerStore.default(spark), new_run_id()
    judged = materialize_all({c.name: judge_corrections(read_returns(spark, folder, c), c) for c in CONTRACTS})
    for name, rows in judged.items():
        store.publish(rows.where("not corrected").drop("corrected").orderBy(SOURCE_FILE, INGESTED_AT),
                      name, "corrections", version)
    lines = union_all(rows.select(F.lit(name).alias("dataset_type"), SOURCE_FILE, "corrected",
                                  F.explode(F.array_distinct(F.split(REASON, r" \| "))).alias("message"))
                      for name, rows in judged.items())
    return lines.groupBy("dataset_type", SOURCE_FILE, "message").agg(
        F.count(F.lit(1)).alias("rejected"), F.count_if("corrected").alias("corrected"),
        F.count_if(~F.col("corrected")).alias("open"))
