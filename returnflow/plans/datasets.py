"""Per-dataset layer queries over a folder of Bronze tables.

Each function takes a session and the folder holding the return tables and
returns a lazy DataFrame:

* ``quarantine_<x>``: raw rows failing any validation rule, with reasons;
* ``silver_<x>``: accepted rows, typed and deduplicated by return key;
* ``gold_<x>``: monthly totals per institution and label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from returnflow.contracts import ATM, CARD, INTERNET, MNO, MOBILE, POS, REMITTANCE, DatasetContract
from returnflow.plans.layers import gold_layer, quarantine_layer, silver_layer
from returnflow.sources.tables import read_returns


def quarantine_of(spark: SparkSession, folder: str, contract: DatasetContract) -> DataFrame:
    return quarantine_layer(read_returns(spark, folder, contract), contract)


def silver_of(spark: SparkSession, folder: str, contract: DatasetContract) -> DataFrame:
    return silver_layer(read_returns(spark, folder, contract), contract)


def gold_of(spark: SparkSession, folder: str, contract: DatasetContract) -> DataFrame:
    return gold_layer(silver_of(spark, folder, contract), contract)


def quarantine_atm(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected atm return rows with readable reasons."""
    return quarantine_of(spark, folder, ATM)


def silver_atm(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted atm return rows, typed, newest filing per key."""
    return silver_of(spark, folder, ATM)


def gold_atm(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly atm totals per institution and label."""
    return gold_of(spark, folder, ATM)

def quarantine_pos(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected pos return rows with readable reasons."""
    return quarantine_of(spark, folder, POS)


def silver_pos(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted pos return rows, typed, newest filing per key."""
    return silver_of(spark, folder, POS)


def gold_pos(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly pos totals per institution and label."""
    return gold_of(spark, folder, POS)

def quarantine_internet(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected internet return rows with readable reasons."""
    return quarantine_of(spark, folder, INTERNET)


def silver_internet(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted internet return rows, typed, newest filing per key."""
    return silver_of(spark, folder, INTERNET)


def gold_internet(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly internet totals per institution and label."""
    return gold_of(spark, folder, INTERNET)

def quarantine_card(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected card return rows with readable reasons."""
    return quarantine_of(spark, folder, CARD)


def silver_card(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted card return rows, typed, newest filing per key."""
    return silver_of(spark, folder, CARD)


def gold_card(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly card totals per institution and label."""
    return gold_of(spark, folder, CARD)

def quarantine_mno(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected mno return rows with readable reasons."""
    return quarantine_of(spark, folder, MNO)


def silver_mno(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted mno return rows, typed, newest filing per key."""
    return silver_of(spark, folder, MNO)


def gold_mno(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mno totals per institution and label."""
    return gold_of(spark, folder, MNO)

def quarantine_mobile(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected mobile return rows with readable reasons."""
    return quarantine_of(spark, folder, MOBILE)


def silver_mobile(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted mobile return rows, typed, newest filing per key."""
    return silver_of(spark, folder, MOBILE)


def gold_mobile(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mobile totals per institution and label."""
    return gold_of(spark, folder, MOBILE)

def quarantine_remittance(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected remittance return rows with readable reasons."""
    return quarantine_of(spark, folder, REMITTANCE)


def silver_remittance(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted remittance return rows, typed, newest filing per key."""
    return silver_of(spark, folder, REMITTANCE)


def gold_remittance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly remittance totals per institution and label."""
    return gold_of(spark, folder, REMITTANCE)
