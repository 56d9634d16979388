"""Lazy Bronze -> Quarantine / Silver / Gold plans for one dataset.

These functions only build plans; nothing is executed until the caller acts
on the result.  They accept any DataFrame holding the raw columns of the
dataset (absent columns are treated as NULL), so files, database tables, API
records and mail attachments all go through the same rules.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnflow.config import DEFAULT_AS_OF
from returnflow.contracts import (
    CODE,
    INGESTED_AT,
    SOURCE_FILE,
    DatasetContract,
)
from returnflow.functions.parsing import normalize_label
from returnflow.operators.conform import silver_projection
from returnflow.operators.dedup import keep_first
from returnflow.operators.summarize import monthly_totals
from returnflow.operators.validate import (
    P_DATE,
    P_LINE,
    accepted,
    align_raw,
    quarantine,
)

K_ID, K_DATE, K_LINE, K_LABEL = "__rf_k_id", "__rf_k_date", "__rf_k_line", "__rf_k_label"


def quarantine_layer(bronze: DataFrame, contract: DatasetContract,
                     as_of: date = DEFAULT_AS_OF,
                     run_time: datetime | None = None) -> DataFrame:
    """Rejected raw rows with readable reasons."""
    return quarantine(bronze, contract, as_of, run_time)


def newest_first(contract: DatasetContract) -> list:
    """Survivor ordering: latest load, then greatest file name, then the smallest raw row."""
    return [F.col(INGESTED_AT).desc(), F.col(SOURCE_FILE).desc(),
            *[F.col(c).asc_nulls_first() for c in contract.data_columns]]


def oldest_first(contract: DatasetContract) -> list:
    """As-first-filed ordering: earliest load, smallest file name, smallest raw row."""
    return [F.col(INGESTED_AT).asc(), F.col(SOURCE_FILE).asc(),
            *[F.col(c).asc_nulls_first() for c in contract.data_columns]]


def keyed_accepted(bronze: DataFrame, contract: DatasetContract,
                   as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Accepted raw rows with their typed Silver key alongside."""
    acc = accepted(bronze, contract, as_of)
    keys = {K_ID: F.col(CODE), K_DATE: F.col(P_DATE), K_LINE: F.col(P_LINE)}
    if contract.label_in_key:
        keys[K_LABEL] = normalize_label(contract.label_raw)
    raw = align_raw(bronze, contract).columns
    return acc.select(*raw, *[v.alias(k) for k, v in keys.items()])


def key_columns(contract: DatasetContract) -> list[str]:
    return [K_ID, K_DATE, K_LINE] + ([K_LABEL] if contract.label_in_key else [])


def conform_keyed(df: DataFrame, contract: DatasetContract) -> DataFrame:
    """Silver columns from keyed raw rows (reusing the parsed key values)."""
    return df.select(*silver_projection(contract, F.col(K_DATE), F.col(K_LINE)))


def conformed_layer(bronze: DataFrame, contract: DatasetContract,
                    as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Accepted rows conformed to Silver columns, before deduplication."""
    return conform_keyed(keyed_accepted(bronze, contract, as_of), contract)


def silver_layer(bronze: DataFrame, contract: DatasetContract,
                 as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Accepted rows, one per return key (the newest filing wins), typed."""
    keyed = keyed_accepted(bronze, contract, as_of)
    survivors = keep_first(keyed, key_columns(contract), newest_first(contract))
    return conform_keyed(survivors, contract)


def first_filed_layer(bronze: DataFrame, contract: DatasetContract,
                      as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Like :func:`silver_layer`, but the first filing of each key survives."""
    keyed = keyed_accepted(bronze, contract, as_of)
    survivors = keep_first(keyed, key_columns(contract), oldest_first(contract))
    return conform_keyed(survivors, contract)


def gold_layer(silver: DataFrame, contract: DatasetContract,
               run_time: datetime | None = None) -> DataFrame:
    """Monthly totals per institution and label."""
    return monthly_totals(silver, contract, run_time)
