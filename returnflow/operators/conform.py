"""Conform raw accepted rows to the typed, canonical Silver schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnflow.contracts import (
    CODE,
    INGESTED_AT,
    LINE_NO,
    REMARKS,
    REPORT_DATE,
    SOURCE_FILE,
    DatasetContract,
)
from returnflow.functions.parsing import (
    cast_line_no,
    cast_measure,
    hash_identifier,
    normalize_label,
    parse_amount,
    parse_report_date,
)


def silver_projection(contract: DatasetContract, date_col=None, line_col=None) -> list:
    """Columns of the Silver schema, computed from raw columns.

    ``date_col`` and ``line_col`` let a caller reuse values it already parsed.
    """
    date_col = date_col if date_col is not None else parse_report_date(REPORT_DATE)
    line_col = line_col if line_col is not None else cast_line_no(LINE_NO)
    measures = [
        (parse_amount(m.raw) if m.formatted else cast_measure(m.raw)).alias(m.name)
        for m in contract.measures
    ]
    return [
        F.col(CODE).alias("institution_id"),
        date_col.alias("date"),
        line_col.alias("description_no"),
        normalize_label(contract.label_raw).alias(contract.label),
        *measures,
        hash_identifier(CODE).alias("institution_id_hash"),
        F.lit(contract.name).alias("dataset_type"),
        F.col(SOURCE_FILE),
        F.col(INGESTED_AT).cast("timestamp").alias(INGESTED_AT),
        F.col(REMARKS),
    ]


def conform(df: DataFrame, contract: DatasetContract) -> DataFrame:
    """Typed Silver rows (no deduplication) from raw rows of one dataset."""
    return df.select(*silver_projection(contract))
