"""Declarative dataset contracts.

A contract is frozen data describing one kind of periodic return: which raw
columns it carries, how each one is parsed into the typed Silver layer, which
validation rules apply (and in which priority order their messages are
reported), the deduplication key and the grain of the monthly Gold summary.

Operators never hard-code a dataset; they read a contract.  Adding an eighth
return type is a matter of adding one more ``DatasetContract`` value.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Lineage columns stamped on every Bronze row, in stored order.
SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingested_at"
DATASET_TYPE = "_dataset_type"
LINEAGE = (SOURCE_FILE, INGESTED_AT, DATASET_TYPE)

# Raw columns common to every return, in filed order.
CODE = "INSTITUTIONCODE"
REPORT_DATE = "REPORTINGDATE"
LINE_NO = "DESCRIPTIONNO"
REMARKS = "REMARKS"


@dataclass(frozen=True)
class Measure:
    """One numeric column of a return.

    ``formatted`` measures may carry thousands separators and use a lone ``-``
    for zero; they are cleaned before parsing.  Plain measures are parsed as
    filed.  ``message_name`` is how validation messages refer to the column
    (a filed header can be misspelt while the message is not).
    """

    raw: str
    name: str
    formatted: bool
    message_name: str | None = None

    @property
    def label(self) -> str:
        return self.message_name or self.raw


@dataclass(frozen=True)
class DatasetContract:
    name: str
    short: str
    table: str
    label_raw: str
    label: str
    measures: tuple[Measure, ...]
    negative_checks: tuple[str, ...]
    non_numeric_checks: tuple[str, ...]
    negative_message: str = "Negative {col}"
    non_numeric_message: str = "Non-numeric {col}"
    dash_pair: tuple[str, str] | None = None
    label_in_key: bool = False
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    # Column lists -------------------------------------------------------
    @property
    def data_columns(self) -> list[str]:
        """Raw data columns in filed order (no lineage)."""
        return [CODE, REPORT_DATE, LINE_NO, self.label_raw,
                *[m.raw for m in self.measures], REMARKS]

    @property
    def raw_columns(self) -> list[str]:
        """Bronze columns: lineage then data columns."""
        return [*LINEAGE, *self.data_columns]

    @property
    def measure_names(self) -> list[str]:
        return [m.name for m in self.measures]

    def measure(self, raw: str) -> Measure:
        for m in self.measures:
            if m.raw == raw:
                return m
        raise KeyError(raw)

    @property
    def key(self) -> list[str]:
        """Silver deduplication key."""
        base = ["institution_id", "date", "description_no"]
        return base + [self.label] if self.label_in_key else base

    @property
    def silver_columns(self) -> list[str]:
        return ["institution_id", "date", "description_no", self.label,
                *self.measure_names, "institution_id_hash", "dataset_type",
                SOURCE_FILE, INGESTED_AT, REMARKS]

    @property
    def gold_key(self) -> list[str]:
        return ["institution_id", "month", self.label]

    @property
    def gold_columns(self) -> list[str]:
        return [*self.gold_key, *[f"total_{m}" for m in self.measure_names],
                "row_count", "dataset_type", "_aggregated_at"]


def _m(raw: str, name: str | None = None, formatted: bool = False,
       message_name: str | None = None) -> Measure:
    return Measure(raw, name or raw.lower(), formatted, message_name)


ATM = DatasetContract(
    name="atm_distribution", short="atm", table="atm_returns",
    label_raw="REGION", label="region",
    measures=(
        _m("NUMBEROFATM", "number_of_atm"),
        _m("TRANSACTIONVOLUME", "trans_volume", formatted=True),
        _m("AMOUNT_VALUE", formatted=True),
    ),
    negative_checks=("TRANSACTIONVOLUME", "AMOUNT_VALUE"),
    non_numeric_checks=("TRANSACTIONVOLUME", "AMOUNT_VALUE"),
    negative_message="Negative value in {col}",
)

POS = DatasetContract(
    name="pos_distribution", short="pos", table="pos_returns",
    label_raw="REGION", label="region",
    measures=(
        _m("FOREX_NO_OF_POS"),
        _m("FOREX_TRANS_VOLUME", formatted=True),
        _m("FOREX_AMOUNT_VALUE", formatted=True),
        _m("LOCAL_NO_OF_POS"),
        _m("LOCAL_TRANS_VOLUME", formatted=True),
        _m("LOCAL_AMOUNT_VALUE", formatted=True),
    ),
    negative_checks=("FOREX_TRANS_VOLUME", "FOREX_AMOUNT_VALUE",
                     "LOCAL_TRANS_VOLUME", "LOCAL_AMOUNT_VALUE"),
    non_numeric_checks=("FOREX_TRANS_VOLUME", "FOREX_AMOUNT_VALUE",
                        "LOCAL_TRANS_VOLUME", "LOCAL_AMOUNT_VALUE"),
)

INTERNET = DatasetContract(
    name="internet_banking", short="internet", table="internet_returns",
    label_raw="CATEGORY", label="category",
    measures=(
        _m("DOMESTIC_CUSTOMER", formatted=True),
        _m("DOMESTIC_VOLUME", formatted=True),
        _m("DOMESTIC_VALUE", formatted=True),
        _m("INT_CUSTOMER", formatted=True),
        _m("INT_VOLUME", formatted=True),
        _m("INT_VALUE", formatted=True),
    ),
    negative_checks=("DOMESTIC_VOLUME", "DOMESTIC_VALUE", "INT_VOLUME", "INT_VALUE"),
    non_numeric_checks=("DOMESTIC_VOLUME", "DOMESTIC_VALUE", "INT_VOLUME", "INT_VALUE"),
)

CARD = DatasetContract(
    name="card_transactions", short="card", table="card_returns",
    label_raw="CARD_TYPE", label="card_type",
    measures=(
        _m("DOMESTIC_LIVE_CARD"),
        _m("DOMESTIC_ACTIVE_CARD"),
        _m("DOMESTIC_VOLUME"),
        _m("DOMESTIC_VALUE"),
        _m("INT_LIVE_CARD"),
        _m("INT_ACTIVE_CARD"),
        _m("INT_VOLUME"),
        _m("INT_VALUE"),
    ),
    # Card returns report the international figures first.
    negative_checks=("INT_VALUE", "INT_VOLUME", "INT_ACTIVE_CARD", "INT_LIVE_CARD",
                     "DOMESTIC_VALUE", "DOMESTIC_VOLUME", "DOMESTIC_ACTIVE_CARD",
                     "DOMESTIC_LIVE_CARD"),
    non_numeric_checks=(),
)

MNO = DatasetContract(
    name="mno_balances", short="mno", table="mno_returns",
    label_raw="COMPANY", label="company",
    measures=(
        _m("ACCOUNT_BALANCE", formatted=True),
        _m("INTEREST", formatted=True),
    ),
    negative_checks=("ACCOUNT_BALANCE", "INTEREST"),
    non_numeric_checks=("ACCOUNT_BALANCE", "INTEREST"),
    dash_pair=("ACCOUNT_BALANCE", "INTEREST"),
)

MOBILE = DatasetContract(
    name="mobile_banking", short="mobile", table="mobile_returns",
    label_raw="CATEGORY", label="category",
    measures=(
        _m("NUMBER_OF_CUSTOMER"),
        _m("TRANS_VOLUME"),
        _m("TRANS_VALUE"),
    ),
    negative_checks=("TRANS_VOLUME", "TRANS_VALUE"),
    non_numeric_checks=(),
    label_in_key=True,
)

REMITTANCE = DatasetContract(
    name="money_remittance", short="remittance", table="remittance_returns",
    label_raw="COMPANY", label="company",
    measures=(
        _m("INFLOW_VOLUME", formatted=True),
        _m("INFLOW_VALUE", formatted=True),
        _m("OUTFLOW_VOLUME"),
        # The filed header is misspelt; the canonical name and messages are not.
        _m("OUTLOW_VALUE", "outflow_value", formatted=True, message_name="OUTFLOW_VALUE"),
    ),
    negative_checks=("INFLOW_VOLUME", "INFLOW_VALUE", "OUTFLOW_VOLUME", "OUTLOW_VALUE"),
    non_numeric_checks=("INFLOW_VOLUME", "INFLOW_VALUE", "OUTLOW_VALUE"),
)

CONTRACTS: tuple[DatasetContract, ...] = (ATM, POS, INTERNET, CARD, MNO, MOBILE, REMITTANCE)
BY_NAME = {c.name: c for c in CONTRACTS}
BY_SHORT = {c.short: c for c in CONTRACTS}


def contract_for(name: str) -> DatasetContract:
    """Look a contract up by dataset name (``atm_distribution``) or short name (``atm``)."""
    if name in BY_NAME:
        return BY_NAME[name]
    if name in BY_SHORT:
        return BY_SHORT[name]
    raise KeyError(f"unknown dataset {name!r}")
