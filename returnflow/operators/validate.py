"""Row validation: flag each raw return row and split accepted from quarantined.

Every rule is a Column that holds its message or NULL, so the whole rule set
of a dataset is one projection evaluated inside whole-stage code generation.
Messages are joined in rule order 1, 2, 6, 7, 8, 9 with `` | ``; a clean row
has an empty reason.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnflow.config import DEFAULT_AS_OF
from returnflow.contracts import CODE, LINE_NO, REPORT_DATE, DatasetContract
from returnflow.contracts import DatasetContract as Contract
from returnflow.functions.parsing import (
    cast_line_no,
    cast_measure,
    is_negative,
    parse_amount,
    parse_report_date,
)

REASON = "_quarantine_reason"
LAYER = "_quarantine_layer"
TIME = "_quarantine_time"

# Typed helper columns carried next to the raw ones between parsing and output.
P_DATE = "__rf_date"
P_LINE = "__rf_line"
_CODE_PATTERN = r"\A[A-Za-z]{3}-[0-9]{3}\z"


def measure_helper(raw: str) -> str:
    return f"__rf_m_{raw}"


def align_raw(df: DataFrame, contract: DatasetContract) -> DataFrame:
    """Make sure every raw column of the contract exists (absent ones NULL).

    Columns the contract does not know are kept, so records from other
    channels keep their extra fields.
    """
    present = set(df.columns)
    missing = [c for c in contract.raw_columns if c not in present]
    if not missing:
        return df
    return df.withColumns({c: F.lit(None).cast("string") for c in missing})


def parse_raw(df: DataFrame, contract: DatasetContract) -> DataFrame:
    """Add the typed values every rule and the Silver projection need."""
    df = align_raw(df, contract)

    def build():
        helpers = {
            P_DATE: parse_report_date(REPORT_DATE),
            P_LINE: cast_line_no(LINE_NO),
        }
        for m in contract.measures:
            helpers[measure_helper(m.raw)] = parse_amount(m.raw) if m.formatted else cast_measure(m.raw)
        return helpers

    return df.withColumns(_memo(("helpers", contract.name), build))


def helper_columns(contract: DatasetContract) -> list[str]:
    return [P_DATE, P_LINE, *[measure_helper(m.raw) for m in contract.measures]]


_built: dict[tuple, object] = {}


def _memo(key: tuple, build: Callable[[], object]):
    """Reuse Column expressions built for the same contract in this Spark context."""
    from pyspark import SparkContext

    full = (SparkContext._active_spark_context.applicationId, *key)
    if full not in _built:
        _built[full] = build()
    return _built[full]


def rule_messages(contract: DatasetContract, as_of: date = DEFAULT_AS_OF,
                  raw: Callable[[str], Column] | None = None) -> list[Column]:
    """One Column per rule (1, 2, 6, 7, 8, 9), each a message or NULL; see :func:`_rule_messages`."""
    if raw is None:
        return _memo(("rules", contract.name, as_of), lambda: _rule_messages(contract, as_of, None))
    return _rule_messages(contract, as_of, raw)


def _rule_messages(contract: DatasetContract, as_of: date = DEFAULT_AS_OF,
                   raw: Callable[[str], Column] | None = None) -> list[Column]:
    """One Column per rule (1, 2, 6, 7, 8, 9), each a message or NULL.

    By default it reads the helper columns added by :func:`parse_raw`.  With
    ``raw`` (a function from raw column name to Column) it parses inline, so
    rows held in another shape (for example a map of fields) can be judged
    in the same projection.
    """
    if raw is None:
        col = F.col
        parsed_date, line = F.col(P_DATE), F.col(P_LINE)

        def measure(name: str) -> Column:
            return F.col(measure_helper(name))
    else:
        col = raw
        parsed_date, line = parse_report_date(raw(REPORT_DATE)), cast_line_no(raw(LINE_NO))

        def measure(name: str) -> Column:
            m = contract.measure(name)
            return parse_amount(raw(name)) if m.formatted else cast_measure(raw(name))

    code = col(CODE)
    r1 = F.when(code.isNull() | (F.trim(code) == ""), F.lit("Null institution_id"))
    r2 = (F.when(parsed_date.isNull(), F.lit("Invalid date"))
          .when(parsed_date > F.lit(as_of), F.lit("Future date")))

    checks: list[Column] = []
    for name in contract.negative_checks:
        label = contract.measure(name).label
        checks.append(F.when(is_negative(col(name), contract.measure(name).formatted),
                             F.lit(contract.negative_message.format(col=label))))
    for name in contract.non_numeric_checks:
        label = contract.measure(name).label
        checks.append(F.when(measure(name).isNull(),
                             F.lit(contract.non_numeric_message.format(col=label))))
    r6 = F.coalesce(*checks) if checks else F.lit(None).cast("string")

    r7 = F.when(code.isNotNull() & ~code.rlike(_CODE_PATTERN),
                F.lit("Invalid institution_id format"))
    r8 = F.when(line <= 0, F.lit("Invalid DESCRIPTIONNO"))

    rules = [r1, r2, r6, r7, r8]
    if contract.dash_pair:
        a, b = (col(x) for x in contract.dash_pair)
        mixed = (F.trim(a) == "-") != (F.trim(b) == "-")
        rules.append(F.when(a.isNotNull() & b.isNotNull() & mixed, F.lit(
            f"Inconsistent dash values between {contract.dash_pair[0]} and {contract.dash_pair[1]}")))
    return rules


def reason_by_dataset(dataset: Column, raw: Callable[[Contract, str], Column],
                      contracts, as_of: date = DEFAULT_AS_OF) -> Column:
    """Quarantine reason for rows of mixed datasets, chosen by ``dataset``.

    ``raw(contract, name)`` gives the raw field of a row; rows of unknown
    datasets get NULL.
    """
    expr = None
    for c in contracts:
        reason = F.concat_ws(" | ", *rule_messages(c, as_of, lambda n, c=c: raw(c, n)))
        expr = F.when(dataset == c.name, reason) if expr is None else expr.when(dataset == c.name, reason)
    return expr


def quarantine_reason(contract: DatasetContract, as_of: date = DEFAULT_AS_OF) -> Column:
    """All messages of a row joined with `` | ``; empty when the row is clean."""
    return _memo(("reason", contract.name, as_of),
                 lambda: F.concat_ws(" | ", *rule_messages(contract, as_of)))


def is_clean(contract: DatasetContract, as_of: date = DEFAULT_AS_OF) -> Column:
    """True when no rule fires (cheaper than building the reason text)."""
    return _memo(("clean", contract.name, as_of),
                 lambda: F.coalesce(*rule_messages(contract, as_of)).isNull())


def flag_rows(df: DataFrame, contract: DatasetContract,
              as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Raw rows with their typed helpers and ``_quarantine_reason``."""
    return parse_raw(df, contract).withColumn(REASON, quarantine_reason(contract, as_of))


def quarantine(df: DataFrame, contract: DatasetContract, as_of: date = DEFAULT_AS_OF,
               run_time: datetime | None = None) -> DataFrame:
    """Rejected raw rows, unchanged, with reason, layer ``SILVER`` and time."""
    run_time = run_time or datetime.now().astimezone()
    out_cols = list(align_raw(df, contract).columns)
    flagged = flag_rows(df, contract, as_of)
    return (flagged.where(F.col(REASON) != "")
            .select(*out_cols, REASON,
                    F.lit("SILVER").alias(LAYER),
                    F.lit(run_time).cast("timestamp").alias(TIME)))


def accepted(df: DataFrame, contract: DatasetContract,
             as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Clean rows, raw columns plus typed helpers, ready to conform."""
    return parse_raw(df, contract).where(is_clean(contract, as_of))
