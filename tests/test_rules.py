"""Edge rows: every message, its priority and the NULL cases, on hand-built rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from returnflow.contracts import ATM, CARD, MNO, MOBILE, POS, REMITTANCE, INTERNET
from returnflow.functions.parsing import cast_line_no, normalize_label, parse_amount, parse_report_date
from returnflow.operators.validate import REASON, flag_rows
from returnflow.plans.layers import silver_layer

VALID = {"INSTITUTIONCODE": "ABC-001", "REPORTINGDATE": "1/31/2025", "DESCRIPTIONNO": "1"}


def _row(contract, **changes):
    base = {c: None for c in contract.raw_columns}
    base.update({"_source_file": "ABC-001_return.csv", "_dataset_type": contract.name,
                 contract.label_raw: "Region 1", "REMARKS": None, **VALID})
    for m in contract.measures:
        base[m.raw] = "10"
    base.update(changes)
    return base


def _frame(spark, contract, rows):
    schema = ", ".join(f"`{c}` {'timestamp' if c == '_ingested_at' else 'string'}"
                       for c in contract.raw_columns)
    data = [tuple(r.get(c) for c in contract.raw_columns) for r in rows]
    df = spark.createDataFrame(data, schema)
    return df.withColumn("_ingested_at", F.coalesce("_ingested_at", F.current_timestamp()))


def _reasons(spark, contract, rows):
    df = flag_rows(_frame(spark, contract, rows), contract)
    return [r[REASON] for r in df.select(REASON).collect()]


CASES = [
    (ATM, {"INSTITUTIONCODE": None}, "Null institution_id"),
    (ATM, {"INSTITUTIONCODE": "  "}, "Null institution_id | Invalid institution_id format"),
    (ATM, {"INSTITUTIONCODE": "BANK_7"}, "Invalid institution_id format"),
    (ATM, {"INSTITUTIONCODE": " ABC-001"}, "Invalid institution_id format"),
    (ATM, {"INSTITUTIONCODE": "abc-001"}, ""),
    (ATM, {"REPORTINGDATE": "31/31/2025"}, "Invalid date"),
    (ATM, {"REPORTINGDATE": "31/1/2025"}, "Invalid date"),
    (ATM, {"REPORTINGDATE": None}, "Invalid date"),
    (ATM, {"REPORTINGDATE": " 1/31/2025"}, "Invalid date"),
    (ATM, {"REPORTINGDATE": "1/5/25"}, "Invalid date"),
    (ATM, {"REPORTINGDATE": "2999-01-31"}, "Future date"),
    (ATM, {"REPORTINGDATE": "2026-01-31"}, ""),
    (ATM, {"REPORTINGDATE": "2026-02-01"}, "Future date"),
    (ATM, {"DESCRIPTIONNO": "0"}, "Invalid DESCRIPTIONNO"),
    (ATM, {"DESCRIPTIONNO": "-1"}, "Invalid DESCRIPTIONNO"),
    (ATM, {"DESCRIPTIONNO": "0.5"}, "Invalid DESCRIPTIONNO"),
    (ATM, {"DESCRIPTIONNO": "abc"}, ""),
    (ATM, {"DESCRIPTIONNO": None}, ""),
    (ATM, {"DESCRIPTIONNO": "3.7"}, ""),
    (ATM, {"TRANSACTIONVOLUME": "-5"}, "Negative value in TRANSACTIONVOLUME"),
    (ATM, {"AMOUNT_VALUE": "-1,200.50"}, "Negative value in AMOUNT_VALUE"),
    (ATM, {"TRANSACTIONVOLUME": "abc"}, "Non-numeric TRANSACTIONVOLUME"),
    (ATM, {"AMOUNT_VALUE": None}, "Non-numeric AMOUNT_VALUE"),
    (ATM, {"AMOUNT_VALUE": "NaN"}, "Non-numeric AMOUNT_VALUE"),
    (ATM, {"AMOUNT_VALUE": " - "}, ""),
    (ATM, {"TRANSACTIONVOLUME": "abc", "AMOUNT_VALUE": "-1"}, "Negative value in AMOUNT_VALUE"),
    (ATM, {"NUMBEROFATM": "-3"}, ""),
    (ATM, {"INSTITUTIONCODE": "BANK_7", "REPORTINGDATE": "31/31/2025", "AMOUNT_VALUE": "-1,200.50"},
     "Invalid date | Negative value in AMOUNT_VALUE | Invalid institution_id format"),
    (POS, {"FOREX_AMOUNT_VALUE": "-1", "LOCAL_TRANS_VOLUME": "-1"}, "Negative FOREX_AMOUNT_VALUE"),
    (POS, {"FOREX_NO_OF_POS": "abc"}, ""),
    (INTERNET, {"INT_CUSTOMER": "abc"}, ""),
    (INTERNET, {"INT_VALUE": "12d"}, "Non-numeric INT_VALUE"),
    (CARD, {"DOMESTIC_LIVE_CARD": "-1", "INT_VALUE": "-1"}, "Negative INT_VALUE"),
    (CARD, {"INT_VALUE": "-1,200"}, ""),
    (CARD, {"INT_VALUE": "abc"}, ""),
    (MNO, {"ACCOUNT_BALANCE": "-", "INTEREST": "-"}, ""),
    (MNO, {"ACCOUNT_BALANCE": "-", "INTEREST": "-5"},
     "Negative INTEREST | Inconsistent dash values between ACCOUNT_BALANCE and INTEREST"),
    (MNO, {"ACCOUNT_BALANCE": "-", "INTEREST": None}, "Non-numeric INTEREST"),
    (MOBILE, {"TRANS_VALUE": "abc"}, ""),
    (MOBILE, {"TRANS_VOLUME": "-2"}, "Negative TRANS_VOLUME"),
    (REMITTANCE, {"OUTFLOW_VOLUME": "abc"}, ""),
    (REMITTANCE, {"OUTLOW_VALUE": "abc"}, "Non-numeric OUTFLOW_VALUE"),
    (REMITTANCE, {"OUTLOW_VALUE": "-3"}, "Negative OUTFLOW_VALUE"),
    (REMITTANCE, {"OUTFLOW_VOLUME": "-3"}, "Negative OUTFLOW_VOLUME"),
]


@pytest.mark.parametrize("contract,changes,expected", CASES,
                         ids=[f"{c.short}-{i}" for i, (c, _, _) in enumerate(CASES)])
def test_rule_messages(spark, contract, changes, expected):
    assert _reasons(spark, contract, [_row(contract, **changes)]) == [expected]


def test_parsers(spark):
    rows = [("1/31/2025", "3.7", " 1,200.50 ", " north-EAST  zone "),
            ("2025-01-31", ".5", "-", None),
            ("01/05/2025", "-0.5", "1.005", "M-PESA"),
            ("2025-1-5", "1e2", "", "a"),
            (None, " 7 ", "NaN", "")]
    df = spark.createDataFrame(rows, "d string, n string, a string, l string").select(
        parse_report_date("d").alias("d"), cast_line_no("n").alias("n"),
        parse_amount("a").alias("a"), normalize_label("l").alias("l"))
    got = [tuple(r) for r in df.collect()]
    assert got == [
        (date(2025, 1, 31), 3, Decimal("1200.50"), "North-east  Zone"),
        (date(2025, 1, 31), 0, Decimal("0.00"), None),
        (date(2025, 1, 5), 0, Decimal("1.01"), "M-pesa"),
        (None, None, None, "A"),
        (None, 7, None, ""),
    ]


def test_silver_dedup_keeps_newest_and_ties(spark):
    """Newest load wins; equal loads fall to the greatest file name, then the smallest row."""
    from datetime import datetime
    t1, t2 = datetime(2025, 2, 1), datetime(2025, 3, 1)
    rows = [
        _row(ATM, _ingested_at=t1, _source_file="a.csv", AMOUNT_VALUE="1"),
        _row(ATM, _ingested_at=t2, _source_file="a.csv", AMOUNT_VALUE="2"),
        _row(ATM, _ingested_at=t2, _source_file="b.csv", AMOUNT_VALUE="4"),
        _row(ATM, _ingested_at=t2, _source_file="b.csv", AMOUNT_VALUE="3"),
        _row(ATM, REPORTINGDATE="2025-01-31", _ingested_at=t1, _source_file="c.csv", AMOUNT_VALUE="9"),
        _row(ATM, INSTITUTIONCODE="abc-001", _ingested_at=t1, AMOUNT_VALUE="5"),
        _row(ATM, DESCRIPTIONNO="abc", _ingested_at=t1, AMOUNT_VALUE="6"),
        _row(ATM, DESCRIPTIONNO=None, _ingested_at=t2, AMOUNT_VALUE="7"),
    ]
    silver = silver_layer(_frame(spark, ATM, rows), ATM)
    got = sorted(((r.institution_id, r.description_no, str(r.amount_value)) for r in silver.collect()),
                 key=repr)
    assert got == sorted([("ABC-001", None, "7.00"), ("ABC-001", 1, "3.00"), ("abc-001", 1, "5.00")],
                         key=repr)


def test_mobile_key_includes_category(spark):
    rows = [_row(MOBILE, CATEGORY="a"), _row(MOBILE, CATEGORY=" A "), _row(MOBILE, CATEGORY="b")]
    assert silver_layer(_frame(spark, MOBILE, rows), MOBILE).count() == 2


def test_sign_is_read_before_rounding(spark):
    from returnflow.functions.parsing import is_negative

    cases = [("-0.004", True), ("-99999999999999999999", True), ("-1,000", True), (" -5 ", True), ("-", False),
             ("-0.00", False), ("-12d", False), ("3", False), ("-NaN", False), (None, None)]
    rows = spark.createDataFrame(cases, "text string, below boolean").withColumn(
        "found", is_negative("text", formatted=True))
    assert [r["found"] for r in rows.collect()] == [below for _, below in cases]


def test_negatives_with_blanks_at_either_end(spark):
    """A cast ignores these blanks, so the sign test has to as well."""
    from returnflow.contracts import CONTRACTS
    from returnflow.plans.layers import quarantine_layer

    for c in CONTRACTS:
        for value in ("-500\t", "\t-500", " \r\n-500 ", "\t-0.004"):
            fields = {x: "1" for x in c.data_columns} | {
                "INSTITUTIONCODE": "ABC-001", "REPORTINGDATE": "1/31/2025", c.negative_checks[0]: value}
            row = spark.createDataFrame([("a.csv", c.name, *fields.values())],
                                        "_source_file string, _dataset_type string, " + ", ".join(f"{x} string" for x in fields))
            row = row.selectExpr("*", "timestamp'2025-02-01' AS _ingested_at")
            reasons = [r["_quarantine_reason"] for r in quarantine_layer(row, c).collect()]
            assert len(reasons) == 1 and reasons[0].startswith("Negative"), (c.name, value)
