"""Run logs as tables: parse the pipe-delimited daily logs and report on them.

Log lines look like ``2020-01-10 02:05:26 | INFO | gold | pos_distribution |
Pipeline complete in 39.1s — Silver: 7812 | Quarantine: 606 | ...``; the
message itself may contain the delimiter, so a line splits into at most five
fields.  The fourth field names a dataset, or ``ALL`` for run-wide lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnflow.functions.parsing import month_start, parse_utc_timestamp, utc_date
from returnflow.sources.tables import read_table

FIELD_SEPARATOR = r" \| "
COMPLETE_PREFIX = "Pipeline complete in "
RUN_ENDS = (COMPLETE_PREFIX, "Full pipeline completed in ", "Pipeline FAILED")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Typed log records from ``(log_file, line_no, line)`` rows."""
    text = F.regexp_replace("line", r"\r\z", "")
    kept = lines.select("log_file", F.col("line_no").cast("int").alias("line_no"),
                        text.alias("text")).where(F.col("text") != "")
    parts = F.split("text", FIELD_SEPARATOR, 5)

    def field(i: int):
        return F.try_element_at(parts, F.lit(i))

    return kept.select(
        "log_file", "line_no",
        parse_utc_timestamp(field(1)).alias("ts"),
        field(2).alias("level"), field(3).alias("stage"),
        field(4).alias("institution"), field(5).alias("message"))


def parse_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run logs in ``folder``'s audit_log table as typed records."""
    return parse_log_lines(read_table(spark, folder, "audit_log"))


def _int_after(label: str):
    found = F.regexp_extract("message", rf"{label}: ([0-9]+)", 1)
    return F.when(found != "", found).try_cast("bigint")


def run_history(records: DataFrame) -> DataFrame:
    """Completed runs: duration and layer counts from 'Pipeline complete' lines."""
    done = records.where((F.col("level") == "INFO")
                         & F.col("message").startswith(COMPLETE_PREFIX))
    seconds = F.regexp_extract("message", r"\APipeline complete in ([0-9]+(?:\.[0-9]+)?)s", 1)
    return done.select(
        "log_file", "line_no", "ts", F.col("institution").alias("dataset"),
        F.when(seconds != "", seconds).try_cast("double").alias("seconds"),
        _int_after("Silver").alias("silver_rows"),
        _int_after("Quarantine").alias("quarantined_rows"),
        _int_after("Gold").alias("gold_rows"),
        _int_after("Duplicates removed").alias("duplicates_removed"))


def run_history_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Completed-run durations and layer counts from the run logs."""
    return run_history(parse_audit_log(spark, folder))


def failure_summary(records: DataFrame) -> DataFrame:
    """Lines, errors and warnings per dataset and month, with the latest error."""
    timed = records.where(F.col("ts").isNotNull())
    is_error = F.col("level") == "ERROR"
    latest = F.max(F.when(is_error, F.struct("ts", "log_file", "line_no", "message")))
    return timed.groupBy("institution", month_start(utc_date("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_error).alias("errors"),
        F.count_if(F.col("level") == "WARNING").alias("warnings"),
        latest["message"].alias("last_error"))


def log_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failures and warnings per dataset and month from the run logs."""
    return failure_summary(parse_audit_log(spark, folder))


def open_runs(records: DataFrame, limit: str = "30 minutes") -> DataFrame:
    """Runs that neither completed nor reported a failure, with the last thing they logged.

    A run is a series of lines of one host and dataset in which neighbours are
    at most ``limit`` apart; it may span several log files.
    """
    ended = F.lit(False)
    for start in RUN_ENDS:
        ended = ended | F.col("message").startswith(start)
    last = F.max(F.struct("ts", "log_file", "line_no", "stage", "message"))
    host = F.substring_index("log_file", "/", 1)
    # A session ends just after the limit, so that lines exactly the limit apart belong together.
    runs = (records.where("ts IS NOT NULL AND institution IS NOT NULL")
            .groupBy(host.alias("host"), "institution", F.session_window("ts", f"{limit} 1 microsecond"))
            .agg(F.min("ts").alias("started"), F.max("ts").alias("last_seen"), F.count("*").alias("lines"),
                 last.alias("last"), F.coalesce(F.bool_or(ended), F.lit(False)).alias("ended")))
    return runs.where("NOT ended").select("host", "institution", "started", "last_seen", "lines",
                                          F.col("last.stage").alias("last_stage"), F.col("last.message").alias("last_message"))


def unfinished_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs in the logs that stopped without a word."""
    return open_runs(parse_audit_log(spark, folder))
