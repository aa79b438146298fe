"""Queries over run logs and changelogs."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.functions.log_levels import level_number, normalize_level
from fleetframe.functions.text import has_text
from fleetframe.jobs.route_logs import route_logs
from fleetframe.operators import changelogs, failures, logs
from fleetframe.operators.level_model import train_level_model
from fleetframe.session import new_scratch_path
from fleetframe.sources.tables import LOG_RECORD_KEY, read_table

# Runs whose ID is a multiple of this value are held out from training to measure accuracy.
HOLDOUT_MODULUS = 5


def log_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each log record a valid level and format it as a verbose log line."""
    records = read_table(spark, data_dir, "run_logs")
    deduplicated = records.select(
        *LOG_RECORD_KEY, "logged_at", "log_level", "message"
    ).distinct()
    return logs.classify_log_levels(deduplicated).select(
        *LOG_RECORD_KEY,
        "level_name",
        level_number("level_name").alias("level_no"),
        logs.log_line(verbose=True).alias("verbose_line"),
    )


def custom_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify records that have no level with a pandas UDF, and validate the assigned levels."""
    records = read_table(spark, data_dir, "run_logs").where(~has_text("log_level"))
    deduplicated = records.select(*LOG_RECORD_KEY, "log_level", "message").distinct()
    classified = logs.classify_log_levels(
        deduplicated, F.pandas_udf(_classify_by_indent, "string")
    )
    return classified.select(*LOG_RECORD_KEY, "level_name", "is_valid")


def _classify_by_indent(records: pd.DataFrame) -> pd.Series:
    """Map leading tabs to levels, deliberately using nonstandard names and one invalid level."""
    messages = records["message"].astype("string")
    indent_depth = messages.str.len() - messages.str.lstrip("\t").str.len()
    level_by_depth = {0: "PROGRESS", 1: "detailed", 2: "Verbose", 3: "TRACE"}
    return indent_depth.clip(upper=3).map(level_by_depth).astype("string")


def log_level_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass the DETAILED threshold, with their levels."""
    classified = logs.classify_log_levels(read_table(spark, data_dir, "run_logs"))
    filtered = classified.where(logs.passes_level_threshold("DETAILED"))
    return filtered.select(
        *LOG_RECORD_KEY, "logged_at", "level_name", "message"
    ).distinct()


def log_retain_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records emitted at DEBUG level, merging each buffered block into one record."""
    classified = logs.classify_log_levels(read_table(spark, data_dir, "run_logs"))
    return logs.emissions(classified, "DEBUG")


def log_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route log lines that pass the DETAILED threshold to text files and a counting callback."""
    line_count = spark.sparkContext.accumulator(0)

    def count_lines(run_id: int, lines: list[tuple[int, str]]) -> None:
        line_count.add(len(lines))

    records = read_table(spark, data_dir, "run_logs")
    return route_logs(records, [new_scratch_path(spark, "logs"), count_lines]).lines


def learned_log_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict levels for unlabelled records and holdout runs, keeping any true labels."""
    records = (
        read_table(spark, data_dir, "run_logs")
        .select(*LOG_RECORD_KEY, normalize_level("log_level").alias("label"), "message")
        .distinct()
    )
    is_training_row = F.col("label").isNotNull() & (
        F.col("run_id") % HOLDOUT_MODULUS != 0
    )
    model = train_level_model(records.where(is_training_row))
    return model.predict(records.where(~is_training_row)).drop("message")


def message_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's server message count, error count and exception text."""
    return failures.summarize_server_errors(read_table(spark, data_dir, "run_logs"))


def error_chain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logged failure's root-cause server errors and its exception chain."""
    return failures.build_failure_reports(read_table(spark, data_dir, "run_logs"))


def release_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the releases in all changelogs on the file shares, with version and date."""
    documents = changelogs.get_changelog_documents(
        read_table(spark, data_dir, "share_files")
    )
    return changelogs.list_releases(documents, key=["look_id"])


def changelog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries in all changelogs on the file shares, with version, group and component."""
    documents = changelogs.get_changelog_documents(
        read_table(spark, data_dir, "share_files")
    )
    return changelogs.list_changes(documents, key=["look_id"])
