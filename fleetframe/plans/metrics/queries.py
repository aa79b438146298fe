"""Queries that compute keyed metrics from tables and publish them."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from fleetframe.jobs.publish_metrics import publish_metrics
from fleetframe.operators.acknowledgements import summarize_deliveries
from fleetframe.operators.joins import skew_join
from fleetframe.operators.volumes import with_local_volumes
from fleetframe.operators.workload import aggregate_poll_metrics
from fleetframe.session import new_scratch_path
from fleetframe.sources.tables import POLL_KEY, read_table, read_tables

_DEFINITIONS_URI = f"file:{Path(__file__).with_name('definitions')}"
_LOW_SPACE_THRESHOLD_BYTES = 10 * 1024**3


def delivery_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged delivery's acknowledgement status and number of failed values."""
    return summarize_deliveries(read_table(spark, data_dir, "run_logs"))


def metrics_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each server's file count, database sizes and database list.

    Two additional definitions are deliberately invalid, to show that failures are reported
    without blocking the other metrics.
    """
    inline_definitions = {
        "files[count]": "SELECT count(*) FROM db_files",
        "broken[?]": "SELECT no_such_column FROM db_files",
        "absent[?]": "<DIRSCRIPTS>/no_such_file.sql",
    }
    return publish_metrics(
        read_table(spark, data_dir, "servers"),
        [inline_definitions, f"{_DEFINITIONS_URI}/fleet.json"],
        new_scratch_path(spark, "metrics"),
        tables=read_tables(spark, data_dir, "db_files"),
        script_folder=_DEFINITIONS_URI,
    ).metrics
