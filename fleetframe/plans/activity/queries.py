"""Queries for activity metrics from database and request polls."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetframe.operators import polls, workload
from fleetframe.operators.blocking import rank_blockers
from fleetframe.operators.clustering import cluster_servers, compute_workload_features
from fleetframe.sources.tables import read_table

FORECAST_HORIZON = datetime(2025, 4, 9)
TRAINING_CUTOFF = datetime(2025, 3, 8)
MIN_FREQUENT_SHARE = 0.005


def block_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each poll's sessions by the number of sessions they block, directly or transitively."""
    return rank_blockers(read_table(spark, data_dir, "request_polls"))


def discovery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect databases added or removed between consecutive polls of a server."""
    return polls.detect_database_changes(read_table(spark, data_dir, "db_polls"))


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling gaps longer than twice a server's usual interval."""
    return polls.find_gaps(read_table(spark, data_dir, "db_polls"))


def database_growth_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each database's daily growth and forecast its size a month after the last polls."""
    return polls.forecast_growth(
        read_table(spark, data_dir, "db_polls"), FORECAST_HORIZON
    )


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weekend log usage samples far above the database's weekday baseline."""
    return polls.detect_log_usage_anomalies(
        read_table(spark, data_dir, "db_polls"), TRAINING_CUTOFF
    )


def request_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of user requests per server."""
    return workload.estimate_elapsed_percentiles(
        read_table(spark, data_dir, "request_polls")
    )


def distinct_statement_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct statement count per server to detect excessive ad hoc SQL."""
    return workload.estimate_distinct_statements(
        read_table(spark, data_dir, "request_polls")
    )


def frequent_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements that each account for at least 0.5% of the fleet's requests."""
    heavy_hitters = workload.find_frequent_statements(
        read_table(spark, data_dir, "request_polls"), MIN_FREQUENT_SHARE
    )
    return heavy_hitters.withColumnRenamed("requests", "estimated_requests")


def statement_shape_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each server's normalized statements (literals masked) by CPU time for tuning."""
    return workload.aggregate_costs_by_shape(
        read_table(spark, data_dir, "request_polls")
    )


def server_workload_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group servers into four workload clusters for setting thresholds and policies."""
    return cluster_servers(
        compute_workload_features(read_table(spark, data_dir, "request_polls"))
    )
