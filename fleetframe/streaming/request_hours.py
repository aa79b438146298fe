"""Hourly request metrics per server, with support for late-arriving data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetframe.functions.times import EPOCH, hour_start, moment, seconds_between
from fleetframe.operators.workload import is_blocked, is_user_request
from fleetframe.session import cached, run_parallel_actions, create_literal_df
from fleetframe.sources.datasets import Dataset, StoredTable
from fleetframe.sources.tables import REQUEST_KEY
from fleetframe.streaming.batches import start_batches
from fleetframe.streaming.state import TimeState

_HOUR_PARTITION_COLUMN = "hour"
_HOURLY_METRICS_SCHEMA = (
    "server_id bigint, hour_start timestamp_ntz, requests bigint, blocked bigint, cpu_ms bigint,"
    " max_elapsed_ms bigint"
)


def stream_request_hours(
    requests: DataFrame, folder: str, interval: timedelta | None = None
) -> StreamingQuery:
    """Maintain user request metrics per server and hour; see :func:`read_hourly_metrics`.

    The table is partitioned by hour, and each micro-batch is upserted into the partitions it
    affects, so late rows are always accepted. The keys of counted requests are stored for
    deduplication and are read only for times that have been seen before.
    """
    metric_columns = ("blocked_by", "cpu_time", "total_elapsed_time")
    user_requests = requests.where(is_user_request()).select(
        *REQUEST_KEY, *metric_columns
    )
    return start_batches(user_requests, folder, _upsert, interval)


def read_hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``requests``, ``blocked``, ``cpu_ms`` and ``max_elapsed_ms`` per server and hour."""
    dataset = Dataset(spark, folder)
    partitions = _get_hour_partitions(dataset.require_latest().tables).values()
    return (
        dataset.read(*partitions)
        if partitions
        else create_literal_df(spark, [], _HOURLY_METRICS_SCHEMA)
    ).fillna(0)


def _upsert(
    batch: DataFrame, dataset: Dataset, stored: Mapping[str, StoredTable]
) -> dict[str, StoredTable]:
    dedup_state = TimeState(dataset, stored, "counted", "polled_at")
    partitions = _get_hour_partitions(stored)
    seen_keys = dedup_state.read(batch.select(*REQUEST_KEY))
    with cached(
        batch.distinct().join(seen_keys, list(REQUEST_KEY), "left_anti")
    ) as new_requests:
        updates = new_requests.select(
            "server_id",
            hour_start("polled_at").alias("hour_start"),
            F.lit(1).cast("long").alias("requests"),
            is_blocked().cast("long").alias("blocked"),
            F.col("cpu_time").alias("cpu_ms"),
            F.col("total_elapsed_time").alias("max_elapsed_ms"),
        )
        affected_partitions = {
            f"{_HOUR_PARTITION_COLUMN}={hour}"
            for (hour,) in updates.select(_hours_since_epoch()).distinct().collect()
        }
        if existing_partitions := [
            partitions[name] for name in affected_partitions & partitions.keys()
        ]:
            updates = updates.unionByName(dataset.read(*existing_partitions))
        merged_partitions, _ = run_parallel_actions(
            batch.sparkSession,
            partial(
                dataset.stage_split,
                _aggregate_by_hour(updates).withColumn(
                    _HOUR_PARTITION_COLUMN, _hours_since_epoch()
                ),
                _HOUR_PARTITION_COLUMN,
            ),
            partial(dedup_state.append, new_requests.select(*REQUEST_KEY)),
        )
    return {**dedup_state.tables, **partitions, **merged_partitions}


def _get_hour_partitions(tables: Mapping[str, StoredTable]) -> dict[str, StoredTable]:
    return {
        name: table
        for name, table in tables.items()
        if name.startswith(f"{_HOUR_PARTITION_COLUMN}=")
    }


def _hours_since_epoch() -> Column:
    return F.floor(seconds_between(moment(EPOCH), "hour_start") / 3600)


def _aggregate_by_hour(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("server_id", "hour_start").agg(
        *(F.sum(name).alias(name) for name in ("requests", "blocked", "cpu_ms")),
        F.max("max_elapsed_ms").alias("max_elapsed_ms"),
    )
