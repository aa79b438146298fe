"""Differences between successive samples of each database's cumulative counter."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction
from pyspark.sql.streaming import StreamingQuery

from fleetframe.operators.joins import union_all
from fleetframe.operators.ordered import max_preceding, with_running_aggregates
from fleetframe.session import STATE_STORE_SETTINGS, configured
from fleetframe.sources.datasets import Dataset, StoredTable
from fleetframe.sources.tables import DATABASE
from fleetframe.streaming.batches import start_batches

DIFFERENCES_TABLE = "differences"


def stream_differences(
    polls: DataFrame,
    folder: str,
    counter: str = "txn_count",
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Emit each ``counter`` sample with the previous accepted sample and their ``difference``.

    Samples are processed in arrival order and accepted only if newer than all earlier arrivals,
    so duplicates and out-of-order samples are dropped. Each database's latest sample is kept in
    Spark's RocksDB state store, where a micro-batch looks up only the databases it contains. The
    state never expires. Read the result with :func:`read_emitted_differences`.
    """

    def process_batch(
        batch: DataFrame, dataset: Dataset, stored: Mapping[str, StoredTable]
    ) -> dict[str, StoredTable]:
        # Stage the batch first so the state store is queried once, however often the rows are read.
        samples = dataset.read(dataset.stage(batch))
        return {
            DIFFERENCES_TABLE: dataset.stage(
                _compute_differences(samples, counter), append_to=DIFFERENCES_TABLE
            )
        }

    new_samples = polls.select(*DATABASE, "polled_at", counter, "received_at").dropna()
    # Samples from the state store have a null received_at, so they sort before the batch's rows.
    samples = union_all(
        [new_samples, _get_previous_samples(new_samples.drop("received_at"), counter)]
    )
    with configured(polls.sparkSession, STATE_STORE_SETTINGS):
        return start_batches(
            samples, folder, process_batch, interval, output_mode="update"
        )


def read_emitted_differences(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).table(DIFFERENCES_TABLE)


def _get_previous_samples(samples: DataFrame, counter: str) -> DataFrame:
    """Return the latest sample from earlier micro-batches for each database in the current one.

    A streaming aggregation exposes its state only after merging in the current batch. Each batch
    therefore contributes one sample per database, tagged with the batch timestamp, and the state
    keeps the latest two. At most one of these is from the current batch, and the latest of the
    rest is the previous sample.
    """
    # Pre-aggregate before the shuffle so that a high-volume database does not skew one task.
    latest_samples = (
        samples.mapInArrow(_keep_latest_per_batch, samples.schema)
        .repartition(*DATABASE)
        .mapInArrow(_keep_latest_per_partition, samples.schema)
    )
    # Negated so that the earlier arrival wins when two samples have the same polled_at.
    batch_tag = -F.unix_micros(F.current_timestamp())
    sample = F.struct("polled_at", "_batch", F.col(counter).alias("count"))
    top_samples = (
        latest_samples.withColumn("_batch", batch_tag)
        .groupBy(*DATABASE)
        .agg(InternalFunction.collect_top_k(sample, 2, False).alias("kept"))
        .withColumn("_batch", batch_tag)
    )
    previous = F.array_max(
        F.filter("kept", lambda entry: entry["_batch"] != F.col("_batch"))
    )
    columns = (
        previous["polled_at"].alias("polled_at"),
        previous["count"].alias(counter),
    )
    return top_samples.select(*DATABASE, *columns).dropna()


def _keep_latest_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _keep_latest_samples([batch])


def _keep_latest_per_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the latest sample per database in a partition, buffering about twice as many rows."""
    buffered, max_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) > max_rows:
            buffered = _keep_latest_samples(buffered)
            max_rows = 2 * sum(map(len, buffered))
    if buffered:
        yield from _keep_latest_samples(buffered)


def _keep_latest_samples(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Return the latest sample for each database, breaking ties by the highest count."""
    table = pa.Table.from_batches(batches)
    table = table.sort_by(
        [(name, "ascending") for name in table.column_names if name not in DATABASE]
    )
    indexed = table.select(DATABASE).append_column(
        "row", pa.array(np.arange(len(table)))
    )
    last_indices = indexed.group_by(list(DATABASE), use_threads=False).aggregate(
        [("row", "max")]
    )
    return table.take(last_indices["row_max"]).to_batches()


def _compute_differences(samples: DataFrame, counter: str) -> DataFrame:
    """Compute the difference between each accepted sample and the previous accepted one.

    The previous accepted sample is always the earlier arrival with the latest ``polled_at``.
    """
    with_previous = with_running_aggregates(
        samples.distinct(),
        DATABASE,
        order=["received_at", "polled_at"],
        previous=max_preceding(F.struct("polled_at", F.col(counter).alias("count"))),
    )
    previous = F.col("previous")
    is_latest = previous.isNull() | (F.col("polled_at") > previous["polled_at"])
    return with_previous.where(F.col("received_at").isNotNull() & is_latest).select(
        *DATABASE,
        "polled_at",
        counter,
        previous["polled_at"].alias("previous_polled_at"),
        previous["count"].alias("previous_count"),
        (F.col(counter) - previous["count"]).alias("difference"),
    )
