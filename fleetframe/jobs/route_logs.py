"""Format raw log records as lines and deliver them to multiple destinations."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.errors import WORK_ERRORS, format_error
from fleetframe.functions.log_levels import DEFAULT_THRESHOLD, level_from_message
from fleetframe.operators import logs
from fleetframe.operators.ordered import slice_by_number
from fleetframe.session import materialize, run_concurrently, materialize_as_parquet
from fleetframe.sources.callbacks import BulkReceiver, hand_over
from fleetframe.sources.tables import LOG_RECORD_KEY

log = logging.getLogger(__name__)

# A new folder for text files, or a callback that takes a run ID and a batch of ``(seq, line)``.
LogDestination = str | BulkReceiver

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class RoutingResult:
    """The delivered ``lines``, and each destination's error or None, in destination order."""

    lines: DataFrame
    errors: list[str | None]


def route_logs(
    records: DataFrame,
    destinations: Sequence[LogDestination],
    threshold: str = DEFAULT_THRESHOLD,
    *,
    verbose: bool = False,
    classifier: logs.Classifier = level_from_message,
) -> RoutingResult:
    """Classify and filter records, merge buffered blocks, and send the lines to every destination.

    In text output, each line is prefixed with its run ID and a tab, and reading the files in name
    order gives each run in ``seq`` order. A callback receives a run's lines in the same order
    through sequential calls, while different runs are delivered in parallel.
    A failed destination is logged and does not affect the others.
    """
    emitted_df = logs.emissions(
        logs.classify_log_levels(records, classifier), threshold
    )
    sorted_df = materialize(
        emitted_df.select(*LOG_RECORD_KEY, logs.log_line(verbose).alias("log_line"))
        .repartitionByRange("run_id", slice_by_number("seq"))
        .sortWithinPartitions(*LOG_RECORD_KEY)
        .withColumn(_RANGE_COLUMN, F.spark_partition_id())
    )

    def deliver(destination: LogDestination) -> str | None:
        try:
            if callable(destination):
                for batch_df in _split_delivery_batches(sorted_df):
                    hand_over(batch_df.select(*LOG_RECORD_KEY, "log_line"), destination)
            else:
                sorted_df.select(F.concat_ws("\t", "run_id", "log_line")).write.text(
                    destination
                )
        except WORK_ERRORS as error:
            log.warning(
                "Log destination %s failed: %s", destination, format_error(error)
            )
            return format_error(error)
        return None

    errors = run_concurrently(records.sparkSession, deliver, destinations)
    return RoutingResult(sorted_df.drop(_RANGE_COLUMN), errors)


def _split_delivery_batches(sorted_df: DataFrame) -> Iterator[DataFrame]:
    """Split the lines into sequential batches, with each run in a single partition per batch.

    The first batch holds each run's lines from its first range partition, which covers short runs
    entirely. Each later batch holds the next range partition of the runs that span several.
    """
    partition_bounds = (
        sorted_df.groupBy(_RANGE_COLUMN).agg(F.min("run_id"), F.max("run_id")).collect()
    )
    partitions_per_run, continuations = Counter(), []
    for partition_id, first_run, last_run in sorted(partition_bounds):
        if batch_index := partitions_per_run[first_run]:
            continuations.append((partition_id, first_run, batch_index))
        partitions_per_run.update({first_run, last_run})
    if not continuations:
        yield sorted_df
        return

    # Small enough to broadcast: there is at most one continuation per partition.
    join_keys = [_RANGE_COLUMN, "run_id"]
    schema = f"{_RANGE_COLUMN} int, run_id bigint, turn int"
    continuations_df = F.broadcast(
        sorted_df.sparkSession.createDataFrame(continuations, schema)
    )
    yield sorted_df.join(continuations_df, join_keys, "left_anti")
    remaining_df = materialize_as_parquet(
        sorted_df.join(continuations_df, join_keys), partition_by="turn"
    )
    for batch_index in range(1, max(partitions_per_run.values())):
        batch_df = remaining_df.where(F.col("turn") == batch_index)
        yield batch_df.repartition("run_id").sortWithinPartitions(*LOG_RECORD_KEY)
