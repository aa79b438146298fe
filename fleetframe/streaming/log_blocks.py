"""Buffer records from an unbounded log stream and concatenate them into blocks."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetframe.functions.log_levels import DEFAULT_THRESHOLD
from fleetframe.operators import logs
from fleetframe.operators.joins import skew_join, union_all
from fleetframe.session import materialize, run_parallel_actions
from fleetframe.sources.datasets import Dataset, StoredTable
from fleetframe.streaming.batches import start_batches
from fleetframe.streaming.state import BUCKET_ROWS, KeyedState

EMISSIONS_TABLE = "emissions"

_RUN_KEY = ["run_id"]


def stream_blocks(
    records: DataFrame,
    folder: str,
    threshold: str = DEFAULT_THRESHOLD,
    interval: timedelta | None = None,
    bucket_rows: int = BUCKET_ROWS,
) -> StreamingQuery:
    """Start the streaming equivalent of :func:`fleetframe.operators.logs.emissions`.

    Micro-batches must follow each run's ``seq`` order; rows within a batch may be in any order. A
    batch reads positions only for its own runs, and buffered records only for the blocks it
    flushes, so a block can stay open indefinitely and grow beyond a task's memory. Read the result
    with :func:`read_emitted_blocks`.
    """
    prepared = logs.prepare_block_input(logs.classify_log_levels(records), threshold)
    return start_batches(
        prepared, folder, partial(_process_batch, bucket_rows=bucket_rows), interval
    )


def read_emitted_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return Dataset(spark, folder).table(EMISSIONS_TABLE)


def _process_batch(
    batch: DataFrame,
    dataset: Dataset,
    stored: Mapping[str, StoredTable],
    bucket_rows: int,
) -> dict[str, StoredTable]:
    position_state = KeyedState(
        dataset, stored, "positions", _RUN_KEY, _get_high_water_marks, bucket_rows
    )
    buffer_state = KeyedState(
        dataset, stored, "held", _RUN_KEY, _drop_flushed_records, bucket_rows
    )
    seq = F.col("seq")
    is_buffered = F.isnull("emitted_by")
    is_placeholder = F.isnull("level_name")

    position_template = batch.select(
        "run_id", seq.alias("last_seq"), seq.alias("done_seq")
    )
    run_ids = batch.select(_RUN_KEY).distinct()
    high_water_marks = _get_high_water_marks(
        skew_join(
            position_state.read(batch, position_template),
            run_ids,
            _RUN_KEY,
            "left_semi",
        )
    )
    with_positions = skew_join(batch.distinct(), high_water_marks, _RUN_KEY, "left")
    new_records = with_positions.where("(seq <= last_seq) IS NOT TRUE")
    # One placeholder row with no level or message represents all of a run's buffered records.
    placeholders = high_water_marks.where(
        "done_seq IS DISTINCT FROM last_seq"
    ).selectExpr("run_id", "last_seq AS seq", "true AS is_retain", "false AS is_flush")
    assigned = materialize(logs.assign_blocks(union_all([new_records, placeholders])))

    flush_markers = assigned.where(is_placeholder & ~is_buffered)
    to_buffer = assigned.where(is_buffered & F.isnotnull("message")).union(
        flush_markers
    )
    to_buffer = to_buffer.select("run_id", "seq", "message")
    flushed_records = skew_join(
        _drop_flushed_records(buffer_state.read(flush_markers, to_buffer)).dropna(),
        flush_markers.select(*_RUN_KEY, "emitted_by"),
        _RUN_KEY,
    )
    new_positions = assigned.select(
        *_RUN_KEY, seq.alias("last_seq"), F.when(~is_buffered, seq).alias("done_seq")
    )
    emissions, *_ = run_parallel_actions(
        batch.sparkSession,
        partial(
            dataset.stage,
            logs.concat_block_messages(union_all([assigned, flushed_records])),
            EMISSIONS_TABLE,
        ),
        partial(position_state.append, _get_high_water_marks(new_positions)),
        partial(buffer_state.append, to_buffer),
    )
    return {**position_state.tables, **buffer_state.tables, EMISSIONS_TABLE: emissions}


def _get_high_water_marks(positions: DataFrame) -> DataFrame:
    """Return the maximum ``last_seq`` and ``done_seq`` for each run.

    ``last_seq`` is the last record received. All records after ``done_seq`` are still buffered.
    """
    return positions.groupBy(_RUN_KEY).agg(
        F.max("last_seq").alias("last_seq"), F.max("done_seq").alias("done_seq")
    )


def _drop_flushed_records(held: DataFrame) -> DataFrame:
    """Drop buffered records that have been flushed, keeping each run's latest flush marker.

    A flush marker is a row with a null message whose ``seq`` records how far the run was flushed.
    """
    flush_positions = (
        held.where("message IS NULL")
        .groupBy(_RUN_KEY)
        .agg(F.max("seq").alias("flushed_to"))
    )
    is_flushed = "seq < flushed_to OR (seq = flushed_to AND message IS NOT NULL)"
    return (
        skew_join(held, flush_positions, _RUN_KEY, "left")
        .where(f"({is_flushed}) IS NOT TRUE")
        .drop("flushed_to")
    )
