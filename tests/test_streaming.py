"""Tests for streaming across micro-batches, restarts, replays and late-arriving duplicates."""

import json
import re
from collections import defaultdict
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from fleetframe.sources.datasets import Dataset
from fleetframe.sources.tables import read_table_stream
from fleetframe.streaming.counters import read_emitted_differences, stream_differences
from fleetframe.streaming.log_blocks import read_emitted_blocks, stream_blocks
from fleetframe.streaming.request_hours import read_hourly_metrics, stream_request_hours
from tests.comparison import rows


def day(day_of_month, hour=0, minute=0):
    return datetime(2025, 3, day_of_month, hour, minute)


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def run_batches(spark, table, tmp_path, output):
    """Return a runner that restarts the stream for each batch and forces a replay of the second."""

    def run(table_name, start_stream, *batches, **defaults):
        input_dir = f"{tmp_path}/inbox"
        for batch_id, batch in enumerate(batches):
            table(table_name, *batch, **defaults).coalesce(1).write.parquet(
                input_dir, mode="append"
            )
            start_stream(
                read_table_stream(spark, input_dir, table_name), folder=output
            ).awaitTermination()
            if batch_id == 1:
                for commit in tmp_path.glob("output/progress/commits/*1*"):
                    commit.unlink()

    return run


@pytest.fixture
def state_read(spark, output, monkeypatch):
    """Return a function listing, per batch, the state tables whose earlier data it read."""
    folders_read = defaultdict(set)
    original_read = Dataset.read

    def read_spy(dataset, *parts):
        folders_read[dataset.next_number()].update(part.folder for part in parts)
        return original_read(dataset, *parts)

    def get_reads_by_batch():
        prior_tables = [
            {},
            *(version.tables for version in Dataset(spark, output).versions()),
        ]
        return [
            {
                name.split("/")[0]
                for name, part in tables.items()
                if part.folder in folders_read[batch_id]
            }
            for batch_id, tables in enumerate(prior_tables[:-1])
        ]

    monkeypatch.setattr(Dataset, "read", read_spy)
    return get_reads_by_batch


def sample(polled_day, received_day, txn_count):
    return {
        "polled_at": day(polled_day),
        "received_at": day(received_day),
        "txn_count": txn_count,
    }


def test_stream_fails_when_checkpoint_is_lost(spark, run_batches, output):
    Dataset(spark, output).publish({}, number=5)
    with pytest.raises(StreamingQueryException, match="PROGRESS_LOST"):
        run_batches(
            "db_polls", stream_differences, [sample(3, 3, 1)], server_id=1, db_name="a"
        )


def test_differences_skip_duplicate_and_out_of_order_samples(
    spark, run_batches, output
):
    run_batches(
        "db_polls",
        stream_differences,
        [sample(3, 3, 10), sample(2, 3, 4), sample(9, 3, None)],
        [sample(3, 3, 10), sample(4, 6, 11), sample(5, 5, 3)],
        [sample(1, 7, 99), sample(6, 7, 8)],
        server_id=1,
        db_name="a",
    )
    assert rows(
        read_emitted_differences(spark, output).drop("server_id", "db_name")
    ) == [
        (day(2), 4, None, None, None),
        (day(3), 10, day(2), 4, 6),
        (day(5), 3, day(3), 10, -7),
        (day(6), 8, day(5), 3, 5),
    ]


def test_batch_reads_only_its_own_keys_from_state_store(spark, table, tmp_path, output):
    def run_batch(num_servers, polled_day):
        polls_df = table(
            "db_polls",
            *zip(range(num_servers)),
            db_name="a",
            **sample(polled_day, polled_day, 1),
        )
        polls_df.write.parquet(f"{tmp_path}/in", mode="append")
        query = stream_differences(
            read_table_stream(spark, f"{tmp_path}/in", "db_polls"), output
        )
        query.awaitTermination()
        (state,) = query.lastProgress.stateOperators
        read_metrics = ("rocksdbGetCount", "rocksdbTotalBytesReadThroughIterator")
        return (
            state.numRowsTotal,
            state.numRowsUpdated,
            *(state.customMetrics[n] for n in read_metrics),
        )

    run_batch(300, polled_day=1)
    small_state = run_batch(100, polled_day=2)
    run_batch(3000, polled_day=3)
    large_state = run_batch(100, polled_day=4)

    assert (small_state[:2], large_state[:2]) == ((300, 100), (3000, 100))
    assert (
        large_state[2:] == small_state[2:]
        and large_state[2] <= 300
        and large_state[3] == 0
    )
    assert (
        read_emitted_differences(spark, output).where("difference = 0").count() == 500
    )


def test_latest_samples_are_stored_by_native_state_operator(
    spark, table, tmp_path, output, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    base_count = 2**62
    for received_day, polled_days in enumerate(
        [(1, 3, 2), (1, 2), (3,), (6, 4, 5, 6)], start=10
    ):
        samples = [
            sample(n, received_day, base_count + n) | {"db_name": db}
            for n in polled_days
            for db in "ab"
        ]
        table("db_polls", *samples, server_id=1).write.parquet(
            f"{tmp_path}/in", mode="append"
        )
        query = stream_differences(
            read_table_stream(spark, f"{tmp_path}/in", "db_polls"), output
        )
        query.awaitTermination()

    assert [state.operatorName for state in query.lastProgress.stateOperators] == [
        "stateStoreSave"
    ]
    assert rows(
        read_emitted_differences(spark, output),
        "db_name",
        "txn_count",
        "previous_count",
    ) == [
        (db, base_count + n, base_count + n - 1 if n > 1 else None)
        for db in "ab"
        for n in range(1, 7)
    ]


def test_small_batch_updates_large_state_incrementally(spark, run_batches, output):
    large_batch = [{"run_id": n, "seq": 1} for n in range(2000)]
    run_batches(
        "run_logs",
        stream_blocks,
        large_batch,
        [{"run_id": 7, "seq": 2}],
        is_retain=True,
    )
    dataset = Dataset(spark, output)
    before, after = (version.tables for version in dataset.versions())
    assert all(
        after[name] == table for name, table in before.items() if not table.appended
    )
    assert {dataset.read(after[name]).count() for name in after.keys() - before} == {1}


def test_readers_ignore_uncommitted_appends(spark, output):
    dataset = Dataset(spark, output)
    for i in range(3):
        if i:
            dataset.stage(spark.range(-1, 0), append_to="log")
        dataset.publish({"log": dataset.stage(spark.range(i, i + 1), append_to="log")})
    dataset.stage(spark.range(-1, 0), append_to="log")
    assert rows(Dataset(spark, output).table("log")) == [(0,), (1,), (2,)]


def test_buffered_records_are_read_only_on_flush(
    spark, run_batches, output, state_read
):
    def make_batch(*seqs):
        flags = (
            {"seq": n, "is_retain": n % 4 == 1, "is_flush": n % 4 == 0} for n in seqs
        )
        return [
            {"run_id": run, "message": str(f["seq"]), **f}
            for f in flags
            for run in range(20)
        ]

    start_stream = partial(stream_blocks, bucket_rows=30)
    run_batches(
        "run_logs",
        start_stream,
        make_batch(1, 2),
        make_batch(3),
        make_batch(4, 5, 6, 7),
        make_batch(8),
    )

    assert ["held" in tables for tables in state_read()] == [False, False, True, True]
    assert rows(read_emitted_blocks(spark, output), "run_id", "message") == [
        (run, "\r\n".join(block)) for run in range(20) for block in ("1234", "5678")
    ]


def test_late_rows_update_past_hourly_aggregates(
    spark, run_batches, output, state_read
):
    def make_request(polled_at, session_no, received_day, **fields):
        return dict(
            polled_at=polled_at,
            session_no=session_no,
            received_at=day(received_day),
            **fields,
        )

    duplicate = make_request(day(3, 5, 10), 51, 3, cpu_time=2, blocked_by=52)
    run_batches(
        "request_polls",
        stream_request_hours,
        [duplicate, duplicate, make_request(day(3, 5), 50, 3, cpu_time=100)],
        [duplicate, make_request(day(9, 2, 30), 51, 9)],
        [
            make_request(
                day(3, 5, 59), 51, 4, cpu_time=3, total_elapsed_time=-4, blocked_by=-2
            )
        ],
        server_id=1,
        request_no=0,
    )
    assert ["counted" in tables for tables in state_read()] == [False, True, False]
    assert rows(read_hourly_metrics(spark, output)) == [
        (1, day(3, 5), 2, 1, 5, -4),
        (1, day(9, 2), 1, 0, 0, 0),
    ]
