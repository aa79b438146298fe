"""Tests for log levels, buffered blocks, routing, changelogs and the log level classifier."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from fleetframe.jobs.route_logs import route_logs
from fleetframe.operators import changelogs, logs
from fleetframe.operators.level_model import train_level_model
from fleetframe.plans.logs import queries
from fleetframe.sources.tables import read_table
from tests.comparison import get_physical_plan, rows
from tests.recording import CallRecorder

LEVELS = ["PROGRESS", "DETAILED", "DEBUG", "VERBOSE"]
NOON = datetime(2025, 3, 3, 12)


def reference_log_output(records, threshold):
    """Return the output of a reference logger that processes records sequentially."""
    emitted, buffers = [], {}
    for record in sorted(set(records)):
        is_enabled = LEVELS.index(record.level_name) <= LEVELS.index(threshold)
        messages = [record.message or ""] * is_enabled
        if record.is_flush:
            messages = buffers.pop(record.run_id, []) + messages
        elif record.is_retain or record.run_id in buffers:
            buffers.setdefault(record.run_id, []).extend(messages)
            continue
        if messages:
            emitted.append((*record[:4], len(messages), "\r\n".join(messages)))
    return emitted


@pytest.mark.parametrize("threshold", ["PROGRESS", "DEBUG", "VERBOSE"])
def test_emissions_match_sequential_reference(spark, awkward_dir, threshold):
    classified_df = logs.classify_log_levels(read_table(spark, awkward_dir, "run_logs"))
    expected = reference_log_output(
        classified_df.select(*logs.BLOCK_INPUT_COLUMNS).collect(), threshold
    )
    assert rows(logs.emissions(classified_df, threshold)) == expected


def test_log_retain_flush_query_uses_debug_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    logs_df = logs.classify_log_levels(read_table(spark, data_dir, "run_logs")).select(
        *logs.BLOCK_INPUT_COLUMNS
    )
    assert rows(queries.log_retain_flush(spark, data_dir)) == reference_log_output(
        logs_df.collect(), "DEBUG"
    )


def test_classifier_applies_only_when_level_is_missing(table):
    logs_df = table(
        "seq int, log_level string, tool string",
        (1, "debug", "verbose"),
        (2, "", "verbose"),
        (3, None, "x"),
    )
    classified_df = logs.classify_log_levels(logs_df, lambda record: record["tool"])
    assert rows(classified_df, "seq", "level_name", "is_valid") == [
        (1, "DEBUG", True),
        (2, "VERBOSE", True),
        (3, "PROGRESS", False),
    ]


def test_healthy_destinations_receive_same_ordered_lines(table, tmp_path):
    logs_df = table(
        "run_logs",
        {"run_id": 1, "seq": 10, "message": "\td"},
        {
            "run_id": 1,
            "seq": 3,
            "message": "hidden",
            "is_flush": True,
            "log_level": "DEBUG",
        },
        {"run_id": 1, "seq": 2, "message": "b"},
        {"run_id": 1, "seq": 1, "message": "a", "is_retain": True},
        {"run_id": 2, "seq": 1, "message": "e"},
        {"run_id": 2, "seq": 2, "message": "never flushed", "is_retain": True},
        logged_at=NOON,
    )
    recorder = CallRecorder(tmp_path / "calls")
    failing_callback = lambda run_id, lines: 1 / 0
    existing_path = str(tmp_path)
    destinations = [
        failing_callback,
        f"{tmp_path}/text",
        existing_path,
        recorder.callback(),
    ]

    result = route_logs(logs_df, destinations, verbose=True)

    assert [error is None for error in result.errors] == [False, True, False, True]
    expected = [
        (1, [[3, f"{NOON} [DEBUG] a\r\nb"], [10, f"{NOON} [DETAILED] \td"]]),
        (2, [[1, f"{NOON} [PROGRESS] e"]]),
    ]
    assert recorder.calls() == expected
    written = b"".join(
        part.read_bytes() for part in sorted(tmp_path.glob("text/part-*"))
    )
    expected_lines = [
        f"{run_id}\t{line}\n" for run_id, lines in expected for _, line in lines
    ]
    assert written.decode() == "".join(expected_lines)


def test_callback_receives_large_runs_in_order(spark, table, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys_df = spark.range(550_000).selectExpr("id div 400000 AS run_id", "id AS seq")
    logs_df = keys_df.unionByName(table("run_logs"), allowMissingColumns=True)

    def append_to_file(run_id, lines):
        with open(tmp_path / f"run-{run_id}", "a") as file:
            file.writelines(f"{seq}\n" for seq, _ in lines)

    assert route_logs(logs_df, [append_to_file]).errors == [None]
    received = [
        seq for run in (0, 1) for seq in (tmp_path / f"run-{run}").read_text().split()
    ]
    assert list(map(int, received)) == list(range(550_000))


def test_filters_changelog_by_release(table):
    text = "intro\n## [2.0.0] - 2025-01-02\n### Fixed\n- (db) new\n\n## 1.0.0 - 2025-01-01\n- old"
    changes_df = changelogs.list_changes(table("text string", (text,)), key=[])
    latest_df, older_df = (
        changelogs.filter_changes_by_release(changes_df, version)
        for version in (None, "1.0.0")
    )
    assert rows(latest_df) == [(4, "2.0.0", "Fixed", "db", "- (db) new", True)]
    assert rows(older_df) == [(7, "1.0.0", "", "", "- old", False)]
    assert "Exchange" not in get_physical_plan(changes_df)


def test_model_accuracy_is_comparable_to_prefix_baseline_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    records = read_table(spark, data_dir, "run_logs").selectExpr(
        "run_id", "seq", "upper(log_level) AS label", "coalesce(message, '') AS text"
    )
    records = {(record.run_id, record.seq): record for record in records.collect()}
    train_keys = {
        key for key, record in records.items() if record.label in LEVELS and key[0] % 5
    }
    counts_by_prefix = defaultdict(Counter)
    for record in map(records.get, train_keys):
        counts_by_prefix[record.text[:6]][record.label] += 1
    total_counts = sum(counts_by_prefix.values(), Counter())

    predictions = queries.learned_log_level(spark, data_dir).collect()

    assert sorted(row[:2] for row in predictions) == sorted(records.keys() - train_keys)
    text_level_pairs = {
        (records[row[:2]].text, row.predicted_level) for row in predictions
    }
    assert len(text_level_pairs) == len(dict(text_level_pairs))
    holdout = [row for row in predictions if row.label]
    votes = [
        counts_by_prefix.get(records[row[:2]].text[:6], total_counts) for row in holdout
    ]
    baseline_correct = sum(
        row.label == max(sorted(v), key=v.get) for row, v in zip(holdout, votes)
    )
    model_correct = sum(row.label == row.predicted_level for row in holdout)
    assert len(holdout) > 500 and model_correct >= baseline_correct - 0.02 * len(
        holdout
    )


@pytest.mark.parametrize(
    "examples, predicted",
    [
        ([], ["PROGRESS", "PROGRESS"]),
        ([("a", "DEBUG")], ["DEBUG", "DEBUG"]),
        ([("trace x", "VERBOSE"), (None, "DETAILED")], ["DETAILED", "VERBOSE"]),
    ],
)
def test_model_handles_small_training_sets(table, examples, predicted):
    model = train_level_model(table("message string, label string", *examples))
    messages_df = table("message string", (None,), ("Trace y",))
    assert [level for _, level in rows(model.predict(messages_df))] == predicted
