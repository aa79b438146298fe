"""Tests for batch and streaming alerts, checked against a sequential reference implementation."""

from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest

from fleetframe.errors import FleetError
from fleetframe.operators.alerts import AlertRule, find_alerts
from fleetframe.streaming.alerts import (
    read_alert_changes,
    read_alert_history,
    stream_alerts,
)
from tests.comparison import rows

SAMPLES_SCHEMA = "`host.name` string, polled_at timestamp_ntz, load int"
RULE = AlertRule(["host.name"], "load", open_above=40, close_below=20)


def hour(offset):
    return datetime(2025, 3, 8) + timedelta(hours=offset)


def reference_alerts(samples):
    alerts = []
    valid_samples = sorted(
        {s for s in samples if s[2] is not None}, key=lambda s: (s[0] or "", s[1])
    )
    for host, series in groupby(valid_samples, lambda sample: sample[0]):
        alert, previous_load = None, 0
        for _, polled_at, load in series:
            if alert is None and min(load, previous_load) > 40:
                alerts.append(alert := [host, polled_at, None, 0, load])
            if alert and load < 20:
                alert[2], alert = polled_at, None
            if alert:
                alert[3:] = alert[3] + 1, max(alert[4], load)
            previous_load = load
    return list(map(tuple, alerts))


def generate_random_samples():
    rng = Random(0)
    loads = [None, 5, 19, 20, 40, 41, 41, 70, 90]
    hosts = [None, *"abcdefghijklmno"]
    return [(host, hour(n), rng.choice(loads)) for n in range(40) for host in hosts]


@pytest.fixture
def deliver(spark, table, tmp_path):
    def process_batch(*samples):
        table(SAMPLES_SCHEMA, *samples).coalesce(1).write.parquet(
            f"{tmp_path}/in", mode="append"
        )
        stream_df = spark.readStream.schema(SAMPLES_SCHEMA).parquet(f"{tmp_path}/in")
        stream_alerts(stream_df, RULE, f"{tmp_path}/out").awaitTermination()
        return rows(read_alert_history(spark, f"{tmp_path}/out"))

    return process_batch


def test_batch_alerts_match_reference_implementation(table):
    samples = generate_random_samples()
    alerts_df = find_alerts(
        table(SAMPLES_SCHEMA, *samples, *samples[::3], ("a", None, 99)), RULE
    )
    assert rows(alerts_df) == reference_alerts(samples)


def test_history_matches_reference_after_each_micro_batch(deliver, tmp_path):
    rng = Random(1)
    batches = [[], [], [], []]
    delivered_samples = []
    for i, sample in enumerate(generate_random_samples()):
        batch_index = i // 160
        # Only half of the hosts send late and duplicate samples.
        is_unreliable = (sample[0] or "") < "h" and rng.random() < 0.2
        for batch in (
            rng.choices(batches[batch_index:], k=2)
            if is_unreliable
            else [batches[batch_index]]
        ):
            batch.append(sample)

    for batch in batches:
        delivered_samples += batch
        assert deliver(*batch) == reference_alerts(delivered_samples)
        for commit_file in (
            tmp_path.glob("out/progress/commits/*1*") if batch is batches[1] else ()
        ):
            commit_file.unlink()


def test_late_sample_retracts_invalidated_alert(spark, deliver, tmp_path):
    assert deliver(("a", hour(0), 50), ("a", hour(2), 60)) == [
        ("a", hour(2), None, 1, 60)
    ]
    assert deliver(("a", hour(1), 30)) == []
    changes_df = read_alert_changes(spark, f"{tmp_path}/out")
    assert rows(changes_df, "batch_no", "is_withdrawn") == [(0, False), (1, True)]


def test_rejects_overlapping_thresholds():
    with pytest.raises(FleetError, match="INVALID_ALERT_RULE"):
        AlertRule(["host"], "load", open_above=20, close_below=40)
