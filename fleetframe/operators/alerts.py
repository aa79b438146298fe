"""Metric alerts with hysteresis: separate thresholds open and close an alert."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.errors import FleetError
from fleetframe.functions.text import exact_column, is_true
from fleetframe.operators.ordered import (
    max_preceding,
    min_following,
    with_running_aggregates,
)


@dataclass(frozen=True)
class AlertRule:
    """Alert thresholds for the time series identified by ``keys``.

    An alert opens at the second consecutive sample whose ``metric`` exceeds ``open_above``, and
    closes at the next sample below ``close_below``. This prevents flapping caused by a single
    spike or by a value that fluctuates around a threshold.
    """

    keys: Sequence[str]
    metric: str
    open_above: float
    close_below: float
    time: str = "polled_at"

    def __post_init__(self) -> None:
        if not self.keys or self.close_below > self.open_above:
            raise FleetError(
                "INVALID_ALERT_RULE", "needs keys, and may not close above opening"
            )

    def samples(self, df: DataFrame) -> DataFrame:
        """Select ``series, time, value``, dropping null times and values. Keys may be null."""
        return df.select(
            F.struct(*map(exact_column, self.keys)).alias("series"),
            exact_column(self.time).alias("time"),
            exact_column(self.metric).alias("value"),
        ).dropna()


def find_alerts(df: DataFrame, rule: AlertRule) -> DataFrame:
    """Return one row per alert with its keys, ``opened_at`` and ``closed_at`` (null while open).

    ``samples`` counts from the opening sample (inclusive) to the closing one (exclusive), and
    ``peak`` is their maximum. Rows with the same keys and time are deduplicated, keeping the
    maximum value.
    """
    alerts = find_series_alerts(distinct_samples(rule.samples(df)), rule)
    return alerts.select("series.*", *alerts.drop("series").columns)


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples by series and time, as input for :func:`find_series_alerts`."""
    deduplicated = samples.groupBy("series", "time").agg(F.max("value").alias("value"))
    return deduplicated.withColumns(
        {"weight": F.lit(1).cast("long"), "opens": F.lit(False)}
    )


def find_series_alerts(samples: DataFrame, rule: AlertRule) -> DataFrame:
    """Return the alerts for each ``series``, given deduplicated samples.

    A sample with ``opens`` set represents an alert that is already open: ``time`` is the alert's
    opening time, ``value`` its peak and ``weight`` its sample count.
    """
    time, value = F.col("time"), F.col("value")
    close_time = F.when(value < rule.close_below, time)
    with_neighbours = with_running_aggregates(
        samples,
        ["series"],
        ["time"],
        previous=max_preceding(F.struct("time", "value")),
        last_closing=max_preceding(close_time, with_own_row=True),
        closed_at=min_following(close_time),
    )
    both_above_threshold = F.least(value, "previous.value") > rule.open_above
    trigger_time = F.when(
        F.col("opens") | (F.isnotnull("previous") & both_above_threshold), time
    )
    with_last_trigger = with_running_aggregates(
        with_neighbours,
        ["series"],
        ["time"],
        last_trigger=max_preceding(trigger_time, True),
    )
    is_closed = is_true(F.col("last_closing") > F.col("last_trigger"))
    return (
        with_last_trigger.where(F.isnotnull("last_trigger") & ~is_closed)
        .groupBy("series", "closed_at")
        .agg(
            F.min(time).alias("opened_at"),
            F.sum("weight").alias("samples"),
            F.max(value).alias("peak"),
        )
        .select("series", "opened_at", "closed_at", "samples", "peak")
    )
