"""Time series analysis of database poll samples."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetframe.functions.times import days_between, moment, seconds_between
from fleetframe.operators.joins import skew_join
from fleetframe.operators.ordered import (
    max_preceding,
    min_following,
    with_running_aggregates,
)
from fleetframe.session import materialize
from fleetframe.sources.tables import DATABASE, POLL_KEY

SAMPLE_COLUMNS = ("db_state", "used_pages", "txn_count")
FLAT_SLOPE = 1e-6


def _lower_median_from_histogram(keys: Sequence[str], value: Column) -> Column:
    """Compute each group's exact lower median from a histogram with a ``count`` column.

    The window processes one row per distinct value, regardless of the group's sample count.
    """
    window = Window.partitionBy(*keys)
    reaches_midpoint = 2 * F.sum("count").over(window.orderBy(value)) >= F.sum(
        "count"
    ).over(window)
    return F.min(F.when(reaches_midpoint, value)).over(window)


def build_poll_sequence(samples: DataFrame) -> DataFrame:
    """Return one row per poll, with its server's ``previous_polled_at`` and ``next_polled_at``."""
    return with_running_aggregates(
        materialize(samples.select(*POLL_KEY).distinct()),
        ["server_id"],
        order=["polled_at"],
        previous_polled_at=max_preceding("polled_at"),
        next_polled_at=min_following("polled_at"),
    )


def detect_database_changes(samples: DataFrame) -> DataFrame:
    """Return the databases ``found`` or ``lost`` between consecutive polls of a server.

    Each sample emits two candidate events: found since the previous poll, and lost by the next
    poll. If a database is present in two consecutive polls, the events between them cancel out.
    """

    def build_event(start_col: str, end_col: str, is_found: bool) -> Column:
        return F.struct(
            F.col(start_col).alias("previous_polled_at"),
            F.col(end_col).alias("polled_at"),
            F.lit(is_found).alias("is_found"),
        )

    events = F.array(
        build_event("previous_polled_at", "polled_at", True),
        build_event("polled_at", "next_polled_at", False),
    )
    change_kind = F.when(F.every("is_found"), "found").when(~F.some("is_found"), "lost")
    polled_databases = samples.select(*POLL_KEY, "db_name").distinct()
    return (
        skew_join(polled_databases, build_poll_sequence(samples), POLL_KEY, "left")
        .select(*DATABASE, F.inline(events))
        .dropna()
        .groupBy(*POLL_KEY, "db_name", "previous_polled_at")
        .agg(change_kind.alias("change_kind"))
        .dropna(subset="change_kind")
        .select(*POLL_KEY, "db_name", "change_kind", "previous_polled_at")
    )


def find_gaps(samples: DataFrame, tolerance: float = 2) -> DataFrame:
    """Return the poll intervals that exceed ``tolerance`` times the server's median interval."""
    intervals = (
        build_poll_sequence(samples)
        .select(
            "server_id",
            F.col("previous_polled_at").alias("gap_start"),
            F.col("polled_at").alias("gap_end"),
            seconds_between("previous_polled_at", "polled_at").alias("gap_seconds"),
        )
        .dropna()
    )
    median = _lower_median_from_histogram(["server_id"], F.col("gap_seconds"))
    histogram = intervals.groupBy("server_id", "gap_seconds").count()
    median_intervals = histogram.select(
        "server_id", median.alias("usual_seconds")
    ).distinct()
    return skew_join(intervals, median_intervals, ["server_id"]).where(
        F.col("gap_seconds") > tolerance * F.col("usual_seconds")
    )


def forecast_growth(
    samples: DataFrame, horizon: datetime, min_samples: int = 5
) -> DataFrame:
    """Fit a least squares trend to each database's ``used_pages`` and project it to ``horizon``."""
    points = (
        samples.where(F.col("used_pages").isNotNull())
        .select(*DATABASE, "polled_at", "used_pages")
        .distinct()
        .withColumn("day", days_between(moment(horizon), "polled_at"))
    )
    slope = F.regr_slope("used_pages", "day")
    is_constant = F.min("used_pages") == F.max("used_pages")
    forecast = F.when(is_constant, F.min("used_pages").cast("double"))
    return (
        points.groupBy(*DATABASE)
        .agg(
            F.count("*").alias("samples"),
            F.when(F.abs(slope) < FLAT_SLOPE, 0.0)
            .otherwise(slope)
            .alias("pages_per_day"),
            forecast.otherwise(F.regr_intercept("used_pages", "day")).alias(
                "forecast_pages"
            ),
        )
        .where(F.col("samples") >= min_samples)
    )


def detect_log_usage_anomalies(
    samples: DataFrame,
    baseline_end: datetime,
    min_samples: int = 8,
    mad_multiplier: int = 5,
) -> DataFrame:
    """Return the samples at or after ``baseline_end`` whose log usage is far above the baseline.

    Per database, ``usual_pct`` is the median of the earlier samples and ``spread_pct`` is their
    median absolute deviation (MAD), with a minimum of 1. Using medians prevents historical spikes
    from inflating the threshold.
    """
    usage = F.col("log_used_pct")
    is_baseline = F.col("polled_at") < moment(baseline_end)
    readings = samples.where(usage.isNotNull()).select(*DATABASE, "polled_at", usage)
    deviation = usage - F.col("usual_pct")
    mad = F.greatest(
        _lower_median_from_histogram(DATABASE, F.abs(deviation)), F.lit(1)
    ).cast("decimal(6,2)")
    baselines = (
        readings.where(is_baseline)
        .distinct()
        .groupBy(*DATABASE, usage)
        .count()
        .withColumn("samples", F.sum("count").over(Window.partitionBy(*DATABASE)))
        .where(F.col("samples") >= min_samples)
        .withColumn("usual_pct", _lower_median_from_histogram(DATABASE, usage))
        .select(*DATABASE, "usual_pct", mad.alias("spread_pct"))
        .distinct()
    )
    return (
        skew_join(readings.where(~is_baseline), baselines, DATABASE)
        .where(deviation > mad_multiplier * F.col("spread_pct"))
        .distinct()
    )


def merge_latest_samples(state: DataFrame | None, samples: DataFrame) -> DataFrame:
    """Upsert new samples into the state table of each database's first poll and latest sample.

    The merge is idempotent and does not depend on the order in which samples arrive.
    """
    polled_at = F.col("polled_at")
    updates = samples.select(
        *DATABASE,
        polled_at.alias("first_polled_at"),
        polled_at.alias("last_polled_at"),
        *SAMPLE_COLUMNS,
    )
    return (
        (updates if state is None else state.unionByName(updates))
        .groupBy(*DATABASE)
        .agg(
            F.min("first_polled_at").alias("first_polled_at"),
            F.max(F.struct("last_polled_at", *SAMPLE_COLUMNS)).alias("latest"),
        )
        .select(*DATABASE, "first_polled_at", "latest.*")
    )
