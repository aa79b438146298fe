"""Maintain a persisted alert history from a stream of samples, correcting it for late data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetframe.operators.alerts import AlertRule, find_series_alerts, distinct_samples
from fleetframe.operators.joins import skew_join, union_all
from fleetframe.session import materialize, run_parallel_actions
from fleetframe.sources.datasets import Dataset, StoredTable
from fleetframe.streaming.batches import start_batches
from fleetframe.streaming.state import KeyedState

CHANGES_TABLE = "changes"

_HISTORY_TABLE = "history"
_SERIES_KEY = ["series"]
_ALERT_KEY = ["series", "opened_at"]
_ALERT_VALUE_COLUMNS = ["closed_at", "samples", "peak"]


def stream_alerts(
    stream_df: DataFrame,
    rule: AlertRule,
    folder: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the result of :func:`fleetframe.operators.alerts.find_alerts` in ``folder``.

    Rows may be out of order, duplicated or arbitrarily late. A series whose samples arrive in order
    resumes from a one-row summary. Only a series with a late sample is recomputed from its stored
    samples, which may add, shift, split or retract its alerts. Use a separate folder for each rule.
    """
    return start_batches(
        rule.samples(stream_df), folder, partial(_process_batch, rule=rule), interval
    )


def read_alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all alerts as of the latest micro-batch, with the same columns as ``find_alerts``."""
    dataset = Dataset(spark, folder)
    stored = dataset.require_latest().tables
    revisions = KeyedState(dataset, stored, _HISTORY_TABLE, _SERIES_KEY).whole(
        dataset.read(stored[CHANGES_TABLE])
    )
    current_df = _get_latest_revisions(_ALERT_KEY, revisions).where("NOT is_withdrawn")
    return current_df.select("series.*", "opened_at", *_ALERT_VALUE_COLUMNS)


def read_alert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alert change log, with ``batch_no`` and ``is_withdrawn``, for notifications."""
    changes_df = Dataset(spark, folder).table(CHANGES_TABLE)
    return changes_df.select("series.*", *changes_df.drop("series").columns)


def _process_batch(
    batch: DataFrame,
    dataset: Dataset,
    stored: Mapping[str, StoredTable],
    rule: AlertRule,
) -> dict[str, StoredTable]:
    sample_state = KeyedState(dataset, stored, "samples", _SERIES_KEY, distinct_samples)
    summary_state = KeyedState(
        dataset,
        stored,
        "summaries",
        _SERIES_KEY,
        partial(_get_latest_revisions, _SERIES_KEY),
    )
    history_state = KeyedState(
        dataset,
        stored,
        _HISTORY_TABLE,
        _SERIES_KEY,
        partial(_get_latest_revisions, _ALERT_KEY),
    )
    batch_columns = {"batch_no": F.lit(dataset.next_number()).cast("long")}

    incoming_df = materialize(distinct_samples(batch))
    summary_template_df = incoming_df.withColumns(
        {"last_time": F.col("time"), **batch_columns}
    )
    earliest_df = incoming_df.groupBy(_SERIES_KEY).agg(F.min("time").alias("earliest"))
    summaries_df = _get_latest_revisions(
        _SERIES_KEY, summary_state.read(incoming_df, summary_template_df)
    ).join(earliest_df, _SERIES_KEY)
    summaries_df = materialize(
        summaries_df.withColumn("is_late", F.col("earliest") <= F.col("last_time"))
    )
    late_series_df = summaries_df.where("is_late").select(_SERIES_KEY)

    stored_samples_df = skew_join(
        sample_state.read(late_series_df, incoming_df),
        late_series_df,
        _SERIES_KEY,
        "left_semi",
    )
    seed_samples_df = summaries_df.where("NOT is_late").select(incoming_df.columns)
    samples_df = materialize(
        distinct_samples(incoming_df.union(stored_samples_df)).union(seed_samples_df)
    )
    alerts_df = materialize(find_series_alerts(samples_df, rule))

    def stage_changes() -> StoredTable:
        current_df = alerts_df.withColumns(
            {"is_withdrawn": F.lit(False), **batch_columns}
        )
        previous_df = _get_latest_revisions(
            _ALERT_KEY,
            skew_join(
                history_state.read(late_series_df, current_df),
                late_series_df,
                _SERIES_KEY,
                "left_semi",
            ),
        )
        changes_df = _diff_alerts(
            previous_df.where("NOT is_withdrawn"), current_df
        ).withColumns(batch_columns)
        staged = dataset.stage(changes_df, append_to=CHANGES_TABLE)
        history_state.append(dataset.read(staged))
        return staged

    staged_changes, *_ = run_parallel_actions(
        batch.sparkSession,
        stage_changes,
        partial(sample_state.append, incoming_df),
        partial(
            summary_state.append,
            _summarize_series(samples_df, alerts_df).withColumns(batch_columns),
        ),
    )
    return {
        **sample_state.tables,
        **summary_state.tables,
        **history_state.tables,
        CHANGES_TABLE: staged_changes,
    }


def _summarize_series(samples: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Return one row per series, with its ``last_time`` and a seed sample to resume from.

    The seed represents the series' open alert if it has one, and otherwise its latest sample.
    """
    open_alerts_df = alerts_df.where("closed_at IS NULL").selectExpr(
        "series",
        "opened_at AS time",
        "peak AS value",
        "samples AS weight",
        "true AS opens",
    )
    grouped = union_all([samples.where("NOT opens"), open_alerts_df]).groupBy(
        _SERIES_KEY
    )
    return grouped.agg(
        F.max(F.struct("opens", "time", "value", "weight")).alias("last"),
        F.max("time").alias("last_time"),
    ).select(
        "series", "last.time", "last.value", "last.weight", "last.opens", "last_time"
    )


def _diff_alerts(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return new and updated alerts, plus removed alerts flagged with ``is_withdrawn``."""
    join_sides = (
        df.select(*_ALERT_KEY, F.struct(*_ALERT_VALUE_COLUMNS).alias(name))
        for name, df in (("before", previous_df), ("now", current_df))
    )
    changed_df = DataFrame.join(*join_sides, _ALERT_KEY, "full").where(
        "before IS DISTINCT FROM now"
    )
    return changed_df.withColumn("figures", F.coalesce("now", "before")).select(
        *_ALERT_KEY, "figures.*", F.isnull("now").alias("is_withdrawn")
    )


def _get_latest_revisions(keys: Sequence[str], revisions: DataFrame) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``batch_no``."""
    latest = F.max_by(F.struct(*revisions.drop(*keys).columns), "batch_no").alias(
        "last"
    )
    return revisions.groupBy(*keys).agg(latest).select(*keys, "last.*")
