"""Running aggregates and row numbers for groups too large for a single task.

A regular window function processes each group in one task. Here each group is split into
contiguous slices of its sort order. The window runs within each slice, and a second window over
the per-slice totals computes the carry-over from the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetframe.functions.text import ColumnOrName, as_column
from fleetframe.session import materialize

SLICE_BITS = 16
SLICE_ROWS = 1 << SLICE_BITS

_GROUP = "_group"
_SLICE = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the preceding rows, or the following rows if ``backward``."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    with_own_row: bool = True
    backward: bool = False

    def window(self, keys: Sequence[str], order: Sequence[ColumnOrName]) -> WindowSpec:
        order = [F.desc(column) for column in order] if self.backward else order
        frame_end = Window.currentRow if self.with_own_row else -1
        window = Window.partitionBy(*keys).orderBy(*order)
        return window.rowsBetween(Window.unboundedPreceding, frame_end)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return RunningAggregate(
        as_column(value), F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )


def row_number() -> RunningAggregate:
    """Return the 1-based row number within each group."""
    return running_sum(F.lit(1))


def max_preceding(value: ColumnOrName, with_own_row: bool = False) -> RunningAggregate:
    """Return the maximum non-null value over the preceding rows."""
    return RunningAggregate(as_column(value), F.max, F.greatest, with_own_row)


def min_following(value: ColumnOrName, with_own_row: bool = False) -> RunningAggregate:
    """Return the minimum non-null value over the following rows."""
    return RunningAggregate(
        as_column(value), F.min, F.least, with_own_row, backward=True
    )


def slice_by_number(sort_key: ColumnOrName) -> Column:
    """Bucket an integer sort key, unique within its group, into slices of at most SLICE_ROWS rows."""
    return F.shiftright(sort_key, SLICE_BITS)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slice_by: Column | None = None,
    slice_rows: int = SLICE_ROWS,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregate columns, partitioned by ``keys``.

    ``slice_by`` must be non-decreasing along ``order``, and neither it nor the keys may be null.
    Omit it if the sort order has no natural slices. Group sizes are then counted first, and if any
    exceeds ``slice_rows``, the slices come from Spark's range partitioning.
    """
    if slice_by is not None:
        return _aggregate_over_slices(
            df.withColumn(_SLICE, slice_by), keys, order, aggregates
        )
    if find_large_groups(df, keys, slice_rows).isEmpty():
        return _aggregate_over_groups(df, keys, order, aggregates)
    # Range boundaries are resampled on every evaluation, so materialize to keep them stable.
    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        _SLICE, F.spark_partition_id()
    )
    # Wrap the keys in a struct so that the join back to the slice totals is null-safe.
    keyed_df = materialize(partitioned_df).withColumn(_GROUP, F.struct(F.lit(0), *keys))
    return _aggregate_over_slices(keyed_df, [_GROUP], order, aggregates).drop(_GROUP)


def find_large_groups(
    df: DataFrame, keys: Sequence[str], row_threshold: int
) -> DataFrame:
    """Return the keys of groups with more than ``row_threshold`` rows."""
    return df.groupBy(*keys).count().where(F.col("count") > row_threshold).drop("count")


def _aggregate_over_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    return df.withColumns(
        {
            name: spec.aggregate(spec.value).over(spec.window(keys, order))
            for name, spec in aggregates.items()
        }
    )


def _aggregate_over_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    slice_keys = [*keys, _SLICE]
    carry_cols = {name: f"_carried_{name}" for name in aggregates}
    slice_totals = sliced_df.groupBy(*slice_keys).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    carry_aggregates = {
        carry_cols[name]: replace(spec, value=F.col(name), with_own_row=False)
        for name, spec in aggregates.items()
    }
    # Most groups have a single slice and no carry-over, which keeps this side of the join small.
    carry_df = (
        _aggregate_over_groups(slice_totals, keys, [_SLICE], carry_aggregates)
        .drop(*aggregates)
        .dropna("all", subset=list(carry_cols.values()))
    )
    combined_cols = {
        name: spec.combine(F.col(name), F.col(carry_cols[name]))
        for name, spec in aggregates.items()
    }
    return (
        _aggregate_over_groups(sliced_df, slice_keys, order, aggregates)
        .join(carry_df, slice_keys, "left")
        .withColumns(combined_cols)
        .drop(_SLICE, *carry_cols.values())
    )
