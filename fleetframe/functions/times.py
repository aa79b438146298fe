"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetframe.functions.text import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1)


def moment(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("long")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / SECONDS_PER_DAY


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(
        hours=(seconds_between(midnight, timestamp) / 3600).cast("int")
    )


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def build_period_conditions(
    timestamp: ColumnOrName, boundaries: Iterable[datetime]
) -> list[Column]:
    """Return a predicate for each ``[start, end)`` period the boundaries define, earliest first."""
    at_or_after = [
        as_column(timestamp) >= moment(boundary) for boundary in sorted(boundaries)
    ]
    return [
        start & ~end
        for start, end in pairwise([F.lit(True), *at_or_after, F.lit(False)])
    ]
