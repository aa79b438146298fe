"""Union helper and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EXTRA_KEY = "_extra_key"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed join only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Joining a table to an aggregate on the same key,
    the usual case here, does not qualify. Adding a dummy join key, which is always 0 but cannot be
    constant-folded by the optimiser, gives the join its own partitioning. This costs nothing when
    one side is small enough to broadcast.

    Pass the skewed side as ``left``. Prefer a left join when the result is the same: in an inner
    join Spark may broadcast the skewed side, so a single task processes all rows of a hot key.
    """
    dummy_key = F.hash(on[0]) % 1
    return (
        left.withColumn(_EXTRA_KEY, dummy_key)
        .join(right.withColumn(_EXTRA_KEY, dummy_key), [*on, _EXTRA_KEY], how)
        .drop(_EXTRA_KEY)
    )


def prefix_join(
    texts: DataFrame,
    prefixes: DataFrame,
    group_keys: Sequence[str],
    text_col: str,
    prefix_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each text to the prefixes in the same group that it starts with.

    Comparing every prefix with every text would be quadratic in the group size. Instead, each text
    is truncated to every distinct prefix length in its group, and these candidates are equi-joined.
    With ``how="left"`` every text is kept, with one null-padded row per unmatched candidate.
    """
    prefix_lengths = prefixes.groupBy(*group_keys).agg(
        F.collect_set(F.length(prefix_col)).alias("_lengths")
    )
    explode_fn = F.explode_outer if how == "left" else F.explode
    candidates = (
        skew_join(texts, prefix_lengths, group_keys, "left")
        .withColumn(
            "_length",
            explode_fn(F.filter("_lengths", lambda n: n <= F.length(text_col))),
        )
        .withColumn(prefix_col, F.left(text_col, "_length"))
        .drop("_lengths", "_length")
    )
    return skew_join(candidates, prefixes, [*group_keys, prefix_col], how)
