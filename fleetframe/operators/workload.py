"""Workload aggregations over the running requests captured by polling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.shapes import normalize_statement
from fleetframe.functions.text import is_true, or_zero
from fleetframe.operators.metrics import whole_average
from fleetframe.operators.ordered import row_number, with_running_aggregates
from fleetframe.session import materialize
from fleetframe.sources.tables import POLL_KEY, REQUEST_KEY

# Session IDs up to and including this value are system sessions.
MAX_SYSTEM_SESSION_ID = 50

# Sketch sizes: a rank error of 0.0005, and a standard error of 0.8% above 16,384 statements.
PERCENTILE_ACCURACY = 2000
HLL_LG_CONFIG_K = 14


def is_user_request() -> Column:
    return F.col("session_no") > MAX_SYSTEM_SESSION_ID


def is_blocked() -> Column:
    return is_true(F.col("blocked_by") > 0)


def aggregate_poll_metrics(requests: DataFrame) -> DataFrame:
    """Return each poll's request ``count``, plus ``avg_elapsed`` and ``avg_cpu`` for user requests."""
    avg_columns = {"avg_elapsed": "total_elapsed_time", "avg_cpu": "cpu_time"}
    return (
        requests.select(*REQUEST_KEY, *avg_columns.values())
        .distinct()
        .groupBy(*POLL_KEY)
        .agg(
            F.count("*").alias("count"),
            *(
                whole_average(F.when(is_user_request(), F.col(column))).alias(name)
                for name, column in avg_columns.items()
            ),
        )
    )


def estimate_elapsed_percentiles(
    requests: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate elapsed time percentiles of user requests per server, as ``p50_ms`` etc."""
    elapsed = F.col("total_elapsed_time")
    estimates = F.percentile_approx(
        elapsed, [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    return (
        requests.where(is_user_request() & elapsed.isNotNull())
        .groupBy("server_id")
        .agg(
            F.count("*").alias("requests"),
            *(
                estimates[index].alias(f"p{p}_ms")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def estimate_distinct_statements(requests: DataFrame) -> DataFrame:
    """Estimate the number of ``distinct_statements`` per server. Only sketches are shuffled."""
    sketch = F.theta_sketch_agg(F.xxhash64("sql_text"), HLL_LG_CONFIG_K)
    return (
        requests.where(F.col("sql_text") != "")
        .groupBy("server_id")
        .agg(
            F.count("*").alias("requests"),
            F.theta_sketch_estimate(sketch).alias("distinct_statements"),
        )
    )


def find_frequent_statements(requests: DataFrame, min_share: float) -> DataFrame:
    """Return statements that account for at least ``min_share`` of requests, with exact counts.

    The first pass finds a bounded set of candidates with a frequent-items sketch. The second counts
    only those candidates, so the long tail of one-off statements is never shuffled.
    """
    statements = requests.where(F.col("sql_text") != "").select(
        "sql_text", F.xxhash64("sql_text").alias("fingerprint")
    )
    (candidates,) = statements.freqItems(["fingerprint"], support=min_share / 2).first()
    is_candidate = F.expr(
        f"fingerprint IN ({', '.join(map(str, candidates)) or 'NULL'})"
    )
    counts = statements.groupBy(
        F.when(is_candidate, F.col("sql_text")).alias("sql_text")
    ).agg(F.count("*").alias("requests"))
    return (
        counts.agg(
            F.collect_list(F.struct("sql_text", "requests")).alias("candidates"),
            F.sum("requests").alias("total_requests"),
        )
        .select(F.inline("candidates"), "total_requests")
        .where(F.col("sql_text").isNotNull())
        .where(F.col("requests") / F.col("total_requests") >= min_share)
    )


def aggregate_costs_by_shape(requests: DataFrame) -> DataFrame:
    """Aggregate user request costs by server and normalized statement (``shape``).

    The metrics are ``requests``, ``distinct_texts``, ``cpu_ms``, ``total_reads`` and ``cpu_rank``.
    Each distinct SQL text is normalized once per server, regardless of how often it ran.
    """
    cost_columns = {"cpu_ms": "cpu_time", "total_reads": "logical_reads"}
    by_text = (
        requests.where(is_user_request() & F.isnotnull("sql_text"))
        .select(*REQUEST_KEY, "sql_text", *cost_columns.values())
        .distinct()
        .groupBy("server_id", "sql_text")
        .agg(
            F.count("*").alias("requests"),
            *(F.sum(c).alias(name) for name, c in cost_columns.items()),
        )
    )
    by_shape = by_text.groupBy(
        "server_id", normalize_statement("sql_text").alias("shape")
    ).agg(
        F.sum("requests").alias("requests"),
        F.count("*").alias("distinct_texts"),
        *(or_zero(F.sum(name)).alias(name) for name in cost_columns),
    )
    shapes = materialize(by_shape).where("shape <> ''")
    order_by = [-F.col("cpu_ms"), "shape"]
    ranked = with_running_aggregates(
        shapes, ["server_id"], order_by, cpu_rank=row_number()
    )
    return ranked.withColumn("cpu_rank", F.col("cpu_rank").cast("int"))
