"""Identify and rank blocking sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.operators.ordered import row_number, with_running_aggregates
from fleetframe.operators.reachability import count_sources
from fleetframe.session import materialize
from fleetframe.sources.tables import POLL_KEY


def rank_blockers(requests: DataFrame) -> DataFrame:
    """Rank the blocking sessions in each poll by the number of sessions they block.

    ``direct_waiters`` counts directly blocked sessions, and ``all_waiters`` includes transitively
    blocked ones. ``is_head`` marks a head blocker, which is not blocked itself; killing it
    unblocks its whole chain.
    """
    wait_edges = requests.where(F.col("blocked_by") > 0).select(
        *POLL_KEY,
        F.col("session_no").alias("source"),
        F.col("blocked_by").alias("target"),
    )
    blockers = count_sources(wait_edges, POLL_KEY).toDF(
        *POLL_KEY, "session_no", "direct_waiters", "all_waiters", "is_head"
    )
    order_by = [-F.col("all_waiters"), "session_no"]
    ranked = with_running_aggregates(
        materialize(blockers), POLL_KEY, order_by, leader_rank=row_number()
    )
    return ranked.withColumn("leader_rank", F.col("leader_rank").cast("int"))
