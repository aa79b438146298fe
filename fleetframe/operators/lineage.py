"""Data lineage for copied databases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.text import is_true
from fleetframe.operators.copy_requests import (
    DEST_DATABASE,
    DEST_SERVER,
    SOURCE_DATABASE,
    look_up,
    explode_source_and_dest,
)
from fleetframe.operators.joins import skew_join, union_all
from fleetframe.operators.ordered import (
    max_preceding,
    min_following,
    with_running_aggregates,
)
from fleetframe.session import materialize
from fleetframe.sources.tables import DATABASE

_ORIGIN_COLUMNS = ("first_job_id", "origin_server_id", "origin_db")


def trace_copy_lineage(jobs: DataFrame) -> DataFrame:
    """Trace each copy request's data back to its origin through the chain of upstream copies.

    Requests are treated as instantaneous and ordered by ``requested_at`` and ``job_id``. A request's
    parent is the latest earlier request that wrote to its source. ``first_job_id`` is the chain's
    first request, ``origin_server_id`` and ``origin_db`` are that request's source, and ``hops`` is
    the chain's request count. ``is_current`` is true unless the destination was later overwritten.
    """
    chains = materialize(_links(jobs))
    resolved_dfs = []
    # Pointer jumping: each iteration joins unresolved chains to their parents, doubling their length.
    while True:
        resolved_dfs.append(chains.where("parent_id IS NULL"))
        unresolved_df = chains.where("parent_id IS NOT NULL")
        if unresolved_df.isEmpty():
            return union_all(resolved_dfs).drop("parent_id")
        parent_chains = union_all([*resolved_dfs, unresolved_df]).select(
            F.col("job_id").alias("parent_id"),
            F.struct("parent_id", "hops", *_ORIGIN_COLUMNS).alias("up"),
        )
        updated_cols = {
            name: F.col(f"up.{name}") for name in ("parent_id", *_ORIGIN_COLUMNS)
        }
        updated_cols["hops"] = F.col("hops") + F.col("up.hops")
        joined_df = skew_join(unresolved_df, parent_chains, ["parent_id"], "left")
        chains = materialize(joined_df.withColumns(updated_cols).select(chains.columns))


def flag_leaks(
    lineage_df: DataFrame, protected_servers: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true when data from a protected server is copied to an unprotected one."""

    def flag_protected_servers(name: str) -> DataFrame:
        return protected_servers.select("server_id", F.lit(True).alias(name))

    joined_df = look_up(
        lineage_df,
        {"server_id": "origin_server_id"},
        flag_protected_servers("from_inside"),
        "left",
    )
    joined_df = look_up(
        joined_df, DEST_SERVER, flag_protected_servers("to_inside"), "left"
    )
    is_leak = is_true("from_inside") & ~is_true("to_inside")
    return joined_df.select(*lineage_df.columns, is_leak.alias(flag_col))


def _links(jobs: DataFrame) -> DataFrame:
    """Return each request as a single-hop chain, with its upstream request as ``parent_id``.

    Each database's reads and writes are ordered on one timeline to avoid a quadratic self-join.
    """
    columns = (
        "job_id",
        "requested_at",
        *SOURCE_DATABASE.values(),
        *DEST_DATABASE.values(),
    )
    events = explode_source_and_dest(jobs.select(*columns)).withColumn(
        "database", F.struct(*DATABASE)
    )
    write_event = F.when(~F.col("is_source"), F.struct("requested_at", "job_id"))
    # When a request copies a database onto itself, its read is ordered before its write.
    timeline = with_running_aggregates(
        events,
        ["database"],
        ["requested_at", "job_id", ~F.col("is_source")],
        last_write=max_preceding(write_event),
        next_write=min_following(write_event),
    )
    return timeline.groupBy("job_id", "dest_server_id", "dest_db").agg(
        F.max(F.when(F.col("is_source"), F.col("last_write.job_id"))).alias(
            "parent_id"
        ),
        F.max("job_id").alias("first_job_id"),
        F.max("source_server_id").alias("origin_server_id"),
        F.max("source_db").alias("origin_db"),
        F.lit(1).alias("hops"),
        F.every(F.col("is_source") | F.isnull("next_write")).alias("is_current"),
    )
