"""Server group hierarchy, which may contain multiple roots, missing parents and cycles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.text import or_zero
from fleetframe.operators.doubling import compute_subtree_totals
from fleetframe.operators.joins import skew_join
from fleetframe.operators.shrink import reclaimable_pages
from fleetframe.session import materialize
from fleetframe.sources.tables import DATABASE

# Three joins quadruple the length of the unresolved chains between materializations.
_JOINS_PER_PASS = 3


def build_ancestor_chains(groups: DataFrame) -> DataFrame:
    """Return each group's ``chain``: the group itself followed by its ancestors, nearest first.

    ``ends_at`` is ``root``, ``lost`` (missing parent) or ``ring`` (cycle). An unresolved chain is
    extended by its next ancestor's entire chain, so the iteration count is logarithmic in the depth.
    """
    node = F.struct("server_group_id", "parent_id", "group_name")
    chains = groups.select("server_group_id", F.array(node).alias("chain"))
    chains = unresolved_df = chains.withColumn("ends_at", _chain_end_reason())

    while not (
        unresolved_df := unresolved_df.where(F.col("ends_at").isNull())
    ).isEmpty():
        for _ in range(_JOINS_PER_PASS):
            unresolved_df = _extend_chains(unresolved_df, chains)
        unresolved_df = materialize(unresolved_df)
        chains = chains.dropna(subset="ends_at").unionByName(unresolved_df)
    return chains


def _next_ancestor_id() -> Column:
    return F.element_at("chain", -1)["parent_id"]


def _chain_end_reason() -> Column:
    is_cycle = F.array_contains("chain.server_group_id", _next_ancestor_id())
    return F.when(_next_ancestor_id().isNull(), "root").when(is_cycle, "ring")


def _extend_chains(unresolved_df: DataFrame, chains: DataFrame) -> DataFrame:
    """Append the next ancestor's chain to each chain. Resolved chains are left unchanged."""
    ancestor_chains = chains.select("server_group_id", "chain").toDF(
        "reached", "onward"
    )
    # Every group after the first repeat is also a repeat, so truncate to the distinct ID count.
    distinct_count = F.size(
        F.array_union("chain.server_group_id", "onward.server_group_id")
    )
    extended_chain = F.when(
        F.col("onward").isNotNull(),
        F.slice(F.concat("chain", "onward"), 1, distinct_count),
    )
    return (
        skew_join(
            unresolved_df.withColumn("reached", _next_ancestor_id()),
            ancestor_chains,
            ["reached"],
            "left",
        )
        .withColumn("chain", F.coalesce(extended_chain, "chain"))
        .withColumn(
            "ends_at", _chain_end_reason().when(F.col("onward").isNull(), "lost")
        )
        .select(*chains.columns)
    )


def _servers_with_folders(servers: DataFrame, groups: DataFrame) -> DataFrame:
    """Return servers in known groups with their ancestor ``folders``, excluding root groups."""
    folders = F.filter("chain", lambda group: group["parent_id"].isNotNull())
    chains = build_ancestor_chains(groups).select(
        "server_group_id", "ends_at", folders.alias("folders")
    )
    server_names = servers.select("server_id", "server_group_id", "display_name")
    return skew_join(server_names, chains, ["server_group_id"])


def _build_server_path(folders: Column) -> Column:
    return F.concat_ws("/", F.reverse(folders["group_name"]), "display_name")


def build_paths_by_level(servers: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each server's path per level: its name at level 1, then one more group per level."""
    ancestor_count = F.col("climbed")
    next_group_id = F.when(ancestor_count == 0, F.col("server_group_id")).otherwise(
        F.get("folders", ancestor_count - 1)["parent_id"]
    )
    return (
        _servers_with_folders(servers, groups)
        .withColumn("climbed", F.explode(F.sequence(F.lit(0), F.size("folders"))))
        .select(
            "server_id",
            (ancestor_count + 1).alias("hierarchy_level"),
            next_group_id.alias("next_group_id"),
            _build_server_path(F.slice("folders", 1, ancestor_count)).alias(
                "server_path"
            ),
        )
    )


def build_full_paths(servers: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each server's full path, its segment count, and whether it reaches a root."""
    return _servers_with_folders(servers, groups).select(
        "server_id",
        _build_server_path(F.col("folders")).alias("server_path"),
        (F.size("folders") + 1).alias("hierarchy_level"),
        "ends_at",
    )


def rollup_capacity_by_subtree(
    groups: DataFrame, servers: DataFrame, files: DataFrame
) -> DataFrame:
    """Total the groups, servers, databases, allocated and reclaimable pages in each group's subtree.

    Files are pre-aggregated by group, so each rollup iteration processes one row per group.
    """
    measures = ("database_count", "size_pages", "reclaimable_pages")
    server_totals = (
        files.groupBy(*DATABASE)
        .agg(
            F.lit(1).alias("database_count"),
            F.sum("size_pages").alias("size_pages"),
            F.sum(reclaimable_pages()).alias("reclaimable_pages"),
        )
        .groupBy("server_id")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    group_totals = (
        servers.join(server_totals, "server_id", "left")
        .groupBy("server_group_id")
        .agg(
            F.count("*").alias("server_count"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
    group_measures = ("server_count", *measures)
    nodes = groups.join(group_totals, "server_group_id", "left").select(
        F.col("server_group_id").alias("node"),
        F.col("parent_id").alias("parent"),
        F.lit(1).alias("group_count"),
        *(or_zero(name).alias(name) for name in group_measures),
    )
    subtree_totals = compute_subtree_totals(nodes, ["group_count", *group_measures])
    return subtree_totals.withColumnRenamed("node", "server_group_id")
