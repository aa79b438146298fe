"""Inventory queries over the registered servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.functions.versions import version_number, parse_version
from fleetframe.jobs.fleet_query import search_instances
from fleetframe.operators.hierarchy import (
    rollup_capacity_by_subtree,
    build_full_paths,
    build_paths_by_level,
)
from fleetframe.operators.inventory import (
    get_all_instances,
    with_version_status,
    list_properties,
    pivot_properties,
)
from fleetframe.operators.joins import union_all
from fleetframe.operators.policies import Policy, check_policies
from fleetframe.sources.tables import read_table, read_tables

CENTRAL_SERVER_NAME = "central"
CATALOGUE_COLUMNS = (
    "environment",
    "tier",
    "site",
    "owner_team",
    "backup_policy",
    "support_end",
)
POLICIES = (
    Policy("files_off_c", "db_files", "left(physical_name, 2) NOT IN ('C:', 'c:')"),
    Policy(
        "files_log_capped",
        "db_files",
        "max_pages <> -1",
        applies_to="type_desc = 'LOG'",
    ),
    Policy("files_have_room", "db_files", "used_pages < size_pages"),
    Policy(
        "disk_tenth_free",
        "volumes",
        "free_bytes * 10.0 >= capacity_bytes",
        "drive_type = 3",
    ),
    Policy("server_described", "servers", "description <> ''"),
)


def version_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each server's product version into four components and one comparable number."""
    part_cols = [
        part.alias(name) for name, part in parse_version("product_version").items()
    ]
    number_col = version_number("product_version").alias("version_number")
    return read_table(spark, data_dir, "servers").select(
        "server_id", *part_cols, number_col
    )


def instances_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all connectable instances: the registered servers and the central server."""
    instances = get_all_instances(
        read_table(spark, data_dir, "servers"), CENTRAL_SERVER_NAME
    )
    return instances.select(
        "server_id", "connection_name", "display_name", "description"
    )


def version_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each instance against versions 11 to 15, with the reason for any exclusion."""
    instances = get_all_instances(
        read_table(spark, data_dir, "servers"), CENTRAL_SERVER_NAME
    )
    instances_with_status = with_version_status(
        instances, min_version="11", max_version="15.0.9999"
    )
    return instances_with_status.select(
        "server_id", "connection_name", "product_version", "status"
    )


def property_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per instance and catalogue property, including unset properties."""
    instances = get_all_instances(
        read_table(spark, data_dir, "servers"), CENTRAL_SERVER_NAME
    )
    return list_properties(instances, CATALOGUE_COLUMNS).select(
        "server_id",
        "connection_name",
        "display_name",
        "description",
        "prop_name",
        "prop_value",
    )


def property_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the inventory to one row per instance and one column per catalogue property."""
    instances = get_all_instances(
        read_table(spark, data_dir, "servers"), CENTRAL_SERVER_NAME
    )
    return pivot_properties(instances, CATALOGUE_COLUMNS).select(
        "server_id", "connection_name", *CATALOGUE_COLUMNS
    )


def instance_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tier 1 production instances, and instances missing a required backup policy."""
    servers = read_table(spark, data_dir, "servers")
    catalogue = ("environment", "tier", "backup_policy")
    searches = {
        "prod_tier1": {"environment": "prod", "tier": "1"},
        "unprotected": "coalesce(backup_policy, 'none') = 'none' AND tier IS DISTINCT FROM '3'",
    }
    result_dfs = [
        search_instances(
            servers, catalogue, condition, central_name=CENTRAL_SERVER_NAME
        ).select(
            F.lit(name).alias("search_name"),
            "server_id",
            "display_name",
            "connection_name",
            *catalogue,
        )
        for name, condition in searches.items()
    ]
    return union_all(result_dfs)


def policy_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the file and disk policies for each server."""
    tables = read_tables(spark, data_dir, "servers", "db_files")
    tables["volumes"] = read_table(spark, data_dir, "disk_volumes").distinct()
    return check_policies(tables["servers"], tables, POLICIES, ["FILES_*", "dis?_*"])


def hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's partial registry path at every level of the group hierarchy."""
    return build_paths_by_level(
        *read_tables(spark, data_dir, "servers", "server_groups").values()
    )


def full_server_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's full registry path and whether it reaches a root group."""
    return build_full_paths(
        *read_tables(spark, data_dir, "servers", "server_groups").values()
    )


def group_capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up servers, databases, and allocated and reclaimable pages over each group's subtree."""
    tables = read_tables(spark, data_dir, "server_groups", "servers", "db_files")
    return rollup_capacity_by_subtree(*tables.values())
