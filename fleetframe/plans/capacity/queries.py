"""Queries for volumes and the disk usage of database files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetframe.functions.wildcards import matches_any
from fleetframe.operators.shrink import plan_shrink, reclaimable_by_volume
from fleetframe.operators.volumes import match_files_to_volumes, get_mounted_volumes
from fleetframe.sources.tables import DATABASE, read_table, read_tables


def distinct_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each server's distinct mounted volumes with their label and free space."""
    volume_reports = read_table(spark, data_dir, "disk_volumes")
    return get_mounted_volumes(volume_reports, "volume_label", "free_bytes")


def longest_prefix_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each database file to its volume, preferring nested mount points over the parent drive."""
    return match_files_to_volumes(
        *read_tables(spark, data_dir, "db_files", "disk_volumes").values()
    )


def wildcard_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the database files whose path matches any of three glob patterns."""
    patterns = [r"e:\mnt\v?\*", "[c-d]:*.LDF", "*_1?.ndf"]
    files = read_table(spark, data_dir, "db_files").select(
        *DATABASE, "file_no", "physical_name"
    )
    return files.where(matches_any("physical_name", patterns))


def shrink_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files larger than 128 MB with their per-server shrink rank and shrink command."""
    plan = plan_shrink(
        read_table(spark, data_dir, "db_files"), where="size_pages > 16384"
    )
    return plan.select(
        *DATABASE, "file_no", "logical_name", "shrink_rank", "free_mb", "shrink_command"
    )


def volume_reclaim_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each volume's reclaimable space and its projected free space after shrinking."""
    return reclaimable_by_volume(
        *read_tables(spark, data_dir, "db_files", "disk_volumes").values()
    )
