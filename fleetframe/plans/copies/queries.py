"""Queries for planning the copy requests in ``copy_jobs``, step by step and end to end."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.functions.text import concat_text, null_to_empty
from fleetframe.operators import backups, copy_commands, placement, volumes
from fleetframe.operators.copy_plan import CopyPlan, build_dry_run_report, plan_copies
from fleetframe.operators.copy_requests import (
    DEST_DATABASE,
    get_file_moves,
    filter_to_requested,
)
from fleetframe.operators.inventory import filter_by_properties, pivot_properties
from fleetframe.operators.lineage import flag_leaks, trace_copy_lineage
from fleetframe.operators.packing import WORST_FIT_DECREASING, BEST_FIT, pack_files
from fleetframe.sources.tables import read_table, read_tables

FRESHNESS_CUTOFF = datetime(2025, 3, 3)

_FILE_MOVE_KEY = ("job_id", "file_no")
_BIN_PACKING_COLUMNS = (*_FILE_MOVE_KEY, "mount_point", "bytes_left", "error_code")


def _read_jobs_and_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return list(read_tables(spark, data_dir, "copy_jobs", *table_names).values())


def _build_copy_plan(spark: SparkSession, data_dir: str) -> CopyPlan:
    tables = _read_jobs_and_tables(
        spark, data_dir, "servers", "share_files", "db_files", "disk_volumes"
    )
    return plan_copies(*tables)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest backup matching each request's naming rule and maximum age."""
    return backups.find_recent_backups(
        *_read_jobs_and_tables(spark, data_dir, "servers", "share_files")
    )


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each request's restore source: an explicit backup, a recent one or a new snapshot."""
    tables = _read_jobs_and_tables(
        spark, data_dir, "servers", "share_files", "db_files"
    )
    return backups.select_backup_sources(*tables).drop("backup_path")


def backup_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each database has a backup to copy on any share since ``FRESHNESS_CUTOFF``."""
    tables = read_tables(spark, data_dir, "db_files", "servers", "share_files")
    return backups.get_backup_status(*tables.values(), fresh_since=FRESHNESS_CUTOFF)


def volume_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination volumes each request may use for data files, log files or both."""
    eligible_volumes = volumes.get_eligible_volumes(
        *_read_jobs_and_tables(spark, data_dir, "disk_volumes")
    )
    return eligible_volumes.select(
        "job_id", "mount_point", "files_allowed", "free_bytes"
    )


def free_space_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination volume's free space plus the space reclaimed from replaced files."""
    jobs, db_files, disk_volumes = _read_jobs_and_tables(
        spark, data_dir, "db_files", "disk_volumes"
    )
    replaced_files = filter_to_requested(jobs, DEST_DATABASE, db_files)
    volume_space = volumes.with_reclaimable_space(
        volumes.get_destination_volumes(jobs, disk_volumes),
        replaced_files,
        disk_volumes,
    )
    real_free_bytes = F.col("free_bytes").alias("real_free_bytes")
    return volume_space.select(
        "job_id", "mount_point", real_free_bytes, "credit_bytes", "usable_bytes"
    )


def copy_capacity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request fits its destination, accounting for earlier queued requests."""
    return volumes.check_queued_copy_capacity(
        *_read_jobs_and_tables(spark, data_dir, "db_files", "disk_volumes")
    )


def placement_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's file placement strategy, or the reason none applies."""
    strategies = placement.choose_strategy(
        *_read_jobs_and_tables(spark, data_dir, "db_files", "disk_volumes")
    )
    return strategies.select("job_id", "outcome", "files", "total_bytes")


def manual_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each file the destination path given in its request's explicit file mapping."""
    jobs, db_files = _read_jobs_and_tables(spark, data_dir, "db_files")
    placements = placement.place_by_mapping(
        get_file_moves(jobs.where(placement.has_file_map()), db_files)
    )
    return placements.select(*_FILE_MOVE_KEY, "dest_path", "error_code")


def replace_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each file to the folder of the destination file with the same logical name."""
    jobs, db_files = _read_jobs_and_tables(spark, data_dir, "db_files")
    jobs = jobs.where("use_current_folders")
    existing_files = filter_to_requested(jobs, DEST_DATABASE, db_files)
    placements = placement.place_beside_existing(
        get_file_moves(jobs, db_files), existing_files
    )
    return placements.select(*_FILE_MOVE_KEY, "name_matched", "dest_folder")


def round_robin_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute files round-robin across the folders of each ``force_folders`` request."""
    jobs, db_files = _read_jobs_and_tables(spark, data_dir, "db_files")
    placements = placement.place_round_robin(
        get_file_moves(jobs.where("force_folders"), db_files)
    )
    return placements.select(*_FILE_MOVE_KEY, "dest_folder", "error_code")


def biggest_first_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each request's files, largest first, to the eligible volume with most free space."""
    jobs, db_files, disk_volumes = _read_jobs_and_tables(
        spark, data_dir, "db_files", "disk_volumes"
    )
    eligible_volumes = volumes.get_eligible_volumes(jobs, disk_volumes)
    return pack_files(
        get_file_moves(jobs, db_files), eligible_volumes, WORST_FIT_DECREASING
    ).select(*_BIN_PACKING_COLUMNS)


def custom_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place files with a pluggable strategy, here best fit across all destination volumes."""
    jobs, db_files, disk_volumes = _read_jobs_and_tables(
        spark, data_dir, "db_files", "disk_volumes"
    )
    dest_volumes = volumes.get_destination_volumes(jobs, disk_volumes)
    unrestricted_volumes = dest_volumes.withColumn("files_allowed", F.lit(volumes.ANY))
    return pack_files(
        get_file_moves(jobs, db_files), unrestricted_volumes, BEST_FIT
    ).select(*_BIN_PACKING_COLUMNS)


def folder_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each destination volume's restore folder from the request's volume-to-folder map."""
    jobs, disk_volumes = _read_jobs_and_tables(spark, data_dir, "disk_volumes")
    return placement.resolve_volume_folders(
        jobs.where("NOT force_folders"), disk_volumes
    ).drop("dest_db")


def destination_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each file's destination path and MOVE clause, assuming a restore to volume ``E:``."""
    jobs, db_files = _read_jobs_and_tables(spark, data_dir, "db_files")
    jobs_with_folder = jobs.withColumn(
        "dest_folder", concat_text("E:/", null_to_empty("restore_folder"))
    )
    paths = placement.with_destination_path(get_file_moves(jobs_with_folder, db_files))
    return paths.select(*_FILE_MOVE_KEY, "dest_path", "move_clause")


def copy_suggest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dry-run report of each request's backup, volumes and final file paths."""
    return build_dry_run_report(_build_copy_plan(spark, data_dir))


def restore_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's RESTORE statement, or the error that blocks it."""
    restore_options = read_table(spark, data_dir, "restore_options")
    return copy_commands.build_restore_statements(
        _build_copy_plan(spark, data_dir), restore_options
    )


def backup_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the BACKUP statement for each request that needs a new backup."""
    tables = _read_jobs_and_tables(
        spark, data_dir, "servers", "share_files", "db_files"
    )
    return copy_commands.build_backup_statements(*tables)


def sessions_to_kill(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sessions each request would disconnect from its destination database."""
    return copy_commands.build_kill_statements(
        *_read_jobs_and_tables(spark, data_dir, "request_polls")
    )


def copy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each copy to its original source and flag production data that leaves production."""
    jobs, servers = _read_jobs_and_tables(spark, data_dir, "servers")
    prod_filter = {"environment": "prod"}
    prod_servers = filter_by_properties(
        pivot_properties(servers, [*prod_filter]), prod_filter
    )
    return flag_leaks(trace_copy_lineage(jobs), prod_servers, "leaves_prod").drop(
        *DEST_DATABASE.values()
    )
