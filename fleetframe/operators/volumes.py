"""List disk volumes, map files to them, and find the volumes eligible for a copy request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.text import drop_null_elements, has_text, is_true, or_zero
from fleetframe.functions.wildcards import matches_regex, wildcard_regex_column
from fleetframe.operators.copy_requests import (
    DEST_DATABASE,
    DEST_SERVER,
    file_bytes,
    look_up,
    with_source_size,
)
from fleetframe.operators.joins import prefix_join, skew_join
from fleetframe.operators.ordered import running_sum, with_running_aggregates
from fleetframe.sources.tables import DATABASE

VOLUME = ("server_id", "mount_point")
LOCAL_DISK_DRIVE_TYPE = 3

# Values of files_allowed: data files, log files, both ("DL"), or any file type.
DATA, LOG, ANY = "D", "L", "ANY"


def get_mounted_volumes(volume_reports: DataFrame, *columns: str) -> DataFrame:
    """Return one row per server and mount point, including the additional ``columns``."""
    return (
        volume_reports.where(F.col("mount_point").isNotNull())
        .select(*VOLUME, *columns)
        .distinct()
    )


def get_restore_target_volumes(volume_reports: DataFrame, *columns: str) -> DataFrame:
    """Return the volumes that can hold restored files: local disks, excluding system and boot."""
    is_reserved = is_true("is_system") | is_true("is_boot")
    local_disks = volume_reports.where(
        (F.col("drive_type") == LOCAL_DISK_DRIVE_TYPE) & ~is_reserved
    )
    return get_mounted_volumes(local_disks, *columns)


def with_local_volumes(servers: DataFrame, volume_reports: DataFrame) -> DataFrame:
    """Add each server's local disks as a sorted ``volumes`` array for use in scripts."""
    detail_columns = ("volume_label", "capacity_bytes", "free_bytes")
    local_disks = volume_reports.where(
        (F.col("drive_type") == LOCAL_DISK_DRIVE_TYPE) & has_text("mount_point")
    )
    volumes_by_server = local_disks.groupBy("server_id").agg(
        F.sort_array(F.collect_set(F.struct("mount_point", *detail_columns))).alias(
            "volumes"
        )
    )
    return servers.join(volumes_by_server, "server_id", "left").withColumn(
        "volumes", drop_null_elements("volumes")
    )


def match_files_to_volumes(
    files: DataFrame, volumes: DataFrame, *columns: str
) -> DataFrame:
    """Return each file's key, the additional ``columns`` and its ``mount_point`` (null if unmatched).

    Uses a case-insensitive longest-prefix match on the file path, so a volume mounted in a folder
    takes precedence over its parent drive.
    """
    mounts = (
        volumes.where(F.col("mount_point").isNotNull())
        .groupBy("server_id", F.lower("mount_point").alias("prefix"))
        .agg(F.min("mount_point").alias("mount_point"))
    )
    file_columns = [*DATABASE, "file_no", *columns]
    paths = files.select(*file_columns, F.lower("physical_name").alias("path"))
    matched_length = F.when(F.col("mount_point").isNotNull(), F.length("prefix"))
    return (
        prefix_join(paths, mounts, ["server_id"], "path", "prefix", "left")
        .groupBy(*file_columns)
        .agg(F.max_by("mount_point", matched_length).alias("mount_point"))
    )


def get_destination_volumes(jobs: DataFrame, volume_reports: DataFrame) -> DataFrame:
    """Return one row per request and destination volume that can hold restored files."""
    return look_up(
        jobs, DEST_SERVER, get_restore_target_volumes(volume_reports, "free_bytes")
    )


def get_eligible_volumes(jobs: DataFrame, volume_reports: DataFrame) -> DataFrame:
    """Filter :func:`get_destination_volumes` by each request's patterns and add ``files_allowed``.

    A request without patterns allows any file on any volume. Otherwise a volume accepts data files
    if it matches ``volumes_allowed`` or ``volumes_for_data``, and log files if it matches
    ``volumes_allowed`` or ``volumes_for_log``.
    """
    return _match_volumes_to_rules(
        jobs.withColumns(_build_volume_patterns()), volume_reports
    ).drop("for_data", "for_log")


def with_volume_check(jobs: DataFrame, volume_reports: DataFrame) -> DataFrame:
    """Add ``has_volumes``, which is true if the request has at least one eligible volume.

    Rules are deduplicated so that each is evaluated only once.
    """
    rule_key = ["dest_server_id", "for_data", "for_log"]
    jobs_with_rules = jobs.withColumns(_build_volume_patterns())
    match_counts = (
        _match_volumes_to_rules(
            jobs_with_rules.select(*rule_key).distinct(), volume_reports
        )
        .groupBy(*rule_key)
        .count()
    )
    return skew_join(jobs_with_rules, match_counts, rule_key, "left").select(
        *jobs.columns, F.col("count").isNotNull().alias("has_volumes")
    )


def _build_volume_patterns() -> dict[str, Column]:
    return {
        name: F.concat(
            drop_null_elements("volumes_allowed"), drop_null_elements(f"volumes_{name}")
        )
        for name in ("for_data", "for_log")
    }


def _match_volumes_to_rules(rules: DataFrame, volume_reports: DataFrame) -> DataFrame:
    regex_rules = rules.withColumns(
        {
            "unrestricted": F.size("for_data") + F.size("for_log") == 0,
            "data_regex": wildcard_regex_column("for_data"),
            "log_regex": wildcard_regex_column("for_log"),
        }
    )
    files_allowed = F.when(F.col("unrestricted"), ANY).otherwise(
        F.concat_ws(
            "",
            F.when(matches_regex("mount_point", "data_regex"), DATA),
            F.when(matches_regex("mount_point", "log_regex"), LOG),
        )
    )
    # Drop empty values with explode: a filter would be pushed down into the join and evaluate
    # every pattern twice.
    non_empty_allowed = F.explode(F.array_remove(F.array(files_allowed), ""))
    return get_destination_volumes(regex_rules, volume_reports).select(
        *rules.columns,
        "mount_point",
        "free_bytes",
        non_empty_allowed.alias("files_allowed"),
    )


def with_reclaimable_space(
    volumes: DataFrame, replaced_files: DataFrame, volume_reports: DataFrame
) -> DataFrame:
    """Add the space available on each request's ``volumes`` once the old database is dropped.

    ``credit_bytes`` is the total size of the destination's ``replaced_files`` on the volume, and
    ``usable_bytes`` is that plus ``free_bytes``. Credits are computed per database, not per request.
    """
    file_sizes = replaced_files.withColumn("size_bytes", file_bytes())
    credits = (
        match_files_to_volumes(
            file_sizes, get_restore_target_volumes(volume_reports), "size_bytes"
        )
        .groupBy(*DATABASE, "mount_point")
        .agg(F.sum("size_bytes").alias("credit_bytes"))
    )
    return (
        look_up(volumes, DEST_DATABASE, credits, "left", also_on=["mount_point"])
        .fillna({"credit_bytes": 0})
        .withColumn("usable_bytes", F.col("free_bytes") + F.col("credit_bytes"))
    )


def check_queued_copy_capacity(
    jobs: DataFrame, files: DataFrame, volume_reports: DataFrame
) -> DataFrame:
    """Flag whether each request ``fits`` on its destination after the requests queued before it."""
    request_sizes = with_source_size(jobs, files).select(
        "job_id",
        "dest_server_id",
        "requested_at",
        F.col("total_bytes").alias("needed_bytes"),
    )
    order_by = ["requested_at", "job_id"]
    queue = with_running_aggregates(
        request_sizes,
        ["dest_server_id"],
        order_by,
        queued_bytes=running_sum("needed_bytes"),
    )
    free_space = (
        get_restore_target_volumes(volume_reports, "free_bytes")
        .groupBy("server_id")
        .agg(F.sum("free_bytes").alias("free_bytes"))
    )
    return look_up(queue, DEST_SERVER, free_space, "left").select(
        "job_id",
        "dest_server_id",
        "needed_bytes",
        "queued_bytes",
        or_zero("free_bytes").alias("free_bytes"),
        (F.col("queued_bytes") <= or_zero("free_bytes")).alias("fits"),
    )
