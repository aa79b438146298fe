"""Plan the source backup, destination volumes and file paths for each copy request."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.paths import normalize_folder_path, backup_file_name
from fleetframe.functions.text import has_text, concat_text
from fleetframe.operators import placement
from fleetframe.operators.backups import SNAPSHOT, select_backup_sources
from fleetframe.operators.copy_requests import (
    DEST_DATABASE,
    DEST_SERVER,
    SOURCE_DATABASE,
    SOURCE_SERVER,
    get_file_moves,
    look_up,
    filter_to_requested,
    explode_source_and_dest,
)
from fleetframe.operators.joins import skew_join, union_all
from fleetframe.operators.packing import pack_files
from fleetframe.operators.volumes import get_eligible_volumes, with_reclaimable_space
from fleetframe.session import materialize, run_concurrently
from fleetframe.sources.tables import DATABASE

_VOLUME_COLUMNS = ("usable_bytes", "free_bytes", "credit_bytes", "files_allowed")
_FILE_MOVE_COLUMNS = (
    "job_id",
    "strategy",
    "file_map",
    "folder_map",
    *SOURCE_DATABASE.values(),
    *DEST_DATABASE.values(),
)
_SUMMARY_KEYS = {
    "BACKUP KIND": "source_kind",
    "BACKUP PATH": "backup_path",
    "DESTINATION DATABASE": "dest_db",
    "DESTINATION INSTANCE": "dest_name",
    "ERROR": "error_code",
    "PLACEMENT": "strategy",
    "SOURCE DATABASE": "source_db",
    "SOURCE INSTANCE": "source_name",
}


@dataclass(frozen=True)
class CopyPlan:
    """Execution plan for a set of copy requests.

    ``requests`` holds each request's backup and either a ``strategy`` or an ``error_code``.
    ``volumes`` holds the volumes for size-based placement, including space reclaimed from replaced
    files. ``files`` holds the files of runnable requests, each with a ``dest_path`` or ``error_code``.
    """

    requests: DataFrame
    volumes: DataFrame
    files: DataFrame


def plan_copies(
    jobs: DataFrame,
    servers: DataFrame,
    looks: DataFrame,
    files: DataFrame,
    reports: DataFrame,
) -> CopyPlan:
    """Plan each request independently from the share listings, database files and volume reports.

    ``files`` and ``reports`` are each scanned once and filtered to the rows the requests reference.
    """
    databases = explode_source_and_dest(jobs).select(*DATABASE).distinct()
    mounted_reports = reports.where(has_text("mount_point")).drop(
        "volume_label", "capacity_bytes"
    )
    files, reports = _materialize_all(
        skew_join(
            files.drop("used_pages", "max_pages"), databases, DATABASE, "left_semi"
        ),
        filter_to_requested(jobs, DEST_SERVER, mounted_reports).distinct(),
    )
    # Backup lookup and file placement are independent, so run them concurrently.
    tasks = [
        partial(_find_backups, jobs, servers, looks, files),
        partial(_place, jobs, files, reports),
    ]
    backups, placement_plan = run_concurrently(jobs.sparkSession, operator.call, tasks)

    outcome = F.col("outcome")
    error_code = F.coalesce("error_code", F.when(F.col("strategy").isNull(), outcome))
    requests = placement_plan.requests.join(backups, "job_id").withColumns(
        {"strategy": F.when(error_code.isNull(), outcome), "error_code": error_code}
    )
    jobs_without_backup = backups.dropna(subset="error_code").select("job_id")
    placement_dfs = (placement_plan.volumes, placement_plan.files)
    return CopyPlan(
        requests,
        *(df.join(jobs_without_backup, "job_id", "anti") for df in placement_dfs),
    )


def build_dry_run_report(plan: CopyPlan) -> DataFrame:
    """Return the plan as ``report_key`` and ``report_value`` rows, sorted by request and key.

    A request that cannot start has an ``ERROR`` row instead of volume and file rows.
    """
    summary_columns = [
        F.col(column).alias(key) for key, column in _SUMMARY_KEYS.items()
    ]
    volume_metrics = [
        concat_text(
            f"{name.upper()}: ",
            F.coalesce(F.col(name).cast("string"), F.lit("unknown")),
        )
        for name in _VOLUME_COLUMNS
    ]
    forced_volumes = _filter_by_strategy(
        plan.requests, placement.ROUND_ROBIN
    ).withColumn("mount_point", F.explode(placement.forced_folders()))
    volume_key = concat_text("VOLUME: ", F.col("mount_point"))
    # Logical names are not unique, so append the file number to the key.
    file_key = F.format_string("FILE: %s (%d)", "logical_name", "file_no")
    file_outcome = F.coalesce(
        concat_text("TO: ", F.col("dest_path")),
        concat_text("ERROR: ", F.col("error_code")),
    )
    report = union_all(
        [
            plan.requests.unpivot(
                "job_id", summary_columns, "report_key", "report_value"
            ).dropna(),
            _entries(plan.volumes, volume_key, F.concat_ws(" ", *volume_metrics)),
            _entries(forced_volumes, volume_key, F.lit("FORCED FOLDER")),
            _entries(plan.files, file_key, file_outcome),
        ]
    )
    return report.orderBy("job_id", "report_key")


def _materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)


def _find_backups(
    jobs: DataFrame, servers: DataFrame, looks: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each request's server names and either the backup to restore or an ``error_code``."""
    backup_sources = select_backup_sources(jobs, servers, looks, files)
    requests = jobs.join(backup_sources, "job_id")
    for key_mapping, name_column in (
        (SOURCE_SERVER, "source_name"),
        (DEST_SERVER, "dest_name"),
    ):
        server_names = servers.select(
            "server_id", F.col("server_name").alias(name_column)
        )
        requests = look_up(requests, key_mapping, server_names, "left")

    folder = F.when(
        has_text("backup_folder"), normalize_folder_path("backup_folder")
    ).otherwise("")
    source_name = F.coalesce("source_name", F.col("source_server_id").cast("string"))
    snapshot_path = concat_text(folder, backup_file_name(source_name, "source_db"))
    path = F.coalesce(
        "backup_path", F.when(F.col("source_kind") == SNAPSHOT, snapshot_path)
    )
    backups = requests.withColumn("backup_path", path)
    return materialize(
        backups.select(*backup_sources.columns, "source_name", "dest_name")
    )


def _place(jobs: DataFrame, files: DataFrame, reports: DataFrame) -> CopyPlan:
    """Plan file placement, assuming that every request has a backup."""
    outcome = F.col("outcome")
    strategy = F.when(outcome.isin(*placement.STRATEGIES), outcome)
    jobs_with_outcome = placement.choose_strategy(jobs, files, reports)
    requests = materialize(jobs_with_outcome.withColumn("strategy", strategy))
    eligible_volumes = get_eligible_volumes(
        _filter_by_strategy(requests, placement.BY_SIZE), reports
    )
    volumes, moves = _materialize_all(
        with_reclaimable_space(eligible_volumes, files, reports).select(
            "job_id", "mount_point", *_VOLUME_COLUMNS
        ),
        get_file_moves(
            requests.dropna(subset="strategy").select(*_FILE_MOVE_COLUMNS), files
        ),
    )
    placed_files = materialize(
        _resolve_destination_paths(requests, moves, volumes, files, reports)
    )
    return CopyPlan(requests, volumes, placed_files)


def _filter_by_strategy(requests: DataFrame, strategy: str) -> DataFrame:
    return requests.where(F.col("strategy") == strategy)


def _resolve_destination_paths(
    requests: DataFrame,
    moves: DataFrame,
    volumes: DataFrame,
    files: DataFrame,
    reports: DataFrame,
) -> DataFrame:
    filter_moves = partial(_filter_by_strategy, moves)
    usable_volumes = volumes.withColumn("free_bytes", F.col("usable_bytes"))
    packed = pack_files(
        filter_moves(placement.BY_SIZE), usable_volumes
    ).withColumnRenamed("error_code", "no_room")
    folders = placement.resolve_volume_folders(
        _filter_by_strategy(requests, placement.BY_SIZE), reports
    )
    folder_placements = [
        skew_join(packed, folders, ["job_id", "mount_point"], "left"),
        placement.place_beside_existing(filter_moves(placement.BESIDE_EXISTING), files),
        placement.place_round_robin(filter_moves(placement.ROUND_ROBIN)),
    ]
    path_placements = [
        placement.with_destination_path(union_all(folder_placements)),
        placement.place_by_mapping(filter_moves(placement.BY_MAPPING)),
        filter_moves(placement.KEEP_PATHS).withColumn(
            "dest_path", F.col("physical_name")
        ),
    ]
    error_code = F.coalesce("no_room", "error_code").alias("error_code")
    return union_all(path_placements).select(
        "job_id", "file_no", "logical_name", "dest_path", error_code
    )


def _entries(df: DataFrame, key: Column, value: Column) -> DataFrame:
    return df.select("job_id", key.alias("report_key"), value.alias("report_value"))
