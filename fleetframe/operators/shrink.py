"""Measure unused space in database files and plan shrink operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.paths import PAGE_BYTES
from fleetframe.functions.statements import shrink_statement
from fleetframe.functions.text import or_zero
from fleetframe.operators.ordered import row_number, with_running_aggregates
from fleetframe.operators.volumes import (
    VOLUME,
    match_files_to_volumes,
    get_mounted_volumes,
)

PAGES_PER_MB = 1024 * 1024 // PAGE_BYTES


def free_pages() -> Column:
    """Return a file's reported unused pages: null if unknown, negative if the data is invalid."""
    return F.col("size_pages") - F.col("used_pages")


def reclaimable_pages() -> Column:
    """Return the number of pages that shrinking a file would free, or 0 if unknown or negative."""
    return F.greatest(free_pages(), F.lit(0))


def plan_shrink(files: DataFrame, where: str | None = None) -> DataFrame:
    """Add each file's ``shrink_rank`` within its server, ``free_mb`` and ``shrink_command``.

    Log files rank first, then the files with the least free space, since they shrink fastest. The
    SQL predicate ``where`` is applied after ranking, so it does not change a file's rank.
    """
    order = [F.col("type_desc") != "LOG", free_pages(), "db_name", "file_no"]
    plan = with_running_aggregates(
        files, ["server_id"], order, shrink_rank=row_number()
    ).withColumns(
        {
            "free_mb": free_pages() / PAGES_PER_MB,
            "shrink_command": shrink_statement(
                F.col("logical_name"), F.col("type_desc")
            ),
        }
    )
    return plan.where(where) if where else plan


def reclaimable_by_volume(files: DataFrame, volume_reports: DataFrame) -> DataFrame:
    """Return each volume's file count, reclaimable bytes and free ratio before and after shrink."""
    volumes = get_mounted_volumes(volume_reports, "free_bytes", "capacity_bytes")
    files_with_reclaimable = files.withColumn(
        "reclaimable_bytes", reclaimable_pages() * PAGE_BYTES
    )
    totals = (
        match_files_to_volumes(
            files_with_reclaimable, volume_reports, "reclaimable_bytes"
        )
        .groupBy(*VOLUME)
        .agg(
            F.count("*").alias("files"),
            F.sum("reclaimable_bytes").alias("reclaimable_bytes"),
        )
    )
    free = F.col("free_bytes").cast("double")
    reclaimable = or_zero("reclaimable_bytes")
    capacity = F.when(F.col("capacity_bytes") > 0, F.col("capacity_bytes"))
    return volumes.join(totals, list(VOLUME), "left").select(
        *VOLUME,
        or_zero("files").alias("files"),
        reclaimable.alias("reclaimable_bytes"),
        (free / capacity).alias("free_share"),
        ((free + reclaimable) / capacity).alias("free_share_after"),
    )
