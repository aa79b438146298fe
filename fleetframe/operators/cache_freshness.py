"""Determine when cached copies of remote files are revalidated and downloaded again."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.errors import FleetError
from fleetframe.functions.text import is_true, or_zero
from fleetframe.operators.joins import skew_join
from fleetframe.operators.sequential import map_ordered_groups

DEFAULT_RECHECK_INTERVAL = timedelta(seconds=600)
REMOTE_PREFIX = "\\\\"

# look_id identifies the request that downloaded the current cached copy.
ENTRY_SCHEMA = (
    "path_key string, downloads bigint, last_download timestamp_ntz, last_check timestamp_ntz,"
    " look_id bigint"
)


def update_cache_entries(
    entries: DataFrame,
    requests: DataFrame,
    recheck_interval: timedelta = DEFAULT_RECHECK_INTERVAL,
) -> DataFrame:
    """Return the cache entries after serving ``requests``. ``entries`` must include ``has_copy``.

    An uncached remote file is downloaded on the first request that can reach it. It is then
    revalidated at most once per ``recheck_interval``, and downloaded again if it changed since the
    last download. Whether a check is due depends on the previous check, so each path's requests
    are processed sequentially, after Spark has deduplicated them to one per timestamp.
    """
    if recheck_interval <= timedelta(0):
        raise FleetError("INVALID_RECHECK", "the time between checks must be positive")
    remote_requests = requests.where(
        F.col("file_path").startswith(REMOTE_PREFIX)
    ).select(
        F.lower("file_path").alias("path_key"), "seen_at", "look_id", "modified_at"
    )
    initial_entries = _record_initial_downloads(entries, remote_requests)
    downloaded_at = F.struct(F.col("last_download").alias("seen_at"), "look_id")
    cached_files = initial_entries.where("has_copy").select(
        "path_key", downloaded_at.alias("downloaded_at")
    )
    deduplicated_requests = (
        skew_join(remote_requests, cached_files, ["path_key"])
        .where(F.struct("seen_at", "look_id") > F.col("downloaded_at"))
        .groupBy("path_key", "seen_at")
        .agg(
            F.min("look_id").alias("look_id"),
            F.min_by("modified_at", "look_id").alias("modified_at"),
        )
    )

    def apply_requests(rows: Iterator[tuple]) -> Iterator[tuple]:
        path_key, downloads, last_download, last_check, look_id, *_ = next(rows)
        for request in rows:
            if (
                last_check is not None
                and request.seen_at - last_check < recheck_interval
            ):
                continue
            last_check = request.seen_at
            if request.modified_at is not None and request.modified_at >= last_download:
                downloads = downloads + 1
                last_download = request.seen_at
                look_id = request.look_id
        yield path_key, downloads, last_download, last_check, look_id

    # A cache entry has a null seen_at, so it sorts before its requests.
    entries_and_requests = initial_entries.unionByName(
        deduplicated_requests, allowMissingColumns=True
    )
    return map_ordered_groups(
        entries_and_requests, ["path_key"], ["seen_at"], apply_requests, ENTRY_SCHEMA
    )


def _record_initial_downloads(entries: DataFrame, requests: DataFrame) -> DataFrame:
    first_successful_requests = (
        requests.where(F.col("modified_at").isNotNull())
        .groupBy("path_key")
        .agg(F.min(F.struct("seen_at", "look_id")).alias("first"))
    )
    download = F.when(~is_true("has_copy"), F.col("first"))
    return entries.join(first_successful_requests, "path_key", "full").select(
        "path_key",
        (or_zero("downloads") + download.isNotNull().cast("long")).alias("downloads"),
        F.coalesce(download["seen_at"], "last_download").alias("last_download"),
        F.when(download.isNull(), F.col("last_check")).alias("last_check"),
        F.coalesce(download["look_id"], "look_id").alias("look_id"),
        (download.isNotNull() | is_true("has_copy")).alias("has_copy"),
    )
