"""Find backups in the file listings of network shares."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.paths import (
    BACKUP_STAMP_PATTERN,
    BACKUP_SUFFIX,
    normalize_folder_path,
    backup_prefix,
    file_name,
    parent_folder,
)
from fleetframe.functions.text import (
    drop_null_elements,
    first_element,
    has_text,
    null_to_empty,
    or_zero,
)
from fleetframe.functions.times import EPOCH, moment
from fleetframe.functions.wildcards import (
    extract_literal_parts,
    matches_regex,
    wildcard_regex_column,
)
from fleetframe.operators.copy_requests import SOURCE_DATABASE, SOURCE_SERVER, look_up
from fleetframe.operators.joins import skew_join
from fleetframe.operators.name_index import find_candidate_matches
from fleetframe.sources.tables import DATABASE

# Restore sources for a copy: an explicitly named backup, a recent backup or a new snapshot.
EXPLICIT, RECENT, SNAPSHOT = "E", "R", "S"
DEFAULT_SOURCE_ORDER = (EXPLICIT, RECENT, SNAPSHOT)
NOT_FOUND_ERRORS = {
    EXPLICIT: "NO_EXISTENT_BACKUP_NAME_FOUND",
    RECENT: "NO_RECENT_BACKUP_FOUND",
}
NO_SOURCE_ERROR = "NO_SOURCE_BACKUP"


def _filter_existing_files(file_observations: DataFrame) -> DataFrame:
    return file_observations.where(F.col("modified_at").isNotNull())


def _longest_string(strings: Column) -> Column:
    with_lengths = F.transform(
        strings, lambda text: F.struct(F.length(text), text.alias("text"))
    )
    return F.array_max(with_lengths)["text"]


def find_recent_backups(
    jobs: DataFrame, servers: DataFrame, file_observations: DataFrame
) -> DataFrame:
    """Return the latest backup's ``file_path`` and ``modified_at`` per ``use_recent`` request.

    A backup must be directly in the request's folder. Its name must match ``recent_mask`` or, if
    there is no mask, the naming convention for copy backups of the source. Identical searches are
    deduplicated, and each is joined only to the files containing its most selective literal
    substring. This avoids a cross join of requests and files when the whole fleet shares a folder.
    """
    search_key = ["folder", "start", "mask"]
    mask_prefix = F.when(
        has_text("recent_mask"), first_element(extract_literal_parts("recent_mask"))
    )
    requests = look_up(
        jobs.where("use_recent"),
        SOURCE_SERVER,
        servers.select("server_id", "server_name"),
        "left",
    ).select(
        "job_id",
        "recent_since",
        F.when(
            has_text("backup_folder"), F.lower(normalize_folder_path("backup_folder"))
        ).alias("folder"),
        F.lower(mask_prefix.otherwise(backup_prefix("server_name", "source_db"))).alias(
            "start"
        ),
        null_to_empty("recent_mask").alias("mask"),
    )
    literals = extract_literal_parts(F.lower("mask"))
    searches = (
        requests.select(*search_key)
        .dropna()
        .distinct()
        .withColumn(
            "regex", F.when(has_text("mask"), wildcard_regex_column(F.array("mask")))
        )
        .withColumn(
            "parts", F.when(has_text("mask"), literals).otherwise(F.array("start"))
        )
        .withColumn("must_hold", _longest_string(literals))
    )
    candidates = (
        _filter_existing_files(file_observations)
        .groupBy("file_path")
        .agg(F.max("modified_at").alias("modified_at"))
        .withColumn("folder", F.lower(parent_folder("file_path")))
        .withColumn("name", F.lower(file_name("file_path")))
    )
    matches_default = F.substr("name", F.length("start") + 1).endswith(
        BACKUP_SUFFIX.lower()
    )
    # Check for a literal substring first so most files skip the far more expensive regex match.
    matches_mask = F.contains("name", "must_hold") & matches_regex("name", "regex")
    is_match = F.when(has_text("mask"), matches_mask).otherwise(matches_default)
    latest_first = moment(EPOCH) - F.col("modified_at")
    latest_backups = (
        find_candidate_matches(candidates, searches, ["folder"], "name", "parts")
        .where(is_match)
        .groupBy(*search_key)
        .agg(F.min(F.struct(latest_first, "file_path", "modified_at")).alias("newest"))
    )
    is_stale = F.col("newest.modified_at") < F.col("recent_since")
    return (
        skew_join(requests, latest_backups, search_key, "left")
        .withColumn("newest", F.when(is_stale, None).otherwise(F.col("newest")))
        .select("job_id", "newest.file_path", "newest.modified_at")
    )


def select_backup_sources(
    jobs: DataFrame, servers: DataFrame, file_observations: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each request's ``source_kind`` and ``backup_path`` to restore, or an ``error_code``.

    The kinds in ``source_order`` are tried from left to right. With ``must_use``, a request fails
    instead of falling back if the explicit or recent backup it asked for is missing.
    A new snapshot has no path yet.
    """
    exists_flag = F.lit(True)
    paths = _filter_existing_files(file_observations).select(
        F.lower("file_path").alias("path"), exists_flag.alias("has_explicit")
    )
    databases = files.select(*DATABASE, exists_flag.alias("has_source")).distinct()
    recent_backups = find_recent_backups(jobs, servers, file_observations).select(
        "job_id", "file_path"
    )
    jobs_with_path = jobs.withColumn(
        "path", F.when(has_text("explicit_path"), F.lower("explicit_path"))
    )
    enriched_jobs = look_up(
        skew_join(jobs_with_path, paths.distinct(), ["path"], "left"),
        SOURCE_DATABASE,
        databases,
        "left",
    ).join(recent_backups, "job_id", "left")

    def try_backup(kind: str, is_requested: Column, exists: Column) -> Column:
        return F.when(exists, kind).when(
            is_requested & F.col("must_use"), NOT_FOUND_ERRORS[kind]
        )

    def try_source(source_kind: Column) -> Column:
        kind = F.upper(source_kind)
        explicit_result = try_backup(
            EXPLICIT, has_text("explicit_path"), F.col("has_explicit")
        )
        recent_result = try_backup(
            RECENT, F.col("use_recent"), F.col("file_path").isNotNull()
        )
        return (
            F.when(kind == EXPLICIT, explicit_result)
            .when(kind == RECENT, recent_result)
            .when((kind == SNAPSHOT) & F.col("has_source"), SNAPSHOT)
        )

    requested_order = drop_null_elements("source_order")
    source_order = F.when(F.size(requested_order) > 0, requested_order).otherwise(
        F.lit(list(DEFAULT_SOURCE_ORDER))
    )
    first_result = first_element(F.array_compact(F.transform(source_order, try_source)))
    result = F.col("result")
    succeeded = result.isin(*DEFAULT_SOURCE_ORDER)
    backup_path = F.when(result == EXPLICIT, F.col("explicit_path")).when(
        result == RECENT, F.col("file_path")
    )
    return enriched_jobs.withColumn(
        "result", F.coalesce(first_result, F.lit(NO_SOURCE_ERROR))
    ).select(
        "job_id",
        F.when(succeeded, result).alias("source_kind"),
        backup_path.alias("backup_path"),
        F.when(~succeeded, result).alias("error_code"),
    )


def get_backup_status(
    files: DataFrame,
    servers: DataFrame,
    file_observations: DataFrame,
    fresh_since: datetime,
) -> DataFrame:
    """Return each database's copy backup count across all folders, latest time and ``status``.

    The status is ``fresh``, ``stale`` or ``none``. Each backup name is reduced to its one or two
    candidate prefixes so that backups can be matched to databases with an equi-join.
    """
    suffix = f".{BACKUP_SUFFIX.lower()}"
    name = file_name("path")
    stem = F.left(name, F.length(name) - len(suffix))
    stem_without_timestamp = F.regexp_replace(stem, rf"\.{BACKUP_STAMP_PATTERN}\z", "")
    backup_stats = (
        _filter_existing_files(file_observations)
        .withColumn("path", F.lower("file_path"))
        .where(F.col("path").endswith(suffix))
        .groupBy("path")
        .agg(F.max("modified_at").alias("modified_at"))
        .withColumn(
            "prefix", F.explode(F.array_distinct(F.array(stem, stem_without_timestamp)))
        )
        .groupBy("prefix")
        .agg(
            F.count("*").alias("backup_count"), F.max("modified_at").alias("newest_at")
        )
    )
    databases_with_servers = skew_join(
        files.select(*DATABASE).distinct(), servers, ["server_id"], "left"
    )
    databases = databases_with_servers.select(
        *DATABASE, F.lower(backup_prefix("server_name", "db_name")).alias("prefix")
    )
    status = (
        F.when(F.col("newest_at").isNull(), "none")
        .when(F.col("newest_at") >= moment(fresh_since), "fresh")
        .otherwise("stale")
    )
    return skew_join(databases, backup_stats, ["prefix"], "left").select(
        *DATABASE,
        or_zero("backup_count").alias("backup_count"),
        "newest_at",
        status.alias("status"),
    )
