"""File placement strategies for copied databases that do not depend on free space.

The ``place_*`` functions take ``moves``, one row per request and source database file (see
:func:`fleetframe.operators.copy_requests.get_file_moves`), and add placement columns to each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.paths import (
    normalize_folder_path,
    parent_folder,
    restored_file_name,
    to_backslashes,
)
from fleetframe.functions.statements import MOVE_FILE, fill
from fleetframe.functions.text import (
    drop_null_elements,
    first_element,
    has_text,
    is_true,
    null_to_empty,
)
from fleetframe.functions.wildcards import matches_regex, wildcard_regex_column
from fleetframe.operators.copy_requests import (
    DEST_DATABASE,
    DEST_SERVER,
    look_up,
    with_source_size,
)
from fleetframe.operators.ordered import (
    slice_by_number,
    row_number,
    with_running_aggregates,
)
from fleetframe.operators.volumes import get_restore_target_volumes, with_volume_check
from fleetframe.sources.tables import DATABASE

# Placement strategies, in the order of precedence used to evaluate a request's options.
KEEP_PATHS = "NORELOCFILES"
BY_MAPPING = "MANUAL_MAPPING"
BESIDE_EXISTING = "REPLACE_EXISTENT"
ROUND_ROBIN = "RANDOM_LEAST_USED"
BY_SIZE = "BIGGERS_FIRST"
STRATEGIES = (KEEP_PATHS, BY_MAPPING, BESIDE_EXISTING, ROUND_ROBIN, BY_SIZE)

NO_VOLUME_ERROR = "NO_VOLUME_FOUND_FOR_FILE"


def forced_folders() -> Column:
    """Return the sorted, distinct, non-empty folders in a request's ``folder_map``."""
    folders = F.array_remove(drop_null_elements("folder_map.folder"), "")
    return F.sort_array(F.array_distinct(folders))


def has_file_map() -> Column:
    return F.size(drop_null_elements("file_map")) > 0


def choose_strategy(
    jobs: DataFrame, files: DataFrame, volume_reports: DataFrame
) -> DataFrame:
    """Add each request's ``outcome``: the selected strategy, or an error code if none applies.

    Also adds the source database's ``files`` and ``total_bytes``, and a ``dest_exists`` flag.
    """
    databases = files.select(*DATABASE, F.lit(True).alias("dest_exists")).distinct()
    enriched_df = with_source_size(with_volume_check(jobs, volume_reports), files)
    outcome = (
        F.when(F.col("files") == 0, "NO_FILES_INFO")
        .when(F.col("no_relocate"), KEEP_PATHS)
        .when(has_file_map(), BY_MAPPING)
        .when(F.col("use_current_folders") & F.col("dest_exists"), BESIDE_EXISTING)
        .when(
            F.col("use_current_folders") & F.col("must_replace"), "NO_DESTINATION_FILES"
        )
        .when(F.col("force_folders") & (F.size(forced_folders()) > 0), ROUND_ROBIN)
        .when(F.col("has_volumes"), BY_SIZE)
        .otherwise("NO_VOLUMES_AVAILABLE")
    )
    return (
        look_up(enriched_df, DEST_DATABASE, databases, "left")
        .withColumns({"outcome": outcome, "dest_exists": is_true("dest_exists")})
        .drop("has_volumes")
    )


def place_by_mapping(moves: DataFrame) -> DataFrame:
    """Add the ``dest_path`` from the request's ``file_map``, or an ``error_code``.

    An incomplete entry fails every file in the request; a missing entry fails only that file.
    """

    def validate_entry(entry: Column) -> Column:
        logical_name_error = F.when(
            ~has_text(entry["logical_name"]), "EMPTY_LOGICAL_NAME"
        )
        return logical_name_error.when(
            ~has_text(entry["physical_name"]), "EMPTY_PHYSICAL_NAME"
        )

    def matches_logical_name(entry: Column) -> Column:
        return F.lower(entry["logical_name"]) == F.lower("logical_name")

    mapping_error = first_element(
        F.array_compact(F.transform(drop_null_elements("file_map"), validate_entry))
    )
    mapped_path = first_element(F.filter("file_map", matches_logical_name))[
        "physical_name"
    ]
    return moves.withColumns(
        {
            "dest_path": F.when(mapping_error.isNull(), mapped_path),
            "error_code": F.coalesce(
                mapping_error, F.when(mapped_path.isNull(), NO_VOLUME_ERROR)
            ),
        }
    )


def place_beside_existing(moves: DataFrame, existing_files: DataFrame) -> DataFrame:
    """Add ``dest_folder`` from one of the destination database's ``existing_files``, if it has any.

    The file with the same logical name is preferred (``name_matched``). Otherwise one is chosen by
    ``file_no`` modulo the file count, which distributes new files across folders deterministically.
    """
    sort_cols = ["logical_name", "file_no"]
    folder = parent_folder(to_backslashes("physical_name"))
    existing_files = existing_files.select(
        *DATABASE, *sort_cols, folder.alias("folder")
    )
    file_counts = existing_files.groupBy(*DATABASE).agg(
        F.count("*").alias("existing_files")
    )
    folders_by_name = existing_files.groupBy(
        *DATABASE, F.lower("logical_name").alias("name")
    ).agg(F.min_by("folder", F.struct(*sort_cols)).alias("namesake_folder"))
    folders_by_position = with_running_aggregates(
        existing_files, DATABASE, sort_cols, position=row_number()
    ).drop(*sort_cols)

    keyed_df = look_up(moves, DEST_DATABASE, file_counts).withColumns(
        {
            "name": F.lower("logical_name"),
            "position": F.pmod("file_no", "existing_files") + 1,
        }
    )
    joined_df = look_up(
        keyed_df, DEST_DATABASE, folders_by_name, "left", also_on=["name"]
    )
    return look_up(
        joined_df, DEST_DATABASE, folders_by_position, "left", also_on=["position"]
    ).select(
        *moves.columns,
        F.col("namesake_folder").isNotNull().alias("name_matched"),
        F.coalesce("namesake_folder", "folder").alias("dest_folder"),
    )


def place_round_robin(moves: DataFrame) -> DataFrame:
    """Add ``dest_folder`` by assigning each request's files to its forced folders round-robin."""
    numbered_df = with_running_aggregates(
        moves.withColumn("folders", forced_folders()),
        ["job_id"],
        order=["file_no"],
        slice_by=slice_by_number("file_no"),
        position=row_number(),
    )
    folder_index = F.try_mod(F.col("position") - 1, F.size("folders")).cast("int")
    return numbered_df.select(
        *moves.columns,
        F.get("folders", folder_index).alias("dest_folder"),
        F.when(F.size("folders") == 0, NO_VOLUME_ERROR).alias("error_code"),
    )


def resolve_volume_folders(jobs: DataFrame, volume_reports: DataFrame) -> DataFrame:
    """Return the ``dest_folder`` for each request and destination volume.

    Uses the ``folder_map`` entry whose pattern matches the volume, defaulting to ``restore_folder``.
    Multiple matches are ambiguous and produce an error code.
    """

    def to_regex_rule(entry: Column) -> Column:
        regex = wildcard_regex_column(F.array(entry["volume_pattern"]))
        return F.struct(regex.alias("regex"), entry["folder"].alias("folder"))

    jobs_with_rules = jobs.withColumn(
        "rules", F.transform(drop_null_elements("folder_map"), to_regex_rule)
    )
    volumes = get_restore_target_volumes(volume_reports).where(has_text("mount_point"))
    matching_rules = F.filter(
        "rules", lambda rule: matches_regex("base", rule["regex"])
    )
    match_count = F.size("mapped")
    subfolder = F.when(match_count == 0, null_to_empty("restore_folder")).when(
        match_count == 1, null_to_empty(first_element("mapped"))
    )
    return (
        look_up(
            jobs_with_rules,
            DEST_SERVER,
            volumes.withColumn("base", normalize_folder_path("mount_point")),
        )
        .withColumn("mapped", matching_rules["folder"])
        .select(
            "job_id",
            "dest_db",
            "mount_point",
            match_count.alias("match_count"),
            F.concat("base", subfolder).alias("dest_folder"),
            F.when(match_count > 1, "MULTIPLE_MAPPED_FOLDERS").alias("error_code"),
        )
    )


def with_destination_path(placements: DataFrame) -> DataFrame:
    """Add ``dest_path`` and ``move_clause`` for files that have a ``dest_folder``."""
    logical_name = F.col("logical_name")
    file_name = restored_file_name(
        F.col("dest_db"), logical_name, F.col("type_desc"), F.col("file_no")
    )
    folder = F.when(F.col("dest_folder") == "", "").otherwise(
        normalize_folder_path("dest_folder")
    )
    return placements.withColumn("dest_path", F.concat(folder, file_name)).withColumn(
        "move_clause", fill(MOVE_FILE, name=logical_name, path=F.col("dest_path"))
    )
