"""Join copy requests to other tables on their source or destination keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.paths import PAGE_BYTES
from fleetframe.operators.joins import skew_join

# Maps a table's join keys to the corresponding copy request columns.
KeyMapping = dict[str, str]
SOURCE_SERVER = {"server_id": "source_server_id"}
SOURCE_DATABASE = {**SOURCE_SERVER, "db_name": "source_db"}
DEST_SERVER = {"server_id": "dest_server_id"}
DEST_DATABASE = {**DEST_SERVER, "db_name": "dest_db"}


def _aliased_keys(key_mapping: KeyMapping) -> list[Column]:
    return [
        F.col(request_column).alias(key) for key, request_column in key_mapping.items()
    ]


def look_up(
    jobs: DataFrame,
    key_mapping: KeyMapping,
    df: DataFrame,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join each request to ``df`` on the source or destination keys in ``key_mapping``."""
    return skew_join(
        jobs, df.withColumnsRenamed(key_mapping), [*key_mapping.values(), *also_on], how
    )


def get_file_moves(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per request and source database file, with the columns of both."""
    return look_up(jobs, SOURCE_DATABASE, files)


def filter_to_requested(
    jobs: DataFrame, key_mapping: KeyMapping, df: DataFrame
) -> DataFrame:
    """Semi-join ``df`` to the source or destination keys referenced by any request."""
    requested_keys = jobs.select(_aliased_keys(key_mapping)).distinct()
    return skew_join(df, requested_keys, list(key_mapping), "left_semi")


def explode_source_and_dest(jobs: DataFrame) -> DataFrame:
    """Explode each request into two rows, each with a database key and an ``is_source`` flag."""
    key_structs = [
        F.struct(F.lit(is_source).alias("is_source"), *_aliased_keys(key_mapping))
        for is_source, key_mapping in ((True, SOURCE_DATABASE), (False, DEST_DATABASE))
    ]
    return jobs.select("*", F.inline(F.array(*key_structs)))


def file_bytes() -> Column:
    return F.col("size_pages") * PAGE_BYTES


def with_source_size(jobs: DataFrame, files: DataFrame) -> DataFrame:
    """Add the file count (``files``) and ``total_bytes`` of each request's source database."""
    sizes = files.groupBy(*SOURCE_DATABASE).agg(
        F.count("*").alias("files"), F.sum(file_bytes()).alias("total_bytes")
    )
    return look_up(jobs, SOURCE_DATABASE, sizes, "left").fillna(
        0, ["files", "total_bytes"]
    )
