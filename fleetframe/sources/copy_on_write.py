"""Copy-on-write table updates that rewrite only the affected files.

Each new table version writes its new files to a new directory and shares all other files with the
previous version. Nothing is modified in place, so earlier versions stay readable.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.text import is_in_values
from fleetframe.sources.datasets import FILE_NAME_COLUMN, Dataset, StoredTable
from fleetframe.sources.filesystem import HadoopFileSystem, is_hidden

Transformation = Callable[[DataFrame], DataFrame]


def stage_overwrite(dataset: Dataset, table: StoredTable, df: DataFrame) -> StoredTable:
    """Stage a table version that replaces all rows with ``df``, preserving the schema."""
    return replace(dataset.stage(df), schema=table.schema)


def stage_append(
    dataset: Dataset,
    table: StoredTable,
    df: DataFrame,
    replaced_files: Collection[str] = (),
) -> StoredTable:
    """Stage a version that appends ``df`` and drops ``replaced_files``. Reads no existing files."""
    fs = HadoopFileSystem(dataset.spark)
    shared = {**table.shared, table.folder: []}
    for folder in list(shared) if replaced_files else ():
        data_files = {
            name
            for name in fs.names_in(f"{dataset.root}/{folder}")
            if not is_hidden(name)
        }
        shared[folder] = sorted(data_files & {*shared[folder], *replaced_files})
        if len(shared[folder]) == len(data_files):
            del shared[folder]
    return replace(stage_overwrite(dataset, table, df), shared=shared)


def stage_edit(
    dataset: Dataset,
    table: StoredTable,
    filter_affected: Transformation,
    transform: Transformation,
) -> StoredTable:
    """Stage an edit that rewrites only the files with rows matched by ``filter_affected``.

    The first pass finds those files, reading only the columns and row groups the predicate needs
    and collecting one name per file. The second applies ``transform`` to their rows and writes
    the result.
    """
    df = dataset.read(table).withColumn("_file_name", F.col(FILE_NAME_COLUMN))
    return stage_rewrite(
        dataset, table, filter_affected(df).select("_file_name"), transform
    )


def stage_rewrite(
    dataset: Dataset,
    table: StoredTable,
    file_names_df: DataFrame,
    transform: Transformation,
) -> StoredTable:
    """Stage a table version that rewrites the given files, applying ``transform`` to their rows."""
    file_names = [name for (name,) in file_names_df.distinct().collect()]
    if not file_names:
        return table
    df = dataset.read(table).where(is_in_values(FILE_NAME_COLUMN, file_names))
    return stage_append(dataset, table, transform(df), file_names)
