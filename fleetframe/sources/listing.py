"""List the files of stored datasets as a DataFrame, without reading their contents.

Executors traverse the directories breadth-first: each pass distributes the directories found by the
previous pass across tasks and materializes their entries. The listing is not collected to the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetframe.errors import FleetError
from fleetframe.functions.text import or_zero
from fleetframe.functions.wildcards import matches_any
from fleetframe.operators.joins import union_all
from fleetframe.operators.sequential import OUTPUT_BATCH_ROWS, iter_python_rows
from fleetframe.session import materialize, create_literal_df
from fleetframe.sources.filesystem import HadoopFileSystem, is_hidden, escape_glob
from fleetframe.sources.task_files import TaskFileSystems, is_reachable

FOLDERS_PER_TASK = 1000

# ``base`` is the fully qualified ``root``, and is a prefix of every ``path`` under it.
_FOLDER_SCHEMA = "root string, base string, path string"
_ENTRY_SCHEMA = (
    f"{_FOLDER_SCHEMA}, is_folder boolean, size_bytes long, modified_at timestamp"
)


def list_files(
    spark: SparkSession, roots: Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Recursively list the data files under ``roots`` whose names match a wildcard pattern.

    Columns: ``root``, ``dataset`` (the top-level directory under the root; empty for a file
    directly in the root), ``depth`` (the number of directories between the root and the file),
    ``file_name``, ``file_type`` (the extension), ``path``, ``size_bytes`` and ``modified_at``.
    Markers, checksums and other names that start with ``_`` or ``.`` are excluded.

    File systems that only Hadoop can open fall back to Spark's file index. That listing is
    collected to the driver, and ``modified_at`` is null for empty files.
    """
    fs = HadoopFileSystem(spark)
    if missing := [root for root in roots if not fs.is_folder(root)]:
        raise FleetError("FOLDER_NOT_FOUND", ", ".join(missing))
    bases = {root: fs.qualified(root).rstrip("/") for root in roots}
    arrow_bases = {root: base for root, base in bases.items() if is_reachable(base)}
    fallback_dfs = (
        _list_from_file_index(spark, root, base)
        for root, base in bases.items()
        if root not in arrow_bases
    )

    path_parts = F.split(F.substr("path", F.length("base") + len("/") + 1), "/")
    file_name = F.element_at(path_parts, -1)
    listing_df = union_all(
        [*_list_files_by_level(spark, arrow_bases), *fallback_dfs]
    ).select(
        "root",
        F.when(F.size(path_parts) > 1, path_parts[0]).otherwise("").alias("dataset"),
        (F.size(path_parts) - 1).alias("depth"),
        file_name.alias("file_name"),
        F.regexp_extract(file_name, r"\.([^.]+)$", 1).alias("file_type"),
        *("path", "size_bytes", "modified_at"),
    )
    return listing_df.where(matches_any("file_name", [pattern]))


def aggregate_dataset_sizes(files_df: DataFrame) -> DataFrame:
    """Aggregate a file listing into ``total_bytes``, ``files`` and ``largest_bytes`` by dataset."""
    return files_df.groupBy("root", "dataset").agg(
        F.sum("size_bytes").alias("total_bytes"),
        F.count("*").alias("files"),
        F.max("size_bytes").alias("largest_bytes"),
    )


def _list_files_by_level(
    spark: SparkSession, bases: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Yield a DataFrame of the files at each directory depth."""
    entry_type = pa.struct(to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA)))

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystems = TaskFileSystems()
        entries = (
            (root, base, f"{folder}/{name}", *details)
            for root, base, folder in iter_python_rows(batches)
            for name, *details in filesystems.entries(folder)
            if not is_hidden(name)
        )
        for chunk in batched(entries, OUTPUT_BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, entry_type))

    yield create_literal_df(spark, [], _ENTRY_SCHEMA)
    folders_df = create_literal_df(
        spark, [(root, base, base) for root, base in bases.items()], _FOLDER_SCHEMA
    )
    num_folders = len(bases)
    while num_folders:
        num_partitions = min(
            num_folders,
            max(spark.sparkContext.defaultParallelism, num_folders // FOLDERS_PER_TASK),
        )
        entries_df = materialize(
            folders_df.repartition(num_partitions).mapInArrow(
                list_folders, _ENTRY_SCHEMA
            )
        )
        yield entries_df.where("NOT is_folder")
        folders_df = entries_df.where("is_folder").select(folders_df.columns)
        num_folders = folders_df.count()


def _list_from_file_index(spark: SparkSession, root: str, base: str) -> DataFrame:
    listing_df = spark.read.load(
        escape_glob(root), format="binaryFile", recursiveFileLookup=True
    )
    # The binaryFile reader skips empty files, but its file index includes them.
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in listing_df.inputFiles()]
    paths_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    return paths_df.join(listing_df, "path", "left").select(
        F.lit(root).alias("root"),
        F.lit(base).alias("base"),
        "path",
        or_zero("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
