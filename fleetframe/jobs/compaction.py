"""Compact the small files of a Parquet table into fewer, larger files.

Small folders with the same schema are batched into one write, so thousands of folders need only a
few Spark jobs. Within a batch, each folder's rows are assigned by cumulative file size to equal
bins, one per output file. A failed batch is split and retried until the failing folder is isolated.

A batch write sorts its rows by folder, and rows take many times their on-disk size in memory. Large
folders are therefore written individually, which streams their rows through the tasks unsorted.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, batched
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from fleetframe.errors import WORK_ERRORS, FleetError, format_error
from fleetframe.functions.text import percent_decode
from fleetframe.session import (
    map_concurrently,
    run_concurrently,
    new_scratch_path,
    materialize_as_parquet,
)
from fleetframe.sources.datasets import COMPRESSION
from fleetframe.sources.filesystem import (
    HadoopFileSystem,
    escape_glob,
    new_staging_path,
)
from fleetframe.sources.footers import with_footer_metadata
from fleetframe.sources.listing import aggregate_dataset_sizes, list_files

log = logging.getLogger(__name__)

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024

# Limits per batch write. They bound the query plan size and the work lost if a run is interrupted.
FOLDERS_PER_WRITE = 2_000
FILES_PER_WRITE = 100_000
BYTES_PER_WRITE = 256 * 1024**3
MAX_CONCURRENT_WRITES = 16
# On-disk bytes sorted by each task of a batch write. Larger folders are written individually.
SORTED_BYTES = 4 * 1024 * 1024
# Number of sub-batches that a failed batch is split into for retry.
FAN_OUT = 8


def plan_compaction(
    spark: SparkSession, table_path: str, target_bytes: int = DEFAULT_TARGET_BYTES
) -> DataFrame:
    """Return ``files_before``, ``bytes_before`` and ``files_planned`` per ``folder`` of a table."""
    return _plan_from_listing(list_files(spark, [table_path]), target_bytes)


def compact_table(
    spark: SparkSession,
    table_path: str,
    output_path: str,
    target_bytes: int = DEFAULT_TARGET_BYTES,
    *,
    where: str | None = None,
    show_only: bool = False,
) -> DataFrame:
    """Compact each folder of ``table_path`` into a folder of the same name under ``output_path``.

    Each output folder is committed atomically and existing ones are skipped, so an interrupted run
    can be resumed. A failed folder is logged and does not stop the others.
    Source files are never modified: point readers at the new table, then retire the old one.

    Returns the plan, filtered by the SQL predicate ``where``. Unless ``show_only`` is set, it also
    includes each folder's ``files_after``, ``bytes_after`` and ``error_text``.
    """
    listing = list_files(spark, [table_path])
    plan = _plan_from_listing(listing, target_bytes).where(where or "true")
    if show_only:
        return plan
    if listing.select(F.col("depth") == 0).distinct().count() > 1:
        raise FleetError(
            "UNEXPECTED_LAYOUT", f"{table_path} holds both files and folders"
        )

    selected_files = listing.withColumnRenamed("dataset", "folder").join(
        plan, "folder", "left_semi"
    )
    parallelism = spark.sparkContext.defaultParallelism
    sorted_files = selected_files.repartitionByRange(
        parallelism, "folder", "path"
    ).sortWithinPartitions("folder")
    compactor = _FolderCompactor(
        spark,
        table_path,
        output_path,
        materialize_as_parquet(with_footer_metadata(sorted_files)),
        target_bytes,
    )
    folder_plans = plan.join(_detect_folder_layouts(compactor.old_files), "folder")
    folder_plans = folder_plans.orderBy(
        F.col("bytes_before") <= SORTED_BYTES, "layout", "folder"
    )

    fs = HadoopFileSystem(spark)
    errors_path = new_scratch_path(spark, "failed-folders")
    batches = _packed(folder_plans.toLocalIterator())
    max_workers = max(MAX_CONCURRENT_WRITES, parallelism)
    for failures in filter(
        None, map_concurrently(spark, compactor.write, batches, max_workers)
    ):
        error_table = pa.table(
            {"folder": list(failures), "error_text": list(failures.values())}
        )
        spark.createDataFrame(error_table).write.parquet(errors_path, mode="append")
    for folder in (errors_path, output_path):
        fs.make_folder(folder)

    errors = spark.read.schema("folder string, error_text string").parquet(
        escape_glob(errors_path)
    )
    output_stats = plan_compaction(spark, output_path).select(
        "folder",
        F.col("files_before").alias("files_after"),
        F.col("bytes_before").alias("bytes_after"),
    )
    return plan.join(output_stats, "folder", "left").join(errors, "folder", "left")


def _plan_from_listing(listing: DataFrame, target_bytes: int) -> DataFrame:
    num_output_files = F.ceil(F.col("total_bytes") / target_bytes)
    return aggregate_dataset_sizes(listing).select(
        F.col("dataset").alias("folder"),
        F.col("files").alias("files_before"),
        F.col("total_bytes").alias("bytes_before"),
        F.greatest(num_output_files, F.lit(1)).alias("files_planned"),
    )


def _detect_folder_layouts(files_df: DataFrame) -> DataFrame:
    """Return each folder's ``layout``, or null if it is mixed, unreadable, nested or empty."""
    is_batchable = F.every(F.isnotnull("layout") & (F.col("depth") == 1)) & (
        F.sum("row_count") > 0
    )
    layout = F.when(
        is_batchable & (F.min("layout") == F.max("layout")), F.min("layout")
    )
    return files_df.groupBy("folder").agg(layout.alias("layout"))


def _packed(folder_plans: Iterable[Row]) -> Iterator[list[Row]]:
    """Group consecutive small folders with the same layout into write batches."""
    batch, n_files, n_bytes = [], 0, 0
    for plan in folder_plans:
        n_files = n_files + plan.files_before
        n_bytes = n_bytes + plan.bytes_before
        same_layout = batch and plan.layout and plan.layout == batch[0].layout
        within_limits = n_files <= FILES_PER_WRITE and n_bytes <= BYTES_PER_WRITE
        are_small = (
            batch and max(plan.bytes_before, batch[0].bytes_before) <= SORTED_BYTES
        )
        if batch and not (
            same_layout
            and are_small
            and within_limits
            and len(batch) < FOLDERS_PER_WRITE
        ):
            yield batch
            batch = []
            n_files = plan.files_before
            n_bytes = plan.bytes_before
        batch.append(plan)
    if batch:
        yield batch


@dataclass(frozen=True)
class _FolderCompactor:
    spark: SparkSession
    table: str
    compacted: str
    old_files: DataFrame
    target_bytes: int

    def write(self, batch: Iterable[Row]) -> dict[str, str]:
        """Compact the folders that are not yet in the output, and return the errors by folder."""
        fs = HadoopFileSystem(self.spark)
        batch = [
            plan for plan in batch if not fs.exists(self._place(self.compacted, plan))
        ]
        try:
            if len(batch) > 1:
                self._write_together(batch, fs)
            elif batch:
                self._write_alone(batch[0], fs)
            return {}
        except WORK_ERRORS as error:
            if len(batch) == 1:
                source_path = self._place(self.table, batch[0])
                log.warning(
                    "Could not compact %s: %s", source_path, format_error(error)
                )
                return {batch[0].folder: format_error(error)}
        sub_batches = batched(batch, ceil(len(batch) / FAN_OUT))
        retry_errors = run_concurrently(self.spark, self.write, sub_batches)
        return {
            folder: error for errors in retry_errors for folder, error in errors.items()
        }

    def _write_together(self, batch: list[Row], fs: HadoopFileSystem) -> None:
        source_paths = [escape_glob(self._place(self.table, plan)) for plan in batch]
        df = self.spark.read.parquet(*source_paths, recursiveFileLookup=True)
        num_partitions = max(
            ceil(
                sum(plan.bytes_before for plan in batch)
                / min(self.target_bytes, SORTED_BYTES)
            ),
            min(len(batch), self.spark.sparkContext.defaultParallelism),
        )
        # Nest the data columns in a struct so their names cannot collide with the helper columns.
        nested_df = df.select(
            F.struct("*").alias("row"),
            F.substring_index("_metadata.file_path", "/", -2).alias("file"),
            "_metadata.row_index",
        )
        bin_offsets = F.broadcast(self._shares(batch))
        joined_df = nested_df.join(
            bin_offsets,
            percent_decode("file") == bin_offsets["folder_and_name"],
            "left",
        )
        unlisted_file_error = F.raise_error(
            F.concat(F.lit("A file has come since the listing: "), "file")
        )
        bin_index = F.floor(F.col("starts_at") + F.col("row_index") * F.col("per_row"))
        partition_id = (
            F.col("first_bin") + F.least(bin_index, F.col("files_planned") - 1)
        ) % num_partitions

        staging_name = fs.claim_folder(self.compacted, prefix="_pending-")
        staging_path = f"{self.compacted}/{staging_name}"
        try:
            (
                joined_df.select(
                    F.coalesce("folder_no", unlisted_file_error).alias("_folder_no"),
                    "*",
                )
                .repartitionById(num_partitions, partition_id.cast("int"))
                .sortWithinPartitions("_folder_no", "starts_at", "row_index")
                .select("row.*", "_folder_no")
                .write.parquet(
                    staging_path, partitionBy="_folder_no", compression=COMPRESSION
                )
            )
            for folder_no, plan in enumerate(batch):
                fs.rename(
                    f"{staging_path}/_folder_no={folder_no}",
                    self._place(self.compacted, plan),
                )
        finally:
            fs.remove_own_folders(keep=())

    def _shares(self, batch: list[Row]) -> DataFrame:
        """Return each file's offset within its folder's bins, for at most FILES_PER_WRITE files.

        Bins are numbered consecutively across folders, so a folder's bins go to different tasks.
        """
        first_bins = accumulate((plan.files_planned for plan in batch), initial=0)
        folder_records = [
            {**plan.asDict(), "folder_no": folder_no, "first_bin": first_bin}
            for folder_no, (plan, first_bin) in enumerate(zip(batch, first_bins))
        ]
        folders_df = self.spark.createDataFrame(
            pa.Table.from_pylist(folder_records).drop_columns("layout")
        )
        candidate_files = self.old_files.where(
            F.col("folder").between(batch[0].folder, batch[-1].folder)
        )

        bin_span = F.col("size_bytes") / F.col("bytes_before") * F.col("files_planned")
        cumulative_span = F.sum(bin_span).over(
            Window.partitionBy("folder").orderBy("file_name")
        )
        return candidate_files.join(F.broadcast(folders_df), "folder").select(
            F.concat_ws("/", "folder", "file_name").alias("folder_and_name"),
            *("folder_no", "first_bin", "files_planned"),
            (cumulative_span - bin_span).alias("starts_at"),
            F.try_divide(bin_span, "row_count").alias("per_row"),
        )

    def _write_alone(self, plan: Row, fs: HadoopFileSystem) -> None:
        source_path = self._place(self.table, plan)
        target_path = self._place(self.compacted, plan)
        df = self.spark.read.parquet(escape_glob(source_path), mergeSchema=True)
        if not plan.layout and len(df.inputFiles()) < plan.files_before:
            raise FleetError(
                "UNEXPECTED_LAYOUT", f"{source_path} has subfolders besides partitions"
            )
        if plan.files_planned == 1:
            df = df.coalesce(1)
        else:
            # Range partitioning on the original row order gives evenly sized files. Adjacent rows
            # stay together, which preserves the compression ratio without a sort.
            df = (
                df.withColumn(
                    "_position", F.struct("_metadata.file_path", "_metadata.row_index")
                )
                .repartitionByRange(plan.files_planned, "_position")
                .drop("_position")
            )
        staging_path = new_staging_path(target_path)
        df.write.parquet(staging_path, compression=COMPRESSION)
        fs.rename(staging_path, target_path)

    @staticmethod
    def _place(root: str, plan: Row) -> str:
        return f"{root}/{plan.folder}".rstrip("/")
