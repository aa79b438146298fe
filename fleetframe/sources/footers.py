"""Read Parquet footer metadata on the executors without scanning any rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fleetframe.sources.task_files import TaskFileSystems, is_reachable

# Footer metadata key under which Spark stores the file's Spark SQL schema.
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"


def with_footer_metadata(files_df: DataFrame) -> DataFrame:
    """Add ``row_count`` and ``layout`` (a hash of the file's schema) for each ``path``.

    Both are null if the footer cannot be read.
    """

    def read_footer(
        filesystems: TaskFileSystems, path: str
    ) -> tuple[int | None, str | None]:
        if not is_reachable(path):
            return None, None
        filesystem, fs_path = filesystems.locate(path)
        try:
            footer = pq.read_metadata(fs_path, filesystem=filesystem)
            arrow_schema = (
                footer.schema.to_arrow_schema()
                .remove_metadata()
                .serialize()
                .to_pybytes()
            )
        except (OSError, pa.ArrowException):
            return None, None
        spark_schema = (footer.metadata or {}).get(_SPARK_SCHEMA_KEY, b"")
        return footer.num_rows, hashlib.sha256(arrow_schema + spark_schema).hexdigest()

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystems = TaskFileSystems()
        for batch in filter(len, batches):
            row_counts, schema_hashes = zip(
                *(read_footer(filesystems, p) for p in batch["path"].to_pylist())
            )
            with_counts = batch.append_column(
                "row_count", pa.array(row_counts, pa.int64())
            )
            yield with_counts.append_column(
                "layout", pa.array(schema_hashes, pa.string())
            )

    schema = (
        StructType(list(files_df.schema))
        .add("row_count", "long")
        .add("layout", "string")
    )
    return files_df.mapInArrow(read_footers, schema)
