"""Recover the row order in which a table was written, which Spark's readers do not preserve."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.llm.prefix_sums import with_prefix_sums
from fleetframe.session import materialize_as_parquet


def with_storage_row_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row index across the source Parquet files, ordered by file name.

    Input that is not read directly from Parquet is materialized first, in its current order. Only
    per-file row counts are shuffled, and Spark broadcasts them if they are small enough.
    """
    try:
        with_metadata = df.select("*", "_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return with_storage_row_index(materialize_as_parquet(df), output_col)
    rows = with_metadata.toDF(*df.columns, "_file", "_row")
    file_row_counts = rows.groupBy("_file").agg((F.max("_row") + 1).alias("size"))
    file_offsets = materialize_as_parquet(
        with_prefix_sums(file_row_counts, ["_file"], _before="size").drop("size")
    )
    indexed = rows.join(file_offsets, "_file", "left").withColumn(
        output_col, F.col("_before") + F.col("_row")
    )
    return indexed.drop("_file", "_row", "_before")
