"""Join per-document results back to the full document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_document_rows(
    documents: DataFrame, join_key: Column, selected: DataFrame
) -> DataFrame:
    """Add a ``row`` struct to ``selected``: the document whose ``join_key`` equals its ``key`` column.

    Documents are deduplicated by key deterministically, and duplicates are dropped before the
    shuffle. Pass a struct as the join key for null-safe matching. Document columns are nested in a
    struct to avoid column name collisions.
    """
    keyed_rows = documents.select(join_key.alias("key"), F.struct("*").alias("row"))
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated = (
        keyed_rows.withColumn("copy", F.row_number().over(dedup_window))
        .where("copy = 1")
        .drop("copy")
    )
    return deduplicated.join(selected, "key")
