"""Distributed prefix sums over a DataFrame, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.session import materialize

_RANGE_COLUMN = "_range"


def with_prefix_sums(df: DataFrame, order: Sequence[str], **sums: str) -> DataFrame:
    """For each ``name=column``, add the column's exclusive prefix sum, with rows in ``order``.

    The summed columns must be non-null longs or doubles. The input is range-partitioned, sorted
    and materialized, which fixes the sampled partition boundaries. Only per-partition totals are
    collected to the driver, and each task starts its sums from the total of earlier partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned_df = materialize(
        sorted_df.withColumn(_RANGE_COLUMN, F.spark_partition_id())
    )
    totals_df = partitioned_df.groupBy(_RANGE_COLUMN).agg(
        *(F.sum(column) for column in sums.values())
    )
    partition_offsets, running_totals = {}, [0] * len(sums)
    for partition_id, *partition_totals in sorted(totals_df.collect()):
        partition_offsets[partition_id] = dict(zip(sums, running_totals))
        running_totals = [a + b for a, b in zip(running_totals, partition_totals)]

    def append_prefix_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offsets = None
        for batch in filter(len, batches):
            offsets = offsets or dict(
                partition_offsets[batch[_RANGE_COLUMN][0].as_py()]
            )
            for name, column in sums.items():
                cumulative = np.cumsum(
                    np.append(offsets[name], batch[column].to_numpy())
                )
                batch = batch.append_column(name, pa.array(cumulative[:-1]))
                offsets[name] = cumulative[-1]
            yield batch

    schema = partitioned_df.select(
        "*", *(F.col(c).alias(name) for name, c in sums.items())
    ).schema
    return partitioned_df.mapInArrow(append_prefix_sums, schema).drop(_RANGE_COLUMN)
