"""Apply Python functions that must process each group's rows sequentially."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetframe.functions.text import ColumnOrName

OUTPUT_BATCH_ROWS = 10_000


def map_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group's sorted rows, as named tuples, to produce rows of ``schema``.

    Rows are sorted by Spark and then streamed, so unlike ``applyInPandas`` this never holds a
    group in memory and has no fixed overhead per group.
    """
    columns = df.columns
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = map(namedtuple("Record", columns)._make, iter_python_rows(batches))
        results = (
            row for _, group in groupby(rows, attrgetter(*keys)) for row in func(group)
        )
        for chunk in batched(results, OUTPUT_BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def iter_python_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of native Python values."""
    for batch in batches:
        yield from zip(*map(_to_python_values, batch.columns))


def _to_python_values(column: pa.Array) -> list:
    """Convert to a list, using the much faster NumPy path if it preserves nulls and time zones."""
    is_non_null_integer = column.null_count == 0 and pa.types.is_integer(column.type)
    if is_non_null_integer or column.type in (
        pa.string(),
        pa.bool_(),
        pa.timestamp("us"),
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()
