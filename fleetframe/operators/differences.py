"""Row-level diff of two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from fleetframe.functions.text import exact_column, or_zero
from fleetframe.operators.joins import skew_join
from fleetframe.operators.sieve import bloom_prefilter
from fleetframe.session import materialize_as_parquet

MISSING = "missing"
EXTRA = "extra"
CHANGED = "changed"

_FINGERPRINT_COLUMNS = ("high", "low")
# By default, to_json drops null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def compare_rows(
    source: DataFrame, copy: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the rows ``missing``, ``extra`` or ``changed`` in the copy, comparing common columns.

    Identical rows are matched one to one. Null equals only null, NaN equals only NaN, and strings
    are compared bytewise regardless of collation. Nested values are compared and reported as JSON,
    and columns with mismatched types as strings. Unmatched rows with the same ``keys`` are paired
    and reported as changed.

    The output columns are ``difference``, ``row_count``, the sorted ``changed_columns``, and the
    structs ``source_row`` and ``copy_row``. If a key has several unmatched rows, the minimum row
    represents them all.

    The first pass shuffles only 128-bit fingerprints, with map-side aggregation. Full rows are then
    fetched only for mismatched fingerprints, using a Bloom filter before the shuffle. An identical
    copy costs one scan of each side.
    """
    copy_types = {field.name: field.dataType.simpleString() for field in copy.schema}
    common_columns = [name for name in source.columns if name in copy_types]
    type_mismatches = {
        name for name, dtype in source.dtypes if copy_types.get(name) != dtype
    }

    def fingerprint_rows(df: DataFrame, sign: int) -> DataFrame:
        values = [
            _normalize_for_comparison(df.schema[name], name in type_mismatches).alias(
                name
            )
            for name in common_columns
        ]
        # xxhash64 skips nulls, so include a null indicator for each column.
        hash_inputs = [part for value in values for part in (value.isNull(), value)]
        hashes = (
            F.xxhash64(F.lit(salt), *hash_inputs).alias(salt)
            for salt in _FINGERPRINT_COLUMNS
        )
        return df.select(
            *hashes, F.struct(*values).alias("row"), F.lit(sign).alias("sign")
        )

    def find_count_mismatches(df: DataFrame, *group_by: str) -> DataFrame:
        return (
            df.groupBy(*group_by)
            .agg(F.sum("sign").alias("surplus"))
            .where("surplus <> 0")
        )

    combined = fingerprint_rows(source, 1).union(fingerprint_rows(copy, -1))
    mismatched_hashes = materialize_as_parquet(
        find_count_mismatches(combined, *_FINGERPRINT_COLUMNS).drop("surplus")
    )
    if mismatched_hashes.isEmpty():
        combined = combined.limit(0)
    candidates = bloom_prefilter(combined, mismatched_hashes, _FINGERPRINT_COLUMNS)
    unmatched = find_count_mismatches(
        skew_join(candidates, mismatched_hashes, _FINGERPRINT_COLUMNS), "row"
    )
    return _pair_unmatched_rows(unmatched, keys or common_columns, common_columns)


def _normalize_for_comparison(field: StructField, cast_to_string: bool) -> Column:
    column = exact_column(field.name)
    if isinstance(field.dataType, MapType):
        return F.to_json(F.array_sort(F.transform(F.map_entries(column), _as_json)))
    if isinstance(field.dataType, ArrayType | StructType | VariantType):
        return _as_json(column)
    if cast_to_string or isinstance(field.dataType, StringType):
        return column.cast("string collate UTF8_BINARY")
    return column


def _as_json(value: Column) -> Column:
    return F.to_json(value, _LOSSLESS_JSON_OPTIONS)


def _pair_unmatched_rows(
    unmatched: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    row, surplus = F.col("row"), F.col("surplus")
    by_key = unmatched.groupBy(F.struct(*(row[key] for key in keys)).alias("key")).agg(
        or_zero(F.sum(F.when(surplus > 0, surplus))).alias("in_source"),
        or_zero(F.sum(F.when(surplus < 0, -surplus))).alias("in_copy"),
        F.min(F.when(surplus > 0, row)).alias("source_row"),
        F.min(F.when(surplus < 0, row)).alias("copy_row"),
    )
    pair_count = F.least("in_source", "in_copy")
    counts = {
        MISSING: F.col("in_source") - pair_count,
        EXTRA: F.col("in_copy") - pair_count,
        CHANGED: pair_count,
    }
    count_map = F.create_map(
        *(part for name, n in counts.items() for part in (F.lit(name), n))
    )

    source_row, copy_row, difference = map(
        F.col, ("source_row", "copy_row", "difference")
    )
    changed_names = (
        F.when(~source_row[c].eqNullSafe(copy_row[c]), c) for c in sorted(columns)
    )
    changed_columns = F.when(
        difference == CHANGED, F.array_compact(F.array(*changed_names))
    )
    return (
        by_key.select(
            source_row, copy_row, F.explode(count_map).alias("difference", "row_count")
        )
        .where("row_count > 0")
        .select(
            "difference",
            "row_count",
            changed_columns.alias("changed_columns"),
            F.when(difference != EXTRA, source_row).alias("source_row"),
            F.when(difference != MISSING, copy_row).alias("copy_row"),
        )
    )
