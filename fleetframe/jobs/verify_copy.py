"""Reconcile a copied dataset against its source, row by row."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.errors import FleetError
from fleetframe.operators.differences import CHANGED, EXTRA, MISSING, compare_rows
from fleetframe.operators.joins import union_all
from fleetframe.session import run_concurrently, create_literal_df
from fleetframe.sources.datasets import Dataset

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "table_name string, row_key string, difference string, row_count bigint, changed_columns string"


class SchemaDifference(NamedTuple):
    """A missing or extra table or ``column`` in the copy, or a column whose data type changed."""

    table: str
    column: str | None
    difference: str


@dataclass(frozen=True)
class VerificationResult:
    """A copy's ``schema`` differences, and its differing ``rows`` per table (``compare_rows``)."""

    spark: SparkSession
    schema: list[SchemaDifference]
    rows: Mapping[str, DataFrame]
    keys: Mapping[str, Sequence[str]]

    def report(self) -> DataFrame:
        """Return the ``row_count`` per ``table_name``, ``row_key`` and ``difference``.

        ``row_key`` is the key cast to a string, or the first column if the table has no key.
        Composite keys and ``changed_columns`` are comma-separated.
        """
        return union_all(
            [
                create_literal_df(self.spark, [], _REPORT_SCHEMA),
                *map(self._summary, self.rows),
            ]
        )

    def is_faithful(self) -> bool:
        return not self.schema and self.report().isEmpty()

    def _summary(self, table: str) -> DataFrame:
        diff_df = self.rows[table]
        row = F.coalesce("source_row", "copy_row")
        key_columns = (
            self.keys[table] or diff_df.schema["source_row"].dataType.names[:1]
        )
        key_parts = [row[name].cast("string") for name in key_columns]
        row_key = (
            F.array_join(F.array(*key_parts), ",", "NULL")
            if len(key_parts) > 1
            else key_parts[0]
        )
        changed_columns = F.array_join("changed_columns", ",").alias("changed_columns")
        counts_df = diff_df.groupBy(
            row_key.alias("row_key"), "difference", changed_columns
        ).agg(F.sum("row_count").alias("row_count"))
        return counts_df.withColumn("table_name", F.lit(table))


def verify_copy(
    source: Dataset, copy: Dataset, keys: Mapping[str, Sequence[str]] | None = None
) -> VerificationResult:
    """Compare the tables common to both datasets on their common columns.

    Rows are joined on their table's ``keys``. If a table has no keys, or one side lacks a key
    column, whole rows are matched one to one. Tables and columns found on only one side are
    reported and excluded from the row comparison. Neither dataset is modified.
    """
    source_tables = source.tables()
    copy_tables = copy.tables()
    keys = keys or {}
    for table, key_columns in keys.items():
        known_columns = {
            name
            for tables in (source_tables, copy_tables)
            if table in tables
            for name in tables[table].columns
        }
        if unknown_columns := set(key_columns) - known_columns:
            raise FleetError(
                "COLUMN_NOT_FOUND", f"{table}: {', '.join(sorted(unknown_columns))}"
            )
    schema_diffs = list(_diff_schemas(source_tables, copy_tables))
    for table, column, difference in schema_diffs:
        log.warning("In %s, %s.%s is %s", copy.root, table, column or "*", difference)

    join_keys = {}
    for table in sorted(source_tables.keys() & copy_tables.keys()):
        if common_columns := set(source_tables[table].columns) & set(
            copy_tables[table].columns
        ):
            requested_keys = keys.get(table, ())
            join_keys[table] = (
                requested_keys if common_columns.issuperset(requested_keys) else ()
            )

    def compare_table(table: str) -> DataFrame:
        return compare_rows(source_tables[table], copy_tables[table], join_keys[table])

    row_diffs = run_concurrently(source.spark, compare_table, join_keys)
    return VerificationResult(
        source.spark, schema_diffs, dict(zip(join_keys, row_diffs)), join_keys
    )


def _diff_schemas(
    source_tables: Mapping[str, DataFrame], copy_tables: Mapping[str, DataFrame]
) -> Iterator[SchemaDifference]:
    for table in sorted({*source_tables, *copy_tables}):
        if table not in source_tables or table not in copy_tables:
            yield SchemaDifference(
                table, None, MISSING if table in source_tables else EXTRA
            )
            continue
        source_types = dict(source_tables[table].dtypes)
        copy_types = dict(copy_tables[table].dtypes)
        for column in source_types | copy_types:
            if column not in source_types or column not in copy_types:
                yield SchemaDifference(
                    table, column, MISSING if column in source_types else EXTRA
                )
            elif source_types[column] != copy_types[column]:
                yield SchemaDifference(table, column, CHANGED)
