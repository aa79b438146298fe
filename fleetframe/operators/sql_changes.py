"""Translate DML and DDL statements on plain tables into queries for the affected rows.

Only the keywords that define a statement's structure are parsed. Conditions, values, queries and a
leading WITH clause are passed to Spark verbatim.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fleetframe.errors import FleetError
from fleetframe.functions.text import exact_column, quote_identifier
from fleetframe.operators.sql import run_sql
from fleetframe.operators.sql_outline import IDENTIFIER, match_outline, split_top_level
from fleetframe.session import create_literal_df

STATEMENT_PREFIX = r"(?is)\s*(?:WITH\b(?P<definitions>.*?\))\s*)?"
TABLE = rf"\s*(?P<table>{IDENTIFIER})\s*"
_TARGET = rf"{TABLE}(?:(?:AS\b\s*)?+(?!(?:SET|WHERE)\b)(?P<alias>{IDENTIFIER})\s*)?"
WHERE = r"(?:\bWHERE\b(?P<condition>.*))?"
_DELETE = re.compile(rf"{STATEMENT_PREFIX}DELETE\b(?:\s+FROM\b)?+{_TARGET}{WHERE}")
_UPDATE = re.compile(
    rf"{STATEMENT_PREFIX}UPDATE\b{_TARGET}SET\b(?P<assignments>.*?){WHERE}"
)
_INSERT = re.compile(
    rf"{STATEMENT_PREFIX}INSERT\b(?:\s+(?:INTO|(?P<overwrite>OVERWRITE))\b)?+(?:\s+TABLE\b)?+{TABLE}"
    r"(?:\((?P<columns>_*)\)(?=\s*(?:\(|(?:SELECT|VALUES|WITH|TABLE|FROM)\b)))?(?P<query>.*)"
)
_TRUNCATE = re.compile(rf"(?is)\s*TRUNCATE\s+TABLE\b{TABLE}")
_CREATE = re.compile(
    rf"(?is)\s*CREATE\s+(?P<replace>OR\s+REPLACE\s+)?TABLE\b{TABLE}"
    r"(?:\((?P<columns>_+)\)\s*|AS\b(?P<query>.*))"
)
_DROP = re.compile(rf"(?is)\s*DROP\s+TABLE\b(?P<if_exists>\s+IF\s+EXISTS\b)?{TABLE}")
_ALTER = re.compile(
    rf"(?is)\s*ALTER\s+TABLE\b{TABLE}(?:(?P<adds>ADD)\b(?:\s+COLUMNS?\b)?+|DROP\s+COLUMNS?\b)"
    r"\s*+(?P<bracket>\()?+(?P<columns>.*)(?(bracket)\)\s*)"
)
_ASSIGNMENT = re.compile(
    rf"(?s)\s*(?:(?P<owner>{IDENTIFIER})\.)?(?P<column>{IDENTIFIER})\s*=(?P<value>.*)"
)
_CTE = re.compile(rf"(?is)\s*(?:RECURSIVE\b\s*)?(?P<name>{IDENTIFIER}).*")

INPUT_ROWS = "_given_rows"
_NEW_VALUES = "_new_values"


@dataclass(frozen=True)
class TableDefinition:
    """A table to create or replace from ``rows``, or to drop if ``rows`` is None."""

    table: str
    rows: DataFrame | None


@dataclass(frozen=True)
class ColumnAddition:
    """A table's ``schema`` extended with new columns, which are null in all existing rows."""

    table: str
    schema: StructType


@dataclass(frozen=True)
class Insertion:
    """An append or overwrite of a table, with ``rows`` that match its schema."""

    table: str
    rows: DataFrame
    replaces: bool


@dataclass(frozen=True)
class RowMutation:
    """An UPDATE, or a DELETE if ``values`` is empty, applicable to any subset of the table's rows.

    Subqueries always read the full ``tables`` as they were before the statement.
    """

    table: str
    alias: str
    condition: str
    values: Mapping[str, str]
    with_clause: str
    tables: Mapping[str, DataFrame]

    def affected(self, df: DataFrame) -> DataFrame:
        """Return the rows that would be deleted or in which a value would actually change.

        If the condition is non-deterministic, any row could be affected, so all are returned.
        """
        predicate = f"({self.condition}\n)"
        matched_df = self._select("*", df, predicate)
        if not is_deterministic(matched_df):
            return df
        if not self.values:
            return matched_df
        has_changes = " OR ".join(
            _change_predicate(df.schema[name], expr)
            for name, expr in self.values.items()
        )
        # The bare predicate allows pushdown; if() avoids evaluating new values on unmatched rows.
        return self._select(
            "*", df, f"{predicate} AND if({predicate}, {has_changes}, false)"
        )

    def applied(self, df: DataFrame) -> DataFrame:
        """Return the rows after the mutation. Every new value is computed from the original row."""
        if not self.values:
            return self._select("*", df, f"({self.condition}\n) IS NOT TRUE")
        value_exprs = ", ".join(
            f"({expr}\n) AS {quote_identifier(name)}"
            for name, expr in self.values.items()
        )
        projection = f"*, CASE WHEN ({self.condition}\n) THEN struct({value_exprs}) END AS {_NEW_VALUES}"
        new_values, columns = F.col(_NEW_VALUES), []
        for field in df.schema:
            column = exact_column(field.name)
            if field.name in self.values:
                value = new_values[field.name].cast(field.dataType)
                column = F.when(new_values.isNotNull(), value).otherwise(column)
            columns.append(column.alias(field.name))
        return self._select(projection, df, "true").select(columns)

    def _select(self, projection: str, df: DataFrame, predicate: str) -> DataFrame:
        query = f"{self.with_clause} SELECT {projection} FROM {INPUT_ROWS} {self.alias} WHERE {predicate}"
        return run_sql(df.sparkSession, query, tables={**self.tables, INPUT_ROWS: df})


def parse_table_change(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> TableDefinition | ColumnAddition | Insertion | RowMutation | None:
    """Parse a statement into a table change, or return None if it is not supported DML or DDL."""
    if parts := match_outline(_CREATE, statement):
        return _parse_create_table(spark, parts, tables)
    if parts := match_outline(_ALTER, statement):
        return _parse_alter_table(spark, parts, tables)
    if parts := match_outline(_DROP, statement):
        table_names = (
            [*tables, parts["table"]] if "if_exists" in parts else list(tables)
        )
        return TableDefinition(
            resolve_name(parts["table"], table_names, "TABLE_NOT_FOUND"), rows=None
        )

    matches = (
        match_outline(pattern, statement)
        for pattern in (_DELETE, _UPDATE, _INSERT, _TRUNCATE)
    )
    if not (parts := next(filter(None, matches), None)):
        return None
    name = resolve_name(parts["table"], list(tables), "TABLE_NOT_FOUND")
    table = tables[name]
    with_clause = build_cte_clause(parts.get("definitions"), name)

    if "query" in parts:
        source_df = run_sql(spark, f"{with_clause} ({parts['query']}\n)", tables=tables)
        insert_columns = (
            resolve_columns(split_top_level(parts["columns"], ","), table)
            if "columns" in parts
            else None
        )
        return Insertion(
            name,
            _align_to_schema(source_df, insert_columns or table.columns, table),
            "overwrite" in parts,
        )
    if not parts.keys() & {"assignments", "condition"}:
        return Insertion(name, table.limit(0), replaces=True)
    alias = parts.get("alias", quote_identifier(name))
    values = (
        parse_assignments(parts["assignments"], table, alias)
        if "assignments" in parts
        else {}
    )
    return RowMutation(
        name, alias, parts.get("condition", "true"), values, with_clause, tables
    )


def _parse_create_table(
    spark: SparkSession, parts: Mapping[str, str], tables: Mapping[str, DataFrame]
) -> TableDefinition:
    name = resolve_name(
        parts["table"], [*tables, parts["table"].strip("`")], "INVALID_TABLE_NAME"
    )
    if name in tables and "replace" not in parts:
        raise FleetError("TABLE_EXISTS", name)
    if "query" in parts:
        return TableDefinition(
            name, run_sql(spark, f"({parts['query']}\n)", tables=tables)
        )
    return TableDefinition(name, create_literal_df(spark, [], parts["columns"]))


def _parse_alter_table(
    spark: SparkSession, parts: Mapping[str, str], tables: Mapping[str, DataFrame]
) -> TableDefinition | ColumnAddition:
    """Parse ADD or DROP COLUMN. Drops rewrite the table, so a re-added column has no stale data."""
    name = resolve_name(parts["table"], list(tables), "TABLE_NOT_FOUND")
    table = tables[name]
    if "adds" in parts:
        schema = StructType(
            [*table.schema, *create_literal_df(spark, [], parts["columns"]).schema]
        )
        if len({column.lower() for column in schema.names}) < len(schema):
            raise FleetError("COLUMN_EXISTS", parts["columns"].strip())
        return ColumnAddition(name, schema)
    dropped_columns = resolve_columns(split_top_level(parts["columns"], ","), table)
    if not (
        remaining_columns := [
            exact_column(column)
            for column in table.columns
            if column not in dropped_columns
        ]
    ):
        raise FleetError("NO_COLUMN_LEFT", name)
    return TableDefinition(name, table.select(remaining_columns))


def build_cte_clause(definitions: str | None, target: str) -> str:
    """Build the WITH clause. Reject CTEs that shadow the target, as dialects handle them differently."""
    if definitions is None:
        return ""
    ctes = (
        match_outline(_CTE, definition)
        for definition in split_top_level(definitions, ",")
    )
    if any(matches_identifier(cte["name"], target) for cte in ctes if cte):
        raise FleetError("AMBIGUOUS_TARGET", f"the WITH clause also defines {target}")
    return f"WITH {definitions}"


def _align_to_schema(
    df: DataFrame, insert_columns: Sequence[str], table: DataFrame
) -> DataFrame:
    """Map ``df`` to ``insert_columns`` by position, cast to the table's types and null the rest."""
    if len(df.columns) != len(insert_columns):
        raise FleetError(
            "WRONG_NUMBER_OF_VALUES",
            f"{len(df.columns)} for {len(insert_columns)} columns",
        )
    columns_by_name = {name: exact_column(name) for name in insert_columns}
    return df.toDF(*insert_columns).select(
        [
            columns_by_name.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in table.schema
        ]
    )


def parse_assignments(assignments: str, table: DataFrame, alias: str) -> dict[str, str]:
    matches = [
        match_outline(_ASSIGNMENT, assignment)
        for assignment in split_top_level(assignments, ",")
    ]
    if not all(
        parts and matches_identifier(parts.get("owner", alias), alias.strip("`"))
        for parts in matches
    ):
        raise FleetError("INVALID_ASSIGNMENT", assignments.strip())
    names = resolve_columns([parts["column"] for parts in matches], table)
    return {name: parts["value"] for name, parts in zip(names, matches)}


def is_deterministic(df: DataFrame) -> bool:
    return df._jdf.queryExecution().analyzed().deterministic()


def is_comparable(field: StructField) -> bool:
    """Return whether Spark equality on this column implies that the values are identical."""
    type_name = field.dataType.simpleString()
    return not ("<" in type_name or "collate" in type_name or type_name == "variant")


def _change_predicate(field: StructField, value: str) -> str:
    """Build a SQL predicate that tests whether assigning ``value`` changes the column.

    Values that cannot be compared exactly or cast to the column's type count as changed.
    """
    type_name = field.dataType.simpleString()
    column = quote_identifier(field.name)
    if not is_comparable(field):
        return "true"
    is_distinct = f"TRY_CAST(({value}\n) AS {type_name}) IS DISTINCT FROM {column}"
    return f"if({column} IS NULL, ({value}\n) IS NOT NULL, {is_distinct})"


def resolve_columns(identifiers: Sequence[str], table: DataFrame) -> list[str]:
    names = [
        resolve_name(identifier.strip(), table.columns, "COLUMN_NOT_FOUND")
        for identifier in identifiers
    ]
    if len(set(names)) < len(names):
        raise FleetError("COLUMN_NAMED_TWICE", ", ".join(names))
    return names


def resolve_name(identifier: str, names: Sequence[str], error_code: str) -> str:
    for name in names:
        if matches_identifier(identifier, name):
            return name
    raise FleetError(error_code, identifier)


def matches_identifier(identifier: str, name: str) -> bool:
    return identifier.lower() in (name.lower(), quote_identifier(name).lower())
