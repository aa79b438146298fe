"""Plan join-based DML statements: MERGE, ``UPDATE ... FROM`` and ``DELETE ... FROM``.

Rows are identified by file name and row index, so the target table needs no primary key. The join
runs once, on only the referenced columns, and its result is materialized. That result determines
which files to rewrite and how their rows change. As in :mod:`sql_changes`, only the clause keywords
are parsed; the SQL between them is passed to Spark verbatim.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from fleetframe.errors import FleetError
from fleetframe.functions.text import exact_column, is_true, quote_identifier
from fleetframe.operators.joins import union_all
from fleetframe.operators.sql import run_sql
from fleetframe.operators.sql_changes import (
    INPUT_ROWS,
    STATEMENT_PREFIX,
    TABLE,
    WHERE,
    parse_assignments,
    resolve_name,
    is_comparable,
    is_deterministic,
    build_cte_clause,
    matches_identifier,
    resolve_columns,
)
from fleetframe.operators.sql_outline import (
    IDENTIFIER,
    match_outline,
    mask_nested_sql,
    split_top_level,
)
from fleetframe.session import materialize

# Keywords that can follow a table name and must not be parsed as its alias.
_KEYWORD = (
    r"(?:SET|FROM|USING|ON|WHERE|JOIN|INNER|LEFT|RIGHT|FULL|CROSS|NATURAL|SEMI|ANTI)\b"
)
_AS = rf"(?:AS\b\s*)?+(?!{_KEYWORD})"
_TARGET = rf"{TABLE}(?:{_AS}(?P<alias>{IDENTIFIER})\s*)?"
_WHEN_CLAUSE = r"\bWHEN\s+(?:NOT\s+)?MATCHED\b"
_MERGE = re.compile(
    rf"{STATEMENT_PREFIX}MERGE\b(?:\s+INTO\b)?+{_TARGET}USING\b"
    rf"(?P<source>\s*(?:(?P<source_table>{IDENTIFIER})|\(_*\))\s*"
    rf"(?:{_AS}(?P<source_alias>{IDENTIFIER})\s*(?:\(_*\)\s*)?)?)ON\b(?P<on>.*?)(?P<clauses>{_WHEN_CLAUSE}.*)"
)
_CLAUSE_CONDITION = r"(?:\s*AND\b(?P<condition>.*?))?\s*\bTHEN\s+"
_MUTATION_CLAUSE = re.compile(
    rf"(?is)WHEN\s+(?:MATCHED|(?P<orphans>NOT\s+MATCHED\s+BY\s+SOURCE))\b{_CLAUSE_CONDITION}"
    r"(?:(?P<deletes>DELETE)\s*|UPDATE\s+SET\b(?:\s*(?P<all>\*)\s*|(?P<assignments>.*)))"
)
_INSERT_CLAUSE = re.compile(
    rf"(?is)WHEN\s+NOT\s+MATCHED(?:\s+BY\s+TARGET)?\b{_CLAUSE_CONDITION}(?P<inserts>INSERT)\b\s*"
    r"(?:(?P<all>\*)|(?:\((?P<columns>_*)\)\s*)?VALUES\s*\((?P<values>_*)\))\s*"
)
_UPDATE = re.compile(
    rf"{STATEMENT_PREFIX}UPDATE\b{_TARGET}SET\b(?P<assignments>(?>\bDISTINCT\s+FROM\b|.)*?)"
    rf"\bFROM\b(?P<joined>.*?){WHERE}"
)
_DELETE = re.compile(
    rf"{STATEMENT_PREFIX}DELETE\b(?:\s+FROM\b)?+{_TARGET}(?:FROM|USING)\b(?P<joined>.*?){WHERE}"
)
_JOINED_TABLE = re.compile(rf"(?i)(?:^|,|\bJOIN\b)(?P<item>{_TARGET})")
_SUBQUERY = re.compile(r"(?i)\s*(?:SELECT|WITH|VALUES)\b")

_ROW = "_stored_row"
_GOES = "_goes"
_DIFFERS = "_differs"
_ACTION = "_action"
_OLD = "_old_row"
_EDIT = "_edit"
_SOURCE_ROWS = "_source_rows"


@dataclass(frozen=True)
class MergePlan:
    """A table's planned updates and deletes (``edits``) and inserts (``additions``).

    Either is None if the statement has no such clause. Each edit holds a row ID, a delete flag and
    the assigned column values. No-op updates are excluded.
    """

    table: str
    edits: DataFrame | None
    additions: DataFrame | None = None

    @property
    def files(self) -> DataFrame:
        """The file name of each updated or deleted row."""
        return self.edits.select(f"{_ROW}.file_name")

    def applied(self, df: DataFrame) -> DataFrame:
        """Apply the updates and deletes to any subset of the table's stored rows."""
        edit = F.col(_EDIT)
        edits = self.edits.select(_ROW, F.struct("*").dropFields(_ROW).alias(_EDIT))
        retained_df = (
            _with_row_id(df).join(edits, _ROW, "left").where(~is_true(edit[_GOES]))
        )
        updated_columns = {
            name: F.when(edit.isNotNull(), edit[name]).otherwise(exact_column(name))
            for name in set(df.columns) & set(self.edits.columns)
        }
        return retained_df.select(
            [updated_columns.get(n, exact_column(n)).alias(n) for n in df.columns]
        )


def parse_merge(statement: str, tables: Mapping[str, DataFrame]) -> MergePlan | None:
    """Plan a join-based DML statement against ``tables``, or return None for other statements.

    In a MERGE, the first applicable clause determines a row's action. A target row may have
    multiple matches if they all produce the same result; otherwise AMBIGUOUS_MATCH is raised.
    Duplicate target rows are each changed, and null join keys never match.
    """
    if parts := match_outline(_MERGE, statement):
        return _plan_merge(parts, tables)
    if parts := match_outline(_UPDATE, statement) or match_outline(_DELETE, statement):
        return _plan_joined_mutation(parts, tables)
    return None


@dataclass(frozen=True)
class _MergeAction:
    """The column ``values`` to assign when ``condition`` holds. Empty ``values`` means delete."""

    condition: str
    values: Mapping[str, str]


class _MergeTarget:
    """A statement's target table, with the queries that compute its row-level changes."""

    def __init__(
        self, parts: Mapping[str, str], tables: Mapping[str, DataFrame]
    ) -> None:
        self.name = resolve_name(parts["table"], list(tables), "TABLE_NOT_FOUND")
        self.rows = tables[self.name]
        self.alias = parts.get("alias", quote_identifier(self.name))
        self.tables = {**tables, INPUT_ROWS: _with_row_id(self.rows)}
        self._with_clause = build_cte_clause(parts.get("definitions"), self.name)

    def select(self, columns: str, from_clause: str) -> DataFrame:
        query = f"{self._with_clause} SELECT {columns} FROM {from_clause}"
        return run_sql(self.rows.sparkSession, query, tables=self.tables)

    def additions(self, from_clause: str, actions: Sequence[_MergeAction]) -> DataFrame:
        """Build the rows to insert by applying ``actions`` to the rows of ``from_clause``."""
        columns = [
            _new_value(field, actions, F.lit(None)) for field in self.rows.schema
        ]
        return materialize(self._decided(from_clause, actions).select(columns))

    def edits(self, actions_by_join: Mapping[str, Sequence[_MergeAction]]) -> DataFrame:
        """Compute updates and deletes from actions keyed by FROM clauses that include the target."""
        assigned_names = {
            name
            for actions in actions_by_join.values()
            for a in actions
            for name in a.values
        }
        assigned_fields = [
            field for field in self.rows.schema if field.name in assigned_names
        ]

        def compute_outcomes(
            from_clause: str, actions: Sequence[_MergeAction]
        ) -> DataFrame:
            old_row = F.col(_OLD)
            delete_indices = [i for i, a in enumerate(actions) if not a.values]
            new_values = [
                _new_value(field, actions, old_row[field.name])
                for field in assigned_fields
            ]
            is_changed = is_deleted = F.col(_ACTION).isin(delete_indices)
            for field, value in zip(assigned_fields, new_values):
                is_changed |= (
                    ~value.eqNullSafe(old_row[field.name])
                    if is_comparable(field)
                    else True
                )
            return self._decided(
                from_clause, actions, f"struct({self.alias}.*) AS {_OLD}"
            ).select(
                old_row[_ROW].alias(_ROW),
                is_deleted.alias(_GOES),
                is_changed.alias(_DIFFERS),
                *new_values,
            )

        outcomes = union_all(
            materialize(compute_outcomes(*item)) for item in actions_by_join.items()
        )
        return (
            _ensure_single_outcome(outcomes, self.name).where(_DIFFERS).drop(_DIFFERS)
        )

    def _decided(
        self, from_clause: str, actions: Sequence[_MergeAction], *extra_columns: str
    ) -> DataFrame:
        """Return the rows that match an action, evaluating only the first matching action's values."""
        cases = " ".join(
            f"WHEN ({a.condition}\n) THEN {i}" for i, a in enumerate(actions)
        )
        columns = [f"CASE {cases} END AS {_ACTION}", *extra_columns]
        for index, action in enumerate(actions):
            values = [
                f"({v}\n) AS {quote_identifier(n)}" for n, v in action.values.items()
            ]
            if values:
                values_expr = (
                    f"if({_ACTION} = {index}, struct({', '.join(values)}), NULL)"
                )
                columns.append(f"{values_expr} AS {_ACTION}_{index}")
        return self.select(", ".join(columns), from_clause).dropna(subset=_ACTION)


def _plan_merge(parts: Mapping[str, str], tables: Mapping[str, DataFrame]) -> MergePlan:
    target = _MergeTarget(parts, tables)
    source = target.select("*", parts["source"])
    # Each clause type runs its own join, so materialize a source query to evaluate it only once.
    is_table = (
        "source_table" in parts
        and "definitions" not in parts
        and is_deterministic(source)
    )
    target.tables[_SOURCE_ROWS] = source if is_table else materialize(source)
    source_alias = parts.get("source_alias") or parts.get("source_table", _SOURCE_ROWS)
    target_ref = f"{INPUT_ROWS} {target.alias}"
    source_ref = f"{_SOURCE_ROWS} {source_alias}"
    on_clause = f"ON ({parts['on']}\n)"

    inserts = []
    edits = defaultdict(list)
    clauses_sql = parts["clauses"]
    starts = [
        match.start()
        for match in re.finditer(
            _WHEN_CLAUSE, mask_nested_sql(clauses_sql), re.IGNORECASE
        )
    ]
    for raw_clause in (
        clauses_sql[start:end] for start, end in pairwise([*starts, None])
    ):
        clause = match_outline(_MUTATION_CLAUSE, raw_clause) or match_outline(
            _INSERT_CLAUSE, raw_clause
        )
        if not clause:
            raise FleetError("INVALID_MERGE_CLAUSE", raw_clause.strip())
        action = _MergeAction(
            clause.get("condition", "true"),
            _parse_clause_values(clause, target, source_alias),
        )
        join_type = "ANTI JOIN" if "orphans" in clause else "JOIN"
        (
            inserts
            if "inserts" in clause
            else edits[f"{target_ref} {join_type} {source_ref} {on_clause}"]
        ).append(action)
    return MergePlan(
        target.name,
        target.edits(edits) if edits else None,
        (
            target.additions(
                f"{source_ref} ANTI JOIN {target_ref} {on_clause}", inserts
            )
            if inserts
            else None
        ),
    )


def _plan_joined_mutation(
    parts: Mapping[str, str], tables: Mapping[str, DataFrame]
) -> MergePlan:
    """Plan an ``UPDATE ... FROM`` or ``DELETE ... FROM`` statement.

    An unaliased target resolves to the FROM clause entry with that name or alias, if there is one.
    Otherwise the target is added to the join as another table.
    """
    join_sql = parts["joined"]
    prefix, suffix = f"{join_sql},", ""
    if "alias" not in parts and (span := _find_target_span(parts["table"], join_sql)):
        prefix = join_sql[: span.start]
        suffix = join_sql[span.stop :]
        parts = {**parts, **match_outline(_JOINED_TABLE, join_sql[span])}
    target = _MergeTarget(parts, tables)
    from_clause = f"{prefix} {INPUT_ROWS} {target.alias} {suffix}"
    # Exclude outer join results that have no corresponding target row.
    predicate = (
        f"({parts.get('condition', 'true')}\n) AND {target.alias}.{_ROW} IS NOT NULL"
    )
    action = _MergeAction("true", _parse_clause_values(parts, target))
    return MergePlan(
        target.name, target.edits({f"{from_clause} WHERE {predicate}": [action]})
    )


def _find_target_span(target: str, from_clause: str) -> slice | None:
    """Return the span of the target's entry in a FROM clause, or None if it is not referenced.

    Any other reference raises AMBIGUOUS_TARGET, because SQL dialects disagree on whether it means
    the target or a self-join. Treating it as a self-join with no join condition would change every
    row.
    """
    name = target.strip("`")
    for match in _JOINED_TABLE.finditer(mask_nested_sql(from_clause)):
        span = slice(*match.span("item"))
        table_ref = match_outline(_JOINED_TABLE, from_clause[span])
        if matches_identifier(table_ref.get("alias", table_ref["table"]), name):
            return span
    if _is_referenced(from_clause, name):
        raise FleetError(
            "AMBIGUOUS_TARGET", f"name {name} by its alias, or give it one"
        )
    return None


def _is_referenced(from_clause: str, name: str) -> bool:
    """Return whether ``name`` appears in a FROM clause, ignoring subqueries."""
    outer_sql = from_clause
    for match in re.finditer(r"(?<=\()_+", mask_nested_sql(from_clause)):
        if _SUBQUERY.match(from_clause, match.start()):
            outer_sql = (
                outer_sql[: match.start()]
                + " " * len(match[0])
                + outer_sql[match.end() :]
            )
    return bool(re.search(rf"(?i)(?<![\w.]){re.escape(name)}(?![\w.])", outer_sql))


def _parse_clause_values(
    parts: Mapping[str, str], target: _MergeTarget, source_alias: str = ""
) -> dict[str, str]:
    """Map each column assigned by a clause to its SQL expression."""
    target_df = target.rows
    if "all" in parts:
        return {
            name: f"{source_alias}.{quote_identifier(name)}"
            for name in target_df.columns
        }
    if "assignments" in parts:
        return parse_assignments(parts["assignments"], target_df, target.alias)
    if "values" not in parts:
        return {}
    values = split_top_level(parts["values"], ",")
    columns = target_df.columns
    if "columns" in parts:
        columns = resolve_columns(split_top_level(parts["columns"], ","), target_df)
    if len(values) != len(columns):
        raise FleetError(
            "WRONG_NUMBER_OF_VALUES", f"{len(values)} for {len(columns)} columns"
        )
    return dict(zip(columns, values))


def _new_value(
    field: StructField, actions: Sequence[_MergeAction], default: Column
) -> Column:
    value = default.cast(field.dataType)
    for index, action in enumerate(actions):
        if field.name in action.values:
            assigned_value = F.col(f"{_ACTION}_{index}")[field.name].cast(
                field.dataType
            )
            value = F.when(F.col(_ACTION) == index, assigned_value).otherwise(value)
    return value.alias(field.name)


def _ensure_single_outcome(outcomes: DataFrame, table_name: str) -> DataFrame:
    def has_duplicate_row_ids(df: DataFrame) -> bool:
        return not df.groupBy(_ROW).count().where("count > 1").isEmpty()

    if not has_duplicate_row_ids(outcomes):
        return outcomes
    # Deduplicate with groupBy because distinct() does not support map columns.
    grouped = outcomes.groupBy(*map(exact_column, outcomes.columns))
    deduplicated = grouped.agg(F.count("*").alias(_EDIT)).drop(_EDIT)
    if has_duplicate_row_ids(deduplicated):
        raise FleetError(
            "AMBIGUOUS_MATCH", f"the matches of a row of {table_name} disagree"
        )
    return deduplicated


def _with_row_id(df: DataFrame) -> DataFrame:
    return df.withColumn(_ROW, F.struct("_metadata.file_name", "_metadata.row_index"))
