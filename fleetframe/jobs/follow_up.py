"""Run post-processing SQL scripts on a stored dataset, for example to mask data after a copy.

A script is a sequence of semicolon-separated Spark SQL statements that reference the dataset's
tables by name. The supported DML is ``DELETE``, ``UPDATE``, ``INSERT``, ``MERGE`` and
``TRUNCATE TABLE``; the first four may follow a ``WITH`` clause. The supported DDL is ``CREATE``,
``ALTER`` and ``DROP TABLE``. ``BEGIN TRANSACTION``, ``COMMIT`` and ``ROLLBACK`` control
transactions. Any other statement is a query whose result is saved; see :func:`script_results`.

Changes are copy-on-write: only files that contain a changed row are rewritten.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import DataFrame

from fleetframe.errors import WORK_ERRORS, FleetError, format_error
from fleetframe.operators.sql import deduplicate_names, resolve_query_text, run_sql
from fleetframe.operators.sql_changes import (
    TableDefinition,
    RowMutation,
    Insertion,
    ColumnAddition,
    parse_table_change,
)
from fleetframe.operators.sql_merge import MergePlan, parse_merge
from fleetframe.operators.sql_outline import (
    IDENTIFIER,
    match_outline,
    split_script,
    strip_comments,
)
from fleetframe.sources.copy_on_write import (
    stage_append,
    stage_edit,
    stage_overwrite,
    stage_rewrite,
)
from fleetframe.sources.datasets import Dataset
from fleetframe.sources.filesystem import HadoopFileSystem

log = logging.getLogger(__name__)

POST_SCRIPT_ERROR = "POST_SCRIPT_ERROR"

_PATH_ENTRY = re.compile(r"(?is)(?:file|folder):(.+)")
_TRANSACTION = re.compile(
    r"(?is)\s*(?:(?P<begin>BEGIN|START)|(?P<commit>COMMIT)|(?P<rollback>ROLLBACK))"
    rf"(?:\s+WORK|\s+TRAN(?:SACTION)?(?:\s+{IDENTIFIER})?)?\s*"
)


class ErrorPolicy(StrEnum):
    STOP = "StopOnError"
    SKIP = "SkipErrors"


@dataclass(frozen=True)
class ScriptResult:
    """The result of one script: its execution order, its SQL text or file path, and any error."""

    order: int
    script: str
    error_text: str | None


@dataclass(frozen=True)
class ScriptRunReport:
    """The results of the attempted scripts, and POST_SCRIPT_ERROR if a failure aborted the run."""

    outcomes: list[ScriptResult]
    error_code: str | None = None


def apply_scripts(
    dataset: Dataset, scripts: Iterable[str], policy: ErrorPolicy = ErrorPolicy.STOP
) -> ScriptRunReport:
    """Run scripts in order, so that each sees the changes committed by the previous ones.

    Each entry is SQL text, ``FILE:<path>`` or ``FOLDER:<path>``. A folder expands recursively to
    its files, sorted by file name. Each statement or transaction is atomic. A failed statement
    aborts its script, but earlier commits are not rolled back. A script fails if it leaves a
    transaction open. A script with an unclosed comment, quote or bracket is rejected before any of
    its statements run.
    """
    policy = ErrorPolicy(policy)
    results_dataset = _get_results_dataset(dataset)
    outcomes = []
    staged_results = {}
    error_code = None
    for script_index, (text, path) in enumerate(
        _expand_script_entries(HadoopFileSystem(dataset.spark), scripts)
    ):
        script, error_text = path or text, None
        try:
            statements = split_script(resolve_query_text(dataset.spark, text, path))
            session = _ScriptSession(dataset)
            for statement_index, statement in enumerate(statements):
                if (
                    result_df := session.execute(strip_comments(statement))
                ) is not None:
                    staged_results[f"{script_index}.{statement_index}"] = (
                        results_dataset.stage(result_df)
                    )
            session.close()
            log.info("Script %d succeeded: %s", script_index, script)
        except WORK_ERRORS as error:
            error_text = format_error(error)
            log.warning("Script %d failed: %s: %s", script_index, script, error_text)
        outcomes.append(ScriptResult(script_index, script, error_text))
        if error_text and policy is ErrorPolicy.STOP:
            log.error("%s: stopped at script %d", POST_SCRIPT_ERROR, script_index)
            error_code = POST_SCRIPT_ERROR
            break
    results_dataset.publish(staged_results)
    return ScriptRunReport(outcomes, error_code)


def script_results(dataset: Dataset) -> dict[tuple[int, int], DataFrame]:
    """Return the latest run's query results, keyed by zero-based (script, statement) index."""
    tables = _get_results_dataset(dataset).tables()
    return {tuple(map(int, name.split("."))): df for name, df in tables.items()}


def _expand_script_entries(
    fs: HadoopFileSystem, entries: Iterable[str]
) -> Iterator[tuple[str | None, str | None]]:
    """Yield ``(text, None)`` for each inline script and ``(None, path)`` for each script file."""
    for entry in entries:
        path_match = _PATH_ENTRY.fullmatch(entry)
        if not path_match:
            yield entry, None
        elif fs.is_folder(path_match[1]):
            paths = sorted(
                fs.files_below(path_match[1]),
                key=lambda p: (p.split("/")[-1].lower(), p),
            )
            yield from ((None, path) for path in paths)
        else:
            yield None, path_match[1]


class _ScriptSession:
    """One script's view of a dataset: the published tables plus its own uncommitted changes.

    Changes are staged immediately and auto-committed unless a transaction is open. Transactions can
    be nested: only the outermost COMMIT publishes, and a ROLLBACK aborts all of them.
    """

    def __init__(self, dataset: Dataset) -> None:
        self._dataset = dataset
        self._published = dataset.require_latest()
        self._staged = dict(self._published.tables)
        self._open_transactions = 0

    def execute(self, statement: str) -> DataFrame | None:
        """Execute a statement, and return its result if it is a query."""
        spark = self._dataset.spark
        version = replace(self._published, tables=self._staged)
        tables = {name: self._dataset.table(name, version) for name in version.tables}
        if match_groups := match_outline(_TRANSACTION, statement):
            self._control_transaction(match_groups)
        elif change := parse_merge(statement, tables) or parse_table_change(
            spark, statement, tables
        ):
            self._stage(change)
        else:
            # Parentheses force the statement to parse as a query, even if no tables remain.
            result_df = run_sql(spark, f"({statement}\n)", tables=tables)
            return result_df.toDF(*deduplicate_names(result_df.columns, taken=()))
        if not self._open_transactions and self._staged != self._published.tables:
            self._published = self._dataset.publish(self._staged)
        return None

    def close(self) -> None:
        if self._open_transactions:
            raise FleetError(
                "UNCOMMITTED_TRANSACTION", "its changes were not published"
            )

    def _control_transaction(self, match_groups: Mapping[str, str]) -> None:
        if "begin" in match_groups:
            self._open_transactions += 1
        elif not self._open_transactions:
            raise FleetError("NO_TRANSACTION")
        elif "commit" in match_groups:
            self._open_transactions -= 1
        else:
            self._open_transactions, self._staged = 0, dict(self._published.tables)

    def _stage(
        self,
        change: TableDefinition | ColumnAddition | Insertion | RowMutation | MergePlan,
    ) -> None:
        dataset = self._dataset
        staged = self._staged
        name = change.table
        if (current_table := staged.get(name)) and current_table.appended:
            raise FleetError("APPEND_ONLY_TABLE", name)
        match change:
            case TableDefinition(rows=None):
                staged.pop(name, None)
            case TableDefinition():
                staged[name] = dataset.stage(change.rows)
            case ColumnAddition():
                staged[name] = replace(current_table, schema=change.schema.jsonValue())
            case RowMutation():
                staged[name] = stage_edit(
                    dataset, current_table, change.affected, change.applied
                )
            case Insertion(replaces=True):
                staged[name] = stage_overwrite(dataset, current_table, change.rows)
            case Insertion():
                staged[name] = stage_append(dataset, current_table, change.rows)
            case MergePlan():
                if change.edits is not None:
                    staged[name] = stage_rewrite(
                        dataset, current_table, change.files, change.applied
                    )
                if change.additions is not None and not change.additions.isEmpty():
                    staged[name] = stage_append(dataset, staged[name], change.additions)


def _get_results_dataset(dataset: Dataset) -> Dataset:
    return Dataset(dataset.spark, f"{dataset.root}/script_results")
