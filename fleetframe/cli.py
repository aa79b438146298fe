"""Run fleetframe's jobs and predefined queries on a directory of fleet tables."""

from __future__ import annotations

import logging
import posixpath
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetframe.errors import FleetError
from fleetframe.functions.log_levels import DEFAULT_THRESHOLD, LEVELS
from fleetframe.jobs.access import export_access, read_catalogue
from fleetframe.jobs.compaction import DEFAULT_TARGET_BYTES, compact_table
from fleetframe.jobs.copy_dataset import CopyOptions, Destination, Source, copy_dataset
from fleetframe.jobs.fleet_query import query_fleet
from fleetframe.jobs.follow_up import ErrorPolicy, apply_scripts, script_results
from fleetframe.jobs.ingest_logs import ingest_logs
from fleetframe.jobs.publish_metrics import publish_metrics
from fleetframe.jobs.route_logs import route_logs
from fleetframe.jobs.verify_copy import verify_copy
from fleetframe.operators.alerts import AlertRule
from fleetframe.plans import get_all_queries
from fleetframe.session import build_session, materialize
from fleetframe.sources.datasets import Dataset
from fleetframe.sources.tables import (
    DATABASE,
    read_existing_tables,
    read_table,
    read_tables,
    read_table_stream,
)
from fleetframe.streaming.alerts import stream_alerts
from fleetframe.streaming.metrics import DEFAULT_RELOAD, stream_metrics

_DATA_DIR_HELP = "the folder that holds <table>.parquet"
_OUTPUT_HELP = "write the result to this new folder instead of showing it"
_DEFINITIONS_HELP = "JSON files that map metric keys to their sources"
_SCRIPT_FOLDER_HELP = "the folder of the SQL files that the definitions name"


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On ``FleetError``, exit with its error code in the message."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(get_all_queries().items()):
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetframe").setLevel(logging.INFO)
    try:
        options.action(build_session(options.master), options)
    except FleetError as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="fleetframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Describe the ready-made queries.")

    def add_command(
        name: str, action: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run)
    run.add_argument("query", choices=sorted(get_all_queries()), metavar="query")
    run.add_argument("data_dir", help=_DATA_DIR_HELP)
    run.add_argument("--output", help=_OUTPUT_HELP)

    query = add_command("query", _query)
    query.add_argument("data_dir", help=_DATA_DIR_HELP)
    query.add_argument("sql", help="a query written for one server")
    query.add_argument(
        "--where", nargs=2, action="append", default=[], metavar=("PROP", "VALUE")
    )
    query.add_argument("--min-version")
    query.add_argument("--max-version")
    query.add_argument(
        "--fleet-wide", action="store_true", help="the SQL spans all servers"
    )
    query.add_argument("--output", help=_OUTPUT_HELP)

    publish = add_command("publish", _publish)
    publish.add_argument("data_dir", help=_DATA_DIR_HELP)
    poll = add_command("poll", _poll)
    alert = add_command("alert", _alert)
    for subparser in (poll, alert):
        subparser.add_argument(
            "inbox", help="the folder in which files of db_polls arrive"
        )
        subparser.add_argument(
            "--interval", type=_parse_seconds, help="seconds per batch; none runs once"
        )
    poll.add_argument(
        "--reload", type=_parse_seconds, default=DEFAULT_RELOAD, metavar="SECONDS"
    )
    poll.add_argument(
        "--data-dir", help="the folder with servers and other static tables"
    )
    for subparser in (publish, poll):
        subparser.add_argument("output", help="the folder to deliver into")
        subparser.add_argument("definitions", nargs="+", help=_DEFINITIONS_HELP)
        subparser.add_argument("--script-folder", default=".", help=_SCRIPT_FOLDER_HELP)

    alert.add_argument("output", help="the folder of the alert history")
    alert.add_argument("metric", help="the column to watch")
    alert.add_argument("--open-above", type=float, required=True)
    alert.add_argument("--close-below", type=float, required=True)
    alert.add_argument(
        "--keys", nargs="+", default=DATABASE, help="the columns that name a series"
    )

    copy = add_command("copy", _copy)
    copy.add_argument("data_dir", help=_DATA_DIR_HELP)
    copy.add_argument("destination", help="the folder of the destination dataset")
    copy.add_argument(
        "backup_folder", help="where snapshots and the old destination are kept"
    )
    copy.add_argument(
        "tables", nargs="*", help="the tables to copy, if a snapshot is to be taken"
    )
    copy.add_argument("--snapshot", help="an existing snapshot to try first")
    copy.add_argument(
        "--use-recent", action="store_true", help="try the newest snapshot next"
    )
    copy.add_argument(
        "--replace", action="store_true", help="replace an existing destination"
    )
    copy.add_argument(
        "--script", action="append", default=[], help="SQL, FILE:path or FOLDER:path"
    )
    copy.add_argument(
        "--script-policy", choices=list(ErrorPolicy), default=ErrorPolicy.STOP
    )
    copy.add_argument("--suggest-only", action="store_true", help="write nothing")

    apply = add_command("apply", _apply)
    apply.add_argument("dataset", help="the folder of the dataset to change")
    apply.add_argument("scripts", nargs="+", help="SQL, FILE:path or FOLDER:path")
    apply.add_argument(
        "--script-policy", choices=list(ErrorPolicy), default=ErrorPolicy.STOP
    )

    verify = add_command("verify", _verify)
    verify.add_argument("source", help="the folder of a dataset, such as a snapshot")
    verify.add_argument("copy", help="the folder of the dataset that should equal it")
    verify.add_argument(
        "--key", nargs=2, action="append", default=[], metavar=("TABLE", "COLUMNS")
    )
    verify.add_argument("--output", help=_OUTPUT_HELP)

    ingest = add_command("ingest-logs", _ingest_logs)
    ingest.add_argument("output", help="the folder of the dataset to write")
    ingest.add_argument("folders", nargs="+", help="the folders of the text log files")

    compact = add_command("compact", _compact)
    compact.add_argument("table", help="the folder of a Parquet table")
    compact.add_argument("compacted", help="the folder for the compacted table")
    compact.add_argument("--target-bytes", type=int, default=DEFAULT_TARGET_BYTES)
    compact.add_argument("--show-only", action="store_true", help="write nothing")

    export = add_command("export-access", _export_access)
    export.add_argument("--verbatim", action="store_true", help="do not escape names")
    logs = add_command("route-logs", _route_logs)
    logs.add_argument(
        "--level", type=str.upper, choices=LEVELS, default=DEFAULT_THRESHOLD
    )
    logs.add_argument(
        "--verbose", action="store_true", help="put the level in every line"
    )
    for subparser in (export, logs):
        subparser.add_argument("data_dir", help=_DATA_DIR_HELP)
        subparser.add_argument("output", help="the folder to write")
    return parser


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query."""
    _write_or_show(
        get_all_queries()[options.query](spark, options.data_dir), options.output
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a query on every server that matches the property and version filters."""
    tables = read_existing_tables(spark, options.data_dir)
    filters = dict(options.where)
    result = query_fleet(
        read_table(spark, options.data_dir, "servers"),
        tables,
        options.sql,
        catalogue=list(filters),
        where=filters,
        min_version=options.min_version,
        max_version=options.max_version,
        fleet_wide=options.fleet_wide,
    )
    _write_or_show(result.combined(), options.output)


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Evaluate metric definitions on every server and publish the values per host."""
    result = publish_metrics(
        read_table(spark, options.data_dir, "servers"),
        options.definitions,
        options.output,
        tables=read_existing_tables(spark, options.data_dir),
        script_folder=options.script_folder,
    )
    print(result.delivery)


def _poll(spark: SparkSession, options: Namespace) -> None:
    """Compute metrics from a stream of database polls, resuming from the last checkpoint."""
    tables = read_existing_tables(spark, options.data_dir) if options.data_dir else {}
    stream_metrics(
        read_table_stream(spark, options.inbox, "db_polls"),
        options.definitions,
        options.output,
        servers=tables.get("servers"),
        tables=tables,
        interval=options.interval,
        reload=options.reload,
        script_folder=options.script_folder,
    ).awaitTermination()


def _alert(spark: SparkSession, options: Namespace) -> None:
    """Record alert history from a stream of database polls, resuming from the last checkpoint."""
    rule = AlertRule(
        options.keys, options.metric, options.open_above, options.close_below
    )
    polls = read_table_stream(spark, options.inbox, "db_polls")
    stream_alerts(polls, rule, options.output, options.interval).awaitTermination()


def _copy(spark: SparkSession, options: Namespace) -> None:
    """Copy tables via a snapshot named after the last two components of the source path."""
    tables = read_tables(spark, options.data_dir, *options.tables)
    report = copy_dataset(
        spark,
        Source(*_parse_location_and_name(options.data_dir), tables),
        Destination(
            *_parse_location_and_name(options.destination), options.destination
        ),
        options.backup_folder,
        CopyOptions(
            explicit_snapshot=options.snapshot,
            use_recent=options.use_recent,
            replace=options.replace,
            scripts=options.script,
            script_policy=options.script_policy,
            suggest_only=options.suggest_only,
        ),
    )
    print(f"Snapshot ({report.source_kind}): {report.snapshot.root}")


def _apply(spark: SparkSession, options: Namespace) -> None:
    """Run SQL scripts on a dataset and show their results."""
    dataset = Dataset(spark, options.dataset)
    report = apply_scripts(dataset, options.scripts, options.script_policy)
    for result_df in script_results(dataset).values():
        _write_or_show(result_df, output=None)
    if report.error_code:
        raise FleetError(report.error_code, report.outcomes[-1].error_text)


def _verify(spark: SparkSession, options: Namespace) -> None:
    """Compare a copy with its source row by row, and fail if they differ."""
    keys = {table: columns.split(",") for table, columns in options.key}
    diff = verify_copy(
        Dataset(spark, options.source), Dataset(spark, options.copy), keys
    )
    report = materialize(diff.report())
    _write_or_show(report, options.output)
    if diff.schema or not report.isEmpty():
        raise FleetError("COPY_DIFFERS", options.copy)


def _ingest_logs(spark: SparkSession, options: Namespace) -> None:
    """Load verbose text logs into a table of records."""
    ingest_logs(spark, options.folders, options.output)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's small files into fewer, larger ones."""
    report = compact_table(
        spark,
        options.table,
        options.compacted,
        options.target_bytes,
        show_only=options.show_only,
    )
    report.show(truncate=80)
    if not options.show_only and not report.dropna(subset="error_text").isEmpty():
        raise FleetError(
            "COMPACTION_INCOMPLETE", "see the log for the folders that failed"
        )


def _export_access(spark: SparkSession, options: Namespace) -> None:
    """Export the scripts that recreate each database's principals and permissions."""
    export_access(
        read_catalogue(spark, options.data_dir), options.output, not options.verbatim
    )


def _route_logs(spark: SparkSession, options: Namespace) -> None:
    """Write the run logs as formatted text, filtered by level."""
    records = read_table(spark, options.data_dir, "run_logs")
    (error,) = route_logs(
        records, [options.output], options.level, verbose=options.verbose
    ).errors
    if error:
        raise FleetError("LOGS_NOT_WRITTEN", error)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=80)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_location_and_name(path: str) -> tuple[str, str]:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.basename(parent).lstrip("._") or "local", name
