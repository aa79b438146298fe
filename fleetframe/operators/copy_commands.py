"""Build the backup, kill-session and restore statements for copy requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions import statements
from fleetframe.functions.paths import (
    SAVED_SUFFIX,
    normalize_folder_path,
    backup_file_name,
)
from fleetframe.functions.statements import fill, fill_escaped
from fleetframe.functions.text import has_text, collect_ordered_texts
from fleetframe.functions.versions import version_number
from fleetframe.operators.backups import (
    NO_SOURCE_ERROR,
    SNAPSHOT,
    select_backup_sources,
)
from fleetframe.operators.copy_plan import CopyPlan
from fleetframe.operators.copy_requests import (
    DEST_DATABASE,
    DEST_SERVER,
    SOURCE_SERVER,
    look_up,
)
from fleetframe.operators.joins import skew_join, union_all
from fleetframe.operators.ordered import max_preceding, with_running_aggregates
from fleetframe.operators.placement import KEEP_PATHS
from fleetframe.session import materialize
from fleetframe.sources.tables import POLL_KEY

# Server version thresholds for copy-only (exclusive) and compressed (inclusive) backups.
COPY_ONLY_ABOVE_VERSION = 8
COMPRESSION_MIN_VERSION = 10

NO_DESTINATION_BACKUP = "NO_DESTINATION_BACKUP"


def build_backup_statements(
    jobs: DataFrame,
    servers: DataFrame,
    share_listings: DataFrame,
    files: DataFrame,
    *,
    unique_names: bool = False,
    wording: str | None = None,
) -> DataFrame:
    """Return the ``backup_path`` and ``statement_text`` for each request that needs a new snapshot.

    A backup overwrites the database's previous one unless ``unique_names`` adds the request
    timestamp to the file name. ``wording`` is a custom template that replaces the whole statement
    and may use ``[{database}]`` and ``'{path}'``. Requests with no source server name or no backup
    folder get an ``error_code`` instead.
    """
    snapshots = select_backup_sources(jobs, servers, share_listings, files).where(
        F.col("source_kind") == SNAPSHOT
    )
    source_servers = servers.select("server_id", "server_name", "product_version")
    requests = look_up(
        jobs.join(snapshots, "job_id", "left_semi"),
        SOURCE_SERVER,
        source_servers,
        "left",
    )

    file_name = backup_file_name(
        "server_name", "source_db", "requested_at" if unique_names else None
    )
    params = {
        "database": F.col("source_db"),
        "path": _backup_path(F.col("backup_folder"), file_name),
    }
    statement = (
        fill_escaped(wording, **params)
        if wording
        else _backup_statement(params, "INIT", "FORMAT")
    )
    return _select_backup_columns(requests, params["path"], statement, NO_SOURCE_ERROR)


def build_safety_backup_statements(
    jobs: DataFrame, servers: DataFrame, files: DataFrame, folder: str | None = None
) -> DataFrame:
    """Build a pre-restore backup statement for each request whose destination database exists.

    Returns the same columns as :func:`build_backup_statements`. The backup is written to ``folder``
    (by default the request's backup folder) with the request timestamp in its file name, and
    overwrites nothing.
    """
    jobs_with_dest = look_up(
        jobs, DEST_DATABASE, files.select(*DEST_DATABASE).distinct(), "left_semi"
    )
    dest_servers = servers.select("server_id", "server_name", "product_version")
    requests = look_up(jobs_with_dest, DEST_SERVER, dest_servers, "left")

    file_name = backup_file_name("server_name", "dest_db", "requested_at", SAVED_SUFFIX)
    path = _backup_path(F.lit(folder) if folder else F.col("backup_folder"), file_name)
    statement = _backup_statement({"database": F.col("dest_db"), "path": path})
    return _select_backup_columns(requests, path, statement, NO_DESTINATION_BACKUP)


def _backup_path(folder: Column, file_name: Column) -> Column:
    return F.when(
        has_text("server_name") & has_text(folder),
        F.concat(normalize_folder_path(folder), file_name),
    )


def _backup_statement(params: dict[str, Column], *options: str) -> Column:
    """Build the backup statement from ``options`` plus those the server version supports."""
    version = version_number("product_version")
    return F.concat_ws(
        ", ",
        fill_escaped(statements.BACKUP_DATABASE, **params),
        F.when(version > COPY_ONLY_ABOVE_VERSION, "COPY_ONLY"),
        F.when(version >= COMPRESSION_MIN_VERSION, "COMPRESSION"),
        *map(F.lit, options),
    )


def _select_backup_columns(
    requests: DataFrame, path: Column, statement: Column, error_code: str
) -> DataFrame:
    return requests.select(
        "job_id",
        path.alias("backup_path"),
        F.when(path.isNotNull(), statement).alias("statement_text"),
        F.when(path.isNull(), error_code).alias("error_code"),
    )


def build_kill_statements(jobs: DataFrame, requests: DataFrame) -> DataFrame:
    """Return activity metrics and a kill statement per copy request and destination database session.

    Sessions come from the destination server's latest poll at or before the request time.
    """
    polls = requests.select(*POLL_KEY, F.col("polled_at").alias("moment")).distinct()
    job_events = jobs.select("job_id", *DEST_DATABASE.values(), "requested_at").toDF(
        "job_id", *DEST_DATABASE, "moment"
    )
    # Polls have a null job_id, so they sort before copy requests with the same timestamp.
    timeline = with_running_aggregates(
        union_all([polls, job_events]),
        ["server_id"],
        ["moment", "job_id"],
        slice_by=F.col("moment").cast("date"),
        last_poll=max_preceding("polled_at"),
    )
    join_keys = [*POLL_KEY, "db_name"]
    job_polls = timeline.withColumn("polled_at", F.col("last_poll")).select(
        "job_id", *join_keys
    )
    job_polls = materialize(job_polls.dropna())
    sessions = (
        skew_join(
            requests, job_polls.select(join_keys).distinct(), join_keys, "left_semi"
        )
        .groupBy(*join_keys, "session_no")
        .agg(
            F.count_distinct("request_no").alias("requests"),
            F.min("login_name").alias("login_name"),
            F.max("total_elapsed_time").alias("longest_ms"),
        )
    )
    statement = fill(
        statements.KILL_SESSION, session=F.col("session_no").cast("string")
    )
    detail_columns = ("polled_at", "requests", "login_name", "longest_ms")
    return skew_join(sessions, job_polls, join_keys).select(
        "job_id", "session_no", *detail_columns, statement.alias("statement_text")
    )


def build_restore_statements(plan: CopyPlan, options: DataFrame) -> DataFrame:
    """Return a ``restore_command`` or an ``error_code`` for each request.

    In the request's ``options`` row, ``with_replace`` allows overwriting an existing database and
    ``no_recovery`` leaves it ready to restore further backups. If any file cannot be placed, the
    whole request fails.
    """
    move_clause = fill_escaped(
        statements.MOVE_FILE, name=F.col("logical_name"), path=F.col("dest_path")
    )
    moves = plan.files.groupBy("job_id").agg(
        collect_ordered_texts("file_no", move_clause).alias("moves"),
        F.min("error_code").alias("file_error"),
    )
    params = {"database": F.col("dest_db"), "path": F.col("backup_path")}
    command = F.concat_ws(
        ", ",
        fill_escaped(statements.RESTORE_DATABASE, **params),
        F.when(F.col("with_replace"), "REPLACE"),
        F.when(F.col("no_recovery"), "NORECOVERY"),
        F.when(F.col("strategy") != KEEP_PATHS, F.col("moves")),
    )
    error_code = F.coalesce("error_code", "file_error")
    requests = plan.requests.join(options, "job_id", "left")
    return requests.join(moves, "job_id", "left").select(
        "job_id",
        F.when(error_code.isNull(), command).alias("restore_command"),
        error_code.alias("error_code"),
    )
