"""Schemas and batch and streaming readers for the fleet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetframe.sources.filesystem import HadoopFileSystem

SERVER_KEY = ("server_id",)
DATABASE = ("server_id", "db_name")
POLL_KEY = ("server_id", "polled_at")
REQUEST_KEY = (*POLL_KEY, "session_no", "request_no")
LOG_RECORD_KEY = ("run_id", "seq")

SCHEMAS = {
    # A group in the server registry hierarchy; root groups have no parent.
    "server_groups": "server_group_id bigint, parent_id bigint, group_name string",
    # A registered server, with its free-form properties and its logins.
    "servers": """
        server_id bigint, server_group_id bigint, display_name string, server_name string,
        description string, product_version string,
        props array<struct<prop_name string, prop_value string>>,
        logins array<struct<sid string, login_name string>>
    """,
    # A database file. Sizes are in pages, and a max_pages of -1 means unlimited.
    "db_files": """
        server_id bigint, db_name string, file_no int, logical_name string, physical_name string,
        type_desc string, size_pages bigint, used_pages bigint, max_pages bigint
    """,
    # A disk volume reported by a server. May contain duplicates.
    "disk_volumes": """
        server_id bigint, mount_point string, volume_label string, drive_type int,
        is_system boolean, is_boot boolean, capacity_bytes bigint, free_bytes bigint
    """,
    # A request to copy a database, with its backup and file placement options.
    "copy_jobs": """
        job_id bigint, requested_at timestamp_ntz, source_server_id bigint, source_db string,
        dest_server_id bigint, dest_db string, backup_folder string, explicit_path string,
        use_recent boolean, recent_since timestamp_ntz, recent_mask string,
        source_order array<string>, must_use boolean, no_relocate boolean,
        file_map array<struct<logical_name string, physical_name string>>,
        use_current_folders boolean, must_replace boolean, force_folders boolean,
        folder_map array<struct<volume_pattern string, folder string>>, restore_folder string,
        volumes_allowed array<string>, volumes_for_data array<string>,
        volumes_for_log array<string>, keep_permissions boolean
    """,
    # Flags for a copy job's RESTORE statement. A null or a missing row means false.
    "restore_options": "job_id bigint, with_replace boolean, no_recovery boolean",
    # An observation of a file on a file share; modified_at is null if the file was unreachable.
    "share_files": """
        look_id bigint, file_path string, seen_at timestamp_ntz, modified_at timestamp_ntz,
        size_bytes bigint, file_text string
    """,
    # A database user or role, with the IDs of the roles it belongs to.
    "db_principals": """
        server_id bigint, db_name string, principal_no int, principal_name string,
        type_desc string, sid string, is_fixed_role boolean, member_of array<int>
    """,
    # A database object that permissions can be granted on.
    "db_securables": """
        server_id bigint, db_name string, class_desc string, major_no int, schema_name string,
        securable_name string, column_names array<string>
    """,
    # A granted or denied permission; minor_no is a column number, or 0.
    "db_permissions": """
        server_id bigint, db_name string, grantee_no int, permission_name string,
        state_desc string, class_desc string, major_no int, minor_no int
    """,
    # A database's state at one server poll. May contain duplicates and late-arriving rows.
    "db_polls": """
        server_id bigint, polled_at timestamp_ntz, db_name string, db_state int,
        is_read_only boolean, log_reuse_wait string, log_used_pct decimal(5,2),
        used_pages bigint, txn_count bigint, received_at timestamp_ntz
    """,
    # A running request's state at one poll. May contain duplicates and late-arriving rows.
    "request_polls": """
        server_id bigint, polled_at timestamp_ntz, session_no int, request_no int,
        blocked_by int, db_name string, login_name string, wait_type string,
        total_elapsed_time bigint, cpu_time bigint, logical_reads bigint, sql_text string,
        received_at timestamp_ntz
    """,
    # A log record from an administration tool run, ordered by seq. May contain duplicates.
    "run_logs": """
        run_id bigint, seq bigint, logged_at timestamp_ntz, server_id bigint, tool string,
        log_level string, message string, is_retain boolean, is_flush boolean, severity int,
        batch_no int,
        error_chain array<struct<
            line_no int, column_no int, invocation string, command string, code string,
            message string, sql_errors array<string>>>
    """,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, inferring the schema if it is not in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by name, in the order given."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_existing_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all fleet tables that exist in ``data_dir``."""
    existing = HadoopFileSystem(spark).names_in(data_dir)
    return read_tables(
        spark, data_dir, *(name for name in SCHEMAS if f"{name}.parquet" in existing)
    )


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream a table's rows from the Parquet files that arrive anywhere under ``input_dir``."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**options)
    return reader.parquet(input_dir, recursiveFileLookup=True)
