"""Queries that run user-supplied SQL."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.functions.text import has_text
from fleetframe.jobs.fleet_query import run_named_queries, query_fleet, union_results
from fleetframe.operators.lateral import apply_table_function, split_statements
from fleetframe.operators.sql import run_sql
from fleetframe.sources.tables import REQUEST_KEY, read_table, read_tables

_SCRIPTS_URI = f"file:{Path(__file__).with_name('scripts')}"


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize user requests by wait type, using a SQL file that overrides the inline query."""
    tables = read_tables(spark, data_dir, "request_polls")
    return run_sql(
        spark, "SELECT 1", input_file=f"{_SCRIPTS_URI}/waits.sql", tables=tables
    )


def fleet_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate files by type on supported production servers, and report why any were skipped."""
    result = query_fleet(
        read_table(spark, data_dir, "servers"),
        read_tables(spark, data_dir, "db_files"),
        """
        SELECT type_desc, count(*) AS files, sum(size_pages) AS size_pages
        FROM db_files GROUP BY type_desc
        """,
        catalogue=["environment"],
        where={"environment": "prod"},
        min_version="10.50.2500",
        max_version="14.0.9999",
    )
    return result.combined().drop("notification", "error_text")


def per_server_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four plain SQL queries about databases, each scoped to every server individually."""
    queries = {
        "largest": """
            SELECT db_name, size_pages AS amount FROM db_files ORDER BY amount DESC, db_name LIMIT 1
        """,
        "above_average": """
            SELECT db_name, count(*) AS amount FROM db_files
            WHERE size_pages > (SELECT avg(size_pages) FROM db_files) GROUP BY db_name
        """,
        "polls": """
            SELECT db_name, count(DISTINCT polled_at) AS amount
            FROM db_files LEFT JOIN db_polls USING (db_name) GROUP BY db_name
        """,
        "slack": """
            SELECT db_name, sum(size_pages) div sum(coalesce(used_pages, 0)) AS amount
            FROM db_files GROUP BY db_name
        """,
    }
    servers = read_table(spark, data_dir, "servers").where(has_text("server_name"))
    tables = read_tables(spark, data_dir, "db_files", "db_polls")
    results = union_results(run_named_queries(servers, tables, queries))
    return results.select(
        "server_id", "query_name", "db_name", "amount", "status", "error_text"
    )


def lateral_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each request's SQL text into statements, keeping one row for requests with none."""
    requests = (
        read_table(spark, data_dir, "request_polls")
        .select(*REQUEST_KEY, "sql_text")
        .distinct()
    )
    statements = apply_table_function(
        requests, split_statements("sql_text"), outer=True
    )
    return statements.drop("sql_text").fillna({"statement_no": 0})
