"""Queries that persist datasets and state, then read back the stored result."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.functions.times import build_period_conditions
from fleetframe.jobs.file_cache import FileCache
from fleetframe.jobs.follow_up import ErrorPolicy, apply_scripts, script_results
from fleetframe.operators.joins import union_all
from fleetframe.operators.polls import merge_latest_samples
from fleetframe.session import run_concurrently, new_scratch_path, create_literal_df
from fleetframe.sources.datasets import Dataset
from fleetframe.sources.snapshots import BackupFolder, snapshot_name
from fleetframe.sources.state import StateStore
from fleetframe.sources.tables import DATABASE, read_table, read_tables

_SCRIPTS_URI = f"file:{Path(__file__).with_name('scripts')}"


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three access-table snapshots, the last overwriting the first, and report counts."""
    tables = read_tables(
        spark, data_dir, "db_principals", "db_securables", "db_permissions"
    )
    build_name = partial(snapshot_name, r"hub\main", r"access\all")
    backup_folder = BackupFolder(spark, new_scratch_path(spark, "snapshots"))
    backup_folder.write(build_name(), tables)
    backup_folder.write(build_name(unique_at=datetime(2025, 3, 10, 6, 30)), tables)
    backup_folder.write(build_name(), {"db_permissions": tables["db_permissions"]})

    count_dfs = [
        df.select(
            F.lit(name).alias("snapshot_name"),
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(*DATABASE).alias("database_count"),
        )
        for name, snapshot in backup_folder.complete().items()
        for table_name, df in snapshot.tables().items()
    ]
    return union_all(count_dfs)


def post_load_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask a copy of ``customer`` under each error policy, with one script file missing."""
    tables = read_tables(spark, data_dir, "customer")
    scripts = [
        "DELETE FROM customer WHERE c_acctbal < 0",
        f"FOLDER:{_SCRIPTS_URI}/mask_names",
        f"FILE:{_SCRIPTS_URI}/no_such_file.sql",
        "UPDATE customer SET c_acctbal = 0",
    ]
    output_dir = new_scratch_path(spark, "masked-copies")

    def create_masked_copy(policy: ErrorPolicy) -> DataFrame:
        dataset = Dataset(spark, f"{output_dir}/{policy}")
        dataset.write(tables)
        apply_scripts(dataset, scripts, policy)
        return dataset.tables()["customer"].select(
            F.lit(policy.value).alias("error_policy"),
            "c_custkey",
            "c_name",
            "c_acctbal",
        )

    return union_all(run_concurrently(spark, create_masked_copy, ErrorPolicy))


def follow_up_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune and mask a copy of ``customer`` and ``orders``, and report the scripts' row counts.

    The third script fails deliberately, to show that an error aborts only the failing script.
    """
    scripts = [
        """
        DELETE FROM orders WHERE o_orderstatus = 'F';
        SELECT o_orderpriority, count(*) FROM orders GROUP BY o_orderpriority;
        """,
        """
        -- Few orders are left; hide the segment.
        UPDATE customer SET c_mktsegment = 'idle; masked'
        WHERE (SELECT count(*) FROM orders WHERE o_custkey = c_custkey) <= 4;
        SELECT c_mktsegment, count(*) FROM customer GROUP BY c_mktsegment;
        """,
        "SELECT * FROM no_such_table; DELETE FROM orders;",
        "SELECT o_orderstatus, count(*) FROM orders GROUP BY o_orderstatus",
    ]
    dataset = Dataset(spark, new_scratch_path(spark, "followed-up"))
    dataset.write(read_tables(spark, data_dir, "customer", "orders"))
    outcomes = apply_scripts(dataset, scripts, ErrorPolicy.SKIP).outcomes

    error_rows = [
        (outcome.order + 1, None, None, True)
        for outcome in outcomes
        if outcome.error_text
    ]
    schema = "script_no int, label string, row_count bigint, is_error boolean"
    count_dfs = (
        df.toDF("label", "row_count").withColumns(
            {"script_no": F.lit(script_index + 1), "is_error": F.lit(False)}
        )
        for (script_index, _), df in script_results(dataset).items()
    )
    return union_all([create_literal_df(spark, error_rows, schema), *count_dfs])


def follow_up_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all but each customer's three latest orders in a copy of ``orders``.

    The last two scripts show that commented-out SQL never runs, even if the comment is
    unterminated.
    """
    scripts = [
        """
        TRUNCATE TABLE order_archive;
        INSERT INTO order_archive (o_custkey, o_orderkey, o_orderstatus)
        SELECT o_custkey, o_orderkey, o_orderstatus
        FROM orders LEFT ANTI JOIN (
            -- Asking for the first three lets Spark cut a large customer down before the shuffle.
            SELECT o_orderkey FROM (
                SELECT o_orderkey, row_number() OVER (
                    PARTITION BY o_custkey ORDER BY o_orderdate DESC NULLS LAST, o_orderkey DESC
                ) AS age
                FROM orders
            ) WHERE age <= 3
        ) newest USING (o_orderkey)
        """,
        """
        WITH archived AS (SELECT o_orderkey FROM order_archive)
        DELETE FROM orders WHERE o_orderkey IN (SELECT o_orderkey FROM archived)
        """,
        """
        /* off /* old */ DELETE FROM orders; */
        INSERT INTO orders (o_orderstatus, o_orderkey) VALUES ('a;--b', -1), (NULL, -2)
        """,
        "TRUNCATE TABLE orders; /* open",
    ]
    orders = read_table(spark, data_dir, "orders")
    dataset = Dataset(spark, new_scratch_path(spark, "archived"))
    dataset.write({"orders": orders, "order_archive": orders})
    apply_scripts(dataset, scripts, ErrorPolicy.SKIP)

    output_columns = ("o_orderkey", "o_custkey", "o_orderstatus", "o_orderpriority")
    return union_all(
        df.select(F.lit(name).alias("table_name"), *output_columns)
        for name, df in dataset.tables().items()
    )


def follow_up_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge open-order counts into a copy of ``customer`` in a single transaction.

    Customers without open orders are deleted, those found only in ``orders`` are inserted, and
    those with an urgent order are masked. The second script fails midway, to show that its
    transaction is rolled back.
    """
    scripts = [
        """
        BEGIN TRANSACTION;
        ALTER TABLE customer ADD open_orders bigint;
        MERGE INTO customer USING (
            SELECT o_custkey, count_if(o_orderstatus = 'O') AS n_open
            FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
        ) totals ON c_custkey = o_custkey
        WHEN MATCHED AND n_open = 0 THEN DELETE
        WHEN MATCHED THEN UPDATE SET open_orders = n_open
        WHEN NOT MATCHED AND n_open > 0 THEN
            INSERT (c_custkey, open_orders) VALUES (o_custkey, n_open)
        WHEN NOT MATCHED BY SOURCE THEN DELETE;
        UPDATE c SET c_name = 'masked'
        FROM customer c
        JOIN (SELECT DISTINCT o_custkey FROM orders WHERE o_orderpriority = '1-URGENT') urgent
            ON urgent.o_custkey = c.c_custkey;
        COMMIT
        """,
        "BEGIN TRANSACTION; TRUNCATE TABLE customer; DROP TABLE no_such_table; COMMIT",
    ]
    dataset = Dataset(spark, new_scratch_path(spark, "merged"))
    dataset.write(read_tables(spark, data_dir, "customer", "orders"))
    apply_scripts(dataset, scripts, ErrorPolicy.SKIP)
    return dataset.table("customer").select(
        "c_custkey", "c_name", "c_mktsegment", "open_orders"
    )


def state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database's latest sample, merged incrementally from three batches of polls."""
    polls = read_table(spark, data_dir, "db_polls")
    store = StateStore(spark, new_scratch_path(spark, "state"), area="monitoring")
    for batch_filter in build_period_conditions(
        "received_at", [datetime(2025, 3, 5), datetime(2025, 3, 8)]
    ):
        store.update(
            "latest_samples",
            partial(merge_latest_samples, samples=polls.where(batch_filter)),
        )
    return store.read("latest_samples")


def file_cache_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cache contents after serving the week's file requests in two batches."""
    requests = read_table(spark, data_dir, "share_files")
    cache = FileCache(spark, new_scratch_path(spark, "file-cache"))
    for batch_filter in build_period_conditions("seen_at", [datetime(2025, 3, 7)]):
        cache.serve(requests.where(batch_filter))
    return cache.contents()
