"""Tests for running user-supplied SQL: standalone, in batches, per target and fleet-wide."""

import re
from importlib.resources import files

import pytest
from pyspark.sql import functions as F

from fleetframe.errors import FleetError
from fleetframe.jobs.fleet_query import query_fleet
from fleetframe.operators.lateral import apply_table_function, split_statements
from fleetframe.operators.sql import run_sql
from fleetframe.plans.querying.queries import per_server_sql_job
from tests.comparison import assert_same_result, rows, run_in_duckdb


@pytest.fixture
def servers(table):
    versions = {1: "10.50.6000", 2: "10.0", 3: "10.0", 40: "9.0", 50: "?", 60: "10.0"}
    server_rows = [
        {"server_id": n, "product_version": version} for n, version in versions.items()
    ]
    return table(
        "servers", *server_rows, {"server_id": 70, "server_name": ""}, server_name="s"
    )


@pytest.fixture
def tables(table):
    sizes = [(1, "a", 5), (1, "b", 7), (2, "c", 0), (3, "d", 2), (40, "e", 0)]
    return {"sizes": table("server_id bigint, name string, size int", *sizes)}


def test_sql_file_takes_precedence_over_inline_query(spark, tmp_path, tables):
    sql_file = tmp_path / "query.sql"
    sql_file.write_text(
        "\ufeffWITH s AS (FROM sizes)\nSELECT '{x}' AS t, max(size) + :n FROM s;\n"
    )
    result_df = run_sql(spark, "SELECT 1", str(sql_file), tables, {"n": 1})
    assert (result_df.columns, rows(result_df)) == (
        ["t", "(No Column Name 1)"],
        [("{x}", 8)],
    )


@pytest.mark.parametrize(
    "arguments, code",
    [
        (["SELECT 1", "/no/such.sql"], "FILE_NOT_FOUND"),
        ([" ;\n"], "EMPTY_QUERY"),
        ([], "EMPTY_QUERY"),
    ],
)
def test_rejects_missing_and_empty_queries(spark, arguments, code):
    with pytest.raises(FleetError, match=code):
        run_sql(spark, *arguments)


def test_run_sql_preserves_cache_and_leaves_no_temp_views(spark, tables):
    cached_df = tables["sizes"].cache()
    try:
        run_sql(spark, "SELECT * FROM sizes -- all", tables=tables)
        assert cached_df.storageLevel.useMemory
        assert not spark.catalog.tableExists("sizes")
    finally:
        cached_df.unpersist()


SINGLE_PASS_QUERIES = [
    "SELECT name, size FROM sizes ORDER BY size DESC LIMIT 1 -- per server_id",
    "SELECT name, rank() OVER (ORDER BY size DESC), server_id + 1 FROM sizes",
    "SELECT count(*) FROM sizes a JOIN sizes b USING (name) HAVING count(*) < 2",
    "SELECT min(size) FROM sizes UNION ALL SELECT count(DISTINCT name) FROM sizes",
    "SELECT name FROM sizes ORDER BY size DESC LIMIT 1",
    "SELECT name FROM sizes WHERE size = (SELECT max(size) FROM sizes)",
    "SELECT name FROM sizes WHERE size + 2 IN (SELECT size FROM sizes)",
    "SELECT name FROM sizes a WHERE NOT EXISTS (SELECT 1 FROM sizes WHERE size = a.size + 2)",
    "SELECT a.name, b.name FROM sizes a LEFT JOIN sizes b ON b.size > a.size",
    "SELECT count(a.name), count(*) FROM sizes a FULL JOIN sizes b ON b.size > a.size",
    "SELECT name FROM sizes WHERE size + 2 NOT IN (SELECT size FROM sizes)",
    "SELECT (SELECT count(*) FROM sizes), (SELECT max(size) FROM sizes)",
    "SELECT name, rank() OVER (ORDER BY size), (SELECT count(*) FROM sizes) FROM sizes",
]
PER_SERVER_QUERIES = [
    "SELECT name, count(*) FROM sizes GROUP BY ROLLUP (name)",
]


def test_key_column_is_deduplicated_and_name_collisions_are_suffixed(servers, tables):
    query = (
        "SELECT *, 'x' AS status, 0 AS SERVER_ID FROM sizes ORDER BY size DESC LIMIT 1"
    )
    combined_df = query_fleet(servers.where("server_id < 3"), tables, query).combined()
    assert rows(combined_df.drop("connection_name", "notification", "error_text")) == [
        (1, "ok", "b", 7, "x", 0),
        (2, "ok", "c", 0, "x", 0),
    ]
    assert combined_df.columns[-2:] == ["status_2", "SERVER_ID_2"]


def test_per_server_queries_match_duckdb_reference(spark, awkward_dir):
    result_df = per_server_sql_job(spark, awkward_dir)
    reference_sql = (
        files("fleetframe.plans.querying") / "per_server_answers.sql"
    ).read_text()
    assert_same_result(
        result_df.drop("error_text"), run_in_duckdb(reference_sql, awkward_dir)
    )
    assert result_df.where("(status = 'error') <> (error_text IS NOT NULL)").isEmpty()


def test_fleet_wide_query_supports_correlated_subquery(servers, tables):
    query = """
        SELECT name, server_id FROM sizes a
        WHERE size = (SELECT max(size) FROM sizes b WHERE b.server_id = a.server_id)
    """
    result_df = query_fleet(
        servers.where("server_id < 3"), tables, query, fleet_wide=True
    ).rows
    assert rows(result_df) == [(1, "b"), (2, "c")]


def test_targets_are_version_checked_and_failures_are_isolated(servers, tables):
    query = "SELECT 10 div size AS share FROM sizes"
    result = query_fleet(servers, tables, query, min_version="9.5", max_version="10")

    assert rows(result.combined(), "server_id", "status", "share") == [
        (1, "above_max", None),
        (2, "error", None),
        (3, "ok", 5),
        (40, "below_min", None),
        (50, "unknown_version", None),
        (60, "ok", None),
        (70, "no_instance", None),
    ]
    targets = {target.server_id: target for target in result.targets.collect()}
    assert targets[1].notification == "Version '10.50.6000' is above the maximum 10"
    assert targets[1].error_text is None and "DIVIDE_BY_ZERO" in targets[2].error_text


def test_invalid_query_reports_error_for_every_eligible_target(servers, tables):
    result = query_fleet(servers, tables, "SELECT nothing FROM sizes")
    assert rows(result.combined().groupBy("status").count()) == [
        ("error", 6),
        ("no_instance", 1),
    ]


@pytest.mark.parametrize("outer", [True, False])
def test_table_function_keeps_rows_without_output_only_when_outer(table, outer):
    texts_df = table("id int, text string", (1, "a;\n b ;"), (2, " ; "), (3, None))
    null_padded_rows = [(2, None, None), (3, None, None)] if outer else []

    @F.udf("array<struct<number int, word string>>", useArrow=True)
    def split_words(text):
        return list(enumerate(re.findall(r"\w+", text or ""), start=1))

    for table_function in (split_statements, split_words):
        result_df = apply_table_function(texts_df, table_function("text"), outer)
        assert rows(result_df.drop("text")) == [
            (1, 1, "a"),
            (1, 2, "b"),
            *null_padded_rows,
        ]
