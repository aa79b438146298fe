"""Tests for SQL statements in follow-up scripts and the data files they rewrite."""

from pathlib import Path

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetframe.errors import FleetError
from fleetframe.jobs.follow_up import ErrorPolicy, apply_scripts, script_results
from fleetframe.operators.sql_outline import (
    mask_nested_sql,
    split_script,
    strip_comments,
)
from fleetframe.sources.datasets import FILE_NAME_COLUMN, Dataset
from tests.comparison import rows

NUMBER_ROWS = [(n, f"n{n}") for n in range(40)]


@pytest.fixture
def dataset(spark, tmp_path):
    """Create a dataset with table ``t`` stored as four files of ten rows each."""
    ds = Dataset(spark, str(tmp_path))
    ds.write(
        {
            "t": spark.range(0, 40, numPartitions=4).selectExpr(
                "id AS a", "'n' || id AS b"
            )
        }
    )
    return ds


def run(dataset, *scripts):
    outcomes = apply_scripts(dataset, scripts, ErrorPolicy.SKIP).outcomes
    return [
        outcome.error_text and outcome.error_text.split(":")[0] for outcome in outcomes
    ]


def get_active_files(dataset):
    return {name for (name,) in rows(dataset.table("t"), FILE_NAME_COLUMN)}


def comments():
    text = st.sampled_from(
        ["DELETE FROM t;", "it's", '"', "`", "-- x", "\n", "(", "+ h"]
    )
    return st.recursive(
        text, lambda inner: st.lists(inner).map(lambda p: f"/* {' '.join(p)} */")
    )


@given(comments())
def test_comment_body_is_not_parsed_as_sql(body):
    script = f"/* {body} */ SELECT 1 /* {body} */"
    assert split_script(script) == [script]
    assert (
        strip_comments(script).strip() == mask_nested_sql(script).strip() == "SELECT 1"
    )
    with pytest.raises(FleetError, match="UNCLOSED_COMMENT"):
        split_script(f"SELECT 1; /* {body} ")


def test_commented_out_statements_are_not_executed(dataset):
    scripts = [
        "/* disabled /* old */ DELETE FROM t; */ SELECT count(*) FROM t",
        "/* SELECT /*+ COALESCE(1) */ 1; DELETE FROM t; */ SELECT /*+ COALESCE(1) */ 40",
        "-- goes on \\\nDELETE FROM t;\rSELECT count(*) FROM t -- TRUNCATE TABLE t",
    ]
    assert run(dataset, *scripts) == [None] * 3
    assert [rows(df) for df in script_results(dataset).values()] == [[(40,)]] * 3
    assert len(dataset.versions()) == 1


def test_invalid_script_is_rejected_without_modifying_data(dataset):
    expected_errors = {
        "TRUNCATE TABLE t; /* open /* shut */": "UNCLOSED_COMMENT",
        "TRUNCATE TABLE t; SELECT 'it\\'s": "UNCLOSED_QUOTE",
        "TRUNCATE TABLE t; SELECT `a": "UNCLOSED_QUOTE",
        "DELETE FROM t WHERE a = 1) OR (true": "UNBALANCED_BRACKETS",
        "WITH t AS (SELECT 1 AS a) DELETE FROM t": "AMBIGUOUS_TARGET",
        "INSERT INTO t (a, A) VALUES (1, 2)": "COLUMN_NAMED_TWICE",
        "INSERT INTO t (a) VALUES (1, 2)": "WRONG_NUMBER_OF_VALUES",
        "INSERT INTO t (c) VALUES (1)": "COLUMN_NOT_FOUND",
        "CREATE TABLE T AS SELECT 1 AS a": "TABLE_EXISTS",
        "DROP TABLE other": "TABLE_NOT_FOUND",
    }
    assert run(dataset, *expected_errors) == list(expected_errors.values())
    assert all(
        run(
            dataset, "DELETE FROM t WHERE", "DELETE FROM t LIMIT 1", "DELETE FROM t 'x'"
        )
    )
    assert all(
        run(
            dataset,
            "DELETE FROM t WHERE`none`",
            "UPDATE t SET a=b",
            "UPDATE t SET b.a=1",
        )
    )
    assert len(dataset.versions()) == 1


def test_dml_statements_match_duckdb(dataset):
    statements = [
        "INSERT INTO t (b, a) VALUES ('x;--y', -1), (NULL, -2)",
        "INSERT INTO t(b) (SELECT b FROM t WHERE a = 3)",
        "INSERT INTO t (SELECT 50, 'bracketed')",
        "WITH big AS (SELECT a FROM t WHERE a > 35), one(n) AS (SELECT 1)"
        " INSERT INTO t (a) SELECT a + n + 100 FROM big JOIN one ON a % 2 = n",
        "WITH doomed AS (SELECT a + 1 AS a FROM t WHERE a % 7 = 0)"
        " DELETE FROM t WHERE a IN (SELECT a FROM doomed)",
        "WITH top AS (SELECT max(a) AS a FROM t)"
        " UPDATE t SET b = 'top' WHERE EXISTS (SELECT 1 FROM top WHERE top.a = t.a)",
        "UPDATE t SET a = 7 WHERE a IS NULL",
        "UPDATE t SET b = NULL, a = 100 % a WHERE a BETWEEN 2 AND 4",
    ]
    schema = dataset.require_latest().tables["t"].schema
    with duckdb.connect() as conn:
        conn.execute(
            "CREATE TABLE t AS SELECT range AS a, 'n' || range AS b FROM range(40)"
        )
        for statement in [*statements, "TRUNCATE TABLE t", statements[0]]:
            assert run(dataset, statement) == [None]
            expected = conn.execute(statement).execute(
                "FROM t ORDER BY ALL NULLS FIRST"
            )
            assert rows(dataset.table("t")) == expected.fetchall(), statement
    assert dataset.require_latest().tables["t"].schema == schema


def test_nondeterministic_predicate_is_evaluated_once_per_row(dataset):
    original_files = get_active_files(dataset)
    assert run(dataset, "DELETE FROM`t`WHERE`a` = 0 AND rand() < 2") == [None]
    assert rows(dataset.table("t")) == NUMBER_ROWS[
        1:
    ] and not original_files & get_active_files(dataset)


def test_scripts_create_and_drop_tables(dataset):
    script = """
        DROP TABLE IF EXISTS few;
        CREATE TABLE few AS SELECT a FROM t WHERE a < 3;
        CREATE OR REPLACE TABLE Few AS SELECT a * 2 AS twice FROM few;
        CREATE TABLE `audit log` (note varchar(20), amount decimal(5, 2));
        INSERT INTO `audit log` (note) SELECT max(b) FROM t;
        DROP TABLE t
    """
    assert run(dataset, script) == [None]
    tables = {name: rows(df) for name, df in dataset.tables().items()}
    assert tables == {"few": [(0,), (2,), (4,)], "audit log": [("n9", None)]}
    assert rows(dataset.table("t", dataset.versions()[0])) == NUMBER_ROWS


def test_only_files_with_changed_rows_are_rewritten(dataset):
    first_version = dataset.require_latest()
    original_files = sorted(get_active_files(dataset))
    run(dataset, "DELETE FROM t WHERE a = 99; UPDATE t SET b = lower(b)")
    assert dataset.require_latest() == first_version

    run(dataset, "DELETE FROM t WHERE a = 12")
    assert set(original_files) - get_active_files(dataset) == {original_files[1]}
    run(
        dataset,
        "UPDATE t SET b = replace(b, 'n39', 'last'); INSERT INTO t VALUES (12, 'n12')",
    )
    assert set(original_files) - get_active_files(dataset) == {
        original_files[1],
        original_files[3],
    }
    assert len(get_active_files(dataset)) == 5

    assert rows(dataset.table("t")) == [*NUMBER_ROWS[:39], (39, "last")]
    assert rows(dataset.table("t", first_version)) == NUMBER_ROWS
    assert [Path(path).name for path in dataset.superseded_files()] == original_files[
        1::2
    ]
    assert dataset.superseded_folders() == []
    for path in dataset.superseded_files():
        Path(path).write_text(
            "Spoilt for the test, to show that it is no longer opened."
        )
    assert len(rows(dataset.table("t"))) == 40

    run(dataset, "DELETE FROM t WHERE a IN (0, 20)")
    assert dataset.superseded_folders() == [
        f"{dataset.root}/{first_version.tables['t'].folder}"
    ]


def test_dml_statements_with_joins_match_duckdb(dataset):
    statements = [
        "INSERT INTO t VALUES (1, 'n1'), (NULL, 'no key')",
        "CREATE TABLE s AS SELECT * FROM"
        " (VALUES (1, 'one'), (2, NULL), (3, 'gone'), (77, 'new'), (NULL, 'null')) v(a, b)",
        "MERGE INTO t USING s ON t.a = s.a"
        " WHEN MATCHED AND s.b = 'gone' THEN DELETE"
        " WHEN MATCHED AND CASE WHEN s.a = 2 THEN true END THEN UPDATE SET a = -s.a"
        " WHEN MATCHED THEN UPDATE SET b = s.b || ' when matched then delete'"
        " WHEN NOT MATCHED AND s.a > 0 THEN INSERT VALUES (s.a, upper(s.b))"
        " WHEN NOT MATCHED BY TARGET THEN INSERT (b) VALUES (s.b)"
        " WHEN NOT MATCHED BY SOURCE AND t.a > 35 THEN DELETE"
        " WHEN NOT MATCHED BY SOURCE AND t.a IS NULL THEN UPDATE SET b = 'orphan'",
        "WITH more AS (SELECT a + 5 AS a, b FROM t WHERE a > 27)"
        " MERGE INTO t AS x USING (SELECT * FROM more) AS y ON x.a = y.a"
        " WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *",
        "UPDATE t SET b = CASE WHEN s.b IS DISTINCT FROM t.b THEN s.b END FROM s WHERE s.a = t.a",
        "UPDATE t SET b = CASE WHEN a IS NOT DISTINCT  FROM 5 THEN 'five' ELSE b END",
        "DELETE FROM t USING s JOIN s AS twin ON twin.a >= s.a WHERE t.a = s.a + 10",
    ]
    with duckdb.connect() as conn:
        conn.execute(
            "CREATE TABLE t AS SELECT range AS a, 'n' || range AS b FROM range(40)"
        )
        for statement in statements:
            assert run(dataset, statement) == [None], statement
            expected = conn.execute(statement).execute(
                "FROM t ORDER BY ALL NULLS FIRST"
            )
            assert rows(dataset.table("t")) == expected.fetchall(), statement


def test_target_table_can_appear_in_join(dataset):
    script = """
        CREATE TABLE s AS SELECT a, upper(b) AS b FROM t WHERE a < 3 UNION SELECT 99, 'stray';
        DELETE x FROM t AS x LEFT JOIN s ON s.a = x.a WHERE s.a IS NULL;
        UPDATE x SET x.b = s.b FROM s LEFT JOIN t x ON s.a = x.a WHERE s.a > 1;
        UPDATE t SET a = later.a * 10 FROM t INNER JOIN t later ON later.a = t.a + 1
    """
    assert run(dataset, script) == [None]
    assert rows(dataset.table("t")) == [(2, "N2"), (10, "n0"), (20, "n1")]


def test_ambiguous_or_invalid_merge_and_delete_are_rejected(dataset):
    merge = "MERGE t USING (VALUES (1, 'x'), (1, 'n1')) s(a, b) ON t.a = s.a WHEN"
    expected_errors = {
        f"{merge} MATCHED THEN UPDATE SET b = s.b": "AMBIGUOUS_MATCH",
        f"{merge} MATCHED THEN INSERT *": "INVALID_MERGE_CLAUSE",
        f"{merge} NOT MATCHED THEN DELETE": "INVALID_MERGE_CLAUSE",
        f"{merge} NOT MATCHED THEN INSERT (a) VALUES (a, b)": "WRONG_NUMBER_OF_VALUES",
        "DELETE t FROM t x WHERE x.a = 1": "AMBIGUOUS_TARGET",
        "WITH t AS (SELECT 1 AS a) DELETE x FROM t x": "AMBIGUOUS_TARGET",
        "DELETE t FROM (SELECT * FROM t WHERE a = 1) t": "AMBIGUOUS_TARGET",
        "DELETE t FROM (t x JOIN t y ON x.a = y.a) WHERE x.a = 1": "AMBIGUOUS_TARGET",
    }
    assert run(dataset, *expected_errors) == list(expected_errors.values())
    assert len(dataset.versions()) == 1


def test_merge_rewrites_only_files_with_changed_rows(dataset):
    original_files = sorted(get_active_files(dataset))
    upsert = """
        MERGE INTO t USING (VALUES (3, 'n3'), (12, 'changed'), (40, 'new')) s(a, b) ON t.a = s.a
        WHEN MATCHED THEN UPDATE SET b = s.b WHEN NOT MATCHED THEN INSERT (a, b) VALUES (a, b)
    """
    assert run(dataset, upsert, upsert) == [None, None]
    assert set(original_files) - get_active_files(dataset) == {original_files[1]}
    assert dict(rows(dataset.table("t"))) == dict(NUMBER_ROWS) | {
        12: "changed",
        40: "new",
    }
    assert len(dataset.versions()) == 2


def test_merge_evaluates_nondeterministic_source_once_for_all_clauses(dataset):
    merge = """
        MERGE t USING (SELECT a FROM t WHERE rand() < 0.5) s ON t.a = s.a
        WHEN MATCHED THEN UPDATE SET b = 'in' WHEN NOT MATCHED BY SOURCE THEN UPDATE SET b = 'out'
    """
    assert run(dataset, merge) == [None]
    keys, labels = zip(*rows(dataset.table("t")))
    assert keys == tuple(range(40)) and set(labels) == {"in", "out"}


def test_transaction_commits_atomically_as_one_version(dataset):
    archive_sql = (
        "CREATE TABLE old AS SELECT * FROM t WHERE a < 30; DELETE FROM t WHERE a < 30"
    )
    uncommitted_cases = {
        f"BEGIN TRAN; {archive_sql}; SELECT count(*) FROM t; ROLLBACK; SELECT count(*) FROM t": None,
        "BEGIN TRANSACTION; TRUNCATE TABLE t; DROP TABLE missing; COMMIT": "TABLE_NOT_FOUND",
        "BEGIN TRAN; BEGIN TRAN; TRUNCATE TABLE t; COMMIT": "UNCOMMITTED_TRANSACTION",
        "ROLLBACK; TRUNCATE TABLE t": "NO_TRANSACTION",
    }
    assert run(dataset, *uncommitted_cases) == list(uncommitted_cases.values())
    assert [rows(df) for df in script_results(dataset).values()] == [[(10,)], [(40,)]]
    assert len(dataset.versions()) == 1

    assert run(
        dataset, f"BEGIN TRAN archiving; {archive_sql}; COMMIT TRAN archiving"
    ) == [None]
    tables = {name: rows(df) for name, df in dataset.tables().items()}
    assert (
        tables == {"old": NUMBER_ROWS[:30], "t": NUMBER_ROWS[30:]}
        and len(dataset.versions()) == 2
    )


def test_add_column_is_metadata_only_and_drop_column_discards_data(dataset):
    original_files = get_active_files(dataset)
    assert run(dataset, "ALTER TABLE t ADD c varchar(9), `d.e` decimal(5, 2)") == [None]
    assert get_active_files(dataset) == original_files

    script = """
        UPDATE t SET c = 'set' WHERE a = 0;
        ALTER TABLE t DROP COLUMN B, `d.e`;
        ALTER TABLE t ADD COLUMNS (b string)
    """
    invalid_scripts = [
        "ALTER TABLE t ADD COLUMN A int",
        "ALTER TABLE t DROP COLUMNS (a, b, c)",
    ]
    assert run(dataset, script, *invalid_scripts) == [
        None,
        "COLUMN_EXISTS",
        "NO_COLUMN_LEFT",
    ]
    assert rows(dataset.table("t")) == [
        (n, None if n else "set", None) for n in range(40)
    ]
