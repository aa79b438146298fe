"""Tests for snapshot-based dataset copies and post-copy scripts."""

from dataclasses import replace
from datetime import datetime

import pytest

from fleetframe.errors import FleetError
from fleetframe.jobs.copy_dataset import CopyOptions, Destination, Source, copy_dataset
from fleetframe.jobs.follow_up import ErrorPolicy, apply_scripts, script_results
from fleetframe.operators.sql_outline import split_script
from fleetframe.sources.datasets import Dataset
from tests.comparison import rows

NOW = datetime(2025, 3, 10, 6, 30)


def contents(dataset):
    return {name: rows(df) for name, df in dataset.tables().items()}


def build_append_suffix_sql(suffix):
    return f"INSERT OVERWRITE TABLE Words SELECT word || '{suffix}' FROM words;"


@pytest.fixture
def source(table):
    return Source("hub\\main", "shop", {"words": table("word string", ("w",), (None,))})


@pytest.fixture
def copy(spark, source, tmp_path):
    destination = Destination("hub", "test", f"{tmp_path}/test")

    def run_copy(source=source, **options):
        backup_dir = f"{tmp_path}/b"
        return copy_dataset(
            spark, source, destination, backup_dir, CopyOptions(**options), NOW
        )

    return run_copy


def test_overwrite_requires_replace_and_backs_up_destination(spark, copy, tmp_path):
    Dataset(spark, f"{tmp_path}/test").write({"old": spark.range(1)})
    with pytest.raises(FleetError, match="DESTINATION_EXISTS"):
        copy()
    assert not (tmp_path / "b").exists()

    report = copy(replace=True, scripts=[build_append_suffix_sql("!")])

    assert report.snapshot.root == f"{tmp_path}/b/hub_main.shop.FORCOPY.bak"
    assert report.saved.root == f"{tmp_path}/b/hub.test.2025-03-10-063000.bak"
    assert contents(report.snapshot) == {"words": [(None,), ("w",)]}
    assert contents(report.saved) == {"old": [(0,)]}
    assert contents(report.destination) == {"words": [(None,), ("w!",)]}


def test_failed_copy_can_be_retried(copy):
    with pytest.raises(FleetError, match="POST_SCRIPT_ERROR"):
        copy(scripts=[build_append_suffix_sql("!"), "FILE:/no/such.sql"])
    report = copy(replace=True, scripts=[build_append_suffix_sql("!")])
    assert contents(report.destination) == {"words": [(None,), ("w!",)]}


def test_snapshot_sources_are_tried_in_priority_order(copy, source, tmp_path):
    def get_source_kind(**options):
        return copy(replace=True, suggest_only=True, **options).source_kind

    assert get_source_kind(explicit_snapshot=f"{tmp_path}/none", use_recent=True) == "S"
    assert not any(tmp_path.iterdir())

    snapshot_path = copy(unique_name=True).snapshot.root
    assert snapshot_path.endswith("hub_main.shop.2025-03-10-063000.FORCOPY.bak")
    assert get_source_kind(explicit_snapshot=snapshot_path, use_recent=True) == "E"
    assert (
        get_source_kind(
            explicit_snapshot=snapshot_path, use_recent=True, source_order="xre"
        )
        == "R"
    )
    assert get_source_kind(use_recent=True, recent_since=datetime(2026, 1, 1)) == "S"

    report = copy(replace(source, tables={}), replace=True, use_recent=True)
    assert contents(report.destination) == {"words": [(None,), ("w",)]}


@pytest.mark.parametrize(
    "options, code",
    [
        (
            {"explicit_snapshot": "/no/such", "must_use": True},
            "NO_EXISTENT_BACKUP_NAME_FOUND",
        ),
        ({"use_recent": True, "must_use": True}, "NO_RECENT_BACKUP_FOUND"),
        ({"use_recent": True, "source_order": "ER"}, "NO_SOURCE_BACKUP"),
    ],
)
def test_copy_fails_when_no_snapshot_is_available(copy, options, code):
    with pytest.raises(FleetError, match=code):
        copy(**options)


@pytest.mark.parametrize(
    "policy, words, failed, code",
    [
        (ErrorPolicy.STOP, ["w12"], [2], "POST_SCRIPT_ERROR"),
        ("SkipErrors", ["7", "w12"], [2, 3, 4], None),
    ],
)
def test_scripts_run_in_order_and_follow_error_policy(
    spark, table, tmp_path, policy, words, failed, code
):
    for path, suffix in {"scripts/z/10.sql": "1", "scripts/a/20.sql": "2"}.items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_text(
            f"-- adds {suffix}\n{build_append_suffix_sql(suffix)}"
        )
    dataset = Dataset(spark, f"{tmp_path}/data")
    dataset.write({"words": table("word string", ("w",))})
    scripts = [
        f"folder:{tmp_path}/scripts",
        "SELECT assert_true(word = 'other') FROM words",
        "INSERT OVERWRITE words SELECT word::int FROM words",
        "INSERT INTO nowhere VALUES (1)",
        "INSERT INTO words VALUES (7)",
    ]

    report = apply_scripts(dataset, scripts, policy)

    assert contents(dataset) == {"words": list(zip(words))}
    assert [
        outcome.order for outcome in report.outcomes if outcome.error_text
    ] == failed
    assert report.error_code == code


def test_split_script_ignores_semicolons_in_quotes_and_comments():
    statements = [
        r"SELECT 'a;\';', `b;`",
        ' -- c;\nSELECT "d;" /* it\'s; */',
        r" SELECT r'\'",
    ]
    assert split_script(";".join([*statements, "", " -- the end;"])) == statements


def test_multi_statement_script_modifies_tables_and_persists_results(
    spark, table, tmp_path
):
    dataset = Dataset(spark, str(tmp_path))
    dataset.write(
        {"pairs": table("a int, `b c` int", (1, 2), (3, 4), (None, 6), (7, 8))}
    )
    script = """
        delete from Pairs where a > 5 -- null stays
        ;
        SELECT count(*), 'x' AS n, 'y' AS n FROM pairs;
        /* swaps; */ UPDATE pairs AS p SET a = `b c`, p.`b c` = coalesce(a, length(', where'))
        WHERE p.`b c` > (SELECT min(`b c`) FROM pairs WHERE a > 0);
        SELECT a FROM pairs;
        UPDATE pairs SET nothing = 1;
        DELETE pairs
    """

    (outcome,) = apply_scripts(dataset, [script]).outcomes

    assert outcome.error_text == "COLUMN_NOT_FOUND: nothing"
    assert contents(dataset) == {"pairs": [(1, 2), (4, 3), (6, 7)]}
    results = script_results(Dataset(spark, str(tmp_path)))
    assert {position: rows(result_df) for position, result_df in results.items()} == {
        (0, 1): [(3, "x", "y")],
        (0, 3): [(1,), (4,), (6,)],
    }
