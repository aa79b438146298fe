"""Tests for the command-line interface."""

import json
import shutil

import pytest

from fleetframe.cli import main
from fleetframe.plans import get_all_queries
from fleetframe.sources.datasets import Dataset
from fleetframe.streaming.alerts import read_alert_history
from tests.comparison import rows


@pytest.fixture
def output(configure, tmp_path):
    """Return a new output path. Teardown restores the session time zone, which the CLI sets to UTC."""
    configure({"spark.sql.session.timeZone": "UTC"})
    return f"{tmp_path}/output"


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == sorted(get_all_queries())


def test_result_is_written_and_compacted(spark, awkward_dir, output):
    main(["run", "instances_union", awkward_dir, "--output", output])
    main(["compact", output, f"{output}-compacted"])
    compacted_df = spark.read.parquet(f"{output}-compacted")
    assert (compacted_df.count(), len(compacted_df.inputFiles())) == (61, 1)


def test_query_runs_on_filtered_servers(spark, awkward_dir, output):
    filter_args = [
        "--where",
        "environment",
        "PROD",
        "--min-version",
        "12",
        "--max-version",
        "12",
    ]
    main(
        [
            "query",
            awkward_dir,
            "SELECT count(*) AS n FROM servers",
            *filter_args,
            "--output",
            output,
        ]
    )
    results_df = spark.read.parquet(output).where("n IS NOT NULL")
    assert set(rows(results_df, "status", "n")) == {("ok", 1)}


def test_copy_exits_with_error_when_destination_exists(
    spark, awkward_dir, output, tmp_path
):
    copy_args = ["copy", awkward_dir, output, f"{tmp_path}/backups", "customer"]
    main(copy_args)
    assert Dataset(spark, output).tables()["customer"].count() == 20
    with pytest.raises(SystemExit, match="DESTINATION_EXISTS"):
        main(copy_args)


def test_export_access_writes_scripts_and_route_logs_reports_write_failure(
    spark, awkward_dir, output
):
    main(["export-access", awkward_dir, output])
    assert not Dataset(spark, output).tables()["scripts"].isEmpty()
    with pytest.raises(SystemExit, match="LOGS_NOT_WRITTEN"):
        main(["route-logs", awkward_dir, output, "--level", "debug"])


def test_verify_fails_after_script_modifies_copy(spark, awkward_dir, output, tmp_path):
    main(["copy", awkward_dir, output, f"{tmp_path}/backups", "customer"])
    [snapshot] = (tmp_path / "backups").iterdir()
    verify_args = ["verify", str(snapshot), output, "--key", "customer", "c_custkey"]
    main(verify_args)

    main(["apply", output, "UPDATE customer SET c_name = 'someone else'"])
    with pytest.raises(SystemExit, match="COPY_DIFFERS"):
        main([*verify_args, "--output", f"{tmp_path}/report"])
    assert (
        rows(spark.read.parquet(f"{tmp_path}/report"), "changed_columns")
        == [("c_name",)] * 20
    )


def test_alerts_are_persisted_and_logs_are_ingested(
    spark, awkward_dir, output, tmp_path
):
    for dir_name in ("inbox", "shrink"):
        (tmp_path / dir_name).mkdir()
    shutil.copy(f"{awkward_dir}/db_polls.parquet", tmp_path / "inbox")
    (tmp_path / "shrink/today.log").write_text("2025-03-03 10:00:00 [DEBUG] one\ntwo\n")

    threshold_args = ["--open-above", "0.1", "--close-below", "0.1"]
    main(["alert", f"{tmp_path}/inbox", output, "log_used_pct", *threshold_args])
    main(["ingest-logs", f"{tmp_path}/loaded", f"{tmp_path}/shrink"])

    assert not read_alert_history(spark, output).isEmpty()
    records_df = Dataset(spark, f"{tmp_path}/loaded").table("records")
    assert rows(records_df, "tool", "message") == [("shrink", "one\ntwo")]
