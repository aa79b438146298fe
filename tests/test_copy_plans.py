"""Tests for file placement and end-to-end copy planning."""

import re
from datetime import datetime

import pytest

from fleetframe.operators.copy_commands import (
    build_backup_statements,
    build_restore_statements,
    build_safety_backup_statements,
)
from fleetframe.operators.copy_plan import build_dry_run_report, plan_copies
from fleetframe.operators.copy_requests import get_file_moves
from fleetframe.operators.packing import (
    WORST_FIT_DECREASING,
    PackingAlgorithm,
    pack_files,
)
from fleetframe.plans.copies import queries
from fleetframe.sources.tables import read_table
from tests.comparison import get_physical_plan, rows

PAGE_SIZE_BYTES = 8192
FLAG_COLUMNS = (
    "use_recent",
    "must_use",
    "no_relocate",
    "use_current_folders",
    "must_replace",
)
DEFAULT_REQUEST = {
    **dict.fromkeys((*FLAG_COLUMNS, "force_folders"), False),
    **{
        "source_server_id": 1,
        "source_db": "shop",
        "dest_server_id": 2,
        "dest_db": "new",
    },
    "backup_folder": "//vault/b",
}


@pytest.fixture(scope="module")
def files(table):
    return table(
        "db_files",
        (1, "shop", 1, "a\\b", "S:\\1", "ROWS", 60),
        (1, "shop", 2, "log", "S:\\2", "LOG", 50),
        (1, "shop", 3, "more", "S:\\3", "ROWS", 30),
        (2, "old", 1, "LOG", "k:\\M\\x.ldf", "LOG", 40),
    )


@pytest.fixture(scope="module")
def plan(table, files):
    jobs = table(
        "copy_jobs",
        {
            "job_id": 1,
            "dest_db": "old",
            "restore_folder": "r",
            "folder_map": [("*\\m\\", "x/")],
        },
        {"job_id": 2, "no_relocate": True, "use_recent": True},
        {"job_id": 3, "file_map": [("LOG", "T:\\l"), ("more", "T:\\m")]},
        {"job_id": 4, "dest_db": "old", "use_current_folders": True},
        {
            "job_id": 5,
            "force_folders": True,
            "folder_map": [(None, "Q:"), (None, "P:/")],
        },
        {"job_id": 6, "explicit_path": "gone.bak", "must_use": True},
        {"job_id": 7, "volumes_allowed": ["Z:*"]},
        **DEFAULT_REQUEST,
    )
    servers = table("servers", (1, None, "a", "hub\\a"), (2, None, "b", "hub\\b"))
    timestamp = datetime(2025, 3, 3)
    share_files = table(
        "share_files",
        (1, "\\\\vault\\b\\hub_a.shop.1.FORCOPY.bak", timestamp, timestamp),
    )
    volumes = table(
        "disk_volumes",
        {"mount_point": "K:\\", "free_bytes": 100 * PAGE_SIZE_BYTES},
        {"mount_point": "K:\\m\\", "free_bytes": 40 * PAGE_SIZE_BYTES},
        server_id=2,
        drive_type=3,
    )
    return plan_copies(jobs, servers, share_files, files, volumes)


@pytest.fixture(scope="module")
def report(plan):
    return list(map(tuple, build_dry_run_report(plan).collect()))


@pytest.fixture
def pack(table, files):
    volumes = table(
        "job_id bigint, mount_point string, files_allowed string, free_bytes bigint",
        (1, "A", "ANY", 100 * PAGE_SIZE_BYTES),
        (1, "B", "ANY", 80 * PAGE_SIZE_BYTES),
        (1, "C", "ANY", None),
    )
    moves = get_file_moves(table("copy_jobs", {"job_id": 1}, **DEFAULT_REQUEST), files)
    return lambda algorithm: rows(
        pack_files(moves, volumes, algorithm), "file_no", "mount_point", "bytes_left"
    )


def test_largest_file_is_placed_on_volume_with_most_free_space(pack):
    assert pack(WORST_FIT_DECREASING) == [
        (1, "A", 40 * PAGE_SIZE_BYTES),
        (2, "B", 30 * PAGE_SIZE_BYTES),
        (3, "A", 10 * PAGE_SIZE_BYTES),
    ]


def test_custom_algorithm_controls_file_order_and_volume_selection(pack):
    def fill_last_volume(files, volumes):
        return (
            (file, volumes[-1] if volumes[-1].can_hold(file) else None)
            for file in files
        )

    placements = pack(PackingAlgorithm(fill_last_volume, file_order=["size_bytes"]))
    assert placements == [(1, None, None), (2, "B", 0), (3, "B", 50 * PAGE_SIZE_BYTES)]


def test_report_counts_credited_space_when_placing_files(report):
    space_template = (
        "USABLE_BYTES: {} FREE_BYTES: {} CREDIT_BYTES: {} FILES_ALLOWED: ANY"
    )
    assert [entry[1:] for entry in report if entry[0] == 1] == [
        ("BACKUP KIND", "S"),
        ("BACKUP PATH", "\\\\vault\\b\\hub_a.shop.FORCOPY.bak"),
        ("DESTINATION DATABASE", "old"),
        ("DESTINATION INSTANCE", "hub\\b"),
        ("FILE: a\\b (1)", "TO: K:\\r\\old.a_b.mdf"),
        ("FILE: log (2)", "TO: K:\\m\\x\\old.log.ldf"),
        ("FILE: more (3)", "TO: K:\\r\\old.more.ndf"),
        ("PLACEMENT", "BIGGERS_FIRST"),
        ("SOURCE DATABASE", "shop"),
        ("SOURCE INSTANCE", "hub\\a"),
        (
            "VOLUME: K:\\",
            space_template.format(100 * PAGE_SIZE_BYTES, 100 * PAGE_SIZE_BYTES, 0),
        ),
        (
            "VOLUME: K:\\m\\",
            space_template.format(
                80 * PAGE_SIZE_BYTES, 40 * PAGE_SIZE_BYTES, 40 * PAGE_SIZE_BYTES
            ),
        ),
    ]


@pytest.mark.parametrize(
    "job_id, values",
    [
        (2, ["TO: S:\\1", "TO: S:\\2", "TO: S:\\3"]),
        (3, ["ERROR: NO_VOLUME_FOUND_FOR_FILE", "TO: T:\\l", "TO: T:\\m"]),
        (
            4,
            [
                "TO: k:\\M\\old.a_b.mdf",
                "TO: k:\\M\\old.log.ldf",
                "TO: k:\\M\\old.more.ndf",
            ],
        ),
        (5, ["TO: P:\\new.a_b.mdf", "TO: Q:\\new.log.ldf", "TO: P:\\new.more.ndf"]),
        (6, ["NO_EXISTENT_BACKUP_NAME_FOUND"]),
        (7, ["NO_VOLUMES_AVAILABLE"]),
    ],
)
def test_report_includes_each_placement_strategy_and_error(report, job_id, values):
    job_entries = [entry for entry in report if entry[0] == job_id]
    assert [
        value for _, key, value in job_entries if key.startswith(("FILE", "ERROR"))
    ] == values


def test_restore_statements(plan, table):
    options = table(
        "restore_options", (1, True, None), (5, False, True), (99, True, True)
    )
    statements = build_restore_statements(plan, options).collect()
    results = {job_id: command or error for job_id, command, error in statements}
    assert results[1] == (
        r"RESTORE DATABASE [old] FROM DISK = '\\vault\b\hub_a.shop.FORCOPY.bak' WITH STATS = 10,"
        r" REPLACE, MOVE 'a\b' TO 'K:\r\old.a_b.mdf', MOVE 'log' TO 'K:\m\x\old.log.ldf',"
        r" MOVE 'more' TO 'K:\r\old.more.ndf'"
    )
    assert results[2] == (
        r"RESTORE DATABASE [new] FROM DISK = '\\vault\b\hub_a.shop.1.FORCOPY.bak' WITH STATS = 10"
    )
    assert (results[3], results[7]) == (
        "NO_VOLUME_FOUND_FOR_FILE",
        "NO_VOLUMES_AVAILABLE",
    )
    assert (
        "STATS = 10, MOVE" in results[4]
        and "STATS = 10, NORECOVERY, MOVE" in results[5]
    )


def test_restore_statements_match_dry_run_report(spark, awkward_dir):
    def quote_literal(text):
        return "'" + text.replace("'", "''") + "'"

    entries = queries.copy_suggest_job(spark, awkward_dir).collect()
    options = {
        row[0]: row[1:]
        for row in rows(read_table(spark, awkward_dir, "restore_options"))
    }
    commands = queries.restore_commands(spark, awkward_dir).collect()
    for job_id, command, error_code in commands:
        report = {
            key: value for entry_job_id, key, value in entries if entry_job_id == job_id
        }
        matches = (re.fullmatch(r"FILE: (.*) \((-?\d+)\)", key) for key in report)
        files = sorted(
            (int(m[2]), m[1], *report[m[0]].split(": ", 1)) for m in matches if m
        )
        errors = [value for *_, status, value in files if status == "ERROR"]
        assert error_code == report.get("ERROR", min(errors, default=None))
        if error_code:
            assert command is None
            continue
        database = report["DESTINATION DATABASE"].replace("]", "]]")
        backup = report["BACKUP PATH"]
        flags = zip(("REPLACE", "NORECOVERY"), options.get(job_id, ()))
        moves = [
            f"MOVE {quote_literal(name)} TO {quote_literal(path)}"
            for _, name, _, path in files
        ]
        assert command == ", ".join(
            [
                f"RESTORE DATABASE [{database}] FROM DISK = {quote_literal(backup)} WITH STATS = 10"
            ]
            + [flag for flag, is_enabled in flags if is_enabled]
            + moves * (report["PLACEMENT"] != "NORELOCFILES")
        )
    assert any(
        "]]" in command and "''" in command for _, command, _ in commands if command
    )


def test_db_files_table_is_scanned_once(spark, awkward_dir, monkeypatch):
    df_class, plans = type(spark.range(1)), []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or checkpoint(df),
    )
    plans.append(get_physical_plan(queries.copy_suggest_job(spark, awkward_dir)))
    assert (
        len(re.findall(r"FileScan parquet \[server_id#\w+,db_name#", "".join(plans)))
        == 1
    )


def test_report_is_complete_and_sorted_for_edge_case_requests(spark, awkward_dir):
    entries = queries.copy_suggest_job(spark, awkward_dir).collect()
    keys = [(entry.job_id, entry.report_key) for entry in entries]
    assert keys == sorted(set(keys))
    assert all(entry.report_value is not None for entry in entries)

    for job_id, _, file_count, _ in queries.placement_strategy(
        spark, awkward_dir
    ).collect():
        job_keys = [key for entry_job_id, key in keys if entry_job_id == job_id]
        assert ("ERROR" in job_keys) != ("PLACEMENT" in job_keys)
        assert sum(key.startswith("FILE: ") for key in job_keys) == (
            0 if "ERROR" in job_keys else file_count
        )


def test_backup_statements_support_unique_names_templates_and_safety_backups(table):
    servers = table(
        "server_id long, server_name string, product_version string",
        *[(1, "hub\\a", "13.0"), (2, "old", "9.0"), (3, "", "13.0")],
    )
    files = table("db_files", (1, "o'x]"), (2, "test"), (3, "test"))
    jobs = table(
        "copy_jobs",
        *({"job_id": n, "dest_server_id": n} for n in (2, 3, 4)),
        requested_at=datetime(2025, 3, 9, 2, 30, 5, 9),
        **{
            "source_server_id": 1,
            "source_db": "o'x]",
            "dest_db": "test",
            "backup_folder": "B:/",
        },
    )
    template = "EXEC my_backup [{database}], '{path}'"
    share_files = table("share_files")

    custom_backups = build_backup_statements(
        jobs, servers, share_files, files, unique_names=True, wording=template
    )
    safety_backups = build_safety_backup_statements(
        jobs, servers, files, folder="S:/saved"
    )

    assert set(rows(custom_backups, "statement_text")) == {
        (r"EXEC my_backup [o'x]]], 'B:\hub_a.o''x].2025-03-09-023005.FORCOPY.bak'",)
    }
    path = r"S:\saved\old.test.2025-03-09-023005.bak"
    assert rows(safety_backups) == [
        (
            2,
            path,
            f"BACKUP DATABASE [test] TO DISK = '{path}' WITH STATS = 10, COPY_ONLY",
            None,
        ),
        (3, None, None, "NO_DESTINATION_BACKUP"),
    ]
