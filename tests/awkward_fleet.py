"""Generate a small fleet of edge cases: nulls, duplicates, ties, cycles and special characters.

All data is synthetic, including the logins and the deliberately malformed text.
The value pools are intentionally small so that names collide and join keys match.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SERVER_IDS = [1, 1, 1, 2, 3, 4, 5, 99]
DATABASE_NAMES = [
    "shop",
    "Shop",
    "shop.2025-03-01-000000",
    'a "b"',
    "x]y'z",
    "w?db_name",
    "é\\倉😀",
]
MOUNT_POINTS = [
    "E:\\",
    "e:\\",
    "E:\\mnt\\v1\\",
    "E:\\mnt\\v10\\",
    "F:/",
    "G:",
    "C:\\",
    "",
    None,
]
VOLUME_PATTERNS = [
    "*",
    "e:*",
    "[E-G]:*",
    "?:\\",
    "*\\MNT\\v?\\",
    "[cf]:*",
    "E_*",
    "",
    None,
]
FOLDERS = ["\\\\vault\\b\\", "//VAULT/b", "\\\\vault\\b\\sub", "D:\\b", "", None]
PRINCIPALS = [
    "dbo",
    "DBO",
    "Public",
    "public",
    "guest",
    "##cert",
    "ann",
    "ANN",
    "o'b]x",
    "team",
    "",
]
SECURABLE_CLASSES = ["OBJECT_OR_COLUMN"] * 3 + [
    "SCHEMA",
    "XML_SCHEMA",
    "DATABASE",
    "DATABASE_PRINCIPAL",
]
BOOLEANS = [True, False]
NULLABLE_BOOLEANS = [True, False, False, None]
VERSIONS = [
    "10.50.2500",
    "10.50.2499.99",
    "14.0.9999",
    "14.0.9999.1",
    "12..5",
    "13.0.7-x",
    "v13.0",
    "11.2147483648.3",
    "2147483647.2147483647.1.2.3",
    "99999999999.1",
    "012.0",
    " 12",
    "",
    None,
]
MESSAGES = [
    "plain",
    "",
    None,
    "\tone",
    "\t\ttwo",
    "\t\t\tthree",
    "Command: x",
    "Backup COMMAND: x",
    "a\nb command: x",
    "\rcommand: x",
    "command: command:",
    " \tspace",
    "two\r\nlines",
]
RESPONSE_MESSAGES = [
    'answer [{"response":"success","info":"processed: 3; failed: 0; total: 3"}]',
    'x ANSWER:[ {"info":"failed: 007; total: 1234567890","response":"SUCCESS"}, 1 ]\r\nmore',
    'answer\n[{"response":"failed"}]',
    'answer [{"response":"success"}] trailing',
    'answer [{"response":"success"}],1',
    "answer [{'response':'success'}]",
    'answer {"response":"success"}',
    'answer ["{}"]',
    "answer []",
    "answer [{}]",
    "answer [null]",
    'answer[{"response":"success"}]',
    "answer",
    None,
]
CHANGELOG_LINES = [
    "## [1.2.3] - 2024-02-29",
    "## 0.1.0 - 2023-02-29",
    "see ## [01.0.0 - 0000-01-01 too",
    "[1.0.0]: ## 1.0.0 - 2020-01-01",
    "## [1.2] - 2024-01-01",
    "### fixed things",
    "### Added",
    "### Added ## 3.0.0 - 2022-13-01",
    "###Added",
    "- (core) text",
    "- () text",
    " ",
    "",
    "é\x85",
]


class _RandomDataGenerator(random.Random):
    def some(self, pool: list, max_size: int = 3) -> list | None:
        """Return None or a random list, which may be empty or contain duplicates and nulls."""
        if self.random() < 0.25:
            return None
        return self.choices([*pool, None], k=self.randint(0, max_size))

    def time(self) -> datetime:
        seconds = self.choice([0, 0, 0.5, 599, 600, 601, 3599.999999, 9000])
        return datetime(2025, 3, self.randint(3, 9)) + timedelta(seconds=seconds)

    def rows(
        self, count: int, key: list[str], repeats: bool = False, **columns: object
    ) -> list[dict]:
        """Generate rows deduplicated by ``key``, adding exact duplicates if ``repeats`` is set.

        Each column is either a pool of values to sample from or a function of the row number.
        """
        generated_rows = [
            {
                name: source(row_number) if callable(source) else self.choice(source)
                for name, source in columns.items()
            }
            for row_number in range(1, count + 1)
        ]
        unique_rows = list(
            {tuple(row[name] for name in key): row for row in generated_rows}.values()
        )
        return unique_rows + (
            self.choices(unique_rows, k=len(unique_rows) // 5) if repeats else []
        )


def _generate_registry_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    props = [
        {"prop_name": name, "prop_value": value}
        for name in (
            "environment",
            "ENVIRONMENT",
            "tier",
            "tier ",
            "backup_policy",
            None,
        )
        for value in ("prod", "PROD", "1", "3", "none", "", None)
    ]
    logins = [
        {"sid": sid, "login_name": name}
        for sid in ("0xA", "0xa", "0xB", None)
        for name in ("zed", "Amy", "", None)
    ]
    root_orphan_and_cycle_parents = {1: None, 20: 77, 25: 25, 28: 33}
    return {
        "server_groups": rng.rows(
            40,
            ["server_group_id"],
            server_group_id=int,
            parent_id=lambda n: root_orphan_and_cycle_parents.get(
                n, n - rng.choice([1, 1, 2])
            ),
            group_name=["a", "b/c", " ", ""],
        ),
        "servers": rng.rows(
            60,
            ["server_id"],
            server_id=int,
            server_group_id=[*range(1, 42), None],
            display_name=["s", "s/t", ""],
            server_name=lambda n: ["hub_a", "hub\\a", "HUB\\A", "", "x\ty+%"][n % 5],
            description=["text", "", None],
            product_version=lambda n: VERSIONS[n % len(VERSIONS)] if n > 1 else "12",
            props=lambda n: [props[0]] if n < 20 else rng.some(props, 6),
            logins=lambda n: rng.some(logins, 12),
        ),
    }


def _generate_storage_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    logical_names = ["data", "DATA", "log", "a\\b", "0", ""]
    file_map = [
        {"logical_name": n, "physical_name": p}
        for n in logical_names
        for p in ("X:\\1", "x:/2")
    ]
    file_map += [{"logical_name": "log", "physical_name": None}]
    folders = ("a\\", "A", "", None)
    folder_map = [
        {"volume_pattern": p, "folder": f} for p in VOLUME_PATTERNS for f in folders
    ]
    physical_paths = [
        "E:\\a_11.ndf",
        "e:\\MNT\\v1\\b",
        "E:\\mnt\\v10\\c",
        "F:/d",
        "c:\n.ldf",
        "e",
    ]
    file_masks = [
        None,
        None,
        "",
        "*.TRN",
        "hub_?.*.bak",
        "*[0-2].forcopy*",
        "HUB_A.SHOP.TRN",
    ]
    backup_paths = [
        f"{folder}{server}.{database}{infix}.{suffix}"
        for folder in (
            "\\\\vault\\b\\",
            "\\\\VAULT\\B\\",
            "\\\\vault\\b\\sub\\",
            "D:\\b\\",
            "",
        )
        for server in ("hub_a", "")
        for database in ("shop", "x]y'z")
        for infix in ("", ".2025-03-01-000000", "2")
        for suffix in ("FORCOPY.bak", "forcopy.BAK", "trn")
    ]
    script_paths = [
        "\\\\t\\CHANGELOG.md",
        "\\\\T\\changelog.md",
        "c:\\my_changelog.MD",
        "\\\\t\\a.sql",
    ]
    return {
        "db_files": rng.rows(
            150,
            ["server_id", "db_name", "file_no"],
            server_id=SERVER_IDS,
            db_name=DATABASE_NAMES,
            file_no=[1, 2, 3, 4, 5, -7, 70_000, 140_000],
            logical_name=logical_names,
            physical_name=physical_paths,
            type_desc=["ROWS", "ROWS", "LOG", "log", "FILESTREAM", "OTHER"],
            size_pages=[0, 1, 16_384, 20_000, 20_000, 2**31 - 1],
            used_pages=[0, 1, 20_000, 30_000, None],
            max_pages=[-1, 5],
        ),
        "disk_volumes": rng.rows(
            80,
            ["server_id", "mount_point"],
            repeats=True,
            server_id=SERVER_IDS,
            mount_point=MOUNT_POINTS,
            volume_label=["Data", None],
            drive_type=[3] * 8 + [5, None],
            is_system=[False] * 6 + NULLABLE_BOOLEANS,
            is_boot=[False] * 6 + NULLABLE_BOOLEANS,
            capacity_bytes=[10**12, 10**10, 0, -1, None],
            free_bytes=[0, 8192, 20_000 * 8192, 10**9, 10**9, 2**61, None],
        ),
        "copy_jobs": rng.rows(
            200,
            ["job_id"],
            job_id=int,
            requested_at=lambda n: rng.time(),
            source_server_id=[*SERVER_IDS, None],
            source_db=[*DATABASE_NAMES, "shop", None],
            dest_server_id=[*SERVER_IDS, 7],
            dest_db=[*DATABASE_NAMES, "new/db"],
            backup_folder=FOLDERS,
            explicit_path=[*backup_paths[:3], "nowhere", "", None],
            recent_since=lambda n: rng.choice([None, rng.time()]),
            recent_mask=file_masks,
            source_order=lambda n: rng.some(["E", "r", "R", "S", "X", ""], 4),
            no_relocate=[True] + [False] * 9,
            file_map=lambda n: rng.some(file_map, 4) if n % 3 == 0 else None,
            folder_map=lambda n: rng.some(folder_map, 4),
            restore_folder=["r/", "r", "", None],
            **dict.fromkeys(
                ("volumes_allowed", "volumes_for_data", "volumes_for_log"),
                lambda n: rng.some(VOLUME_PATTERNS, 2),
            ),
            **dict.fromkeys(("use_recent", "must_use", "keep_permissions"), BOOLEANS),
            **dict.fromkeys(
                ("use_current_folders", "must_replace", "force_folders"), BOOLEANS
            ),
        ),
        "share_files": rng.rows(
            400,
            ["look_id"],
            look_id=int,
            file_path=lambda n: rng.choice(backup_paths if n % 3 else script_paths),
            seen_at=lambda n: rng.time(),
            modified_at=lambda n: rng.choice(
                [None, rng.time(), rng.time() - timedelta(days=6)]
            ),
            size_bytes=[1, 2, None],
            file_text=lambda n: rng.choice(["\n", "\r\n", "\r"]).join(
                rng.choices(CHANGELOG_LINES, k=n % 13)
            )
            or None,
        ),
    }


def _generate_access_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    database_key = {"server_id": [1, 1, 2, 4, 99], "db_name": ["shop", "Shop", "x]y'z"]}
    return {
        "db_principals": rng.rows(
            130,
            [*database_key, "principal_no"],
            **database_key,
            principal_no=range(10),
            principal_name=PRINCIPALS,
            type_desc=["SQL_USER", "WINDOWS_USER", "DATABASE_ROLE", "APPLICATION_ROLE"],
            sid=["0xA", "0xB", "0xC", None],
            is_fixed_role=[True] + [False] * 6,
            member_of=lambda n: rng.some(list(range(11))),
        ),
        "db_securables": rng.rows(
            150,
            [*database_key, "class_desc", "major_no"],
            **database_key,
            class_desc=SECURABLE_CLASSES,
            major_no=range(4),
            schema_name=["dbo", "DBO", "s]", "", None],
            securable_name=["t", "T", "a]b"],
            column_names=lambda n: rng.some(["id", "x]", ""]),
        ),
        "db_permissions": rng.rows(
            600,
            [
                *database_key,
                "grantee_no",
                "state_desc",
                "class_desc",
                "major_no",
                "minor_no",
            ],
            repeats=True,
            **database_key,
            grantee_no=range(11),
            permission_name=["SELECT", "SELECT", "VIEW DEFINITION"],
            state_desc=["GRANT", "GRANT_WITH_GRANT_OPTION", "DENY", "REVOKE"],
            class_desc=SECURABLE_CLASSES,
            major_no=range(5),
            minor_no=[0, 0, 0, 1, 2, 9, -1],
        ),
    }


def _generate_activity_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    metric_values = [0, 1, -7, 10, 2**52, None]
    percentages = ["0", "0.50", "0.50", "1.10", "2", "-0.07", "999.99"]
    error_causes = [
        {
            "line_no": line,
            "column_no": column,
            "invocation": "i",
            "command": None,
            "code": code,
        }
        | {"message": rng.choice(["m", None]), "sql_errors": rng.some(["e", ""])}
        for line in (3, None)
        for column in (0, None)
        for code in (" \tc \r\n", "\x0bc", None)
    ]
    logs = rng.rows(
        700,
        ["run_id", "seq"],
        repeats=True,
        run_id=[1, 1, 1, *range(2, 12)],
        seq=lambda n: rng.randint(-5, 40) * rng.choice([1, 30_000]),
        logged_at=lambda n: rng.time(),
        server_id=[1, 2, None],
        tool=["copy"],
        log_level=[
            "PROGRESS",
            "detailed",
            "DEBUG",
            "Verbose",
            "DEBUG ",
            "WARN",
            "",
            None,
            None,
        ],
        message=lambda n: rng.choice(MESSAGES if n % 3 else RESPONSE_MESSAGES),
        is_retain=NULLABLE_BOOLEANS,
        is_flush=[False, *NULLABLE_BOOLEANS],
        severity=[10, 11, 0, None, None],
        batch_no=[*range(40), None],
        error_chain=lambda n: rng.some(error_causes, 4),
    )
    return {
        "run_logs": logs,
        "db_polls": rng.rows(
            1500,
            ["server_id", "polled_at", "db_name"],
            repeats=True,
            server_id=SERVER_IDS,
            polled_at=lambda n: rng.time(),
            db_name=DATABASE_NAMES,
            db_state=[0, 6, -1, None],
            is_read_only=NULLABLE_BOOLEANS,
            log_reuse_wait=["NOTHING", "a b", 'q"\\', "\\", "x\r\ny", "\x0b", "", None],
            log_used_pct=[*map(Decimal, percentages), None],
            used_pages=[0, 5, 2**31 - 1, None],
            txn_count=metric_values,
            received_at=lambda n: rng.time(),
        ),
        "request_polls": rng.rows(
            600,
            ["server_id", "polled_at", "session_no", "request_no"],
            repeats=True,
            server_id=[1, 1, 2, 99],
            polled_at=lambda n: rng.time().replace(day=9),
            session_no=[*range(49, 60), 70_000],
            request_no=[0, 1],
            blocked_by=[*range(49, 62), 70_000, 0, 0, 0, 0, -2, None, None],
            db_name=[*DATABASE_NAMES, "", None],
            login_name=["?blocked_by", "", None],
            wait_type=["LCK", "lck", "", None],
            **dict.fromkeys(
                ("total_elapsed_time", "cpu_time", "logical_reads"), metric_values
            ),
            sql_text=["a; a;\r\n;b", "A", " ;\t; ", "';'", "\x0b;", "", None],
            received_at=lambda n: rng.time(),
        ),
    }


def _generate_shop_tables(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    return {
        "customer": rng.rows(
            20, ["c_custkey"], c_custkey=int, c_acctbal=[-0.5, 0.0, 2.5, None]
        ),
        "orders": rng.rows(
            20, ["o_orderkey"], o_orderkey=int, o_orderstatus=["F", "f", None]
        ),
        "lineitem": rng.rows(
            20, ["l_orderkey"], repeats=True, l_orderkey=lambda n: 2**62 + n
        ),
        "nation": [],
    }


def write_edge_case_fleet(folder: Path, like: Path, seed: int = 7) -> None:
    """Write the fleet's tables to ``folder``, using the schemas of the tables in ``like``."""
    rng = _RandomDataGenerator(seed)
    tables = (
        _generate_registry_tables(rng)
        | _generate_storage_tables(rng)
        | _generate_access_tables(rng)
        | _generate_activity_tables(rng)
        | _generate_shop_tables(rng)
    )
    tables["restore_options"] = rng.rows(
        200,
        ["job_id"],
        job_id=lambda n: 2 * n,
        with_replace=NULLABLE_BOOLEANS,
        no_recovery=NULLABLE_BOOLEANS,
    )
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = pq.read_schema(like / f"{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
