"""Tests for exporting access and restoring it after a copy. All names and logins are fictional."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fleetframe.jobs.access import (
    export_access,
    iter_exported_script,
    read_catalogue,
    restore_access,
)
from fleetframe.operators.access import AccessCatalogue
from fleetframe.operators.access_merge import DatabaseAccess, merge_access
from fleetframe.operators.access_scripts import AccessScripts
from fleetframe.operators.roles import (
    resolve_effective_permissions,
    resolve_nested_memberships,
)
from tests.comparison import rows

OBJECT = "OBJECT_OR_COLUMN"
GO = "\r\nGO\r\n"


@pytest.fixture(scope="module")
def catalogue(table):
    principals = table(
        "db_principals",
        (1, "src", 1, "dbo", "SQL_USER", "0x1", False, [9]),
        (1, "src", 5, "Ann", "SQL_USER", "0x5", False, [9]),
        (1, "src", 9, "db_owner", "DATABASE_ROLE", None, True),
        (2, "dst", 1, "dbo", "SQL_USER", "0x2", False),
        (2, "dst", 6, "ANN", "SQL_USER", "0x6", False, [7, 8]),
        (2, "dst", 7, "team", "DATABASE_ROLE", None, False),
        (2, "dst", 8, "db_rare", "DATABASE_ROLE", None, True),
    )
    permissions = table(
        "db_permissions",
        (1, "src", 5, "SELECT", "GRANT_WITH_GRANT_OPTION", OBJECT, 10, 1),
        (1, "src", 5, "UPDATE", "GRANT", OBJECT, 10, 0),
        (1, "src", 5, "ALTER", "GRANT", "SCHEMA", 10, 0),
        (2, "dst", 6, "UPDATE", "DENY", OBJECT, 20, 0),
        (2, "dst", 6, "SELECT", "GRANT", OBJECT, 20, 1),
        (2, "dst", 6, "ALTER", "GRANT", "DATABASE_PRINCIPAL", 7, 0),
        (2, "dst", 7, "CONNECT", "GRANT", "DATABASE", 0, 0),
    )
    securables = table(
        "db_securables",
        (1, "src", OBJECT, 10, "dbo", "t]", ["c"]),
        (2, "dst", OBJECT, 20, "DBO", "T]", ["old_column"]),
    )
    servers = table(
        "servers",
        {"server_id": 1, "logins": [("0x1", "boss")]},
        {
            "server_id": 2,
            "logins": [("0x1", "boss"), ("0x2", "tester"), ("0x6", "ann_test")],
        },
    )
    return AccessCatalogue(principals, permissions, securables, servers)


@pytest.fixture(scope="module")
def requests(table):
    return table(
        "copy_jobs",
        {"job_id": 1, "keep_permissions": True},
        {"job_id": 2, "keep_permissions": False},
        **{
            "source_server_id": 1,
            "source_db": "src",
            "dest_server_id": 2,
            "dest_db": "dst",
        },
    )


@pytest.fixture(scope="module")
def restored(requests, catalogue, tmp_path_factory):
    return restore_access(
        requests, catalogue, str(tmp_path_factory.mktemp("restored"))
    ).tables()


def test_script_orders_principals_memberships_grants_then_owner(catalogue, tmp_path):
    exported = export_access(catalogue, str(tmp_path))
    script = "".join(iter_exported_script(exported, 1, "src"))
    assert script.split(GO) == [
        "IF USER_ID('Ann') IS NULL EXEC('CREATE USER [Ann] WITHOUT LOGIN')"
        " ELSE EXEC('/*MAPPED LOGIN IS EMPTY*/')",
        "EXEC sp_addrolemember 'db_owner','Ann';",
        "GRANT SELECT ON OBJECT::[dbo].[t]]](c) TO [Ann] WITH GRANT OPTION",
        "GRANT UPDATE ON OBJECT::[dbo].[t]]] TO [Ann]",
        "ALTER AUTHORIZATION ON DATABASE::[src] TO [boss]",
        "",
    ]
    rejected = rows(
        exported.tables()["rejected"], "db_name", "permission_name", "reason"
    )
    assert rejected == [("src", "ALTER", "SECURABLE_NOT_FOUND")]


def test_export_scans_principals_and_logins_once(spark, catalogue, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_dfs = {"principals": catalogue.principals, "servers": catalogue.servers}
    instrumented_dfs = {
        name: df.mapInArrow(count_rows, df.schema) for name, df in source_dfs.items()
    }
    export_access(replace(catalogue, **instrumented_dfs), str(tmp_path))
    assert rows_read.value == sum(df.count() for df in source_dfs.values())


def test_missing_role_contributes_no_memberships_or_permissions(table):
    principals = table(
        "db_principals",
        (1, "db", 0, "public", "DATABASE_ROLE", None, False, [7, 99]),
        (1, "db", 5, "Ann", "SQL_USER", None, False, [99, None, 7, 7, 5]),
        (1, "db", 7, "team", "DATABASE_ROLE", None, False, [99]),
        (2, "db", 5, "Bo", "SQL_USER", None, False),
    )
    grantees = [(1, 99, "DENY"), (1, 7, "GRANT"), (1, 0, "GRANT"), (2, 5, "DENY")]
    grants = (
        (server_id, "db", grantee_id, "CONNECT", state, "DATABASE", 0, 0)
        for server_id, grantee_id, state in grantees
    )
    effective_df = resolve_effective_permissions(
        principals, table("db_permissions", *grants)
    )
    assert rows(effective_df, "server_id", "is_allowed", "holder_count") == [
        (1, True, 2),
        (2, False, 1),
    ]
    memberships = rows(
        resolve_nested_memberships(principals), "member_name", "role_name"
    )
    assert memberships == [("Ann", "team"), ("public", "team")]


def test_parts_concatenate_to_full_script_regardless_of_partitioning(
    spark, awkward_dir
):
    catalogue = read_catalogue(spark, awkward_dir)
    scripts = AccessScripts(catalogue)
    parts = rows(scripts.texts(statements_per_part=4))
    full_scripts = rows(scripts.texts())
    assert len(parts) > 3 * len(full_scripts)
    for server_id, db_name, _, script in full_scripts:
        assert (
            "".join(part[3] for part in parts if part[:2] == (server_id, db_name))
            == script
        )

    repartitioned = replace(catalogue, permissions=catalogue.permissions.repartition(5))
    assert rows(AccessScripts(repartitioned).texts(statements_per_part=4)) == parts


def test_saved_entries_are_merged_and_take_precedence(restored):
    assert rows(restored["principals"]) == [
        (1, "ann", "remapped", "SQL_USER", "ann_test"),
        (1, "team", "created", "DATABASE_ROLE", None),
    ]
    assert rows(restored["memberships"]) == [
        (1, "db_owner", "ann", "source"),
        (1, "team", "ann", "saved"),
    ]
    assert rows(restored["grants"].drop("job_id")) == [
        ("ann", "ALTER", "ROLE", "[team]", None, "GRANT", "saved"),
        (
            "ann",
            "SELECT",
            "OBJECT",
            "[dbo].[t]]]",
            "c",
            "GRANT_WITH_GRANT_OPTION",
            "source",
        ),
        ("ann", "UPDATE", "OBJECT", "[dbo].[t]]]", None, "DENY", "saved"),
        ("team", "CONNECT", "DATABASE", "[dst]", None, "GRANT", "saved"),
    ]
    assert rows(restored["owners"]) == [(1, "tester", "saved")]


def test_saved_entries_with_missing_targets_are_skipped(restored):
    (grant_kind, grant_entry), (membership_kind, membership_entry) = rows(
        restored["skipped"], "kind", "entry"
    )
    assert (grant_kind, membership_kind) == ("grant", "membership")
    assert "old_column" in grant_entry and "db_rare" in membership_entry


def test_merging_saved_access_is_idempotent(requests, catalogue, restored):
    merged = DatabaseAccess(
        *(restored[name].drop("outcome", "origin") for name in DatabaseAccess._fields)
    )
    saved = DatabaseAccess(
        *(restored[f"saved_{name}"] for name in DatabaseAccess._fields)
    )
    remerged, _ = merge_access(
        requests.where("keep_permissions"), merged, saved, catalogue
    )
    assert [rows(df.drop("outcome", "origin")) for df in remerged] == list(
        map(rows, merged)
    )


def names_in(statement):
    """Return the statement with each quoted name replaced by ``?``, and the unescaped names."""
    names = []

    def replace_quoted(match):
        closing_quote = match[2][-1]
        text = match[2][1:-1].replace(closing_quote * 2, closing_quote)
        template, inner_names = names_in(text) if match[1] else ("?", [text])
        names.extend(inner_names)
        return match[1] + template

    return (
        re.sub(
            r"((?:EXEC\()?)('(?:[^']|'')*+'|\[(?:[^\]]|\]\])*+\])",
            replace_quoted,
            statement,
        ),
        names,
    )


def test_escaping_prevents_sql_injection_through_names(catalogue):
    payload = "']'); DROP USER [x] --"

    def parse_statements_with_suffix(suffix):
        def append_suffix(name):
            return F.concat(name, F.lit(suffix))

        def rename_login(login):
            return login.withField("login_name", append_suffix(login["login_name"]))

        name = F.col("principal_name")
        column_exprs = {
            "db_name": append_suffix("db_name"),
            "principal_name": F.when(name == "dbo", name).otherwise(
                append_suffix(name)
            ),
            "securable_name": append_suffix("securable_name"),
            "column_names": F.transform("column_names", append_suffix),
            "logins": F.transform("logins", rename_login),
        }
        renamed_dfs = (
            df.withColumns(
                {c: column_exprs[c] for c in df.columns if c in column_exprs}
            )
            for df in vars(catalogue).values()
        )
        scripts_df = AccessScripts(AccessCatalogue(*renamed_dfs), escaped=True).texts()
        return [
            names_in(statement)
            for *_, text in rows(scripts_df)
            for statement in text.split(GO)
        ]

    injected = parse_statements_with_suffix(payload)
    assert all(
        any(name.endswith(payload) for name in names)
        for text, names in injected
        if text
    )
    stripped = [
        (text, [name.removesuffix(payload) for name in names])
        for text, names in injected
    ]
    assert stripped == parse_statements_with_suffix("")
