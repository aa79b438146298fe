"""Preserve access to a destination database when a copy overwrites it.

IDs are local to each database, so access is saved and merged by lowercase name.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.statements import quote_name
from fleetframe.functions.text import is_true
from fleetframe.operators import access
from fleetframe.operators.access import AccessCatalogue
from fleetframe.operators.copy_requests import (
    DEST_SERVER,
    SOURCE_DATABASE,
    KeyMapping,
    look_up,
    filter_to_requested,
)
from fleetframe.operators.joins import skew_join, union_all
from fleetframe.session import materialize, run_concurrently
from fleetframe.sources.tables import DATABASE

_SECURABLE_COLUMNS = ("securable_class", "securable_name", "column_name")
_GRANT_KEY = ("principal_name", "permission_name", *_SECURABLE_COLUMNS)


class DatabaseAccess(NamedTuple):
    """Access entries for one database per ``job_id``, keyed by name."""

    principals: DataFrame
    memberships: DataFrame
    grants: DataFrame
    owners: DataFrame


def _lowercase_columns(*names: str) -> dict[str, Column]:
    return {name: F.lower(name) for name in names}


def resolve_access(
    jobs: DataFrame, key_mapping: KeyMapping, catalogue: AccessCatalogue
) -> DatabaseAccess:
    """Resolve access to each request's source or destination against the destination server."""
    requested_principals = filter_to_requested(jobs, key_mapping, catalogue.principals)
    logins = access.logins_by_sid(catalogue.servers)

    def join_dest_logins(df: DataFrame, how: str) -> DataFrame:
        return look_up(
            look_up(jobs, key_mapping, df), DEST_SERVER, logins, how, also_on=["sid"]
        )

    principals = join_dest_logins(
        requested_principals.where(access.is_user_defined_principal())
        .groupBy(*DATABASE, F.lower("principal_name").alias("principal_name"))
        .agg(
            *(
                F.min_by(name, "principal_no").alias(name)
                for name in ("type_desc", "sid")
            )
        ),
        "left",
    )
    memberships = look_up(
        jobs, key_mapping, access.memberships(requested_principals)
    ).withColumns(_lowercase_columns("role_name", "member_name"))
    dest_db_name = F.when(
        F.col("securable_class") == "DATABASE", quote_name(F.col("dest_db"))
    )
    resolved_grants = access.resolve_grants(
        catalogue.permissions.distinct(), requested_principals, catalogue.securables
    )
    grants = (
        look_up(jobs, key_mapping, resolved_grants)
        .withColumn("securable_name", F.coalesce(dest_db_name, "securable_name"))
        .withColumns(
            _lowercase_columns("principal_name", "securable_name", "column_name")
        )
    )
    owners = join_dest_logins(requested_principals.where(access.is_owner()), "inner")
    return DatabaseAccess(
        principals.select("job_id", "principal_name", "type_desc", "login_name"),
        memberships.select("job_id", "role_name", "member_name").distinct(),
        grants.select("job_id", *_GRANT_KEY, "state_desc").distinct(),
        owners.groupBy("job_id").agg(F.min("login_name").alias("owner_login")),
    )


def union_access_entries(merged: DatabaseAccess) -> DataFrame:
    """Union the merged memberships, grants and owners, with ``kind`` as the discriminator."""
    entries_by_kind = {
        "membership": merged.memberships.withColumnRenamed(
            "member_name", "principal_name"
        ),
        "grant": merged.grants,
        "owner": merged.owners,
    }
    entries = union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in entries_by_kind.items()
    )
    entry_columns = (
        "principal_name",
        "role_name",
        "permission_name",
        "state_desc",
        *_SECURABLE_COLUMNS,
    )
    return entries.select("job_id", "kind", *entry_columns, "owner_login", "origin")


def merge_principals(restored: DataFrame, saved: DataFrame) -> DataFrame:
    """Merge the saved principals into the restored ones and add an ``outcome`` column.

    The outcome is ``created`` if the principal exists only in ``saved``, ``remapped`` if a user in
    both inputs is mapped to its saved login, and otherwise ``kept`` (unchanged from the restore).
    """
    saved = saved.withColumnsRenamed(
        {"type_desc": "saved_type", "login_name": "saved_login"}
    )
    both_are_users = (F.col("type_desc") != "DATABASE_ROLE") & (
        F.col("saved_type") != "DATABASE_ROLE"
    )
    outcome = (
        F.when(F.col("type_desc").isNull(), "created")
        .when(both_are_users & F.col("saved_login").isNotNull(), "remapped")
        .otherwise("kept")
    )
    login = F.when(outcome == "kept", F.col("login_name")).otherwise(
        F.col("saved_login")
    )
    return restored.join(saved, ["job_id", "principal_name"], "full").select(
        "job_id",
        "principal_name",
        outcome.alias("outcome"),
        F.coalesce("type_desc", "saved_type").alias("type_desc"),
        login.alias("login_name"),
    )


def merge_access(
    jobs: DataFrame,
    restored: DatabaseAccess,
    saved: DatabaseAccess,
    catalogue: AccessCatalogue,
) -> tuple[DatabaseAccess, DataFrame]:
    """Apply saved access to restored databases and return the result and the skipped entries.

    If the owner or a permission's state conflicts, the saved value takes precedence. A saved entry
    is skipped if it references something missing from the restored database. The merge is
    idempotent.
    """
    principals = merge_principals(restored.principals, saved.principals)
    source_principals = look_up(jobs, SOURCE_DATABASE, catalogue.principals)
    existing_principals = principals.select(
        "job_id", "principal_name", "type_desc"
    ).union(source_principals.select("job_id", F.lower("principal_name"), "type_desc"))
    validated_dfs = (
        _validate_memberships(saved.memberships, existing_principals),
        _validate_grants(saved.grants, existing_principals, jobs, catalogue.securables),
    )
    memberships, grants = run_concurrently(
        jobs.sparkSession, materialize, validated_dfs
    )

    resolved_dfs = [
        df.where("resolves").drop("resolves") for df in (memberships, grants)
    ]
    restored_owners = jobs.select("job_id").join(restored.owners, "job_id", "left")
    merged = DatabaseAccess(
        principals,
        _upsert_entries(
            restored.memberships, resolved_dfs[0], ("role_name", "member_name")
        ),
        _upsert_entries(
            restored.grants.dropna(subset="securable_name"), resolved_dfs[1], _GRANT_KEY
        ),
        _upsert_entries(restored_owners, saved.owners, ()),
    )
    skipped = _get_unresolved_entries(
        memberships, "membership", "PRINCIPAL_NOT_FOUND"
    ).union(_get_unresolved_entries(grants, "grant", "SECURABLE_NOT_FOUND"))
    return merged, skipped


def _upsert_entries(
    restored: DataFrame, saved: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert ``saved`` into ``restored`` on ``job_id`` and ``key_columns``, adding ``origin``."""
    join_key = F.struct("job_id", *key_columns).alias("subject")
    restored_only = restored.select(*saved.columns, join_key).join(
        saved.select(join_key), "subject", "anti"
    )
    return restored_only.select(*saved.columns, F.lit("source").alias("origin")).union(
        saved.withColumn("origin", F.lit("saved"))
    )


def _validate_memberships(
    memberships: DataFrame, existing_principals: DataFrame
) -> DataFrame:
    """Add ``resolves``, which is true if both the role and the member exist."""
    exploded = memberships.withColumn(
        "principal_name", F.explode(F.array("role_name", "member_name"))
    )
    return (
        skew_join(exploded, existing_principals, ["job_id", "principal_name"], "left")
        .groupBy(memberships.columns)
        .agg(F.every(F.col("type_desc").isNotNull()).alias("resolves"))
    )


def _validate_grants(
    grants: DataFrame,
    existing_principals: DataFrame,
    jobs: DataFrame,
    securables: DataFrame,
) -> DataFrame:
    """Add ``resolves``, which is true if the grant's target exists.

    The target can be the database itself, an existing principal or a securable in the source.
    """
    target_key = ["securable_class", "securable_name"]
    named_securables = access.with_securable_names(securables).withColumns(
        _lowercase_columns("securable_name")
    )
    principal_targets = existing_principals.select(
        "job_id",
        "type_desc",
        access.principal_class().alias("securable_class"),
        quote_name(F.col("principal_name")).alias("securable_name"),
    )
    grants_with_source = skew_join(
        grants, jobs.select("job_id", *SOURCE_DATABASE.values()), ["job_id"]
    )
    grants_with_securables = look_up(
        grants_with_source,
        SOURCE_DATABASE,
        named_securables,
        "left",
        also_on=target_key,
    )

    column_name = F.col("column_name")
    has_column = column_name.isNull() | F.exists(
        "column_names", lambda name: F.lower(name) == column_name
    )
    resolves = (
        (F.col("securable_class") == "DATABASE")
        | F.col("type_desc").isNotNull()
        | (F.col("major_no").isNotNull() & has_column)
    )
    return (
        skew_join(
            grants_with_securables, principal_targets, ["job_id", *target_key], "left"
        )
        .groupBy(grants.columns)
        .agg(F.some(is_true(resolves)).alias("resolves"))
    )


def _get_unresolved_entries(
    validated_df: DataFrame, kind: str, reason: str
) -> DataFrame:
    entry = F.struct(
        *(name for name in validated_df.columns if name not in ("job_id", "resolves"))
    )
    return validated_df.where(~F.col("resolves")).select(
        "job_id",
        F.lit(kind).alias("kind"),
        F.to_json(entry).alias("entry"),
        F.lit(reason).alias("reason"),
    )
