"""Queries for database access control: principals, roles and permissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.jobs.access import export_access, read_catalogue, restore_access
from fleetframe.operators import access, roles
from fleetframe.operators.access_drift import find_object_grant_drift
from fleetframe.operators.access_merge import DatabaseAccess, union_access_entries
from fleetframe.operators.access_scripts import AccessScripts
from fleetframe.session import new_scratch_path
from fleetframe.sources.tables import DATABASE, read_table, read_tables


def _load_resolved_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "db_permissions", "db_principals", "db_securables"
    )
    return access.resolve_grants(*tables.values())


def _restore_access_tables(spark: SparkSession, data_dir: str) -> DatabaseAccess:
    requests = read_table(spark, data_dir, "copy_jobs")
    output_dir = new_scratch_path(spark, "restored-access")
    restored = restore_access(requests, read_catalogue(spark, data_dir), output_dir)
    return DatabaseAccess(*map(restored.table, DatabaseAccess._fields))


def user_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each database's user-defined principals, their logins and the SQL to recreate them."""
    return access.get_user_defined_principals(
        *read_tables(spark, data_dir, "db_principals", "servers").values()
    )


def database_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database's owner login, if any, and the SQL to restore ownership."""
    return access.owners(
        *read_tables(spark, data_dir, "db_principals", "servers").values()
    )


def role_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """List direct role memberships by name, with the SQL to recreate them."""
    return access.memberships(read_table(spark, data_dir, "db_principals"))


def permission_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each grant's principal, securable and column IDs to names."""
    return _load_resolved_grants(spark, data_dir).select(
        *DATABASE,
        "principal_name",
        "permission_name",
        "state_desc",
        "securable_class",
        "securable_name",
        "column_name",
    )


def grant_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the SQL to recreate each grant, rejecting grants whose target no longer exists."""
    is_rejected = F.col("statement_text").isNull().alias("is_rejected")
    return _load_resolved_grants(spark, data_dir).select(
        *DATABASE, "grantee_no", "statement_text", is_rejected
    )


def nested_role_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each principal's direct and transitive role memberships."""
    return roles.resolve_nested_memberships(
        read_table(spark, data_dir, "db_principals")
    )


def effective_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user's grants and denies, including those from nested roles and ``public``."""
    tables = read_tables(spark, data_dir, "db_principals", "db_permissions")
    return roles.resolve_effective_permissions(*tables.values())


def permission_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find object grants that exist on only the source or the destination of a copy request."""
    requests = read_table(spark, data_dir, "copy_jobs")
    return find_object_grant_drift(requests, read_catalogue(spark, data_dir))


def grant_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the script that recreates each database's access, with all identifiers escaped."""
    return AccessScripts(read_catalogue(spark, data_dir), escaped=True).texts()


def permission_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each database's access script and return its entry counts by section."""
    output_dir = new_scratch_path(spark, "access-scripts")
    exported = export_access(read_catalogue(spark, data_dir), output_dir)
    sections = ("principal", "membership", "grant", "rejected", "owner")
    return exported.tables()["summary"].select(
        *DATABASE, *(f"{name}_count" for name in sections)
    )


def permission_restore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each destination's access into its copy and return the outcome for each principal."""
    return _restore_access_tables(spark, data_dir).principals


def restored_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each copy's memberships, grants and owner after restoring the destination's access."""
    return union_access_entries(_restore_access_tables(spark, data_dir))
