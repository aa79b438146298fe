"""Resolve memberships and permissions inherited through nested roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.operators.access import PRINCIPAL_KEY, alias_principals
from fleetframe.operators.joins import skew_join
from fleetframe.operators.reachability import compute_transitive_closure
from fleetframe.sources.tables import DATABASE

ROLE_TYPES = ("DATABASE_ROLE", "APPLICATION_ROLE")
PUBLIC_ROLE = "public"
PERMISSION_KEY = ("class_desc", "major_no", "minor_no", "permission_name")
EFFECTIVE_STATES = ("GRANT", "GRANT_WITH_GRANT_OPTION", "DENY")

_EDGE_COLUMNS = {"source": "member_no", "target": "role_no"}
_GRANTEE_KEY = (*DATABASE, "grantee_no")


def _membership_closure(principals: DataFrame) -> DataFrame:
    """Return the transitive closure of ``member_of``. A ``target`` may not match any principal."""
    edges = principals.select(
        *DATABASE,
        F.col("principal_no").alias("source"),
        F.explode("member_of").alias("target"),
    )
    return compute_transitive_closure(edges, DATABASE)


def resolve_nested_memberships(principals: DataFrame) -> DataFrame:
    """Return each principal's direct and inherited roles, with the shortest path's ``hops``."""
    memberships = _membership_closure(principals).withColumnsRenamed(_EDGE_COLUMNS)
    for prefix in ("member", "role"):
        memberships = skew_join(
            memberships,
            alias_principals(principals, prefix),
            [*DATABASE, f"{prefix}_no"],
        )
    return memberships.select(
        *DATABASE, "member_no", "role_no", "member_name", "role_name", "hops"
    )


def resolve_effective_permissions(
    principals: DataFrame, permissions: DataFrame
) -> DataFrame:
    """Return ``is_allowed`` and the number of contributing grantees per user and permission.

    A user has its own permissions, those of the public role, and those of every role that either
    belongs to. A single DENY among them overrides all grants.
    """
    users = principals.where(~F.col("type_desc").isin(*ROLE_TYPES)).select(
        *PRINCIPAL_KEY
    )
    public_roles = alias_principals(
        principals.where(F.lower("principal_name") == PUBLIC_ROLE), "everyone"
    )
    base_grantees = _explode_grantees(
        skew_join(users, public_roles, DATABASE, "left"), "principal_no", "everyone_no"
    )
    memberships = _membership_closure(principals).withColumnRenamed(
        "source", "grantee_no"
    )
    grantees_with_roles = skew_join(base_grantees, memberships, _GRANTEE_KEY, "left")
    user_grantees = _explode_grantees(
        grantees_with_roles, "grantee_no", "target"
    ).distinct()

    active_permissions = permissions.where(F.col("state_desc").isin(*EFFECTIVE_STATES))
    grantee_permissions = (
        skew_join(
            active_permissions,
            alias_principals(principals, "grantee"),
            _GRANTEE_KEY,
            "left_semi",
        )
        .groupBy(*_GRANTEE_KEY, *PERMISSION_KEY)
        .agg(F.every(F.col("state_desc") != "DENY").alias("is_allowed"))
    )
    return (
        skew_join(user_grantees, grantee_permissions, _GRANTEE_KEY)
        .groupBy(*PRINCIPAL_KEY, *PERMISSION_KEY)
        .agg(
            F.every("is_allowed").alias("is_allowed"),
            F.count("*").alias("holder_count"),
        )
    )


def _explode_grantees(users: DataFrame, *grantee_cols: str) -> DataFrame:
    """Return one row per user and non-null value in ``grantee_cols``, as ``grantee_no``."""
    grantee_ids = F.array_compact(F.array(*grantee_cols))
    return users.select(*PRINCIPAL_KEY, F.explode(grantee_ids).alias("grantee_no"))
