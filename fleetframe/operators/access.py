"""Database access control: principals, role memberships, grants and owners."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions import statements
from fleetframe.functions.statements import get_template_renderer, quote_name
from fleetframe.functions.text import has_text, concat_text
from fleetframe.operators.joins import skew_join
from fleetframe.sources.tables import DATABASE

# Lowercase names of the built-in principals, and the name prefix of server-generated ones.
SYSTEM_PRINCIPAL_NAMES = ("dbo", "guest", "sys", "information_schema", "public")
GENERATED_PREFIX = "##"
OWNER_NAME = "dbo"

PRINCIPAL_KEY = (*DATABASE, "principal_no")
SECURABLE_KEY = (*DATABASE, "class_desc", "major_no")
OBJECT_CLASS = "OBJECT_OR_COLUMN"


@dataclass(frozen=True)
class AccessCatalogue:
    """The catalogue tables that record access, keyed by database-local IDs."""

    principals: DataFrame
    permissions: DataFrame
    securables: DataFrame
    servers: DataFrame


def has_system_name() -> Column:
    return F.lower("principal_name").isin(*SYSTEM_PRINCIPAL_NAMES)


def is_owner() -> Column:
    return F.lower("principal_name") == OWNER_NAME


def is_user_defined_principal() -> Column:
    """Return true for user-defined principals, which must be recreated after a restore."""
    is_generated = F.col("principal_name").startswith(GENERATED_PREFIX)
    return ~(F.col("is_fixed_role") | has_system_name() | is_generated)


def logins_by_sid(servers: DataFrame) -> DataFrame:
    """Return one ``login_name`` per server and ``sid``, taking the minimum if there are several."""
    return (
        servers.select("server_id", F.inline("logins"))
        .where(F.col("sid").isNotNull() & has_text("login_name"))
        .groupBy("server_id", "sid")
        .agg(F.min("login_name").alias("login_name"))
    )


def with_logins(principals: DataFrame, servers: DataFrame) -> DataFrame:
    """Add each principal's ``login_name``, looked up by server and ``sid`` (null if unmatched)."""
    return skew_join(principals, logins_by_sid(servers), ["server_id", "sid"], "left")


def get_user_defined_principals(principals: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the user-defined users and roles, with ``login_name`` and ``statement_text``."""
    return build_principal_statements(with_logins(principals, servers))


def build_principal_statements(
    principals: DataFrame, escaped: bool = False
) -> DataFrame:
    """Like :func:`get_user_defined_principals`, for principals that already have ``login_name``."""
    statement = statements.principal_statement(
        F.col("principal_name"), F.col("type_desc"), F.col("login_name"), escaped
    )
    return principals.where(is_user_defined_principal()).select(
        *PRINCIPAL_KEY,
        "principal_name",
        "type_desc",
        "login_name",
        statement.alias("statement_text"),
    )


def owners(principals: DataFrame, servers: DataFrame) -> DataFrame:
    """Return each database's ``owner_login`` (the dbo login, if any) and ``statement_text``."""
    owner_columns = (
        F.when(is_owner(), F.col(name)).alias(name)
        for name in ("principal_name", "sid")
    )
    candidates = principals.select(*DATABASE, *owner_columns).distinct()
    return build_owner_statements(with_logins(candidates, servers))


def build_owner_statements(principals: DataFrame, escaped: bool = False) -> DataFrame:
    """Like :func:`owners`, for principals that already have ``login_name``."""
    owner_login = F.min(F.when(is_owner(), F.col("login_name"))).alias("owner_login")
    template_args = {"database": F.col("db_name"), "login": F.col("owner_login")}
    statement = get_template_renderer(escaped)(statements.CHANGE_OWNER, **template_args)
    return (
        principals.groupBy(*DATABASE)
        .agg(owner_login)
        .withColumn("statement_text", statement)
    )


def alias_principals(principals: DataFrame, prefix: str) -> DataFrame:
    """Select the database key and the principal as ``<prefix>_no`` and ``<prefix>_name``."""
    return principals.select(
        *DATABASE,
        F.col("principal_no").alias(f"{prefix}_no"),
        F.col("principal_name").alias(f"{prefix}_name"),
    )


def get_direct_memberships(members: DataFrame, principals: DataFrame) -> DataFrame:
    """Return one row per ``member_of`` entry in ``members`` that matches an existing principal."""
    member_roles = members.select(
        *DATABASE,
        F.col("principal_no").alias("member_no"),
        F.col("principal_name").alias("member_name"),
        F.explode("member_of").alias("role_no"),
    )
    return skew_join(
        member_roles, alias_principals(principals, "role"), [*DATABASE, "role_no"]
    )


def memberships(principals: DataFrame, escaped: bool = False) -> DataFrame:
    """Return the direct memberships of non-system principals by name, with ``statement_text``."""
    template_args = {"role": F.col("role_name"), "member": F.col("member_name")}
    statement = get_template_renderer(escaped)(statements.ADD_MEMBER, **template_args)
    return get_direct_memberships(
        principals.where(~has_system_name()), principals
    ).select(*DATABASE, "role_name", "member_name", statement.alias("statement_text"))


def principal_class() -> Column:
    """Return the securable class to use when a principal is the target of a grant."""
    return (
        F.when(F.col("type_desc") == "DATABASE_ROLE", "ROLE")
        .when(F.col("type_desc") == "APPLICATION_ROLE", "APPLICATION ROLE")
        .otherwise("USER")
    )


def _securable_class() -> Column:
    class_desc = F.col("class_desc")
    class_keyword = F.replace(class_desc, F.lit("_"), F.lit(" "))
    return F.when(class_desc == OBJECT_CLASS, "OBJECT").when(
        class_desc != "DATABASE_PRINCIPAL", class_keyword
    )


def with_securable_names(securables: DataFrame) -> DataFrame:
    """Return securables with the ``securable_class`` and quoted ``securable_name`` for grants."""
    is_object = F.col("class_desc") == OBJECT_CLASS
    quoted_name = quote_name(F.col("securable_name"))
    qualified_name = concat_text(quote_name(F.col("schema_name")), ".", quoted_name)
    return securables.where(
        ~F.col("class_desc").isin("DATABASE", "DATABASE_PRINCIPAL")
    ).select(
        *SECURABLE_KEY,
        _securable_class().alias("securable_class"),
        F.when(is_object, qualified_name)
        .otherwise(quoted_name)
        .alias("securable_name"),
        F.when(is_object, F.col("column_names")).alias("column_names"),
    )


def resolve_grants(
    permissions: DataFrame,
    principals: DataFrame,
    securables: DataFrame,
    escaped: bool = False,
) -> DataFrame:
    """Resolve IDs to names in grants to user-defined principals, and add ``statement_text``.

    If the securable no longer exists, ``securable_name`` and the statement are null.
    """
    grantees = alias_principals(
        principals.where(is_user_defined_principal()), "grantee"
    )
    principal_targets = principals.select(
        *DATABASE,
        F.lit("DATABASE_PRINCIPAL").alias("class_desc"),
        F.col("principal_no").alias("major_no"),
        principal_class().alias("securable_class"),
        quote_name(F.col("principal_name")).alias("securable_name"),
    )
    targets = with_securable_names(securables).unionByName(
        principal_targets, allowMissingColumns=True
    )
    grants = skew_join(permissions, grantees, [*DATABASE, "grantee_no"])

    database_name = F.when(
        F.col("class_desc") == "DATABASE", quote_name(F.col("db_name"))
    )
    column_name = F.when(
        F.col("minor_no") > 0, F.get("column_names", F.col("minor_no") - 1)
    )
    resolved_grants = skew_join(grants, targets, SECURABLE_KEY, "left").select(
        *permissions.columns,
        F.col("grantee_name").alias("principal_name"),
        F.coalesce("securable_class", _securable_class()).alias("securable_class"),
        F.coalesce(database_name, "securable_name").alias("securable_name"),
        column_name.alias("column_name"),
    )
    statement = statements.grant_statement(
        state=F.col("state_desc"),
        permission=F.col("permission_name"),
        securable_class=F.col("securable_class"),
        securable=F.col("securable_name"),
        column=F.col("column_name"),
        grantee=F.col("principal_name"),
        escaped=escaped,
    )
    return resolved_grants.withColumn("statement_text", statement)
