"""Templates and builders for the administrative SQL statements used in plans and exports.

Names are interpolated verbatim unless you use :func:`fill_escaped` or :func:`quote_name`, or pass
``escaped=True``. Only those options are safe for untrusted names.
"""

from __future__ import annotations

from collections.abc import Callable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetframe.functions.text import has_text, concat_text

# Statement templates.
CREATE_ROLE = "IF USER_ID('{name}') IS NULL EXEC('CREATE ROLE [{name}]')"
CREATE_USER = (
    "IF USER_ID('{name}') IS NULL EXEC('CREATE USER [{name}] FROM LOGIN [{login}]')"
    " ELSE EXEC('ALTER USER [{name}] WITH LOGIN = [{login}]')"
)
CREATE_USER_WITHOUT_LOGIN = (
    "IF USER_ID('{name}') IS NULL EXEC('CREATE USER [{name}] WITHOUT LOGIN')"
    " ELSE EXEC('/*MAPPED LOGIN IS EMPTY*/')"
)
ADD_MEMBER = "EXEC sp_addrolemember '{role}','{member}';"
GRANT = "{state} {permission}{target} TO [{grantee}]{option}"
GRANT_TARGET = " ON {securable_class}::{securable}{column}"
CHANGE_OWNER = "ALTER AUTHORIZATION ON DATABASE::[{database}] TO [{login}]"
RESTORE_DATABASE = "RESTORE DATABASE [{database}] FROM DISK = '{path}' WITH STATS = 10"
BACKUP_DATABASE = "BACKUP DATABASE [{database}] TO DISK = '{path}' WITH STATS = 10"
KILL_SESSION = "KILL {session}"
MOVE_FILE = "MOVE '{name}' TO '{path}'"
SHRINK_LOG = "DBCC SHRINKFILE([{name}],1)"
SHRINK_ROWS = (
    "DBCC SHRINKFILE([{name}],1,NOTRUNCATE);DBCC SHRINKFILE([{name}],1,TRUNCATEONLY);"
)


def fill(wording: str, **fields: Column) -> Column:
    """Render a template, replacing each ``{field}`` with its column; null if any field is null."""
    parts: list[Column | str] = []
    for literal, field, _, _ in Formatter().parse(wording):
        parts += [literal, fields[field]] if field else [literal]
    return concat_text(*parts)


def fill_escaped(wording: str, **fields: Column) -> Column:
    """Render a template like :func:`fill`, escaping each field's closing delimiters by doubling.

    A bracketed identifier inside a string literal has both ``]`` and ``'`` escaped.
    """
    parts: list[Column | str] = []
    prefix = ""
    for literal, field, _, _ in Formatter().parse(wording):
        parts.append(literal)
        prefix += literal
        if field:
            needs_escape = {
                "]": prefix.count("[") > prefix.count("]"),
                "'": prefix.count("'") % 2,
            }
            value = fields[field]
            for delimiter in filter(needs_escape.get, needs_escape):
                value = F.replace(value, F.lit(delimiter), F.lit(delimiter * 2))
            parts.append(value)
    return concat_text(*parts)


def get_template_renderer(escaped: bool) -> Callable[..., Column]:
    return fill_escaped if escaped else fill


def quote_name(name: Column) -> Column:
    """Quote an identifier in square brackets, escaping ``]`` as ``]]``."""
    return concat_text("[", F.replace(name, F.lit("]"), F.lit("]]")), "]")


def principal_statement(
    name: Column, type_desc: Column, login: Column, escaped: bool = False
) -> Column:
    """Build the statement that creates a role or user, or remaps an existing user to its login."""
    render = get_template_renderer(escaped)
    return (
        F.when(type_desc == "DATABASE_ROLE", render(CREATE_ROLE, name=name))
        .when(login.isNotNull(), render(CREATE_USER, name=name, login=login))
        .otherwise(render(CREATE_USER_WITHOUT_LOGIN, name=name))
    )


def grant_statement(
    state: Column,
    permission: Column,
    securable_class: Column,
    securable: Column,
    column: Column,
    grantee: Column,
    escaped: bool = False,
) -> Column:
    """Build a GRANT, DENY or REVOKE on a pre-quoted securable; null if the securable is unknown."""
    has_grant_option = state == "GRANT_WITH_GRANT_OPTION"
    column_list = concat_text("(", quote_name(column) if escaped else column, ")")
    target = fill(
        GRANT_TARGET,
        securable_class=securable_class,
        securable=securable,
        column=F.when(has_text(column), column_list).otherwise(""),
    )
    return get_template_renderer(escaped)(
        GRANT,
        state=F.when(has_grant_option, "GRANT").otherwise(state),
        permission=permission,
        target=F.when(securable_class == "DATABASE", "").otherwise(target),
        grantee=grantee,
        option=F.when(has_grant_option, " WITH GRANT OPTION").otherwise(""),
    )


def shrink_statement(name: Column, type_desc: Column) -> Column:
    """Build the statement that reclaims a file's free space; null if its type cannot be shrunk."""
    return F.when(type_desc == "LOG", fill(SHRINK_LOG, name=name)).when(
        type_desc == "ROWS", fill(SHRINK_ROWS, name=name)
    )
