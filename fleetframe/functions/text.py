"""Helpers for strings, arrays and column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

CRLF = "\r\n"
WHITESPACE = " \t\r\n"

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, handling any dots or backticks in it."""
    return "`" + name.replace("`", "``") + "`"


def exact_column(name: str) -> Column:
    """Reference a column by its literal name. Use for names from user-supplied queries."""
    return F.col(quote_identifier(name))


def is_in_values(expression: str, values: Iterable[int | str]) -> Column:
    """Build an IN predicate on a SQL expression. Faster to build than ``isin`` for many values."""
    literals = (
        f"X'{v.encode().hex()}'::string" if isinstance(v, str) else f"{v}L"
        for v in values
    )
    in_list = ", ".join(literals)
    return F.expr(f"({expression}) IN ({in_list})") if in_list else F.lit(False)


def percent_decode(text: ColumnOrName) -> Column:
    """Decode ``%XX`` escapes in a path, returning it unchanged if the encoding is invalid."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def or_zero(number: ColumnOrName) -> Column:
    return F.coalesce(number, F.lit(0))


def is_true(flag: ColumnOrName) -> Column:
    """Return the flag, treating null as false."""
    return F.coalesce(flag, F.lit(False))


def has_text(text: ColumnOrName) -> Column:
    """Check that the string is neither null nor empty. Never returns null."""
    return null_to_empty(text) != ""


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals; null if any column is null."""
    return F.concat(*(F.lit(part) if isinstance(part, str) else part for part in parts))


def drop_null_elements(array: ColumnOrName) -> Column:
    """Remove null elements from an array, treating a null array as empty."""
    return F.coalesce(F.array_compact(array), F.array())


def first_element(array: ColumnOrName) -> Column:
    """Return the first element of an array, or null if it is empty."""
    return F.get(array, 0)


def collect_ordered_texts(position: ColumnOrName, text: Column) -> Column:
    """Aggregate a group's non-null strings into an array ordered by ``position``."""
    entry = F.when(text.isNotNull(), F.struct(position, text.alias("text")))
    return F.sort_array(F.collect_list(entry))["text"]
