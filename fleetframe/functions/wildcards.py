"""Shell-style wildcard matching, with patterns passed as Python strings or stored in a column.

Patterns are case-insensitive and must match the entire string. ``*`` matches any sequence of
characters, ``?`` matches one character and ``[set]`` is a character class that may include ranges
such as ``E-G``. Everything else is literal, including backslashes and a ``[`` that does not open a
class. A reversed range matches nothing.

Each segment between two ``*`` wildcards is translated to an atomic regex group, so patterns with
many wildcards cannot cause catastrophic backtracking.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetframe.functions.text import (
    ColumnOrName,
    as_column,
    drop_null_elements,
    is_true,
    concat_text,
)

_TOKEN_PATTERN = r"(?s)\[[^\]]+\]|."
_SET_MEMBER_PATTERN = r"(?s).-.|."
_PUNCTUATION_PATTERN = r"[ -/:-@\[-`{-~]"

_OPEN, _STAR, _CLOSE = "^(?>", ")(?>.*?", "(?!.))"
_NEVER_MATCH_PATTERN = "(?!)"
_FLAGS = "(?siu)"


def wildcard_regex(patterns: Iterable[str | None]) -> str:
    """Build a regex that matches any of the patterns and is valid in both Spark and Python."""

    def translate_char_class(members: str) -> str:
        ranges = [
            f"[{re.escape(member[0])}-{re.escape(member[-1])}]"
            for member in re.findall(_SET_MEMBER_PATTERN, members)
            if member[0] <= member[-1]
        ]
        return "(?:" + "|".join([*ranges, _NEVER_MATCH_PATTERN]) + ")"

    def translate_token(token: str) -> str:
        if len(token) > 1:
            return translate_char_class(token[1:-1])
        return {"*": _STAR, "?": "."}.get(token) or re.escape(token)

    alternatives = [
        _OPEN
        + "".join(map(translate_token, re.findall(_TOKEN_PATTERN, pattern)))
        + _CLOSE
        for pattern in patterns
        if pattern is not None
    ]
    return _FLAGS + "|".join(alternatives or [_NEVER_MATCH_PATTERN])


def wildcard_regex_column(patterns: ColumnOrName) -> Column:
    """Build the equivalent of :func:`wildcard_regex` from an array column of patterns.

    Compute it once per array, before any join that fans out the row.
    """

    def escape(character: Column) -> Column:
        return F.regexp_replace(character, _PUNCTUATION_PATTERN, r"\\$0")

    def translate_range(member: Column) -> Column:
        low = F.substring(member, 1, 1)
        high = F.substring(member, -1, 1)
        return F.when(
            low <= high, concat_text("[", escape(low), "-", escape(high), "]")
        )

    def translate_token(token: Column) -> Column:
        members = F.regexp_extract_all(
            F.substring(token, 2, F.length(token) - 2), F.lit(_SET_MEMBER_PATTERN), 0
        )
        char_class = F.concat_ws(
            "|", F.transform(members, translate_range), F.lit(_NEVER_MATCH_PATTERN)
        )
        return (
            F.when(token == "*", _STAR)
            .when(token == "?", ".")
            .when(F.length(token) > 1, concat_text("(?:", char_class, ")"))
            .otherwise(escape(token))
        )

    def translate_pattern(pattern: Column) -> Column:
        tokens = F.regexp_extract_all(pattern, F.lit(_TOKEN_PATTERN), 0)
        return concat_text(
            _OPEN, F.array_join(F.transform(tokens, translate_token), ""), _CLOSE
        )

    alternatives = F.transform(drop_null_elements(patterns), translate_pattern)
    return concat_text(
        _FLAGS, F.concat_ws("|", alternatives, F.lit(_NEVER_MATCH_PATTERN))
    )


def extract_literal_parts(pattern: ColumnOrName) -> Column:
    """Split a pattern into the literal segments between wildcards. Every match contains them all.

    The first segment is the literal prefix, which is empty if the pattern starts with a wildcard.
    """
    return F.split(pattern, r"\[[^\]]+\]|[*?]")


def matches_regex(text: ColumnOrName, regex: ColumnOrName) -> Column:
    """Check whether the text matches a translated wildcard regex; false if either is null."""
    # Unlike regexp_like, regexp_instr recompiles only when the pattern changes between rows.
    return is_true(F.regexp_instr(text, regex) > 0)


def matches_any(text: ColumnOrName, patterns: Iterable[str | None]) -> Column:
    """Check whether the text matches any wildcard pattern; always true if none are given."""
    patterns = list(patterns)
    return as_column(text).rlike(wildcard_regex(patterns)) if patterns else F.lit(True)
