"""SQL statement normalization: mask literals and standardize case and whitespace."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetframe.functions.text import ColumnOrName

# All quantifiers are possessive, so long statements cannot overflow the regex engine's stack.
# An escaped (doubled) quote is matched as the end of one string literal and the start of the next.
_STRING_LITERAL_PATTERN = r"(?:'[^']*+'?+)++"
_NUMBER_OR_PARAMETER_PATTERN = r"(?<![a-z0-9_@])(?:[0-9]++(?![a-z_@])|@[a-z0-9_@]*+)"
_WHITESPACE_PATTERN = r"[ \t\r\n]++"
_PLACEHOLDER_LIST_PATTERN = r"\?(?: ?+, ?+\?)++"


def normalize_statement(statement: ColumnOrName) -> Column:
    """Lowercase a statement and replace each string, number, parameter or list of them with ``?``.

    ``SELECT * FROM t WHERE id IN (1, 2) AND name = @p0;`` normalizes to
    ``select * from t where id in (?) and name = ?``. SQL comments get no special handling.
    """
    masked = F.regexp_replace(statement, _STRING_LITERAL_PATTERN, "?")
    lowercased = F.translate(masked, string.ascii_uppercase, string.ascii_lowercase)
    normalized = F.regexp_replace(
        F.regexp_replace(lowercased, _NUMBER_OR_PARAMETER_PATTERN, "?"),
        _WHITESPACE_PATTERN,
        " ",
    )
    return F.regexp_replace(
        F.btrim(normalized, F.lit(" ;")), _PLACEHOLDER_LIST_PATTERN, "?"
    )
