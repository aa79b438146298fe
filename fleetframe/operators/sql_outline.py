"""Lexical helpers that separate top-level SQL from comments, quoted text and parentheses.

This module does not parse SQL grammar. An *outline* is a same-length copy of the SQL with everything
but the top-level tokens masked, so a regex can match those tokens without matching nested content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from enum import Enum, auto

from fleetframe.errors import FleetError

# An unquoted or backtick-quoted identifier, as it appears in an outline.
IDENTIFIER = r"(?:\w++|`++)"

_COMMENT_OR_QUOTE_START = re.compile(r"""--|/\*|\b[rR]['"]|['"`]""")
_BLOCK_COMMENT_DELIMITER = re.compile(r"/\*|\*/")
# As in Spark, a trailing backslash continues a line comment onto the next line.
_LINE_COMMENT = re.compile(r"--(?:\\\n|[^\r\n])*+")
_QUOTED = re.compile(
    r"""[rR]'[^']*'|[rR]"[^"]*"|'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*`""",
    re.DOTALL,
)
_HINT_PREFIX = "/*+"


class _TokenKind(Enum):
    CODE = auto()
    QUOTED = auto()
    COMMENT = auto()


def split_script(script: str) -> list[str]:
    """Split a script into statements, ignoring semicolons in quotes and comments.

    Block comments can be nested. An unclosed comment, quote or parenthesis rejects the entire
    script, because the intended statement boundaries cannot be determined.
    """
    return [
        statement
        for statement in split_top_level(script, ";")
        if mask_nested_sql(statement).strip()
    ]


def split_top_level(text: str, separator: str) -> list[str]:
    """Split ``text`` on top-level occurrences of ``separator``."""
    offsets = [
        match.start()
        for match in re.finditer(re.escape(separator), mask_nested_sql(text))
    ]
    return [
        text[offset + 1 : end]
        for offset, end in zip([-1, *offsets], [*offsets, len(text)])
    ]


def match_outline(pattern: re.Pattern, text: str) -> dict[str, str]:
    """Match ``pattern`` against the full outline and return each named group's original text."""
    match = pattern.fullmatch(mask_nested_sql(text))
    matched_groups = (
        [name for name, value in match.groupdict().items() if value is not None]
        if match
        else []
    )
    return {name: text[slice(*match.span(name))] for name in matched_groups}


def strip_comments(text: str) -> str:
    """Replace each comment with a space, preserving optimizer hints."""
    return "".join(
        (
            " "
            if kind is _TokenKind.COMMENT and not token.startswith(_HINT_PREFIX)
            else token
        )
        for kind, token in _tokenize(text)
    )


def mask_nested_sql(text: str) -> str:
    """Mask comments, quoted text and parenthesized content, preserving character offsets.

    Comments are masked with spaces, quoted text with its quote character, and the content of
    parentheses with ``_``.
    """
    code = "".join(
        (
            token
            if kind is _TokenKind.CODE
            else (token[-1] if kind is _TokenKind.QUOTED else " ") * len(token)
        )
        for kind, token in _tokenize(text)
    )
    segments, depth = [], 0
    for segment in re.split(r"([()])", code):
        depth -= segment == ")"
        if depth < 0:
            break
        segments.append("_" * len(segment) if depth else segment)
        depth += segment == "("
    if depth:
        raise FleetError("UNBALANCED_BRACKETS")
    return "".join(segments)


def _tokenize(text: str) -> Iterator[tuple[_TokenKind, str]]:
    end = 0
    while opening := _COMMENT_OR_QUOTE_START.search(text, end):
        start = opening.start()
        yield _TokenKind.CODE, text[end:start]
        if opening[0] == "/*":
            kind = _TokenKind.COMMENT
            end = _find_comment_end(text, start)
        elif opening[0] == "--":
            kind = _TokenKind.COMMENT
            end = _LINE_COMMENT.match(text, start).end()
        elif quoted := _QUOTED.match(text, start):
            kind, end = _TokenKind.QUOTED, quoted.end()
        else:
            raise FleetError("UNCLOSED_QUOTE", _place(text, start))
        yield kind, text[start:end]
    yield _TokenKind.CODE, text[end:]


def _find_comment_end(text: str, start: int) -> int:
    depth = 0
    for delimiter in _BLOCK_COMMENT_DELIMITER.finditer(text, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    raise FleetError("UNCLOSED_COMMENT", _place(text, start))


def _place(text: str, position: int) -> str:
    line_number = text.count("\n", 0, position) + 1
    return f"opened in line {line_number}"
