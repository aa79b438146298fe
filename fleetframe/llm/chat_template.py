"""Chat template rendering and parsing, with role markers and reversible escaping."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetframe.functions.text import concat_text

BEGIN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# Any other role is rendered as [ROLE]role[TEXT]text[/TEXT].
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")

CONTROL_STRINGS = (
    BEGIN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *CUSTOM_ROLE_MARKERS,
)


def _regex_alternation(literals: list[str]) -> str:
    return "|".join(map(re.escape, literals))


_CONTROL_SUFFIX_LOOKAHEAD = (
    rf"(?=\\*+(?:{_regex_alternation([marker[1:] for marker in CONTROL_STRINGS])}))"
)
_OPENING_MARKER_PATTERN = _regex_alternation(
    [opening for opening, _ in ROLE_MARKERS.values()]
)
_CLOSING_MARKER_PATTERN = _regex_alternation(
    [closing for _, closing in ROLE_MARKERS.values()] + [CUSTOM_ROLE_MARKERS[2]]
)
_CUSTOM_ROLE_PATTERN = (
    f"{re.escape(CUSTOM_ROLE_MARKERS[0])}(.*?){re.escape(CUSTOM_ROLE_MARKERS[1])}"
)
_TURN_PATTERN = f"(?s)(?:{_OPENING_MARKER_PATTERN}|{_CUSTOM_ROLE_PATTERN})(.*?)(?:{_CLOSING_MARKER_PATTERN})"


def escape(text: Column) -> Column:
    r"""Escape control strings by inserting a backslash: ``</s>`` becomes ``<\/s>``.

    Text that already looks escaped gets another backslash, so :func:`unescape` is an exact inverse.
    """
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_SUFFIX_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_SUFFIX_LOOKAHEAD}", "$1")


def render_turn(role: Column, text: Column) -> Column:
    """Escape the text and wrap it in the markers for its role."""
    body = escape(text)
    known_role_cases = (
        F.when(role == name, concat_text(opening, body, closing))
        for name, (opening, closing) in ROLE_MARKERS.items()
    )
    role_marker, text_marker, closing = CUSTOM_ROLE_MARKERS
    return F.coalesce(
        *known_role_cases,
        concat_text(role_marker, escape(role), text_marker, body, closing),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of unescaped ``struct(role, text)`` turns."""

    def parse_turn(turn: Column) -> Column:
        known_role_cases = (
            F.when(turn.startswith(markers[0]), name)
            for name, markers in ROLE_MARKERS.items()
        )
        role = F.coalesce(
            *known_role_cases, unescape(F.regexp_extract(turn, _TURN_PATTERN, 1))
        )
        text = unescape(F.regexp_extract(turn, _TURN_PATTERN, 2))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), 0), parse_turn
    )


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text of an array of ``struct(start, length)`` spans."""
    span_texts = F.transform(
        spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
    return F.array_join(span_texts, "")
