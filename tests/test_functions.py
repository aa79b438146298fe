"""Tests for wildcard, version, timestamp and log level helpers."""

import itertools
import re
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetframe.errors import FleetError
from fleetframe.functions import times
from fleetframe.functions.log_levels import levels_up_to
from fleetframe.functions.versions import version_number
from fleetframe.functions.wildcards import (
    matches_any,
    matches_regex,
    wildcard_regex,
    wildcard_regex_column,
)
from tests.comparison import rows


def reference_wildcard_match(pattern: str, text: str) -> bool:
    """Match text against a wildcard pattern using brute-force backtracking."""
    if not pattern:
        return not text
    if pattern[0] == "*":
        return any(
            reference_wildcard_match(pattern[1:], text[offset:])
            for offset in range(len(text) + 1)
        )
    if not text:
        return False
    class_end = pattern.find("]")
    if pattern[0] == "[" and class_end > 1:
        members, ranges = pattern[1:class_end], []
        while members:
            width = 3 if members[1:2] == "-" and len(members) > 2 else 1
            ranges.append((members[0], members[width - 1]))
            members = members[width:]
        case_variants = (text[0].lower(), text[0].upper())
        in_class = any(
            low <= char <= high for low, high in ranges for char in case_variants
        )
        return in_class and reference_wildcard_match(pattern[class_end + 1 :], text[1:])
    char_matches = pattern[0] == "?" or pattern[0].lower() == text[0].lower()
    return char_matches and reference_wildcard_match(pattern[1:], text[1:])


@given(st.text("aC*?[]-^\\.é", max_size=7), st.text("AbcÉ[]-^\\.\n", max_size=4))
def test_wildcard_regex_matches_reference(pattern, text):
    assert bool(re.match(wildcard_regex([pattern]), text)) == reference_wildcard_match(
        pattern, text
    )


def test_wildcard_regex_column_matches_reference(table):
    tokens = ["", *"aÉ*?[]\\.", "[a-c]", "[c-a]", "[^a]", "[a&&\\-]", "[]"]
    patterns = {"".join(parts) for parts in itertools.product(tokens, repeat=2)}
    texts = {
        "".join(parts) for parts in itertools.product(["", *"ABé^\\[]-\n😀"], repeat=2)
    }
    pairs = table("pattern string, text string", *itertools.product(patterns, texts))

    matched_df = pairs.where(
        matches_regex("text", wildcard_regex_column(F.array("pattern")))
    )

    expected = [
        pair
        for pair in itertools.product(patterns, texts)
        if reference_wildcard_match(*pair)
    ]
    assert rows(matched_df) == sorted(expected)


@pytest.mark.parametrize(
    "patterns, kept",
    [
        ([], ["a\\b", "a_b", "axb"]),
        ([None], []),
        (["A_B", "?\\*"], ["a\\b", "a_b"]),
        (["a"], []),
    ],
)
def test_matches_any_filters_by_pattern_list(table, patterns, kept):
    texts = table("text string", ("a_b",), ("axb",), ("a\\b",))
    assert rows(texts.where(matches_any("text", patterns))) == list(zip(kept))


def test_repeated_wildcards_avoid_catastrophic_backtracking(table):
    texts = table("text string", ("a" * 2000,))
    assert texts.where(matches_any("text", ["*a" * 30 + "b"])).isEmpty()


def test_version_numbers(table):
    expected = {
        "10.20.1111": "10.201111",
        "12..5": "12",
        "13.0.7-x": "13.000007",
        "9.0.12345": "9.012345",
    }
    versions = table("version string", *zip(expected), ("v13",), (None,))
    actual = dict(versions.select("version", version_number("version")).collect())
    assert actual == {"v13": None, None: None} | {
        v: Decimal(n) for v, n in expected.items()
    }


def test_time_functions_ignore_session_dst_transition(table):
    dst_gap_time = datetime(2025, 3, 9, 2, 59, 59, 900_000)
    result = table("at timestamp_ntz", (dst_gap_time,)).select(
        times.format_timestamp("at"),
        times.hour_start("at"),
        times.seconds_between(times.moment(datetime(2025, 3, 9)), "at"),
    )
    assert rows(result) == [("2025-03-09 02:59:59", datetime(2025, 3, 9, 2), 10_799)]


def test_log_level_thresholds():
    assert levels_up_to("detailed") == ("PROGRESS", "DETAILED")
    with pytest.raises(FleetError, match="INVALID_LOG_LEVEL"):
        levels_up_to("TRACE")
