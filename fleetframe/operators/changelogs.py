"""Parse Markdown changelogs into tables. Each row is parsed independently, avoiding a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.text import first_element

# Patterns for the "Keep a Changelog" format.
RELEASE_HEADING_PATTERN = (
    r"## \[?([0-9]+\.[0-9]+\.[0-9]+)\]? - ([0-9]{4}-[0-9]{2}-[0-9]{2})"
)
GROUP_HEADING_PATTERN = r"(?i)^### (Added|Changed|Deprecated|Removed|Fixed|Security)"
COMPONENT_PATTERN = r"^- \(([^)]+)\)"
LINK_LINE_PATTERN = r"^\[[^\]]+\]:"

_LINE_BREAK_PATTERN = r"\r\n|\n|\r"


def get_changelog_documents(file_observations: DataFrame) -> DataFrame:
    """Filter file observations to changelogs, with their content as ``text``."""
    changelogs = file_observations.where(F.lower("file_path").endswith("changelog.md"))
    return changelogs.withColumnRenamed("file_text", "text")


def list_releases(documents: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``release_no`` (document order), ``version`` and ``release_date`` per release."""
    headings = F.filter(
        F.split("text", _LINE_BREAK_PATTERN),
        lambda line: line.rlike(RELEASE_HEADING_PATTERN),
    )
    release_date = F.regexp_extract("heading", RELEASE_HEADING_PATTERN, 2).try_cast(
        "date"
    )
    return documents.select(
        *key, F.posexplode(headings).alias("index", "heading")
    ).select(
        *key,
        (F.col("index") + 1).alias("release_no"),
        F.regexp_extract("heading", RELEASE_HEADING_PATTERN, 1).alias("version"),
        F.when(F.year(release_date) > 0, release_date).alias("release_date"),
    )


def list_changes(documents: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per change line, with its ``version``, ``change_group`` and ``component``.

    ``is_default`` marks the changes of the first release in the document.
    """
    document_lines = documents.select(
        *key, F.split("text", _LINE_BREAK_PATTERN).alias("lines")
    )
    releases = (
        document_lines.select(
            *key,
            F.posexplode(_split_sections(_is_release_heading)).alias(
                "release_no", "section"
            ),
        )
        .where(F.col("release_no") > 0)
        .select(
            *key,
            (F.col("release_no") == 1).alias("is_default"),
            F.regexp_extract(
                first_element("section.lines"), RELEASE_HEADING_PATTERN, 1
            ).alias("version"),
            (F.col("section.offset") + 1).alias("offset"),
            F.slice("section.lines", 2, F.size("section.lines")).alias("lines"),
        )
    )
    sections = _split_sections(lambda line: line.rlike(GROUP_HEADING_PATTERN))
    change_groups = releases.withColumn("section", F.explode(sections)).withColumn(
        "change_group",
        F.regexp_extract(first_element("section.lines"), GROUP_HEADING_PATTERN, 1),
    )
    message = F.col("message")
    return (
        change_groups.select(
            "*", F.posexplode("section.lines").alias("index", "message")
        )
        .where(
            (message != "")
            & ~message.rlike(LINK_LINE_PATTERN)
            & ~message.rlike(GROUP_HEADING_PATTERN)
        )
        .select(
            *key,
            (F.col("offset") + F.col("section.offset") + F.col("index") + 1).alias(
                "line_no"
            ),
            "version",
            "change_group",
            F.regexp_extract(message, COMPONENT_PATTERN, 1).alias("component"),
            message,
            "is_default",
        )
    )


def filter_changes_by_release(
    changes: DataFrame, version: str | None = None
) -> DataFrame:
    """Return the changes for ``version``, defaulting to each document's first release."""
    return changes.where(
        F.col("version") == version if version else F.col("is_default")
    )


def _is_release_heading(line: Column) -> Column:
    return line.rlike(RELEASE_HEADING_PATTERN) & ~line.rlike(LINK_LINE_PATTERN)


def _split_sections(is_heading: Callable[[Column], Column]) -> Column:
    """Split ``lines`` before each heading into ``(offset, lines)``. The first has no heading."""
    positions = F.transform(
        "lines", lambda line, index: F.when(is_heading(line), index)
    )
    boundaries = F.array_compact(positions)
    return F.zip_with(
        F.concat(F.array(F.lit(0)), boundaries),
        F.concat(boundaries, F.array(F.size("lines"))),
        lambda start, end: F.struct(
            start.alias("offset"),
            F.slice("lines", start + 1, end - start).alias("lines"),
        ),
    )
