"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re

import pytest

from fleetframe.plans import get_all_queries
from tests.comparison import get_physical_plan


@pytest.fixture
def plan_of(spark, configure, awkward_dir):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_physical_plan(get_all_queries()[name](spark, awkward_dir))


@pytest.mark.parametrize(
    "name",
    [
        "version_columns",
        "property_grid",
        "property_pivot",
        "instance_search_job",
        "wildcard_filter",
        "release_index",
        "changelog_entries",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|InArrow", plan_of(name))


@pytest.mark.parametrize(
    "name, wide_column",
    [
        ("sql_query", "sql_text"),
        ("source_fallback", "file_text"),
        ("backup_freshness", "logins"),
        ("log_retain_flush", "error_chain"),
        ("biggest_first_place", "file_map"),
    ],
)
def test_unused_wide_columns_are_pruned(plan_of, name, wide_column):
    read_schemas = re.findall("ReadSchema: (.*)", plan_of(name))
    assert read_schemas and not any(wide_column in schema for schema in read_schemas)


@pytest.mark.parametrize(
    "name, condition",
    [
        ("sql_query", "GreaterThan(session_no,50)"),
        ("delivery_acks", "IsNotNull(batch_no)"),
        ("volume_eligibility", "EqualTo(drive_type,3)"),
        ("metric_anomalies", "LessThan(polled_at,2025-03-08T00:00)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, condition):
    assert any(
        condition in pushed
        for pushed in re.findall("PushedFilters: (.*)", plan_of(name))
    )


@pytest.mark.parametrize(
    "name", ["grant_statements", "source_fallback", "free_space_credit"]
)
def test_no_broadcast_when_auto_broadcast_is_disabled(plan_of, configure, name):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in plan_of(name)
