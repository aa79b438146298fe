"""Tests for instance search, registry hierarchy traversal and policy checks."""

import pytest

from fleetframe.errors import FleetError
from fleetframe.jobs.fleet_query import search_instances
from fleetframe.operators.hierarchy import build_full_paths
from fleetframe.operators.inventory import with_version_status, get_registered_instances
from fleetframe.operators.policies import Policy, check_policies, select_policies
from tests.comparison import rows

POLICIES = [
    Policy("size_known", "sizes", "size >= 0"),
    Policy("size_small", "sizes", "size < 5", applies_to="size IS NOT NULL"),
    Policy("other", "sizes", "false"),
]


@pytest.fixture
def servers(table):
    return table(
        "servers",
        {
            "server_id": 1,
            "props": [("Tier", "10"), ("tier", "2"), ("app.name", "O'Shop")],
        },
        {"server_id": 2, "props": [("tier", "10"), None]},
    )


@pytest.mark.parametrize(
    "where, found",
    [
        (None, [-1, 1, 2]),
        ({}, [-1, 1, 2]),
        ({"tier": 2, "app.name": "o'shop"}, [1]),
        ({"tier": None}, []),
        ('tier = "10" OR tier IS NULL', [-1, 2]),
    ],
)
def test_search_filters_instances_by_property(servers, where, found):
    instances = search_instances(
        servers, ["tier", "app.name"], where, central_name="hub"
    )
    assert rows(instances, "server_id") == list(zip(found))


def test_search_lists_property_catalogue(servers):
    assert rows(search_instances(servers, ["b", "a"], list_catalogue=True)) == [
        ("a",),
        ("b",),
    ]


def test_rejects_property_name_that_shadows_column(servers):
    with pytest.raises(FleetError, match="RESERVED_PROPERTY_NAME"):
        search_instances(servers, ["Description"])


def test_rejects_invalid_min_version(servers):
    with pytest.raises(FleetError, match="INVALID_VERSION"):
        with_version_status(get_registered_instances(servers), min_version="v10")


def test_paths_have_no_depth_limit(table):
    nested_groups = [(n, n - 1 or None, f"g{n}") for n in range(1, 151)]
    groups = table(
        "server_groups",
        *nested_groups,
        (200, 201, "a"),
        (201, 200, "b"),
        (300, 999, "c"),
    )
    group_by_server = {1: 1, 2: 150, 3: 200, 4: 300, 5: 999, 6: None}
    assert rows(
        build_full_paths(
            table("servers", *group_by_server.items(), display_name="s"), groups
        )
    ) == [
        (1, "s", 1, "root"),
        (2, "".join(f"g{n}/" for n in range(2, 151)) + "s", 150, "root"),
        (3, "b/a/s", 3, "ring"),
        (4, "c/s", 2, "lost"),
    ]


@pytest.mark.parametrize(
    "selection, count",
    [
        (None, 3),
        ([], 3),
        (["SIZE_*"], 2),
        ("oth?r", 1),
        (["size"], 0),
        (lambda policy: "5" in policy.condition, 1),
    ],
)
def test_policy_selection(selection, count):
    assert len(select_policies(POLICIES, selection)) == count


def test_policy_fails_on_null_condition_and_passes_with_no_objects(table, servers):
    objects = {"sizes": table("server_id bigint, size int", (1, 3), (1, None), (9, 7))}
    assert rows(check_policies(servers, objects, POLICIES, ["size_*"])) == [
        ("size_known", 1, False, 2, 1),
        ("size_known", 2, True, 0, 0),
        ("size_small", 1, True, 1, 0),
        ("size_small", 2, True, 0, 0),
    ]
    assert check_policies(servers, objects, POLICIES, ["none"]).isEmpty()
