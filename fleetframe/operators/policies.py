"""Evaluate policies: named conditions that every object of a given type should satisfy."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.errors import FleetError
from fleetframe.functions.text import is_true, or_zero
from fleetframe.functions.wildcards import wildcard_regex

_OUTCOMES_TYPE = "array<struct<policy_name string, checked bigint, failed bigint>>"


@dataclass(frozen=True)
class Policy:
    """A SQL ``condition`` required of each row in table ``objects`` that matches ``applies_to``."""

    name: str
    objects: str
    condition: str
    applies_to: str = "true"


# Wildcard patterns for policy names, a predicate on policies, or None to select all policies.
PolicySelection = Iterable[str] | Callable[[Policy], bool] | None


def select_policies(
    policies: Iterable[Policy], selection: PolicySelection
) -> list[Policy]:
    if callable(selection):
        return list(filter(selection, policies))
    patterns = [selection] if isinstance(selection, str) else list(selection or ["*"])
    name_regex = re.compile(wildcard_regex(patterns))
    return [policy for policy in policies if name_regex.match(policy.name)]


def check_policies(
    servers: DataFrame,
    object_tables: Mapping[str, DataFrame],
    policies: Sequence[Policy],
    selection: PolicySelection = None,
) -> DataFrame:
    """Return ``passed`` and the ``checked`` and ``failed`` counts per selected policy and server.

    A condition that evaluates to null counts as failed. Each table in ``object_tables`` needs a
    ``server_id`` column and is scanned once, regardless of how many policies apply to it.
    """
    selected = select_policies(policies, selection)
    aggs_by_table: dict[str, list] = {}
    outcomes = []
    for index, policy in enumerate(selected):
        if policy.objects not in object_tables:
            raise FleetError(
                "UNKNOWN_OBJECTS", f"{policy.objects}, in policy {policy.name}"
            )
        is_applicable = F.expr(policy.applies_to)
        checked_col = f"checked_{index}"
        failed_col = f"failed_{index}"
        aggs_by_table.setdefault(policy.objects, []).extend(
            [
                F.count_if(is_applicable).alias(checked_col),
                F.count_if(is_applicable & ~is_true(F.expr(policy.condition))).alias(
                    failed_col
                ),
            ]
        )
        outcomes.append(
            F.struct(F.lit(policy.name), or_zero(checked_col), or_zero(failed_col))
        )

    counts = servers.select("server_id")
    for table, aggs in aggs_by_table.items():
        counts = counts.join(
            object_tables[table].groupBy("server_id").agg(*aggs), "server_id", "left"
        )
    return counts.select(
        "server_id", F.inline(F.array(*outcomes).cast(_OUTCOMES_TYPE))
    ).select(
        "policy_name",
        "server_id",
        (F.col("failed") == 0).alias("passed"),
        "checked",
        "failed",
    )
