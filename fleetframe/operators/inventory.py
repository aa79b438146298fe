"""Server inventory: instances, their free-form properties and their versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.errors import FleetError
from fleetframe.functions.text import exact_column, has_text
from fleetframe.functions.versions import version_number

# The server hosting the registry also counts as an instance, although it has no registry entry.
CENTRAL_SERVER_ID = -1
CENTRAL_DESCRIPTION = "CMS"

# Required values by property name, a SQL predicate on the property columns, or None for no filter.
PropertyFilter = Mapping[str, object] | str | None


def get_registered_instances(servers: DataFrame) -> DataFrame:
    """Return the servers with ``server_name`` renamed to ``connection_name``."""
    return servers.withColumnRenamed("server_name", "connection_name")


def get_all_instances(servers: DataFrame, central_name: str) -> DataFrame:
    """Return the registered instances plus the central server, which has no properties."""
    central_df = servers.sparkSession.range(1, numPartitions=1).select(
        F.lit(CENTRAL_SERVER_ID).cast("long").alias("server_id"),
        F.lit(central_name).alias("connection_name"),
        F.lit(central_name).alias("display_name"),
        F.lit(CENTRAL_DESCRIPTION).alias("description"),
    )
    return get_registered_instances(servers).unionByName(
        central_df, allowMissingColumns=True
    )


def _property_values(prop_name: Column) -> Column:
    normalized_name = F.lower(prop_name)
    return F.filter(
        "props", lambda prop: F.lower(prop["prop_name"]) == normalized_name
    )["prop_value"]


def list_properties(instances: DataFrame, property_names: Sequence[str]) -> DataFrame:
    """Return one row per instance, requested ``prop_name`` and ``prop_value`` (null if unset)."""
    return (
        instances.withColumn(
            "prop_name", F.explode(F.lit(list(property_names)).cast("array<string>"))
        )
        .withColumn("prop_value", F.explode_outer(_property_values(F.col("prop_name"))))
        .drop("props")
    )


def pivot_properties(instances: DataFrame, property_names: Sequence[str]) -> DataFrame:
    """Add one column per requested property, holding its maximum value. Does not shuffle."""
    existing_cols = {name.lower() for name in instances.columns}
    if conflicts := [name for name in property_names if name.lower() in existing_cols]:
        raise FleetError("RESERVED_PROPERTY_NAME", ", ".join(conflicts))
    property_cols = [
        F.array_max(_property_values(F.lit(name))).alias(name)
        for name in property_names
    ]
    return instances.select("*", *property_cols).drop("props")


def filter_by_properties(
    pivoted_df: DataFrame, property_filter: PropertyFilter
) -> DataFrame:
    """Filter instances by property. All entries of a mapping must match, case-insensitively."""
    if isinstance(property_filter, str) and property_filter.strip():
        return pivoted_df.where(property_filter)
    if isinstance(property_filter, Mapping):
        for name, value in property_filter.items():
            pivoted_df = pivoted_df.where(
                F.lower(exact_column(name)) == F.lower(F.lit(value))
            )
    return pivoted_df


def with_version_status(
    instances: DataFrame, min_version: str | None = None, max_version: str | None = None
) -> DataFrame:
    """Add a ``status`` column indicating whether each instance is eligible to run work.

    The status is ``ok``, ``no_instance`` (no connection name), ``unknown_version``,
    ``below_min`` or ``above_max``. Bounds are inclusive and missing components default to 0, so a
    maximum of ``10`` excludes ``10.50``. The version is not checked if no bounds are given.
    """
    for bound in filter(None, (min_version, max_version)):
        if bound[0] not in "0123456789":
            raise FleetError("INVALID_VERSION", bound)

    version = version_number("product_version")
    status = F.when(~has_text("connection_name"), "no_instance")
    if min_version or max_version:
        status = status.when(version.isNull(), "unknown_version")
    if min_version:
        status = status.when(version < version_number(F.lit(min_version)), "below_min")
    if max_version:
        status = status.when(version > version_number(F.lit(max_version)), "above_max")
    return instances.withColumn("status", status.otherwise("ok"))
