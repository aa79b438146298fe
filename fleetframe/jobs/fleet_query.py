"""Find instances by their properties, and run queries on each of them."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.errors import QUERY_ERRORS, format_error
from fleetframe.functions.text import concat_text, null_to_empty
from fleetframe.operators import inventory
from fleetframe.operators.inventory import PropertyFilter
from fleetframe.operators.isolation import Outcome, Target, run_on_targets
from fleetframe.operators.joins import skew_join
from fleetframe.operators.per_server import ServerQuery
from fleetframe.operators.sql import deduplicate_names, stack_results
from fleetframe.session import run_concurrently, create_literal_df
from fleetframe.sources.jdbc import Connection, read_query

log = logging.getLogger(__name__)


def search_instances(
    servers: DataFrame,
    catalogue: Sequence[str],
    where: PropertyFilter = None,
    *,
    central_name: str | None = None,
    list_catalogue: bool = False,
) -> DataFrame:
    """Return the instances that match a filter, with one column per property in ``catalogue``.

    The central server is included if ``central_name`` is given. With ``list_catalogue``, return the
    filterable property names instead.
    """
    if list_catalogue:
        return create_literal_df(
            servers.sparkSession, zip(catalogue), "prop_name string"
        )
    if central_name is None:
        instances = inventory.get_registered_instances(servers)
    else:
        instances = inventory.get_all_instances(servers, central_name)
    return inventory.filter_by_properties(
        inventory.pivot_properties(instances, catalogue), where
    )


@dataclass(frozen=True)
class FleetResult:
    """The query's ``rows`` by server, and each target's ``status``, notification and error."""

    rows: DataFrame
    targets: DataFrame

    def combined(self, status_if_empty: str = "ok") -> DataFrame:
        """Left join the targets to their result rows.

        Query columns that collide with a target column get a numeric suffix, as in ``status_2``.
        """
        rows = self.rows.toDF(
            "server_id", *deduplicate_names(self.rows.columns[1:], self.targets.columns)
        )
        empty_targets = self.targets.join(
            rows.select("server_id").distinct(), "server_id", "anti"
        )
        return skew_join(self.targets, rows, ["server_id"]).unionByName(
            empty_targets.replace("ok", status_if_empty, "status"),
            allowMissingColumns=True,
        )


def query_fleet(
    servers: DataFrame,
    tables: Mapping[str, DataFrame],
    query: str,
    *,
    catalogue: Sequence[str] = (),
    where: PropertyFilter = None,
    min_version: str | None = None,
    max_version: str | None = None,
    fleet_wide: bool = False,
) -> FleetResult:
    """Run a single-server query on every server that matches the filter and version range.

    Targets outside the version range get a ``notification``. Targets where the query fails get the
    status ``error`` and an ``error_text``. No number of skips or failures affects other targets.
    See :class:`ServerQuery` for the data visible to the query, and for ``fleet_wide``.
    """
    instances = search_instances(servers, catalogue, where)
    targets = inventory.with_version_status(instances, min_version, max_version)
    status = F.col("status")
    eligible_targets = targets.where(status == "ok").select("server_id")
    try:
        outcome = ServerQuery(query, tables, fleet_wide=fleet_wide).run(
            eligible_targets
        )
    except QUERY_ERRORS as error:
        log.warning("The query failed on every target: %s", format_error(error))
        errors = eligible_targets.withColumn("error_text", F.lit(format_error(error)))
        outcome = Outcome(eligible_targets.limit(0), errors)

    skip_reason = (
        F.when(status == "unknown_version", "cannot be read")
        .when(status == "below_min", f"is below the minimum {min_version}")
        .when(status == "above_max", f"is above the maximum {max_version}")
    )
    no_instance_error = F.when(
        status == "no_instance", "No instance name is registered"
    )
    report = targets.join(outcome.errors, "server_id", "left").select(
        "server_id",
        "connection_name",
        F.when(F.col("error_text").isNull(), status).otherwise("error").alias("status"),
        concat_text(
            "Version '", null_to_empty("product_version"), "' ", skip_reason
        ).alias("notification"),
        F.coalesce("error_text", no_instance_error).alias("error_text"),
    )
    return FleetResult(outcome.rows, report)


def run_named_queries(
    servers: DataFrame, tables: Mapping[str, DataFrame], queries: Mapping[str, str]
) -> dict[str, FleetResult]:
    """Run named queries concurrently on the given servers, using :func:`query_fleet`."""
    results = run_concurrently(
        servers.sparkSession,
        lambda query: query_fleet(servers, tables, query),
        queries.values(),
    )
    return dict(zip(queries, results))


def union_results(results: Mapping[str, FleetResult]) -> DataFrame:
    """Union the results, labelled by ``query_name``. Servers without rows are marked ``empty``."""
    labelled_results = (
        FleetResult(result.rows, result.targets.withColumn("query_name", F.lit(name)))
        for name, result in results.items()
    )
    return stack_results(
        [result.combined(status_if_empty="empty") for result in labelled_results]
    )


def query_databases(
    spark: SparkSession, connections: Mapping[str, Connection], query: str
) -> Outcome:
    """Run a query, written in the databases' native SQL dialect, on each database over JDBC."""

    def make_target(connection: Connection) -> Target:
        return lambda: {"answer": read_query(spark, connection, query)}

    targets = {
        name: make_target(connection) for name, connection in connections.items()
    }
    return run_on_targets(spark, targets, "SELECT * FROM answer")
