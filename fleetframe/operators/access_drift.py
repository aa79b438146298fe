"""Detect permission drift between the source and destination databases of a copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.operators.access import OBJECT_CLASS, AccessCatalogue, alias_principals
from fleetframe.operators.copy_requests import (
    DEST_DATABASE,
    SOURCE_DATABASE,
    look_up,
    explode_source_and_dest,
)
from fleetframe.operators.joins import skew_join
from fleetframe.sources.tables import DATABASE

_GRANT_KEY = (
    "principal_name",
    "schema_name",
    "securable_name",
    "permission_name",
    "state_desc",
)


def find_object_grant_drift(jobs: DataFrame, catalogue: AccessCatalogue) -> DataFrame:
    """Return each request's object-level grants that exist ``only_in`` its source or destination.

    Grants are compared by lowercase name because IDs are local to each database.
    Each distinct pair of databases is compared only once.
    """
    databases = catalogue.principals.select(*DATABASE).distinct()
    pair_key = [*SOURCE_DATABASE.values(), *DEST_DATABASE.values()]
    database_pairs = jobs.select(*pair_key).distinct()
    for key_mapping in (SOURCE_DATABASE, DEST_DATABASE):
        database_pairs = look_up(database_pairs, key_mapping, databases, "left_semi")

    only_in = F.when(F.every("is_source"), "source").when(
        ~F.some("is_source"), "destination"
    )
    differences = (
        skew_join(
            explode_source_and_dest(database_pairs), _entries(catalogue), DATABASE
        )
        .groupBy(*pair_key, *_GRANT_KEY)
        .agg(only_in.alias("only_in"))
        .dropna(subset="only_in")
    )
    return skew_join(jobs, differences, pair_key).select(
        "job_id", *_GRANT_KEY, "only_in"
    )


def _entries(catalogue: AccessCatalogue) -> DataFrame:
    is_object = F.col("class_desc") == OBJECT_CLASS
    grants = catalogue.permissions.where(
        is_object & (F.col("minor_no") == 0)
    ).distinct()
    objects = catalogue.securables.where(is_object & F.col("schema_name").isNotNull())
    grantees = alias_principals(catalogue.principals, "grantee")
    grants_with_grantees = skew_join(grants, grantees, [*DATABASE, "grantee_no"])
    return skew_join(grants_with_grantees, objects, [*DATABASE, "major_no"]).select(
        *DATABASE,
        F.lower("grantee_name").alias("principal_name"),
        F.lower("schema_name").alias("schema_name"),
        F.lower("securable_name").alias("securable_name"),
        "permission_name",
        "state_desc",
    )
