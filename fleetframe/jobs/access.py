"""Export database principals and permissions, and preserve them when a copy replaces a database."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.operators.access import AccessCatalogue
from fleetframe.operators.access_merge import (
    DatabaseAccess,
    resolve_access,
    merge_access,
)
from fleetframe.operators.access_scripts import AccessScripts
from fleetframe.operators.copy_requests import DEST_DATABASE, SOURCE_DATABASE, look_up
from fleetframe.session import materialize
from fleetframe.sources.datasets import Dataset
from fleetframe.sources.tables import DATABASE, read_tables

log = logging.getLogger(__name__)


def read_catalogue(spark: SparkSession, data_dir: str) -> AccessCatalogue:
    table_names = ("db_principals", "db_permissions", "db_securables", "servers")
    return AccessCatalogue(*read_tables(spark, data_dir, *table_names).values())


def export_access(
    catalogue: AccessCatalogue, output_dir: str, escaped: bool = False
) -> Dataset:
    """Write each database's access script: principals, memberships, grants and owner, in order.

    The output dataset contains the tables ``scripts``, ``rejected`` and ``summary``; see
    :class:`AccessScripts`. Writing one file per database would create millions of small files.
    """
    scripts = AccessScripts(catalogue, escaped)
    dataset = Dataset(catalogue.principals.sparkSession, output_dir)
    dataset.write(
        {
            "scripts": scripts.texts(),
            "rejected": scripts.rejected(),
            "summary": scripts.summary(),
        }
    )
    return dataset


def iter_exported_script(
    dataset: Dataset, server_id: int, db_name: str
) -> Iterator[str]:
    """Iterate over the parts of one database's exported script in order, to save or execute it."""
    is_target_db = (F.col("server_id") == server_id) & (F.col("db_name") == db_name)
    parts_df = dataset.tables()["scripts"].where(is_target_db).orderBy("part_no")
    return (part.script_text for part in parts_df.toLocalIterator())


def restore_access(
    requests: DataFrame, catalogue: AccessCatalogue, output_dir: str
) -> Dataset:
    """Compute post-copy permissions for requests with ``keep_permissions`` and write a dataset.

    The destination's existing permissions are saved by name in the tables ``saved_principals``,
    ``saved_memberships``, ``saved_grants`` and ``saved_owners``. They are then merged into the
    permissions restored from the source, producing the same four tables without the prefix. Saved
    entries that cannot be resolved in the restored database are listed in ``skipped``.
    """
    databases_df = catalogue.principals.select(*DATABASE).distinct()
    jobs_df = materialize(
        look_up(
            requests.where("keep_permissions"),
            SOURCE_DATABASE,
            databases_df,
            "left_semi",
        ).select("job_id", *SOURCE_DATABASE.values(), *DEST_DATABASE.values())
    )
    dataset = Dataset(requests.sparkSession, output_dir)
    dest_access = resolve_access(jobs_df, DEST_DATABASE, catalogue)
    saved_tables = dataset.stage_all(
        {f"saved_{name}": df for name, df in dest_access._asdict().items()}
    )

    merged_access, skipped_df = merge_access(
        jobs_df,
        restored=resolve_access(jobs_df, SOURCE_DATABASE, catalogue),
        saved=DatabaseAccess(*map(dataset.read, saved_tables.values())),
        catalogue=catalogue,
    )
    merged_tables = dataset.stage_all(
        {**merged_access._asdict(), "skipped": skipped_df}
    )
    dataset.publish({**saved_tables, **merged_tables})
    if skipped_count := dataset.read(merged_tables["skipped"]).count():
        log.warning(
            "Skipped %d saved entries that do not resolve; see %s",
            skipped_count,
            output_dir,
        )
    return dataset
