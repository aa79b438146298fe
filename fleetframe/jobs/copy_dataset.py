"""Copy a multi-table dataset by restoring it from a snapshot."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetframe.errors import FleetError
from fleetframe.functions.paths import SAVED_SUFFIX
from fleetframe.jobs.follow_up import ErrorPolicy, ScriptResult, apply_scripts
from fleetframe.operators.backups import (
    DEFAULT_SOURCE_ORDER,
    EXPLICIT,
    NO_SOURCE_ERROR,
    NOT_FOUND_ERRORS,
    RECENT,
    SNAPSHOT,
)
from fleetframe.sources.datasets import Dataset, utc_now
from fleetframe.sources.snapshots import BackupFolder, snapshot_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Source:
    """The dataset to copy. Without ``tables`` it can only be restored from an existing snapshot."""

    server: str
    name: str
    tables: Mapping[str, DataFrame] = field(default_factory=dict)


@dataclass(frozen=True)
class Destination:
    server: str
    name: str
    folder: str


@dataclass(frozen=True)
class CopyOptions:
    """Options for snapshot selection and for the steps before and after the restore.

    ``source_order`` lists the snapshot kinds to try: E (``explicit_snapshot``), R (the most recent,
    if ``use_recent``) and S (a new snapshot). With ``must_use``, a missing E or R raises an error
    instead of falling back to the next kind. ``suggest_only`` is a dry run that writes nothing.
    """

    source_order: Sequence[str] = DEFAULT_SOURCE_ORDER
    explicit_snapshot: str | None = None
    use_recent: bool = False
    recent_since: datetime | None = None
    recent_mask: str | None = None
    must_use: bool = False
    unique_name: bool = False
    replace: bool = False
    save_destination: bool = True
    scripts: Sequence[str] = ()
    script_policy: ErrorPolicy = ErrorPolicy.STOP
    suggest_only: bool = False


@dataclass(frozen=True)
class CopyReport:
    """The snapshot used and its kind, the backup of the old destination, and the script results."""

    source_kind: str
    snapshot: Dataset
    saved: Dataset | None
    destination: Dataset
    scripts: Sequence[ScriptResult] = ()


def copy_dataset(
    spark: SparkSession,
    source: Source,
    destination: Destination,
    backup_folder: str,
    options: CopyOptions = CopyOptions(),
    now: datetime | None = None,
) -> CopyReport:
    """Select or create a snapshot, back up the destination, restore over it and run the scripts.

    Fails if the destination exists, unless ``options.replace`` is set. Every step is atomic, so an
    interrupted copy can safely be rerun.
    """
    now = now or utc_now()
    backups = BackupFolder(spark, backup_folder)
    target = Dataset(spark, destination.folder)
    target_exists = target.latest() is not None
    if target_exists and not options.replace:
        raise FleetError("DESTINATION_EXISTS", destination.folder)

    kind, snapshot = _choose_snapshot(spark, source, backups, options, now)
    target_backup = None
    if target_exists and options.save_destination:
        backup_name = snapshot_name(
            destination.server, destination.name, now, SAVED_SUFFIX
        )
        target_backup = backups.locate(backup_name)
    if options.suggest_only:
        return CopyReport(kind, snapshot, target_backup, target)

    if kind == SNAPSHOT:
        log.info("Taking the snapshot %s", snapshot.root)
        snapshot.write(source.tables, now)
    if target_backup:
        log.info("Saving the destination as %s", target_backup.root)
        target_backup.write(target.tables(), now)
    log.info("Restoring %s to %s", snapshot.root, target.root)
    target.write(snapshot.tables())

    script_report = apply_scripts(target, options.scripts, options.script_policy)
    if script_report.error_code:
        raise FleetError(
            script_report.error_code, script_report.outcomes[-1].error_text
        )
    return CopyReport(kind, snapshot, target_backup, target, script_report.outcomes)


def _choose_snapshot(
    spark: SparkSession,
    source: Source,
    backups: BackupFolder,
    options: CopyOptions,
    now: datetime,
) -> tuple[str, Dataset]:
    for kind in map(str.upper, options.source_order or DEFAULT_SOURCE_ORDER):
        if kind == SNAPSHOT and source.tables:
            name = snapshot_name(
                source.server, source.name, now if options.unique_name else None
            )
            return kind, backups.locate(name)
        if kind == EXPLICIT and options.explicit_snapshot:
            candidate = Dataset(spark, options.explicit_snapshot)
        elif kind == RECENT and options.use_recent:
            candidate = backups.newest(
                source.server, source.name, options.recent_mask, options.recent_since
            )
        else:
            continue
        if candidate and candidate.latest():
            return kind, candidate
        if options.must_use:
            raise FleetError(NOT_FOUND_ERRORS[kind])
    raise FleetError(NO_SOURCE_ERROR)
