"""Ingest the tools' text log files into a table of log records."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fleetframe.sources.datasets import Dataset
from fleetframe.sources.log_files import read_log_files

log = logging.getLogger(__name__)

RECORDS_TABLE = "records"
UNPARSED_LINES_TABLE = "stray_lines"


def ingest_logs(
    spark: SparkSession, folders: Sequence[str], output_path: str
) -> Dataset:
    """Parse the logs under ``folders`` into a dataset's RECORDS_TABLE and UNPARSED_LINES_TABLE.

    Multiline messages are reassembled. Lines before a file's first record, as found in rotated
    logs, are quarantined with their source file. Both tables are committed atomically and overwrite
    any previous load. See :func:`fleetframe.sources.log_files.read_log_files`.
    """
    parsed_logs = read_log_files(spark, folders)
    dataset = Dataset(spark, output_path)
    dataset.write(
        {
            RECORDS_TABLE: parsed_logs.records,
            UNPARSED_LINES_TABLE: parsed_logs.stray_lines,
        }
    )
    if unparsed_count := dataset.table(UNPARSED_LINES_TABLE).count():
        log.warning(
            "Set aside %d lines that belong to no record; see %s",
            unparsed_count,
            output_path,
        )
    return dataset
