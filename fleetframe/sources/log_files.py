"""Parse the tools' verbose text logs into records.

Files of any size are read as parallel splits, and lines are merged into multiline records within
each partition. Only the *fragments* at batch or split boundaries, which may be part of a record
that spans the boundary, are shuffled and reassembled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.functions.log_levels import LEVELS
from fleetframe.functions.text import collect_ordered_texts, percent_decode
from fleetframe.operators.joins import union_all
from fleetframe.operators.ordered import running_sum, with_running_aggregates
from fleetframe.session import materialize_as_parquet
from fleetframe.sources.filesystem import escape_glob

_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_RECORD_START_PATTERN = rf"\A{_TIMESTAMP_PATTERN} \[({'|'.join(LEVELS)})\] "
# Placeholder that partitioned writes use in the directory name for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class ParsedLogs:
    """Parsed log ``records``, plus the ``stray_lines`` that precede each file's first record.

    Both have ``tool`` and ``file`` columns. ``records`` adds ``logged_at``, ``level_name``,
    ``message`` and ``line_count``; ``stray_lines`` adds ``line`` and its 1-based ``line_no``.
    """

    records: DataFrame
    stray_lines: DataFrame


def read_log_files(spark: SparkSession, folders: Sequence[str]) -> ParsedLogs:
    """Recursively read and parse the UTF-8 log files under ``folders``.

    A line beginning with a valid timestamp, a level in square brackets and a space starts a record.
    Any other line continues the previous record in its file. Lines are split on line feeds only.
    The tool name comes from a ``tool=<name>`` directory in the path, or else the parent directory.
    """
    lines_df = union_all(_read_lines(spark, folder) for folder in folders)
    template_df = lines_df.withColumns(
        {"line_count": F.lit(1), "is_whole": F.lit(True)}
    )
    fragments_df = materialize_as_parquet(
        lines_df.mapInArrow(_merge_multiline_records, template_df.schema),
        partition_by="is_whole",
    )

    boundary_df = with_running_aggregates(
        fragments_df.where("NOT is_whole"),
        ["path"],
        ["split", "position"],
        record_no=running_sum(F.isnotnull("logged_at").cast("int")),
        lines_so_far=running_sum("line_count"),
    )
    reassembled_df = (
        boundary_df.where("record_no > 0")
        .groupBy("path", "record_no")
        .agg(
            F.max("logged_at").alias("logged_at"),
            F.max("level_name").alias("level_name"),
            F.array_join(
                collect_ordered_texts("lines_so_far", F.col("message")), "\n"
            ).alias("message"),
            F.sum("line_count").cast("int").alias("line_count"),
        )
    )
    records_df = union_all([fragments_df.where("is_whole"), reassembled_df])
    unparsed_df = boundary_df.where("record_no = 0").select(
        "*", F.posexplode(F.split("message", "\n"))
    )
    line_no = F.col("lines_so_far") - F.col("line_count") + F.col("pos") + 1
    return ParsedLogs(
        records_df.select(
            *_source_file_columns(), "logged_at", "level_name", "message", "line_count"
        ),
        unparsed_df.select(
            *_source_file_columns(),
            line_no.alias("line_no"),
            F.col("col").alias("line"),
        ),
    )


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines with their positions, splitting the timestamp and level off each record start."""
    raw_df = spark.read.text(
        escape_glob(folder), lineSep="\n", recursiveFileLookup=True
    )
    lines_df = raw_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.regexp_extract("value", _RECORD_START_PATTERN, 1).alias("level"),
        "value",
    )
    level = F.col("level")
    timestamp_text = F.left("value", F.lit(_TIMESTAMP_LENGTH))
    parsed_df = lines_df.withColumn(
        "logged_at", F.when(level != "", timestamp_text.try_cast("timestamp_ntz"))
    )
    is_record_start = F.isnotnull("logged_at")
    message = F.substr("value", F.length(level) + _TIMESTAMP_LENGTH + len(" [] ") + 1)
    return parsed_df.select(
        *("path", "split", "position", "logged_at"),
        F.when(is_record_start, level).alias("level_name"),
        F.when(is_record_start, message).otherwise(F.col("value")).alias("message"),
    )


def _merge_multiline_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge the lines of each batch into record fragments.

    ``is_whole`` is true if a fragment starts a record and is terminated by the start of the next.
    """
    for batch in filter(len, batches):
        is_record_start = batch["logged_at"].is_valid().to_numpy(zero_copy_only=False)
        change_masks = (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("path", "split")
        )
        is_boundary = np.r_[
            True, pc.or_(*change_masks).to_numpy(zero_copy_only=False), True
        ]
        offsets = np.flatnonzero(is_boundary | np.r_[is_record_start, False]).astype(
            np.int32
        )

        fragment_lines = pa.ListArray.from_arrays(offsets, batch["message"])
        messages = pc.binary_join(
            fragment_lines, pa.scalar("\n", fragment_lines.type.value_type)
        )
        yield (
            batch.drop_columns("message")
            .take(offsets[:-1])
            .append_column("message", messages)
            .append_column("line_count", pa.array(np.diff(offsets)))
            .append_column(
                "is_whole",
                pa.array(is_record_start[offsets[:-1]] & ~is_boundary[offsets[1:]]),
            )
        )


def _source_file_columns() -> list[Column]:
    file_path = percent_decode("path")
    partition_value = F.regexp_extract(file_path, r"(?s).*/tool=([^/]+)/", 1)
    tool = (
        F.when(partition_value == "", F.split_part(file_path, F.lit("/"), F.lit(-2)))
        .when(partition_value == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(percent_decode(partition_value))
    )
    return [tool.alias("tool"), file_path.alias("file")]
