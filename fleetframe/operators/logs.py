"""Log record processing: level classification, line formatting and buffering into blocks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.log_levels import (
    FALLBACK_LEVEL,
    level_from_message,
    levels_up_to,
    normalize_level,
)
from fleetframe.functions.text import (
    CRLF,
    has_text,
    is_true,
    concat_text,
    null_to_empty,
    collect_ordered_texts,
)
from fleetframe.functions.times import format_timestamp
from fleetframe.operators.ordered import (
    max_preceding,
    min_following,
    slice_by_number,
    with_running_aggregates,
)
from fleetframe.sources.tables import LOG_RECORD_KEY

# A column expression or pandas UDF that maps a record (as a struct column) to a log level.
Classifier = Callable[[Column], Column]

BLOCK_INPUT_COLUMNS = (
    *LOG_RECORD_KEY,
    "logged_at",
    "level_name",
    "message",
    "is_retain",
    "is_flush",
)


def classify_log_levels(
    logs: DataFrame, classifier: Classifier = level_from_message
) -> DataFrame:
    """Add a valid ``level_name`` to every record, using the classifier when the level is missing.

    An invalid level, whether explicit or predicted, falls back to PROGRESS with ``is_valid`` false.
    """
    raw_level = F.when(has_text("log_level"), F.col("log_level")).otherwise(
        classifier(F.struct("*"))
    )
    return logs.withColumn("level_name", normalize_level(raw_level)).withColumns(
        {
            "level_name": F.coalesce("level_name", F.lit(FALLBACK_LEVEL)),
            "is_valid": F.col("level_name").isNotNull(),
        }
    )


def passes_level_threshold(threshold: str) -> Column:
    """Return a predicate matching the classified records that are logged at ``threshold``."""
    return F.col("level_name").isin(*levels_up_to(threshold))


def log_line(verbose: bool = False) -> Column:
    """Format a record's timestamp and message, with its level between them if ``verbose``."""
    level_parts = (" [", F.col("level_name"), "]") if verbose else ()
    return concat_text(
        format_timestamp("logged_at"), *level_parts, " ", null_to_empty("message")
    )


def emissions(classified_df: DataFrame, threshold: str) -> DataFrame:
    """Return the records logged at ``threshold``, merging each buffered block into one record."""
    return concat_block_messages(
        assign_blocks(prepare_block_input(classified_df, threshold).distinct())
    )


def prepare_block_input(classified_df: DataFrame, threshold: str) -> DataFrame:
    """Project records to the input schema of :func:`assign_blocks`.

    Records above the threshold get a null message, but their retain and flush flags still apply.
    """
    flags = {flag: is_true(flag) for flag in ("is_retain", "is_flush")}
    message = F.when(passes_level_threshold(threshold), null_to_empty("message"))
    return classified_df.withColumns({**flags, "message": message}).select(
        *BLOCK_INPUT_COLUMNS
    )


def assign_blocks(records: DataFrame) -> DataFrame:
    """Add ``emitted_by``, the ``seq`` of the record that emits each one. Input must be deduplicated.

    A retain flag buffers records until the next flush; flush takes precedence if a record has both.
    Unbuffered records are emitted individually. ``emitted_by`` is null for unflushed records.
    """
    seq, is_flush = F.col("seq"), F.col("is_flush")
    boundaries_df = with_running_aggregates(
        records,
        ["run_id"],
        order=["seq"],
        slice_by=slice_by_number("seq"),
        last_retain=max_preceding(F.when(F.col("is_retain"), seq), with_own_row=True),
        last_flush=max_preceding(F.when(is_flush, seq)),
        next_flush=min_following(F.when(is_flush, seq), with_own_row=True),
    )
    last_retain = F.col("last_retain")
    is_buffered = last_retain.isNotNull() & ~is_true(F.col("last_flush") >= last_retain)
    return boundaries_df.select(
        *BLOCK_INPUT_COLUMNS,
        F.when(is_buffered, F.col("next_flush")).otherwise(seq).alias("emitted_by"),
    )


def concat_block_messages(assigned_df: DataFrame) -> DataFrame:
    """Aggregate each emitted block into one record with CRLF-joined messages and a ``record_count``.

    The ``seq``, timestamp and level come from the emitting record. Blocks with no messages are dropped.
    """
    is_emitter = F.col("seq") == F.col("emitted_by")
    return (
        assigned_df.where(F.col("emitted_by").isNotNull())
        .groupBy("run_id", "emitted_by")
        .agg(
            F.max(F.when(is_emitter, F.col("logged_at"))).alias("logged_at"),
            F.max(F.when(is_emitter, F.col("level_name"))).alias("level_name"),
            F.count("message").alias("record_count"),
            F.array_join(collect_ordered_texts("seq", F.col("message")), CRLF).alias(
                "message"
            ),
        )
        .where(F.col("record_count") > 0)
        .withColumnRenamed("emitted_by", "seq")
    )
