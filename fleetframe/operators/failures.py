"""Build human-readable error reports from run logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.statements import fill
from fleetframe.functions.text import (
    CRLF,
    drop_null_elements,
    concat_text,
    null_to_empty,
    collect_ordered_texts,
    strip,
)
from fleetframe.sources.tables import LOG_RECORD_KEY

# Server messages below this severity are informational.
ERROR_SEVERITY = 11

# Formats of the root cause and chain reports. Existing log searches depend on this exact spelling.
SERVER_ERROR_PREFIX = "MSSQL_ERROR: "
CHAIN_LINE_TEMPLATE = (
    "ERROR EXCEPTON_CHAIN .{number}: [{line_no},{column_no}][{invocation}|{command}]"
    " {code}: {message}"
)


def summarize_server_errors(logs: DataFrame) -> DataFrame:
    """Count server messages and errors per run, and concatenate the errors as ``exception_text``."""
    error = F.when(
        F.col("severity") >= ERROR_SEVERITY, concat_text(null_to_empty("message"), CRLF)
    )
    messages = (
        logs.where(F.col("severity").isNotNull())
        .select(*LOG_RECORD_KEY, error.alias("error"))
        .distinct()
    )
    exception_text = F.array_join(collect_ordered_texts("seq", F.col("error")), "")
    return messages.groupBy("run_id").agg(
        F.count("*").alias("message_count"),
        F.count("error").alias("error_count"),
        F.when(F.count("error") > 0, exception_text).alias("exception_text"),
    )


def build_failure_reports(logs: DataFrame) -> DataFrame:
    """Return the exception chain ``depth`` and two reports for each logged failure.

    ``root_report`` lists the root cause's server errors, falling back to its message.
    ``chain_report`` has one numbered line per cause, outermost first.
    """
    failures = (
        logs.where(F.size("error_chain") > 0)
        .select(*LOG_RECORD_KEY, F.array_compact("error_chain").alias("chain"))
        .where(F.size("chain") > 0)
    )
    root_cause = F.element_at("chain", -1)
    server_errors = drop_null_elements(root_cause["sql_errors"])
    error_text = F.array_join(server_errors, CRLF + CRLF + SERVER_ERROR_PREFIX)
    root_report = F.when(
        F.size(server_errors) > 0, concat_text(SERVER_ERROR_PREFIX, error_text)
    )
    return failures.select(
        *LOG_RECORD_KEY,
        F.size("chain").alias("depth"),
        root_report.otherwise(null_to_empty(root_cause["message"])).alias(
            "root_report"
        ),
        F.array_join(F.transform("chain", _format_chain_line), CRLF).alias(
            "chain_report"
        ),
    ).distinct()


def _format_chain_line(cause: Column, index: Column) -> Column:
    """Format one cause, using the nearest outer cause's script location if it has none."""
    causes_with_location = F.filter(
        F.slice("chain", 1, index + 1), lambda outer: outer["line_no"].isNotNull()
    )
    location = F.try_element_at(causes_with_location, F.lit(-1))
    return fill(
        CHAIN_LINE_TEMPLATE,
        number=(index + 1).cast("string"),
        line_no=null_to_empty(location["line_no"].cast("string")),
        column_no=null_to_empty(location["column_no"].cast("string")),
        invocation=null_to_empty(location["invocation"]),
        command=null_to_empty(location["command"]),
        code=strip(null_to_empty(location["code"])),
        message=null_to_empty(cause["message"]),
    )
