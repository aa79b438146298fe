"""Parse the monitoring server's responses to metric deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.text import first_element, is_true, concat_text
from fleetframe.sources.tables import LOG_RECORD_KEY

# The sender logs: answer [{"response":"success","info":"processed: 3; failed: 0; total: 3"}]
ANSWER_PATTERN = r"(?i)answer[^\[]([^\n]+)"
COUNTERS = ("processed", "failed", "total")
MAX_COUNTER_DIGITS = 9

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def summarize_deliveries(logs: DataFrame) -> DataFrame:
    """Return the response count, status and counter totals for each run and ``batch_no``.

    The status is ``no_answer``, ``bad_answer``, ``not_success`` or ``success``. Success means that
    the server accepted the delivery; individual values may still have ``failed``.
    """
    raw_response = F.nullif(F.regexp_extract("message", ANSWER_PATTERN, 1), F.lit(""))
    parsed_logs = (
        logs.where(F.col("batch_no").isNotNull())
        .select(*LOG_RECORD_KEY, "batch_no", raw_response.alias("answer"))
        .distinct()
        .withColumn("reply", _parse_first_json_object(F.col("answer")))
    )
    response_count = F.count("answer")
    success_count = F.count_if(is_true(F.lower("reply.response") == "success"))
    status = (
        F.when(response_count == 0, "no_answer")
        .when(F.count("reply") < response_count, "bad_answer")
        .when(success_count < response_count, "not_success")
        .otherwise("success")
    )
    return parsed_logs.groupBy("run_id", "batch_no").agg(
        response_count.alias("answers"),
        status.alias("status"),
        *(
            F.sum(_extract_counter(F.col("reply.info"), name)).alias(name)
            for name in COUNTERS
        ),
    )


def _parse_first_json_object(text: Column) -> Column:
    """Parse ``response`` and ``info`` from a JSON array's leading object, or return null."""
    # Spark's parser ignores trailing content after a complete value. Append a sentinel and check
    # that it parses as the second element to verify that the text is exactly one JSON value.
    sentinel = F.xxhash64(text).cast("string")
    with_sentinel = F.from_json(
        concat_text("[", text, ",", sentinel, "]"),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    first_item = first_element(F.from_json(text, "array<string>"))
    return F.when(
        (F.get(with_sentinel, 1) == sentinel) & text.rlike(r"^\s*\[\s*\{"),
        F.from_json(first_item, "response string, info string"),
    )


def _extract_counter(info: Column, name: str) -> Column:
    pattern = f"{name}: ([0-9]{{1,{MAX_COUNTER_DIGITS}}})(?![0-9])"
    return F.regexp_extract(info, pattern, 1).try_cast("long")
