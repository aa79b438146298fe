"""Split conversations into formatted training windows that fit a token budget.

Turns are grouped into exchanges: a question with its answer, or any other single turn. Exchanges
are then bucketed by the cumulative token count at which they end, and those in a bucket form a
span. The first bucket is as wide as the budget; later ones leave room for the system turn and some
history. Spans do not depend on earlier split decisions, so even a single very large conversation
is processed in parallel by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.errors import FleetError
from fleetframe.functions.text import (
    drop_null_elements,
    concat_text,
    null_to_empty,
    or_zero,
    collect_ordered_texts,
)
from fleetframe.llm.chat_template import (
    BEGIN,
    ROLE_MARKERS,
    parse_turns,
    render_turn,
    extract_span_text,
)
from fleetframe.operators.ordered import (
    SLICE_ROWS,
    RunningAggregate,
    max_preceding,
    running_sum,
    with_running_aggregates,
)

WINDOW_TOKEN_BUDGET = 1024
HISTORY_TOKEN_BUDGET = 256

BEGIN_TOKENS = 1
MARKER_TOKENS = 2


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per six letters of a word, plus one per other non-whitespace character."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,6}|\S"))


def format_conversations(
    conversations: DataFrame,
    budget: int = WINDOW_TOKEN_BUDGET,
    history: int = HISTORY_TOKEN_BUDGET,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    turns_per_task: int = SLICE_ROWS,
) -> DataFrame:
    """Split ``conversations (conv_id, turn, role, text)`` into training windows, one per row.

    Every turn is new in exactly one window. Later windows start with context: the conversation's
    leading system turn, if any, and as many whole turns from the end of the previous window as
    ``history`` tokens and the budget allow. Context is always excluded from the loss mask.

    The output columns are ``conv_id``; ``token_offset``, the number of tokens before the first new
    turn, which orders the windows; ``text``; ``context_chars``, the number of code points before
    the first new turn; ``loss_spans``, the zero-based ``start`` and ``length`` of each new
    assistant text; and ``n_tokens``. An answer stays in the same window as the preceding question
    whenever both fit alongside the system turn. Turns are never split: an oversized turn gets its
    own window, whose ``n_tokens`` exceeds the budget. A system turn that fills the budget is not
    repeated.

    A null text or role is treated as empty. Rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last, ties are broken by role and then text, and duplicate rows are kept
    as separate turns.
    """
    if budget <= BEGIN_TOKENS or history < 0:
        raise FleetError("INVALID_BUDGET", f"budget {budget}, history {history}")
    usable_tokens = budget - BEGIN_TOKENS
    turn_budget = F.greatest(usable_tokens - F.col("system_tokens"), F.lit(0))
    history_budget = F.least(F.lit(history), F.shiftright(turn_budget, 1))
    stride = F.greatest(turn_budget - history_budget, F.lit(1))

    turns = _compute_turn_offsets(
        conversations, count_tokens, usable_tokens, turns_per_task
    )
    fits_with_question = F.col("is_target") & (
        F.col("end") - F.col("question_start") <= turn_budget
    )
    exchange_key = F.when(fits_with_question, F.col("question_start")).otherwise(
        F.col("start")
    )
    single_turn = F.array(F.struct("start", "is_target", "rendered"))
    exchanges = _merged(turns.withColumn("turns", single_turn), exchange_key)

    bucket = F.greatest(F.ceil((F.col("end") - usable_tokens) / stride), F.lit(0))
    # A bucket's first exchange may start so early that the others would not fit in the same window.
    needs_own_window = (bucket > 0) & (
        F.col("start") < usable_tokens + bucket * stride - turn_budget
    )
    return _render_windows(
        _with_previous_turns(
            _merged(exchanges, bucket, needs_own_window), history_budget
        ),
        turn_budget,
    )


def compute_window_digests(windows: DataFrame) -> DataFrame:
    """Parse the windows and compute per-conversation digests for validation against the input.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a line
    feed, and ``loss_sha256`` hashes the ``loss_chars`` characters in the loss mask. Each
    conversation must fit in a single column value.
    """
    parsed = windows.select(
        "conv_id",
        "token_offset",
        parse_turns(F.substr("text", F.col("context_chars") + 1)).alias("turns"),
        extract_span_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").alias("chars"),
    )
    lines = F.transform(
        "turns", lambda turn: concat_text(turn["role"], "\n", turn["text"], "\n")
    )

    def hash_in_order(text: Column) -> Column:
        return F.sha2(
            F.array_join(collect_ordered_texts("token_offset", text), ""), 256
        )

    return parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        hash_in_order(F.array_join(lines, "")).alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        hash_in_order(F.col("loss")).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )


def _compute_turn_offsets(
    conversations: DataFrame,
    count_tokens: Callable[[Column], Column],
    usable_tokens: int,
    turns_per_task: int,
) -> DataFrame:
    """Return each rendered turn with its ``start`` and ``end`` token offsets and the system turn.

    If the previous turn is a user turn, ``question_start`` is that turn's start offset.
    """
    turns = conversations.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    ).withColumn("tokens", count_tokens(F.col("text")).cast("long") + MARKER_TOKENS)
    order_cols = ["unnumbered", "turn", "role", "text"]

    def sort_key_with_payload(role: str) -> Column:
        payload = (
            F.when(F.col("role") == role, F.col(c)).alias(c) for c in ("text", "tokens")
        )
        return F.struct(*order_cols[:-1], *payload)

    with_offsets = with_running_aggregates(
        turns,
        ["conv_id"],
        order_cols,
        slice_rows=turns_per_task,
        end=running_sum("tokens"),
        opening=RunningAggregate(sort_key_with_payload("system"), F.min, F.least),
        before=max_preceding(sort_key_with_payload("user")),
    )
    start = F.col("end") - F.col("tokens")
    system_turn = F.col("opening")
    system_turn = F.when(system_turn["tokens"] < usable_tokens, system_turn)
    return with_offsets.select(
        "conv_id",
        start.alias("start"),
        "end",
        (start - F.col("before.tokens")).alias("question_start"),
        (F.col("role") == "assistant").alias("is_target"),
        render_turn(F.col("role"), F.col("text")).alias("rendered"),
        system_turn["text"].alias("system_text"),
        or_zero(system_turn["tokens"]).alias("system_tokens"),
    )


def _merged(segments: DataFrame, *keys: Column) -> DataFrame:
    """Merge the segments of each conversation by ``keys``, keeping their ``turns`` in order."""
    return segments.groupBy("conv_id", F.struct(*keys).alias("part")).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sort_array(F.flatten(F.collect_list("turns"))).alias("turns"),
        F.first("system_text").alias("system_text"),
        F.first("system_tokens").alias("system_tokens"),
    )


def _with_previous_turns(spans: DataFrame, history_budget: Column) -> DataFrame:
    """Add ``previous``: the trailing turns of the span that ends where this one starts."""
    history_start = F.greatest(F.col("end") - history_budget, "system_tokens")
    trailing_turns = F.filter("turns", lambda turn: turn["start"] >= history_start)
    boundaries = spans.select(
        "*", F.posexplode(F.array("start", "end")).alias("side", "border")
    )
    current_span = F.struct("start", "end", "turns", "system_text", "system_tokens")
    paired = boundaries.groupBy("conv_id", "border").agg(
        F.first(F.when(F.col("side") == 0, current_span), ignorenulls=True).alias(
            "own"
        ),
        F.first(F.when(F.col("side") == 1, trailing_turns), ignorenulls=True).alias(
            "previous"
        ),
    )
    return paired.where("own IS NOT NULL").select("conv_id", "own.*", "previous")


def _render_windows(spans: DataFrame, turn_budget: Column) -> DataFrame:
    is_continuation = F.col("start") > 0
    history_turns = F.filter(
        drop_null_elements("previous"),
        lambda turn: turn["start"] >= F.col("end") - turn_budget,
    )
    system_turn = F.when(
        is_continuation, render_turn(F.lit("system"), F.col("system_text"))
    )
    context = concat_text(
        BEGIN, null_to_empty(system_turn), F.array_join(history_turns["rendered"], "")
    )
    window_start = F.least(F.array_min(history_turns["start"]), "start")
    system_tokens = F.when(is_continuation, F.col("system_tokens")).otherwise(0)
    return spans.withColumn("context", context).select(
        "conv_id",
        F.col("start").alias("token_offset"),
        F.concat("context", F.array_join("turns.rendered", "")).alias("text"),
        F.length("context").alias("context_chars"),
        _loss_spans(F.col("turns"), F.length("context")).alias("loss_spans"),
        (BEGIN_TOKENS + system_tokens + F.col("end") - window_start).alias("n_tokens"),
    )


def _loss_spans(turns: Column, char_offset: Column) -> Column:
    opening_len, closing_len = map(len, ROLE_MARKERS["assistant"])

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        turn_len = F.length(turn["rendered"])
        span = F.struct(
            (acc["at"] + opening_len).alias("start"),
            (turn_len - opening_len - closing_len).alias("length"),
        )
        spans = F.when(turn["is_target"], F.array_append(acc["spans"], span))
        return F.struct(
            (acc["at"] + turn_len).alias("at"),
            spans.otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start int, length int>>")
    initial = F.struct(char_offset.alias("at"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial, accumulate_spans)["spans"]
