"""Test the chat template and token-budgeted windows. All conversations are synthetic."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetframe.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    parse_turns,
    extract_span_text,
    unescape,
)
from fleetframe.llm.chat_windows import format_conversations
from tests.comparison import get_physical_plan, rows
from tests.llm.samples import generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_windows(windows):
    context = F.substr("text", F.lit(1), "context_chars")
    return windows.withColumns(
        {
            "context": parse_turns(context),
            "new": parse_turns(F.substr("text", F.col("context_chars") + 1)),
            "loss": extract_span_text(F.col("text"), F.col("loss_spans")),
        }
    ).orderBy("conv_id", "token_offset")


def tokens(turns):
    return sum(len(text) + 2 for _, text in turns)


def reference_window_spans(turns, budget, history):
    """Return each window's new turns, computed by scanning the window boundaries in order."""
    capacity = budget - 1 - (tokens(turns[:1]) if turns[0][0] == "system" else 0)
    exchanges = []
    for previous_turn, turn in zip([("", ""), *turns], turns):
        if (previous_turn[0], turn[0]) == ("user", "assistant") and tokens(
            [previous_turn, turn]
        ) <= capacity:
            exchanges[-1].append(turn)
        else:
            exchanges.append([turn])
    spans = []
    boundary = budget - 1
    start = 0
    is_closed = True
    for exchange in exchanges:
        end = start + tokens(exchange)
        previous_boundary = boundary
        while boundary < end:
            boundary += capacity - min(history, capacity // 2)
        if is_closed or boundary > previous_boundary:
            spans.append([])
        spans[-1] += exchange
        start, is_closed = end, boundary >= budget and start < boundary - capacity
    return spans


def test_short_conversation_fits_in_one_window(table):
    turns_df = table(
        TURNS_SCHEMA,
        (1, 2, "assistant", "😀</s>"),
        (1, 0, "system", "S"),
        (1, 1, "user", "U"),
    )
    windows = format_conversations(turns_df)
    text = r"<s>[SYS]S[/SYS][INST]U[/INST][ANSWER]😀<\/s></s>"
    assert rows(windows, "text", "context_chars", "loss_spans") == [
        (text, 3, [(37, 6)])
    ]
    assert not any(node in get_physical_plan(windows) for node in ("Python", "Arrow"))
    assert get_physical_plan(format_conversations(turns_df)).count("Exchange") == 1


def test_escape_leaves_no_control_strings_and_round_trips(table):
    rng = Random(0)
    parts = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        *"<<[[\\\\$\n",
    ]
    texts = ["".join(rng.choices(parts, k=6)) for _ in range(2000)]
    escaped_df = table("text string", *zip(texts)).withColumn(
        "escaped", escape(F.col("text"))
    )
    for text, escaped, unescaped in escaped_df.withColumn(
        "back", unescape(F.col("escaped"))
    ).collect():
        assert unescaped == text
        assert not any(control in escaped for control in CONTROL_STRINGS)


@pytest.mark.parametrize("turns_per_task", [10, 10_000])
def test_windows_respect_token_budget_and_train_on_each_answer_once(
    table, configure, turns_per_task
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng, conversations = Random(1), {}
    for conv_id, n_turns in enumerate([400, 1, 2, 9, 30, 31]):
        sizes = rng.choices([0, 3, 8, 15, 40, 200], [2, 9, 9, 9, 3, 1], k=n_turns)
        turns = [
            (("user", "assistant")[n % 2], "".join(rng.choices("abc<[\n", k=size)))
            for n, size in enumerate(sizes)
        ]
        conversations[conv_id] = [("system", "Be brief.")] * (conv_id % 2 == 0) + turns
    input_rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    windows = format_conversations(
        table(TURNS_SCHEMA, *input_rows), 100, 30, F.length, turns_per_task
    )

    parsed_windows = parse_windows(windows).collect()
    assert {window.conv_id for window in parsed_windows} == set(conversations)
    for conv_id, conv_windows in groupby(parsed_windows, lambda window: window.conv_id):
        turns, conv_windows, turn_offset = conversations[conv_id], list(conv_windows), 0
        assert [window.new for window in conv_windows] == reference_window_spans(
            turns, 100, 30
        )
        for window in conv_windows:
            system_turns = turns[:1] if turn_offset and turns[0][0] == "system" else []
            history = window.context[len(system_turns) :]
            assert (
                window.context
                == system_turns + turns[turn_offset - len(history) : turn_offset]
            )
            assert window.new == turns[turn_offset : turn_offset + len(window.new)]
            assert window.loss == "".join(
                text for role, text in window.new if role == "assistant"
            )
            assert window.n_tokens == 1 + tokens(window.context + window.new)
            assert tokens(history) <= 30
            assert window.n_tokens <= 100 or (len(window.new), history) == (1, [])
            turn_offset += len(window.new)
        assert turn_offset == len(turns)
    assert any(
        role == "assistant" for window in parsed_windows for role, _ in window.context
    )


def test_question_and_answer_stay_in_same_window(table):
    turns = [
        (None, n, ("user", "assistant")[n % 2], generate_text(300, seed=n))
        for n in range(20)
    ]
    windows = parse_windows(
        format_conversations(table(TURNS_SCHEMA, *turns), turns_per_task=3)
    ).collect()
    assert [[role for role, _ in window.new] for window in windows] == [
        ["user", "assistant"]
    ] * 10


def test_edge_case_rows(table):
    long_text = generate_text(40_000)
    turns_df = table(
        TURNS_SCHEMA,
        *[
            (None, None, "user", "last"),
            (None, 3, None, None),
            (None, -1, "[TEXT]", "[/TEXT]"),
        ],
        *[(1, 0, "user", "b"), (1, 0, "user", "a"), *[(1, 1, "assistant", "x")] * 2],
        *[
            (2, 0, "system", long_text),
            (2, 1, "assistant", long_text),
            (2, 2, "system", "later"),
        ],
    )
    parsed_windows = parse_windows(
        format_conversations(with_conflicting_columns(turns_df))
    )
    assert [
        tuple(row)
        for row in parsed_windows.select("conv_id", "context", "new", "loss").collect()
    ] == [
        (None, [], [("[TEXT]", "[/TEXT]"), ("", ""), ("user", "last")], ""),
        (
            1,
            [],
            [("user", "a"), ("user", "b"), ("assistant", "x"), ("assistant", "x")],
            "xx",
        ),
        (2, [], [("system", long_text)], ""),
        (2, [], [("assistant", long_text)], long_text),
        (2, [], [("system", "later")], ""),
    ]


def test_empty_input(table):
    assert format_conversations(table(TURNS_SCHEMA)).isEmpty()
