"""Tests for line-level quality filtering rules."""

from collections import Counter
from itertools import groupby
from random import Random

from fleetframe.llm.quality import QualityRules, assess_quality, clean_documents
from fleetframe.llm.queries import quality_report
from fleetframe.sources.tables import read_table
from tests.comparison import get_physical_plan, rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def line_fails_rules(line, rules=QualityRules()):
    n_words = len(split_words(line))
    lowercased = line.lower()
    sentence_end = 0
    for i, char in enumerate(line):
        if char in ".!?:;…؟।":
            suffix = line[i + 1 :].lstrip("\"'”’»)]")
            sentence_end = (
                len(line) - len(suffix)
                if suffix[:1] in " \t\r\x0b\x0c"
                else sentence_end
            )
        elif char in "。！？":
            sentence_end = len(line) - len(line[i + 1 :].lstrip("」』”）"))
    char_runs = groupby(line, lambda char: char in "!?#*$%&~^=+_@")
    symbol_run_lengths = (len(list(run)) for is_symbol, run in char_runs if is_symbol)
    n_separators = sum(map(line.count, [*"|•·›→", " > ", " » ", " / "]))
    is_boilerplate = lowercased.strip(" \t\r.!…<>«»") in rules.navigation_lines
    is_boilerplate |= any(phrase in lowercased for phrase in rules.boilerplate_phrases)
    return n_words > 0 and (
        (is_boilerplate and n_words <= 30)
        or n_separators > 0.2 * n_words
        or sum(length > 1 for length in symbol_run_lengths) > 0.3 * n_words
        or sentence_end < 0.25 * len(line.rstrip(" "))
    )


def test_filter_decisions_and_clean_text_match_brute_force(documents, sample_texts):
    rng = Random(2)
    fragments = ["\n", "\n", " ", '."', "!! ", " | ", "x > y", "。", " z" * 20]
    fragments += ["Home", " Privacy Policy"]
    random_texts = [
        "".join(
            rng.choice([*fragments, *[generate_text(5, 40 * n + i)] * 6])
            for i in range(40)
        )
        for n in range(150)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *sample_texts.values()]
    expected = []
    for doc_id, text in enumerate(texts):
        clean_text = "\n".join(
            line for line in (text or "").split("\n") if not line_fails_rules(line)
        )
        n_words, *_, base_failed = reference_base_metrics(text)
        is_kept = (
            not base_failed and n_words - len(split_words(clean_text)) <= 0.4 * n_words
        )
        expected.append((doc_id, is_kept, clean_text))
    result_df = assess_quality(documents(*enumerate(texts)))
    assert rows(result_df, "doc_id", "kept", "clean_text") == expected


def test_base_metrics_match_brute_force(documents, sample_texts):
    rng = Random(1)
    random_texts = ["".join(rng.choices("ab#  \n", k=300)) for _ in range(20)]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *sample_texts.values()]
    result_df = assess_quality(with_conflicting_columns(documents(*enumerate(texts))))
    assert rows(result_df, "doc_id", *BASE_METRIC_COLUMNS) == [
        (n, *reference_base_metrics(t)) for n, t in enumerate(texts)
    ]
    assert result_df.where("kept AND base_failed").isEmpty()


def test_each_rule_removes_matching_lines(documents):
    valid_lines = [
        generate_text(60),
        "",
        'She said: "Yes."',
        "Call us today. +1 555 0100",
        "これは文です。",
    ]
    invalid_lines = {
        "n_punctuation_lines": ["a heading without an end", "BUY!! IT!! NOW!!"],
        "n_navigation_lines": [
            "Home | News | About us.",
            "« Previous",
            "Shop > Shoes > Red.",
        ],
        "n_boilerplate_lines": ["© 2020 Nobody. All Rights Reserved."],
    }
    text = "\n".join(
        [
            valid_lines[0],
            *(line for lines in invalid_lines.values() for line in lines),
            *valid_lines[1:],
        ]
    )
    result = assess_quality(documents((1, text))).first()
    assert result.clean_text == "\n".join(valid_lines)
    assert {rule: result[rule] for rule in invalid_lines} == {
        rule: len(invalid_lines[rule]) for rule in invalid_lines
    }
    assert result.kept


def test_rejects_document_exceeding_max_loss(documents):
    input_df = documents(
        *(
            (n, f"{generate_text(60)}\n{generate_text(n, seed=1)[:-1]}")
            for n in (40, 41)
        )
    )
    result_df = assess_quality(input_df, QualityRules(max_loss=0.4))
    assert rows(result_df, "n_removed_words", "base_failed", "kept") == [
        (40, False, True),
        (41, False, False),
    ]


def test_cleaning_updates_only_text_and_length_columns(table):
    text = generate_text(80)
    input_df = table(
        "doc_id long, text string, n_chars long",
        *[
            (None, f"Menu\n{text}", 1),
            (1, text, None),
            (1, text, None),
            (2, None, 0),
            (3, "", 0),
        ],
    )
    cleaned_df = clean_documents(with_conflicting_columns(input_df))
    assert cleaned_df.columns == with_conflicting_columns(input_df).columns
    assert rows(cleaned_df, "doc_id", "text", "n_chars", "found") == [
        (doc_id, text, len(text), "mine") for doc_id in (None, 1, 1)
    ]
    assert get_physical_plan(cleaned_df).count("sort_array") == 2


def test_filter_decisions_match_labels_without_shuffle_or_python_udfs(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    report_df = quality_report(spark, data_dir)
    assert not any(
        node in get_physical_plan(report_df) for node in ("Exchange", "Python", "Arrow")
    )
    labelled_df = report_df.where("NOT base_failed").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(rows(labelled_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_empty_input(documents):
    assert assess_quality(documents()).isEmpty()
