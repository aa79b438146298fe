"""Rule-based quality filtering: remove non-prose lines, then keep or reject each document.

All rules are evaluated per row with built-in functions, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.text import null_to_empty
from fleetframe.llm.text import bind, map_sliding_windows, words

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Matches through the last sentence terminator, including any closing quotes and brackets.
_COMPLETE_SENTENCES_PATTERN = (
    r"""(?s)^.*(?:[.!?:;…؟।]["'”’»)\]]*(?=\s|$)|[。！？][」』”）]*)"""
)
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&~^=+_@]{2,}"
_MENU_SEPARATOR_PATTERN = r"[|•·›→]| [>»/] "

# Navigation link text, and boilerplate phrases from legal and technical notices.
NAVIGATION_LINES = (
    "home",
    "menu",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "click here",
    "log in",
    "sign in",
    "sign up",
    "share this",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds.

    A line fails the *punctuation* rule if the fraction after its last sentence terminator exceeds
    ``max_unfinished``, or if it has more than ``max_punctuation_runs`` runs such as ``!!`` per word.
    It fails the *navigation* rule if it matches one of ``navigation_lines``, or has more than
    ``max_separators`` menu separators per word. It fails the *boilerplate* rule if it contains one of
    ``boilerplate_phrases`` and has at most ``notice_words`` words. Phrases must be lowercase.

    A document fails the base check if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of them are in repeated trigrams. It is also rejected if the
    fraction of its words in failing lines exceeds ``max_loss``.
    """

    max_unfinished: float = 0.75
    max_punctuation_runs: float = 0.3
    max_separators: float = 0.2
    notice_words: int = 30
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss: float = 0.4


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a keep flag for each row of ``documents (doc_id, text)``.

    Columns describing the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier one), ``n_repeat_words`` and ``base_failed``. Columns
    describing the cleaning: the number of lines removed by each rule, ``n_removed_words``,
    ``clean_text`` and ``kept``.

    Blank lines are preserved, so a text with no failing lines is returned unchanged. Null text is
    treated as empty: all its metrics are 0 and it is rejected. Rows are evaluated independently,
    regardless of their ids.
    """
    return documents.select(
        "doc_id", F.inline(F.array(_assess_text(null_to_empty("text"), rules)))
    )


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with failing lines removed from ``text``.

    ``n_chars`` is recomputed if present. All other columns are unchanged.
    """
    # Using a generator stops the optimiser from re-evaluating the assessment in the filter.
    assessment = F.explode(F.array(_assess_text(null_to_empty("text"), rules)))
    assessed = documents.select(F.struct("*").alias("row"), assessment.alias("found"))
    row = F.col("row").withField("text", F.col("found.clean_text"))
    if "n_chars" in documents.columns:
        row = row.withField("n_chars", F.length("found.clean_text").cast("long"))
    return assessed.where("found.kept").select(row.alias("row")).select("row.*")


def _assess_text(text: Column, rules: QualityRules) -> Column:
    def add_quality_flags(metrics: Column) -> Column:
        too_short = metrics.n_words < rules.min_words
        too_repetitive = (
            100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
        )
        within_loss_limit = metrics.n_removed_words <= rules.max_loss * metrics.n_words
        base_failed = too_short | too_repetitive
        return metrics.withField("base_failed", base_failed).withField(
            "kept", ~base_failed & within_loss_limit
        )

    lines = F.transform(F.split(text, "\n"), lambda line: _assess_line(line, rules))
    return bind(
        bind(lines, lambda assessed_lines: _compute_text_metrics(text, assessed_lines)),
        add_quality_flags,
    )


def _assess_line(line: Column, rules: QualityRules) -> Column:
    return bind(
        words(line),
        lambda line_words: F.struct(
            line.alias("text"),
            line_words.alias("words"),
            _first_failed_rule(line, F.size(line_words), rules).alias("failed"),
        ),
    )


def _first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes."""

    def exceeds_match_rate(max_per_word: float, pattern: str) -> Column:
        return F.regexp_count(line, F.lit(pattern)) > max_per_word * n_words

    def match_phrase_rules(lower_line: Column) -> Column:
        phrases = F.array(*map(F.lit, rules.boilerplate_phrases)).cast("array<string>")
        is_link = F.btrim(lower_line, F.lit(" \t\r.!…<>«»")).isin(
            *rules.navigation_lines
        )
        has_phrase = F.exists(phrases, lambda phrase: lower_line.contains(phrase))
        return F.when(is_link, "navigation").when(has_phrase, "boilerplate")

    complete_length = F.length(F.regexp_extract(line, _COMPLETE_SENTENCES_PATTERN, 0))
    is_incomplete = complete_length < (1 - rules.max_unfinished) * F.length(
        F.rtrim(line)
    )
    failed_rule = F.coalesce(
        F.when(n_words <= rules.notice_words, bind(F.lower(line), match_phrase_rules)),
        F.when(
            exceeds_match_rate(rules.max_separators, _MENU_SEPARATOR_PATTERN),
            "navigation",
        ),
        F.when(
            is_incomplete
            | exceeds_match_rate(rules.max_punctuation_runs, _PUNCTUATION_RUN_PATTERN),
            "punctuation",
        ),
    )
    return F.when(n_words > 0, failed_rule)


def _compute_text_metrics(text: Column, lines: Column) -> Column:
    def count_removed_lines(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.failed == rule))

    def count_duplicates(texts: Column) -> Column:
        return F.size(texts) - F.size(F.array_distinct(texts))

    def build_metrics(all_words: Column) -> Column:
        non_blank_lines = F.filter(lines, lambda line: F.size(line.words) > 0)
        removed_lines = F.filter(lines, lambda line: line.failed.isNotNull())
        retained_lines = F.filter(lines, lambda line: line.failed.isNull())
        counts = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.concat_ws("", all_words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind(non_blank_lines.text, count_duplicates),
            "n_repeat_words": _count_repeated_trigram_words(all_words),
            "n_punctuation_lines": count_removed_lines("punctuation"),
            "n_navigation_lines": count_removed_lines("navigation"),
            "n_boilerplate_lines": count_removed_lines("boilerplate"),
            "n_removed_words": F.size(F.flatten(removed_lines.words)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            F.array_join(retained_lines.text, "\n").alias("clean_text"),
        )

    return bind(F.flatten(lines.words), build_metrics)


def _count_repeated_trigram_words(all_words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Duplicates are found by sorting. Sorting strings is slow, so each trigram's hash and position are
    packed into a long and sorted first. Only trigrams that share a hash are compared as strings.
    """

    def pack_hash_and_position(pos: Column, *trigram: Column) -> Column:
        return F.shiftleft(F.xxhash64(*trigram), 32) + pos

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = F.concat_ws(
            " ", all_words[pos], all_words[pos + 1], all_words[pos + 2]
        )
        return F.struct(trigram.alias("window"), pos.alias("at"))

    candidates = _filter_duplicates_by_key(
        map_sliding_windows(all_words, 3, pack_hash_and_position),
        lambda packed: F.shiftright(packed, 32),
    )
    duplicates = _filter_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram.window
    )
    covered_positions = F.transform(
        duplicates, lambda trigram: F.array(trigram.at, trigram.at + 1, trigram.at + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort primarily by that key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def matches_adjacent_key(item: Column, index: Column) -> Column:
            prev_item = F.get(sorted_items, index - 1)
            next_item = F.get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, matches_adjacent_key)

    return bind(F.sort_array(items), keep_adjacent_duplicates)
