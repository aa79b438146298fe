"""Tests for exact deduplication."""

import hashlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetframe.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from fleetframe.llm.queries import exact_copies
from fleetframe.plans import load_equivalent_sql
from tests.comparison import assert_same_result, get_physical_plan, rows, run_in_duckdb
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns


def test_query_matches_equivalent_sql_without_python_udfs(spark, sample_dir):
    result_df = exact_copies(spark, sample_dir)
    assert_same_result(
        result_df, run_in_duckdb(load_equivalent_sql(exact_copies), sample_dir)
    )
    assert not any(node in get_physical_plan(result_df) for node in ("Python", "Arrow"))


@pytest.mark.parametrize("digest", [sha256, lambda text: F.length(text) % 2])
def test_groups_edge_case_rows_by_content_despite_hash_collisions(documents, digest):
    long_text = generate_text(50_000)
    input_df = documents(
        *[
            (1, None),
            (2, ""),
            (3, "Ab"),
            (4, "aB"),
            (4, "aB"),
            (None, "ab"),
            (5, "É"),
            (6, "é"),
        ],
        *[
            (7, long_text + "x"),
            (8, long_text + "y"),
            (9, long_text + "X"),
            (None, "alone"),
        ],
    )
    result_df = find_exact_duplicates(with_conflicting_columns(input_df), digest=digest)
    assert rows(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 4, 4, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 4, 4, False),
        (4, 4, 4, True),
        (4, 4, 4, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (7, 9, 2, False),
        (8, 8, 1, True),
        (9, 9, 2, True),
    ]


def test_handles_skewed_text_distribution(spark):
    text = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    input_df = spark.range(0, 30_000, 1, 6).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    groups_df = (
        find_exact_duplicates(input_df)
        .where("group_size > 1")
        .groupBy("keep_id", "group_size")
        .count()
    )
    assert rows(groups_df) == [(29_997, 10_000, 10_000)]


def test_drop_duplicates_keeps_one_full_row_per_text(documents):
    input_df = with_conflicting_columns(
        documents(
            (1, "a", "x"),
            (2, "A", None),
            (2, "A", None),
            (2, "b", "y"),
            (None, None, "z"),
        )
    )
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert rows(deduplicated_df, "doc_id", "text", "source", "key") == [
        (None, None, "z", "mine"),
        (2, "A", None, "mine"),
        (2, "b", "y", "mine"),
    ]


def test_empty_input(documents):
    assert find_exact_duplicates(documents()).isEmpty()


def test_duplicates_match_pairwise_comparison(documents):
    rng = Random(0)
    texts = ["".join(rng.choices("aAéÉ ", k=rng.randint(0, 3))) for _ in range(400)]
    input_rows = list(enumerate([*texts, *EDGE_CASE_TEXTS * 2]))
    input_rows += input_rows[:5]
    normalized_rows = [
        (doc_id, (text or "").encode().lower()) for doc_id, text in input_rows
    ]
    expected = Counter()
    for doc_id, text in normalized_rows:
        group_ids = [
            other_id for other_id, other_text in normalized_rows if other_text == text
        ]
        digest = hashlib.sha256(text).hexdigest()
        expected[
            doc_id, max(group_ids), len(group_ids), doc_id == max(group_ids), digest
        ] += 1
    assert (
        Counter(rows(find_exact_duplicates(documents(*input_rows).repartition(5))))
        == expected
    )
