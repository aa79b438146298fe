"""Tests for source mixing with weighted fair queueing."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetframe.errors import FleetError
from fleetframe.llm import mixing
from fleetframe.llm.mixing import MixtureConfig, mix_documents, plan_mix
from fleetframe.llm.prefix_sums import with_prefix_sums
from fleetframe.llm.queries import MIXTURE, source_mix
from fleetframe.session import materialize
from tests.comparison import rows
from tests.llm.replays import reference_mixture_ids, reference_mixture_targets
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns, split_words


def assert_meets_targets(plan):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_mixture_targets(source_sizes)
    for row in plan:
        assert row.taken in (0, row.size, 2 * row.size)
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_sizes[row.source] - row.target) < max(
            max_doc_sizes[row.source], 1
        )
    assert abs(sampled_sizes.total() - 1.5 * source_sizes.total()) <= max(
        max_doc_sizes.values()
    )


@pytest.fixture(scope="module")
def skewed(documents):
    rng = Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "é", "", None], [30, 20, 10, 2, 10, 10], k=900
    )
    synthetic_rows = (
        (n, "w " * rng.randint(0, 20), source) for n, source in enumerate(sources)
    )
    return documents(
        *synthetic_rows, (900, None, "wordless"), *[(None, "x y", "a")] * 3
    )


def test_query_meets_source_targets(spark, sample_dir, sample_texts):
    plan = source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()
    }
    assert_meets_targets(plan)


def test_plan_is_independent_of_partitioning(skewed, configure):
    plan = plan_mix(skewed, MIXTURE).collect()
    assert_meets_targets(plan)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert Counter(plan_mix(skewed.repartition(5), MIXTURE).collect()) == Counter(plan)


def test_every_mixture_prefix_follows_source_weights(skewed):
    input_df = with_conflicting_columns(skewed)
    mixture = MixtureConfig({"hot": 3, None: 1}, 0.6, max_epochs=3)
    mixed_df = mix_documents(input_df, mixture)
    assert mixed_df.columns == input_df.columns
    words_by_source = Counter()
    words_by_doc = Counter()
    for row in mixed_df.collect():
        words_by_source[row.source] += len(split_words(row.text))
        words_by_doc[row.doc_id] += len(split_words(row.text))
        assert abs(words_by_source["hot"] / 3 - words_by_source[None]) <= 40
    assert set(words_by_source) == {"hot", None}
    plan_df = plan_mix(input_df, mixture).where("taken > 0")
    assert words_by_doc == dict(rows(plan_df, "doc_id", "taken"))


def test_oversized_budget_samples_all_documents_for_max_epochs(documents):
    input_df = documents(
        *((n % 9, text, str(n % 2)) for n, text in enumerate(EDGE_CASE_TEXTS * 2))
    )
    plan_df = plan_mix(input_df, MixtureConfig([1], budget=9, max_epochs=2))
    sizes = sorted(len(split_words(text)) for text in EDGE_CASE_TEXTS * 2)
    assert rows(plan_df, "size", "taken") == [(size, 2 * size) for size in sizes]


@pytest.mark.parametrize("hot_text", [None, "the same words"])
def test_heavily_duplicated_row_is_spread_across_partitions(
    spark, configure, monkeypatch, hot_text
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        }
    )
    max_partition_sizes = []

    def record_max_partition_size(df):
        max_partition_sizes.append(
            max(rows(df.groupBy(F.spark_partition_id()).count(), "count"))
        )
        return df

    def prefix_sums_spy(df, order, **sums):
        return record_max_partition_size(with_prefix_sums(df, order, **sums))

    monkeypatch.setattr(mixing, "with_prefix_sums", prefix_sums_spy)
    hot_row = F.struct(
        F.expr("-1L doc_id"), F.lit(hot_text).alias("text"), F.expr("'hot' source")
    )
    regular_row = F.expr("struct(id AS doc_id, 'two words' AS text, 'usual' AS source)")
    row = F.when(F.col("id") % 3 == 0, hot_row).otherwise(regular_row)
    input_df = spark.range(0, 12_000, 1, 8).select(row.alias("row")).select("row.*")

    assert_meets_targets(
        record_max_partition_size(materialize(plan_mix(input_df, MIXTURE))).collect()
    )
    assert max(max_partition_sizes) < (4_000,)


def test_prefix_sums_span_partitions_and_arrow_batches(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    result_df = with_prefix_sums(
        spark.range(2000).orderBy(F.xxhash64("id")), ["id"], before="id"
    )
    assert rows(result_df) == [(n, n * (n - 1) // 2) for n in range(2000)]


def test_handles_empty_input_and_rejects_empty_weights(documents):
    assert plan_mix(documents(), MIXTURE).isEmpty()
    with pytest.raises(FleetError, match="INVALID_MIXTURE"):
        MixtureConfig([])


def test_mixture_matches_sequential_fair_queueing(documents):
    rng = Random(5)
    sources = ["hot"] * 4 + ["a", "B", "", None]
    texts = [*EDGE_CASE_TEXTS[:-1], *("w " * rng.randint(1, 40) for _ in range(300))]
    input_rows = [(n, text, rng.choice(sources)) for n, text in enumerate(texts)]
    input_rows += [input_rows[20], input_rows[20], (None, "no id", "a")]
    mixed_df = mix_documents(documents(*input_rows), MIXTURE)
    assert [row.doc_id for row in mixed_df.collect()] == reference_mixture_ids(
        input_rows
    )
