"""Tests that results are unchanged when shuffle outputs are lost, as on executor failure."""

import pytest

from fleetframe.llm import queries


def drop_shuffle_outputs(spark):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    tracker.removeOutputsOnExecutor(
        spark.sparkContext.getConf().get("spark.executor.id")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.near_copies,
        queries.source_mix,
        queries.token_shard_digests,
        queries.shared_prefixes,
        queries.packed_pieces,
    ],
)
def test_lost_stages_are_recomputed_deterministically(
    spark, sample_dir, configure, query
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    result_df = query(spark, sample_dir)
    expected = sorted(result_df.collect())

    row_iterator = result_df.toLocalIterator()
    first_row = next(row_iterator)
    drop_shuffle_outputs(spark)
    assert sorted([first_row, *row_iterator]) == expected
