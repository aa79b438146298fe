"""Tests for the corpus query command-line interface."""

from fleetframe.llm.__main__ import main


def test_writes_query_result_to_parquet(
    spark, configure, sample_dir, sample_texts, tmp_path
):
    configure({"spark.sql.session.timeZone": "UTC"})
    main(["exact_copies", sample_dir, f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(sample_texts)
