"""Tests for reconciling a copy against its source, using synthetic drift."""

from collections import Counter
from datetime import datetime
from math import nan
from random import Random

import pytest

from fleetframe.errors import FleetError
from fleetframe.jobs.verify_copy import verify_copy
from fleetframe.operators.differences import compare_rows
from fleetframe.operators.sieve import bloom_prefilter
from fleetframe.sources.datasets import Dataset
from tests.comparison import rows, sum_shuffle_metric

OUTCOME_COLUMNS = ("difference", "row_count", "changed_columns")


def test_keyless_rows_are_compared_as_multisets(table):
    rng = Random(0)
    values = [None, "", "a", "A", "a ", "aa"]
    source, copy = (
        [tuple(rng.choices(values, k=2)) for _ in range(150)] for _ in range(2)
    )
    diff_df = compare_rows(
        *(table("x string, `odd.y` string", *side) for side in (source, copy))
    )
    counts = {
        (row[0], tuple(row.source_row or row.copy_row)): row[1]
        for row in diff_df.collect()
    }
    assert counts == {
        **{("missing", row): n for row, n in (Counter(source) - Counter(copy)).items()},
        **{("extra", row): n for row, n in (Counter(copy) - Counter(source)).items()},
    }


def test_values_are_compared_exactly(table):
    noon = datetime(2025, 3, 9, 12)
    schema = "id int, real double, times array<timestamp_ntz>, tags map<string, int>, raw binary"
    defaults = {
        "real": nan,
        "times": [noon, None],
        "tags": {"a": 1, "b": None},
        "raw": b"\x00",
    }
    drift = [
        {"tags": {"b": None, "a": 1}},
        {"real": None},
        {"times": [None, noon], "raw": b""},
        {"times": [noon.replace(microsecond=1), None]},
        {"tags": {"a": 1}},
    ]
    source_df = table(schema, *({"id": n} for n in range(5)), **defaults)
    copy_df = table(
        schema, *({"id": n, **change} for n, change in enumerate(drift)), **defaults
    )
    assert rows(
        compare_rows(source_df, copy_df, ["id"]), "copy_row.id", "changed_columns"
    ) == [
        (1, ["real"]),
        (2, ["raw", "times"]),
        (3, ["times"]),
        (4, ["tags"]),
    ]


def test_duplicate_and_null_keys_are_matched_where_possible(table):
    source_df = table(
        "id int, row string", (1, "a"), (1, "a"), (1, "b"), (1, "c"), (None, "x")
    )
    copy_df = table("id int, row string", (1, "a"), (1, "z"), (None, "X"), (2, "a"))
    collated_dfs = (
        df.selectExpr("id", "collate(row, 'UTF8_LCASE') AS row")
        for df in (source_df, copy_df)
    )
    assert rows(compare_rows(*collated_dfs, ["id"]), *OUTCOME_COLUMNS) == [
        ("changed", 1, ["row"]),
        ("changed", 1, ["row"]),
        ("extra", 1, None),
        ("missing", 2, None),
    ]


def test_reports_schema_drift_and_compares_common_columns(spark, table, tmp_path):
    source = Dataset(spark, f"{tmp_path}/source")
    copy = Dataset(spark, f"{tmp_path}/copy")
    source_df = table("a int, b int, n int, gone int", (1, None, 5), (1, 2, 6))
    copy_df = table(
        "new int, n string, b int, a int", (0, "5", None, 1), (0, "7", 2, 1)
    )
    source.write({"both": source_df, "keyless": source_df, "lost": source_df})
    copy.write({"both": copy_df, "keyless": copy_df, "found": copy_df})
    files_before = set(tmp_path.rglob("*"))

    verification = verify_copy(source, copy, {"both": ["a", "b"], "keyless": ["gone"]})

    assert [diff for diff in verification.schema if diff.table != "keyless"] == [
        ("both", "n", "changed"),
        ("both", "gone", "missing"),
        ("both", "new", "extra"),
        ("found", None, "extra"),
        ("lost", None, "missing"),
    ]
    assert rows(verification.report()) == [
        ("both", "1,2", "changed", 1, "n"),
        ("keyless", "1", "extra", 1, None),
        ("keyless", "1", "missing", 1, None),
    ]
    assert not verification.is_faithful() and verify_copy(source, source).is_faithful()
    assert set(tmp_path.rglob("*")) == files_before
    with pytest.raises(FleetError, match="COLUMN_NOT_FOUND"):
        verify_copy(source, copy, {"both": ["misspelt"]})


def test_matching_rows_are_shuffled_only_as_hashes(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source_df = spark.range(10_000).selectExpr(
        "id", "repeat(md5(string(id)), 30) AS text"
    )
    diff_df = compare_rows(source_df, source_df.where("id % 100 > 0"), ["id"])
    assert sum_shuffle_metric(diff_df, "dataSize") < 2_000_000
    assert rows(diff_df, "source_row.id") == [(n,) for n in range(0, 10_000, 100)]


@pytest.mark.parametrize("max_blocks, most", [(1, 50_000), (100, 6_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_blocks, most
):
    monkeypatch.setattr("fleetframe.operators.sieve.MAX_BLOCKS", max_blocks)
    candidates = rows(
        bloom_prefilter(spark.range(50_000), spark.range(0, 50_000, 10), ["id"])
    )
    assert [n for (n,) in candidates if n % 10 == 0] == list(range(0, 50_000, 10))
    assert len(candidates) <= most
