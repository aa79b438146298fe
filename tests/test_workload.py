"""Test workload estimates and clustering against exact, brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest

from fleetframe.functions.shapes import normalize_statement
from fleetframe.operators import workload
from fleetframe.operators.clustering import WORKLOAD_FEATURES, cluster_servers
from fleetframe.plans.activity import queries
from tests.comparison import rows


@pytest.fixture(params=["ordinary", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.01")


@pytest.fixture
def requests(data_dir):
    return pd.read_parquet(f"{data_dir}/request_polls.parquet")


@pytest.fixture
def flood(spark):
    """Return one server's requests, with row count and cardinality above every sketch's capacity."""
    return spark.range(0, 200_000, numPartitions=8).selectExpr(
        "1L AS server_id",
        "60 AS session_no",
        "id * 7919 % 200000 AS total_elapsed_time",
        "CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 201 = 1 THEN 'almost' ELSE 'once ' || id END"
        " AS sql_text",
    )


def test_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, requests
):
    user_requests = requests[requests.session_no > 50].dropna(
        subset="total_elapsed_time"
    )
    estimates = queries.request_time_percentiles(spark, data_dir).collect()
    assert sorted(row.server_id for row in estimates) == sorted(
        set(user_requests.server_id)
    )
    for server_id, count, *percentiles in estimates:
        times = user_requests.total_elapsed_time[
            user_requests.server_id == server_id
        ].to_numpy()
        assert count == len(times)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            assert value in times
            assert (times < value).sum() <= math.ceil((quantile + 0.002) * count)
            assert (times <= value).sum() >= math.floor((quantile - 0.002) * count)


def test_distinct_statement_estimate_is_exact_at_low_cardinality(
    spark, data_dir, requests
):
    texts_by_server = (
        requests[requests.sql_text.fillna("") != ""].groupby("server_id").sql_text
    )
    expected = list(texts_by_server.agg(["size", "nunique"]).itertuples(name=None))
    assert rows(queries.distinct_statement_estimate(spark, data_dir)) == expected


def test_sketches_stay_accurate_at_high_cardinality(flood):
    [(_, _, *percentiles)] = rows(workload.estimate_elapsed_percentiles(flood))
    assert percentiles == pytest.approx(
        [100_000, 190_000, 198_000], abs=0.002 * 200_000
    )

    [(_, _, estimate)] = rows(workload.estimate_distinct_statements(flood))
    assert estimate == pytest.approx(198_000, rel=0.03)
    dupes_df = flood.union(flood.where("total_elapsed_time < 9999")).coalesce(1)
    assert (
        workload.estimate_distinct_statements(dupes_df).first().distinct_statements
        == estimate
    )

    assert rows(workload.find_frequent_statements(flood, 0.005)) == [
        ("often", 1000, 200_000)
    ]


def test_cluster_inertia_is_no_worse_than_equal_frequency_bins(
    spark, data_dir, requests
):
    valid_requests = requests.drop_duplicates().query(
        "session_no > 50 and total_elapsed_time >= 0 and logical_reads >= 0"
    )
    metrics_by_server = valid_requests.assign(
        log_elapsed=np.log1p(valid_requests.total_elapsed_time),
        log_reads=np.log1p(valid_requests.logical_reads),
        blocked_share=valid_requests.blocked_by > 0,
    ).groupby("server_id")
    features = metrics_by_server[list(WORKLOAD_FEATURES)].mean()[
        metrics_by_server.size() >= 20
    ]

    actual = queries.server_workload_clusters(spark, data_dir).toPandas()
    actual = actual.set_index("server_id").sort_index()

    pd.testing.assert_frame_equal(actual[list(WORKLOAD_FEATURES)], features)
    assert set(actual.cluster_no) <= {0, 1, 2, 3}
    scaled = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    bins = np.array_split(
        scaled.sort_values("log_elapsed", kind="stable").to_numpy(), 4
    )
    clusters = [group.to_numpy() for _, group in scaled.groupby(actual.cluster_no)]
    assert (
        within_cluster_sum_of_squares(clusters)
        <= within_cluster_sum_of_squares(bins) + 1e-9
    )


def within_cluster_sum_of_squares(groups):
    return sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in groups if len(group)
    )


def test_clustering_separates_uneven_groups_and_ignores_constant_features(table):
    points = [(n, 0.1, float(n // 8 * 100 + n % 2)) for n in range(10)]
    servers_df = table("server_id bigint, flat double, load double", *points)
    result_df = cluster_servers(servers_df, ["load", "flat"], clusters=2)
    assert [label for _, label in rows(result_df, "server_id", "cluster_no")] == [
        0
    ] * 8 + [1] * 2


def test_normalize_statement_masks_literals_and_preserves_identifiers(table):
    expected = {
        "SELECT * FROM T1 WHERE id IN (1, 2 ,@p3) AND x = 'it''s; 5';": (
            "select * from t1 where id in (?) and x = ?"
        ),
        " ;\tEXEC É_2  @@v,\r\nN'open, 7": "exec É_2 ?, n?",
        "SET a@b = 0x1F + 12ab - 1.5,,2 -- 9": "set a@b = 0x1f + 12ab - ?.?,,? -- ?",
        " ; ;": "",
        "IN (" + "1, " * 50_000 + "'" + "''" * 50_000 + "')": "in (?)",
    }
    result_df = table("text string", *zip(expected)).select(
        "text", normalize_statement("text")
    )
    assert dict(result_df.collect()) == expected
