"""K-means clustering of servers by workload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.operators.ordered import row_number, with_running_aggregates
from fleetframe.operators.workload import is_blocked, is_user_request
from fleetframe.session import materialize
from fleetframe.sources.tables import REQUEST_KEY

WORKLOAD_FEATURES = ("log_elapsed", "log_reads", "blocked_share")

_SLICES_PER_STDDEV = 1000

Centroids = dict[int, list[float]]


def compute_workload_features(requests: DataFrame, min_requests: int = 20) -> DataFrame:
    """Return each server's mean log elapsed time, mean log reads and blocked share of user requests."""
    elapsed = F.col("total_elapsed_time")
    reads = F.col("logical_reads")
    return (
        requests.where(is_user_request() & (elapsed >= 0) & (reads >= 0))
        .select(*REQUEST_KEY, elapsed, reads, is_blocked().alias("is_blocked"))
        .distinct()
        .groupBy("server_id")
        .agg(
            F.count("*").alias("requests"),
            F.avg(F.log1p(elapsed)).alias("log_elapsed"),
            F.avg(F.log1p(reads)).alias("log_reads"),
            F.avg(F.col("is_blocked").cast("double")).alias("blocked_share"),
        )
        .where(F.col("requests") >= min_requests)
        .drop("requests")
    )


def cluster_servers(
    servers: DataFrame,
    features: Sequence[str] = WORKLOAD_FEATURES,
    clusters: int = 4,
    min_gain: float = 0.005,
) -> DataFrame:
    """Add a zero-based ``cluster_no`` by running k-means on the standardised features.

    Centroids are initialised from quantile buckets of the first feature, the natural manual
    baseline. No iteration can increase the within-cluster variance, so the result is deterministic
    and never worse than that baseline. Iteration stops once the explained share of the variance
    improves by no more than ``min_gain``.
    """
    servers = materialize(servers)
    count, *feature_stats = servers.agg(
        F.count("*"), *(F.struct(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    if count == 0:
        return servers.withColumn("cluster_no", F.lit(0))

    scaled = [
        _standardise(name, *stats) for name, stats in zip(features, feature_stats)
    ]
    points = servers.withColumn("point", F.array(*scaled))
    slice_id = F.floor(scaled[0] * _SLICES_PER_STDDEV)
    ranked = with_running_aggregates(
        points, [], [features[0], "server_id"], slice_id, rank=row_number()
    )
    centroids, explained = _compute_centroids(
        ranked, _quantile_bucket(F.col("rank"), count, clusters), len(features)
    )
    while True:
        prev_explained = explained
        centroids, explained = _compute_centroids(
            points, _nearest_centroid(centroids), len(features)
        )
        if explained - prev_explained <= min_gain * count * len(features):
            return points.withColumn("cluster_no", _nearest_centroid(centroids)).drop(
                "point"
            )


def _standardise(name: str, mean: float, stddev: float) -> Column:
    """Return the feature's z-score, or 0 if it is constant up to floating-point noise."""
    is_constant = stddev <= 1e-12 * abs(mean)
    return F.lit(0.0) if is_constant else (F.col(name) - mean) / stddev


def _quantile_bucket(rank: Column, count: int, num_buckets: int) -> Column:
    """Map ranks 1 to ``count`` to equal-sized buckets; the first buckets absorb any remainder."""
    size, remainder = divmod(count, num_buckets)
    bounds = [
        bucket * size + min(bucket, remainder) for bucket in range(1, num_buckets)
    ]
    return sum(((rank > bound).cast("int") for bound in bounds), F.lit(0))


def _compute_centroids(
    points: DataFrame, cluster: Column, dimensions: int
) -> tuple[Centroids, float]:
    """Return the cluster centroids and the explained sum of squares."""
    mean = F.array(*(F.avg(F.col("point")[axis]) for axis in range(dimensions)))
    rows = points.groupBy(cluster.alias("cluster_no")).agg(F.count("*"), mean).collect()
    explained = sum(size * x * x for _, size, centroid in rows for x in centroid)
    return {cluster_no: centroid for cluster_no, _, centroid in rows}, explained


def _nearest_centroid(centroids: Centroids) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        squares = F.zip_with("point", F.lit(centroid), lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x)

    candidates = [
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(cluster_no).alias("number"),
        )
        for cluster_no, centroid in centroids.items()
    ]
    return F.array_min(F.array(*candidates))["number"]
