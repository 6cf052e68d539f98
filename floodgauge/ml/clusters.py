"""Unsupervised k-means clustering of sources by traffic behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, col, count, lit, sqrt, struct

from floodgauge.functions.stats import fraction_where
from floodgauge.session import cached, materialise

BEHAVIOUR_FEATURES = ("udp_share", "syn_share", "web_share", "unanswered_share")


def source_behaviour(records: DataFrame) -> DataFrame:
    """Aggregate clean records into ``requests`` and :data:`BEHAVIOUR_FEATURES` per source."""
    return records.groupBy("source_ip").agg(
        count("*").alias("requests"),
        fraction_where(col("protocol") == "UDP").alias("udp_share"),
        fraction_where(col("flags") == "SYN").alias("syn_share"),
        fraction_where(col("http_method").isNotNull()).alias("web_share"),
        fraction_where(col("response_time_ms").isNull()).alias("unanswered_share"),
    )


def cluster_sources(
    records: DataFrame, num_clusters: int = 6, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Return each source's features, ``cluster_id`` and ``distance`` to the nearest centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` is used.
    """
    sources_df = materialise(source_behaviour(records), "source-behaviour")
    centroids = sorted(
        _fit_centroids(
            sources_df.select(*BEHAVIOUR_FEATURES), num_clusters, num_runs, seed
        )
    )
    candidates = [
        struct(
            _distance_to_centroid(centroid),
            lit(cluster_id).cast("bigint").alias("cluster_id"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return sources_df.withColumn("nearest", array_min(array(*candidates))).select(
        *sources_df.columns, "nearest.cluster_id", "nearest.distance"
    )


def _fit_centroids(
    points_df: DataFrame, num_clusters: int, num_runs: int, seed: int
) -> list[list[float]]:
    """Return the k-means centroids, or the distinct points if at most ``num_clusters`` exist."""
    distinct_points = points_df.distinct().take(num_clusters + 1)
    if len(distinct_points) <= num_clusters:
        return [list(point) for point in distinct_points] or [
            [0.0] * len(BEHAVIOUR_FEATURES)
        ]
    assembler = VectorAssembler(inputCols=points_df.columns, outputCol="features")
    with cached(assembler.transform(points_df).select("features")) as vectors_df:
        models = [
            KMeans(k=num_clusters, maxIter=100, tol=1e-3, seed=seed + run).fit(
                vectors_df
            )
            for run in range(num_runs)
        ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _distance_to_centroid(centroid: list[float]) -> Column:
    squared_diffs = [
        (col(name) - value) ** 2
        for name, value in zip(BEHAVIOUR_FEATURES, centroid, strict=True)
    ]
    return sqrt(sum(squared_diffs)).alias("distance")
