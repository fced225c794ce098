"""Cluster styles by their weekly sales profile over the season."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillboard.functions.calendar import week_start
from tillboard.functions.measures import line_count, zero_if_null
from tillboard.plans import facts
from tillboard.session import materialize
from tillboard.sources import Source, Warehouse
from tillboard.sources.schemas import STYLE


def build_weekly_profiles(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return the weekly share of lines for each style with at least ``min_lines`` counted lines."""
    styles = materialize(
        lines.groupBy(STYLE, week_start(F.col("business_date")).alias("week"))
        .agg(line_count().alias("lines"))
        .groupBy(STYLE)
        .agg(
            F.sum("lines").alias("lines"),
            F.map_from_entries(F.collect_list(F.struct("week", "lines"))).alias(
                "by_week"
            ),
        )
        .filter(F.col("lines") >= min_lines)
    )
    weeks = sorted(styles.select(F.explode(F.map_keys("by_week"))).distinct().collect())
    weekly_lines = (
        zero_if_null(F.try_element_at("by_week", F.lit(week))) for (week,) in weeks
    )
    profile = F.array(*(count / F.col("lines") for count in weekly_lines)).cast(
        "array<double>"
    )
    return styles.select(STYLE, "lines", profile.alias("profile"))


def cluster_profiles(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Add a k-means ``cluster`` and the Euclidean ``distance`` of each ``profile`` to its centroid.

    k-means can leave clusters empty. Each empty cluster is assigned a profile from a cluster with
    multiple distinct profiles, so all clusters are used whenever there are enough distinct profiles.
    """
    if profiles.isEmpty():
        return profiles.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    features = profiles.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(
        k=clusters, seed=seed, maxIter=100, tol=5e-4, predictionCol="cluster"
    )
    model = k_means.fit(features)
    assignments = model.transform(features).drop("features")
    weeks = range(len(model.clusterCenters()[0]))

    while True:
        cluster_stats = materialize(
            assignments.groupBy("cluster").agg(
                F.array(*(F.avg(F.col("profile")[week]) for week in weeks)).alias(
                    "mean"
                ),
                F.nullif(F.max("profile"), F.min("profile")).alias("spare"),
            )
        )
        candidate_by_cluster = dict(cluster_stats.select("cluster", "spare").collect())
        empty_clusters = sorted(set(range(clusters)) - set(candidate_by_cluster))
        candidate = max(filter(None, candidate_by_cluster.values()), default=None)
        if not empty_clusters or candidate is None:
            break
        new_cluster = F.when(
            F.col("profile") == F.lit(candidate), empty_clusters[0]
        ).otherwise(F.col("cluster"))
        assignments = assignments.withColumn("cluster", new_cluster)

    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(cluster_stats), "cluster").select(
        *assignments.columns, distance.alias("distance")
    )


def style_demand_clusters(
    spark: SparkSession,
    source: Source,
    clusters: int = 5,
    min_lines: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Cluster styles by weekly sales profile, such as rising, declining or steady."""
    profiles = build_weekly_profiles(
        facts.get_style_lines(Warehouse.open(spark, source)), min_lines
    )
    return cluster_profiles(profiles, clusters, seed).drop("profile")
