"""Fire regimes: clusters of grid cells with similar fire seasonality."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.geo import grid_cell
from emberline.operators.detections import usable_detections
from emberline.session import materialize

# Maximum number of random k-means initializations to try for a fit with no empty clusters.
_KMEANS_RESTARTS = 20


def season_profiles(detections: DataFrame, min_detections: int = 20) -> DataFrame:
    """Compute monthly detection shares for one-degree cells with at least ``min_detections``."""
    shares = ", ".join(
        f"count_if(month = {month}) / count(*)" for month in range(1, 13)
    )
    return (
        usable_detections(detections)
        .withColumn("month", F.month("day"))
        .groupBy(*grid_cell(1))
        .agg(
            F.count("*").alias("detections"), F.expr(f"array({shares}) AS month_shares")
        )
        .filter(F.col("detections") >= min_detections)
    )


def fire_regime_clusters(detections: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Return the ``season_profiles`` with a ``regime`` column: one of ``k`` non-empty k-means
    clusters, or one cluster per distinct profile if there are at most ``k``."""
    profiles = materialize(season_profiles(detections).orderBy("cell_y", "cell_x"))
    distinct = sorted(profiles.select("month_shares").distinct().take(k + 1))
    if len(distinct) <= k:
        centroids = F.array(*(F.lit(row.month_shares) for row in distinct)).cast(
            "array<array<double>>"
        )
        position = F.array_position(centroids, F.col("month_shares")).cast("int")
        return profiles.withColumn("regime", position - 1)

    vectors = profiles.withColumn("features", array_to_vector("month_shares"))
    for attempt in range(_KMEANS_RESTARTS):
        kmeans = KMeans(
            k=k, seed=seed + attempt, maxIter=300, tol=0.0, predictionCol="regime"
        )
        model = kmeans.fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(vectors).drop("features")
    raise RuntimeError(
        f"k-means left a regime empty in each of {_KMEANS_RESTARTS} starts"
    )
