"""Cluster airports by their distribution of delay categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, dense_rank, expr, lit

from flightlake.functions.delays import CATEGORY_COLUMNS
from flightlake.operators.punctuality import build_category_crosstab
from flightlake.operators.selection import get_operated_delays
from flightlake.sources.scratch import materialize

_MAX_STARTS = 20


def delay_profiles(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Return flight counts and delay category shares for origins with at least ``min_flights``."""
    return (
        build_category_crosstab(get_operated_delays(flights), "origin")
        .withColumn("flights", expr(" + ".join(CATEGORY_COLUMNS)))
        .filter(col("flights") >= min_flights)
        .selectExpr(
            "origin", "flights", *(f"{c} / flights AS {c}" for c in CATEGORY_COLUMNS)
        )
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add ``cluster_no`` by running k-means to convergence; cluster 1 has the best on-time rate.

    No cluster is left empty. With at most ``clusters`` distinct profiles, each gets its own.
    """
    shares = array(*CATEGORY_COLUMNS)
    points = materialize(profiles).withColumn("features", array_to_vector(shares))
    if points.select(shares).distinct().count() <= clusters:
        profile_rank = dense_rank().over(Window.orderBy(shares.desc()))
        return points.select(*profiles.columns, profile_rank.alias("cluster_no"))

    for attempt_seed in range(seed, seed + _MAX_STARTS):
        model = KMeans(k=clusters, seed=attempt_seed, maxIter=1000, tol=1e-9).fit(
            points
        )
        sizes = model.summary.clusterSizes
        if sum(size > 0 for size in sizes) == clusters:
            break
    else:
        raise RuntimeError(
            f"k-means left a cluster empty from {_MAX_STARTS} different starts"
        )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    ranked_centroids = sorted(centroids, reverse=True)
    cluster_ranks = lit(
        [ranked_centroids.index(centroid) + 1 for centroid in centroids]
    )
    assigned = model.transform(points)
    return assigned.select(
        *profiles.columns, cluster_ranks[col("prediction")].alias("cluster_no")
    )
