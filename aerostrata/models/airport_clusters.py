"""Cluster airports by their delay causes."""

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.errors import LakeError
from aerostrata.functions.measures import positive_or_null
from aerostrata.schema import DELAY_CAUSES
from aerostrata.sources.scratch import materialize

_SHARE_COLUMNS = {
    column: f"{column.removeprefix('delay_due_')}_share" for column in DELAY_CAUSES
}
_KMEANS_SEEDS = range(20)


def compute_delay_cause_shares(silver: DataFrame) -> DataFrame:
    """Compute each cause's share of delay minutes per origin airport, excluding airports with no delay minutes."""
    total = reduce(add, map(F.col, _SHARE_COLUMNS))
    return (
        silver.groupBy("origin")
        .agg(
            *(
                F.sum(positive_or_null(column)).alias(column)
                for column in _SHARE_COLUMNS
            )
        )
        .fillna(0.0)
        .filter(total > 0)
        .select(
            "origin",
            *(
                (F.col(column) / total).alias(share)
                for column, share in _SHARE_COLUMNS.items()
            ),
        )
    )


def cluster_airports(silver: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each airport's delay cause shares, k-means cluster and distance to the cluster centroid.

    Clusters are never empty and are numbered from 1, ordered by their lowest airport code.
    """
    share_columns = list(_SHARE_COLUMNS.values())
    assignments = _assign_clusters(
        materialize(
            compute_delay_cause_shares(silver).withColumn(
                "point", F.array(*share_columns)
            )
        ),
        n_clusters,
    )
    centroids = (
        assignments.groupBy("cluster")
        .agg(
            F.min("origin").alias("first_airport"),
            F.array(*map(F.avg, share_columns)).alias("centre"),
        )
        .withColumn("cluster_no", F.row_number().over(Window.orderBy("first_airport")))
    )
    distance = F.sqrt(
        reduce(
            add,
            (
                (F.col(share) - F.col("centre")[axis]) ** 2
                for axis, share in enumerate(share_columns)
            ),
        )
    )
    # Safe to broadcast: there are at most ``n_clusters`` centroids.
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "origin", *share_columns, "cluster_no", distance.alias("centre_distance")
    )


def _assign_clusters(points: DataFrame, n_clusters: int) -> DataFrame:
    if points.select("point").distinct().count() <= n_clusters:
        return points.withColumn("cluster", F.col("point"))
    vectors = points.withColumn("features", array_to_vector("point"))
    for seed in _KMEANS_SEEDS:
        model = KMeans(
            predictionCol="cluster", k=n_clusters, seed=seed, tol=1e-9, maxIter=1000
        ).fit(vectors)
        # Poor initialization can leave a cluster empty; if so, retry with the next seed.
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(vectors)
    raise LakeError(
        f"k-means found no {n_clusters} non-empty clusters in {len(_KMEANS_SEEDS)} starts"
    )
