"""Cluster procedures by their seasonal usage profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tallygrid.functions.cells import COUNT_ARRAY, COUNT_COLUMNS, sum_sql
from tallygrid.operators.grid import build_sparse_year_rows
from tallygrid.sources.tables import Tables
from tallygrid.sources.workspace import checkpoint, run_concurrently


def cluster_by_seasonality(
    tables: Tables, clusters: int = 4, min_count: int = 60, n_init: int = 3
) -> DataFrame:
    """Cluster the procedures with at least `min_count` transactions by their twelve monthly shares.

    K-means can converge to a poor local optimum, so the best of `n_init` seeded runs is kept.
    `distance` is the Euclidean distance to the unweighted mean of the cluster's profiles.
    """
    shares_sql = ", ".join(f"{column} / n" for column in COUNT_COLUMNS)
    profiles = checkpoint(
        build_sparse_year_rows(tables)
        .groupBy("proc_id")
        .agg(*(expr(f"sum({column}) AS {column}") for column in COUNT_COLUMNS))
        .selectExpr("*", f"{sum_sql()} AS n")
        .filter(f"n >= {max(min_count, 1)}")
        .selectExpr(
            "proc_id",
            "n",
            f"int(array_position({COUNT_ARRAY}, array_max({COUNT_ARRAY}))) AS peak_month",
            f"array({shares_sql}) AS profile",
        )
    )
    labelled = _assign_clusters(profiles, clusters, n_init)

    months = range(12)
    centroids = labelled.groupBy("cluster").agg(
        expr(f"array({', '.join(f'avg(profile[{m}])' for m in months)}) AS centre")
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{m}] - centre[{m}], 2)" for m in months
    )
    return labelled.join(broadcast(centroids), "cluster").selectExpr(
        "proc_id",
        "n",
        "peak_month",
        "cluster",
        f"sqrt({squared_distance_sql}) AS distance",
    )


def _assign_clusters(profiles: DataFrame, clusters: int, n_init: int) -> DataFrame:
    # MLlib's k-means needs at least two distinct points.
    [(has_distinct_profiles,)] = profiles.selectExpr(
        "min(profile) < max(profile)"
    ).collect()
    if not has_distinct_profiles:
        return profiles.withColumn("cluster", lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    fit_jobs = [
        partial(KMeans(k=clusters, seed=seed, predictionCol="cluster").fit, points)
        for seed in range(n_init)
    ]
    best_model = min(
        run_concurrently(points.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(points)
