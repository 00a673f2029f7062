"""K-means on the ``features`` array column: seeded fitting, a sweep over k, and fixed initial centres."""

from collections.abc import Iterable, Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, floor, lit, posexplode

from tillscope.clustering.geometry import (
    compute_group_stats,
    mean_silhouette,
    within_group_sum_of_squares,
    with_nearest_centre,
)
from tillscope.learning.layout import repartition_deterministically
from tillscope.learning.preparation import FEATURE_VECTOR, FEATURES
from tillscope.operators.ranking import Ranking
from tillscope.plans.execution import cached, map_concurrently
from tillscope.sources.tables import create_local_dataframe


def fit_kmeans(
    points_df: DataFrame, key_cols: Sequence[str], *, k: int = 4, seed: int = 42
) -> KMeansModel:
    """Fit an MLlib k-means model to points identified by ``key_cols``."""
    with cached(
        repartition_deterministically(points_df.select(*key_cols, FEATURES), key_cols)
    ) as repartitioned_df:
        return _fit_model(repartitioned_df, k, seed)


def get_cluster_centres(model: KMeansModel) -> list[list[float]]:
    """Return the fitted centres, ordered by cluster_id."""
    return [centre.tolist() for centre in model.clusterCenters()]


def sweep_cluster_counts(
    stores_df: DataFrame, k_values: Iterable[int] = range(2, 9), *, seed: int = 42
) -> DataFrame:
    """Cluster preprocessed stores for each k below the number of distinct points, and flag the best silhouette."""
    spark = stores_df.sparkSession
    schema = (
        "cluster_count int, total_stores bigint, total_squares double, within_squares double, "
        "silhouette double, is_best boolean"
    )
    distinct_count = stores_df.select(FEATURES).distinct().count()
    valid_ks = sorted(k for k in k_values if k < distinct_count)
    if not valid_ks:
        return create_local_dataframe(spark, [], schema)
    with cached(
        repartition_deterministically(stores_df.select("store", FEATURES), ["store"])
    ) as points_df:
        (global_stats,) = compute_group_stats(
            points_df.withColumn("cluster_id", lit(0)), "cluster_id"
        )

        def evaluate_k(k: int) -> tuple[float, float]:
            assigned_df = with_nearest_centre(
                points_df, get_cluster_centres(_fit_model(points_df, k, seed))
            )
            clusters = compute_group_stats(assigned_df, "cluster_id")
            return (
                within_group_sum_of_squares(clusters),
                mean_silhouette(assigned_df, "cluster_id", clusters) or 0.0,
            )

        scores = dict(
            zip(valid_ks, map_concurrently(spark, evaluate_k, valid_ks), strict=True)
        )
    best_k = max(valid_ks, key=lambda k: scores[k][1])
    rows = [
        (
            k,
            global_stats.size,
            within_group_sum_of_squares([global_stats]),
            *scores[k],
            k == best_k,
        )
        for k in valid_ks
    ]
    return create_local_dataframe(spark, rows, schema)


def select_initial_centres(
    points_df: DataFrame, ranking: Ranking, k: int
) -> list[list[float]]:
    """Split the ranked points into ``k`` equal-sized buckets and return the middle point of each."""
    midpoints = [
        floor(col("group_size") * (2 * index + 1) / (2 * k)) + 1 for index in range(k)
    ]
    selected_df = ranking.positions(points_df).filter(col("position").isin(*midpoints))
    indexed_df = selected_df.select(
        FEATURES, "position", posexplode(array(*midpoints)).alias("centre", "middle")
    )
    centre_rows = (
        indexed_df.filter(col("position") == col("middle"))
        .select("centre", FEATURES)
        .collect()
    )
    return [point for _, point in sorted(centre_rows)]


def refine_centres(
    points_df: DataFrame, centres: list[list[float]], max_iterations: int = 20
) -> list[list[float]]:
    """Run Lloyd's algorithm from the given centres, since MLlib's DataFrame API doesn't accept initial centres.

    Each iteration is one aggregation over the same cached points, so the lineage does not grow. The centre
    of an empty cluster is left unchanged.
    """
    with cached(points_df.select(FEATURES)) as features_df:
        for _ in range(max_iterations):
            clusters = compute_group_stats(
                with_nearest_centre(features_df, centres), "cluster_id"
            )
            means = {cluster.label: cluster.centre for cluster in clusters}
            new_centres = [
                means.get(index, centre) for index, centre in enumerate(centres)
            ]
            if new_centres == centres:
                break
            centres = new_centres
    return centres


def _fit_model(points_df: DataFrame, k: int, seed: int) -> KMeansModel:
    vectors_df = points_df.select(array_to_vector(col(FEATURES)).alias(FEATURE_VECTOR))
    # The default solver fails when there are fewer distinct points than clusters.
    return KMeans(
        featuresCol=FEATURE_VECTOR,
        predictionCol="cluster_id",
        k=k,
        seed=seed,
        solver="row",
    ).fit(vectors_df)
