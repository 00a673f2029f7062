"""Jobs that cluster stores by operating profile and assign new stores to existing clusters."""

import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit

from tillscope.clustering.geometry import (
    compute_group_stats,
    mean_silhouette,
    with_nearest_centre,
    with_silhouette,
)
from tillscope.clustering.kmeans import (
    get_cluster_centres,
    fit_kmeans,
    refine_centres,
    select_initial_centres,
)
from tillscope.clustering.store_features import (
    CLUSTER_INPUTS,
    fit_store_preprocessor,
    compute_operational_features,
)
from tillscope.functions.money import exact_mean
from tillscope.functions.vectors import literal_points
from tillscope.learning.layout import EmptyTrainingSetError
from tillscope.learning.preparation import FEATURE_VECTOR, FEATURES, preprocess
from tillscope.operators.profile import write_and_profile
from tillscope.operators.ranking import Ranking
from tillscope.plans.execution import run_concurrently
from tillscope.sources.enriched import read_enriched
from tillscope.sources.sinks import save_model, store_table

log = logging.getLogger(__name__)

# Maps each cluster summary column to its source feature and number of decimal places.
_SUMMARY_MEANS = {
    "avg_size": ("store_size", 2),
    "avg_total_departments": ("total_departments", 2),
    "avg_store_week_sales": ("avg_store_week_sales", 2),
    "avg_sales_per_size": ("sales_per_size", 4),
    "avg_coefficient_variation": ("coefficient_variation", 4),
    "avg_markdown": ("avg_markdown", 2),
    "avg_holiday_sales_ratio": ("holiday_sales_ratio", 4),
}


def build_store_features(
    spark: SparkSession, enriched_folder: str, output_folder: str
) -> DataFrame:
    """Compute per-store operational features from the enriched table, write them and report null counts."""
    store_features = compute_operational_features(read_enriched(spark, enriched_folder))
    return write_and_profile("store features", store_features, output_folder)


def prepare_stores(store_features: DataFrame, output_folder: str) -> DataFrame:
    """Save the fitted preprocessor to ``preparation`` and the stores with their scaled vectors to ``vectors``."""
    return _run_with_saved_vectors(
        store_features, output_folder, lambda vectors: vectors
    )


def cluster_stores(
    store_features: DataFrame, output_folder: str, *, k: int = 4, seed: int = 42
) -> DataFrame:
    """Preprocess and cluster the stores, saving ``model`` and ``assignments`` (with cluster_id and mean silhouette).

    The saved model can be applied directly to the saved ``vectors``.
    """
    return _run_with_saved_vectors(
        store_features,
        output_folder,
        lambda vectors: _fit_and_save_clusters(vectors, output_folder, k, seed),
    )


def run_store_clustering(
    spark: SparkSession, enriched_folder: str, output_folder: str, *, k: int = 4
) -> DataFrame:
    """Run the clustering pipeline on the enriched table, saving features, models and cluster assignments."""
    store_features = build_store_features(
        spark, enriched_folder, f"{output_folder}/store_features"
    )
    return cluster_stores(store_features, output_folder, k=k)


def summarize_clusters(assignments: DataFrame) -> DataFrame:
    """Return the store count and unscaled feature means for each cluster."""
    means = (
        F.round(exact_mean(col(feature)), decimals).alias(name)
        for name, (feature, decimals) in _SUMMARY_MEANS.items()
    )
    summary = assignments.groupBy("cluster_id").agg(
        count("*").alias("total_stores"), *means
    )
    return summary.orderBy("cluster_id")


def assign_stores(store_features: DataFrame, clusters_folder: str) -> DataFrame:
    """Assign stores to the nearest cluster using the models saved by :func:`cluster_stores`, without refitting."""
    preprocessed = preprocess(
        PipelineModel.load(f"{clusters_folder}/preparation"), store_features
    )
    centres = get_cluster_centres(KMeansModel.load(f"{clusters_folder}/model"))
    centre = get(literal_points(centres), col("cluster_id")).alias("centre")
    return with_nearest_centre(preprocessed, centres).select(
        "store",
        "store_type",
        "store_size",
        FEATURES,
        "cluster_id",
        centre,
        "squared_distance",
    )


def cluster_with_fixed_init(
    preprocessed: DataFrame, *, k: int = 4, max_iterations: int = 20
) -> DataFrame:
    """Cluster preprocessed stores deterministically, initializing centres at stores evenly spaced by sales rank."""
    initial_centres = select_initial_centres(
        preprocessed, Ranking("total_sales", tie_break=["store"], descending=False), k
    )
    centres = refine_centres(preprocessed, initial_centres, max_iterations)
    return with_nearest_centre(preprocessed, centres).select(
        "store", "cluster_id", "squared_distance"
    )


def compute_type_silhouettes(preprocessed: DataFrame) -> DataFrame:
    """Compute each store's silhouette score with store_type as its cluster, excluding the encoded type features."""
    points = preprocessed.select(
        "store", "store_type", F.slice(FEATURES, 1, len(CLUSTER_INPUTS)).alias(FEATURES)
    )
    return with_silhouette(
        points, "store_type", compute_group_stats(points, "store_type")
    ).drop(FEATURES)


def _run_with_saved_vectors(
    store_features: DataFrame,
    output_folder: str,
    callback: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Write the feature vectors and pass them to ``callback`` while concurrently saving the preprocessor's stages."""
    preprocessor = fit_store_preprocessor(store_features)
    _, result = run_concurrently(
        store_features.sparkSession,
        lambda: save_model(preprocessor, f"{output_folder}/preparation"),
        lambda: callback(
            store_table(
                preprocess(preprocessor, store_features), f"{output_folder}/vectors"
            )
        ),
    )
    return result


def _fit_and_save_clusters(
    vectors: DataFrame, output_folder: str, k: int, seed: int
) -> DataFrame:
    try:
        model = fit_kmeans(vectors, ["store"], k=k, seed=seed)
    except EmptyTrainingSetError:
        log.warning("No store has valid sales, so no clusters are fitted")
        centres = []
    else:
        save_model(model, f"{output_folder}/model")
        centres = get_cluster_centres(model)
    assignments = with_nearest_centre(vectors, centres).drop("squared_distance")
    silhouette = mean_silhouette(
        assignments, "cluster_id", compute_group_stats(assignments, "cluster_id")
    )
    log.info("Mean silhouette with k = %d: %s", k, silhouette)
    results = assignments.drop(FEATURES, FEATURE_VECTOR).withColumn(
        "silhouette", lit(silhouette).cast("double")
    )
    return store_table(results, f"{output_folder}/assignments")
