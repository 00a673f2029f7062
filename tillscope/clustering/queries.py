"""Named clustering queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.clustering import stores
from tillscope.clustering.kmeans import sweep_cluster_counts
from tillscope.clustering.peers import find_nearest_stores
from tillscope.clustering.seasons import cluster_seasonal_profiles
from tillscope.clustering.store_features import (
    fit_store_preprocessor,
    compute_operational_features,
)
from tillscope.enrichment.enrich import enrich, write_scratch_enriched_table
from tillscope.ingest.lines import parse_uploads
from tillscope.learning.preparation import (
    FEATURE_VECTOR,
    FEATURES,
    encode_store_types,
    preprocess,
)
from tillscope.plans.execution import map_concurrently
from tillscope.sources import tables as datasets
from tillscope.sources.scratch import materialize, new_scratch_path
from tillscope.sources.sinks import store_table
from tillscope.sources.tables import Tables


def store_operational_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write one row of operational features per store and return the written table."""
    tables = Tables(spark, data_folder)
    features_df = compute_operational_features(
        tables.sales, tables.features, tables.stores
    )
    return store_table(features_df, new_scratch_path(spark, "store-features"))


def store_type_encoding(spark: SparkSession, data_folder: str) -> DataFrame:
    """Index and one-hot encode each store's type."""
    return encode_store_types(
        Tables(spark, data_folder).stores.select("store", "store_type")
    )


def store_features_standardized(spark: SparkSession, data_folder: str) -> DataFrame:
    """Impute, encode and scale each store's features, saving the vectors and the fitted preprocessor."""
    features_df = store_operational_features(spark, data_folder)
    return stores.prepare_stores(
        features_df, new_scratch_path(spark, "prepared-stores")
    ).select("store", FEATURES)


def store_clustering(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the enriched table and use it to cluster the stores into four operational profiles."""
    enriched_folder = write_scratch_enriched_table(spark, data_folder)
    return stores.run_store_clustering(
        spark, enriched_folder, new_scratch_path(spark, "clusters")
    )


def store_cluster_summary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the size and feature means of each store cluster."""
    features_df = store_operational_features(spark, data_folder)
    return stores.summarize_clusters(
        stores.cluster_stores(features_df, new_scratch_path(spark, "clusters"))
    )


def store_type_silhouette(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each store's silhouette score, using its declared type as the cluster label."""
    return stores.compute_type_silhouettes(_prepared_stores(spark, data_folder))


def cluster_count_sweep(spark: SparkSession, data_folder: str) -> DataFrame:
    """Evaluate k-means store clustering for k from 2 to 8."""
    return sweep_cluster_counts(_prepared_stores(spark, data_folder))


def store_kmeans_fixed_start(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster stores from fixed initial centres, so assignments and cluster IDs are deterministic."""
    return stores.cluster_with_fixed_init(_prepared_stores(spark, data_folder))


def assign_new_stores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster the existing stores, then use the saved models to assign new stores from CSV uploads."""
    clusters_folder = new_scratch_path(spark, "clusters")
    uploads_df = Tables(spark, data_folder).uploads
    stores.cluster_stores(
        store_operational_features(spark, data_folder), clusters_folder
    )
    raw_dfs = (
        parse_uploads(uploads_df, dataset)
        for dataset in (datasets.SALES, datasets.FEATURES, datasets.STORES)
    )
    enriched_df = enrich(
        *map_concurrently(spark, materialize, raw_dfs), may_conflict=True
    )
    return stores.assign_stores(
        compute_operational_features(enriched_df), clusters_folder
    )


def seasonal_shape_clusters(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster store departments by their seasonal sales profile."""
    return cluster_seasonal_profiles(Tables(spark, data_folder).sales)


def similar_stores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each store's five nearest neighbours by sales and operational features."""
    return find_nearest_stores(_prepared_stores(spark, data_folder))


def _prepared_stores(spark: SparkSession, data_folder: str) -> DataFrame:
    features_df = store_operational_features(spark, data_folder)
    return preprocess(fit_store_preprocessor(features_df), features_df).drop(
        FEATURE_VECTOR
    )
