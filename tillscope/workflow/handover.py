"""Export the sales random forest and store clustering models so they can be loaded with Spark ML alone."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count

from tillscope.clustering.stores import run_store_clustering
from tillscope.forecasting.jobs import Holdout
from tillscope.forecasting.models import is_trained
from tillscope.forecasting.splits import filter_valid_sales
from tillscope.learning.preparation import FEATURES, preprocess
from tillscope.plans.execution import run_concurrently
from tillscope.sources.enriched import read_enriched
from tillscope.sources.sinks import save_model
from tillscope.sources.tables import create_local_dataframe
from tillscope.sources.versioned import read_stored_table

_VERIFICATION_SCHEMA = "store bigint, scored_rows bigint, mean_prediction double, features array<double>, cluster_id int"


def hand_over_models(
    spark: SparkSession, enriched_folder: str, output_folder: str
) -> DataFrame:
    """Save the ``forest`` and ``clusters`` models, reload them, and return each store's prediction summary and cluster.

    Downstream users can verify their setup against these rows. The result is empty if the forest can't be trained.
    """
    enriched = read_enriched(spark, enriched_folder)
    kmeans_dir = f"{output_folder}/clusters"
    holdout, _ = run_concurrently(
        spark,
        lambda: Holdout.train(enriched),
        lambda: run_store_clustering(spark, enriched_folder, kmeans_dir),
    )
    if not is_trained(holdout.model):
        return create_local_dataframe(spark, [], _VERIFICATION_SCHEMA)
    save_model(holdout.model, f"{output_folder}/forest")

    predictions = PipelineModel.load(f"{output_folder}/forest").transform(
        filter_valid_sales(enriched)
    )
    agg_exprs = count("*").alias("scored_rows"), avg("prediction").alias(
        "mean_prediction"
    )
    vectors = preprocess(
        PipelineModel.load(f"{kmeans_dir}/preparation"),
        read_stored_table(spark, f"{kmeans_dir}/store_features"),
    )
    assignments = KMeansModel.load(f"{kmeans_dir}/model").transform(vectors)
    return (
        predictions.groupBy("store")
        .agg(*agg_exprs)
        .join(assignments.select("store", FEATURES, "cluster_id"), "store")
    )
