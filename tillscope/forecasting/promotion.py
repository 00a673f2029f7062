"""Retrain the random forest on corrected and newer sales, and promote it only if it outperforms the incumbent."""

import datetime
import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillscope.enrichment.enrich import enrich
from tillscope.enrichment.feed import upsert_feed
from tillscope.forecasting.evaluation import evaluate
from tillscope.forecasting.models import is_trained, train_model
from tillscope.forecasting.splits import filter_valid_sales
from tillscope.sources.files import Folder
from tillscope.sources.schemas import SALES_FACT_COLUMNS
from tillscope.sources.scratch import materialize, workspace
from tillscope.sources.sinks import save_model, store_table
from tillscope.sources.tables import Tables, create_local_dataframe

log = logging.getLogger(__name__)

_DECISION_SCHEMA = "model string, train_rows bigint, test_rows bigint, rmse double, mae double, r2 double, promoted boolean"


class ModelRegistry:
    """A file-based registry of saved models that tracks which one is serving.

    Each model is fully saved under a unique name before a numbered pointer record references it. Nothing is
    overwritten, so an interrupted save leaves the previous model serving, and all past models can still be loaded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._records = Folder(spark, f"{folder}/_serving")

    def history(self) -> list[str]:
        """Return the paths of all models that have served, ending with the current one."""
        records = (
            self._records.read_json(f"{version}.json")
            for version in range(self._records.count("*.json"))
        )
        return [f"{self._folder}/{record['model']}" for record in records]

    def serve(self, model: PipelineModel) -> None:
        """Save ``model`` and register it as the serving model."""
        relative_path = f"models/{uuid.uuid4().hex}"
        save_model(model, f"{self._folder}/{relative_path}")
        self._records.create_json(
            f"{self._records.count('*.json')}.json", {"model": relative_path}
        )


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the serving model if ``folder`` is a registry, otherwise the model saved directly in ``folder``."""
    return PipelineModel.load([folder, *ModelRegistry(spark, folder).history()][-1])


def retrain(
    spark: SparkSession, input_folder: str, model_folder: str, *, test_days: int = 28
) -> DataFrame:
    """Compare an incumbent forest trained on the baseline history with a challenger trained with the feed applied.

    The last ``test_days`` are held out for testing. The incumbent is registered in ``model_folder``, and the challenger
    is promoted only if its RMSE is lower. Metrics for both are written to ``decision`` in that folder. Returns the
    test rows with both predictions, or no rows if either training set is empty.
    """
    tables = Tables(spark, input_folder)
    registry = ModelRegistry(spark, model_folder)
    week_date = col("week_date")
    with workspace(spark) as checkpoint:
        sales_snapshots = tables.sales, checkpoint(
            upsert_feed(tables.sales, tables.feed)
        )
        baseline, current = (
            checkpoint(enrich(filter_valid_sales(df), tables.features, tables.stores))
            for df in sales_snapshots
        )
        (latest_date,) = current.agg(F.max(week_date)).first()
        is_train = week_date <= lit(
            latest_date and latest_date - datetime.timedelta(test_days)
        )
        training_sets = {
            "incumbent": baseline.filter(is_train),
            "challenger": current.filter(is_train),
        }
        # Train sequentially so only one training set is cached at a time and this workspace cleans up its scratch data.
        models = {role: train_model(df) for role, df in training_sets.items()}
        if is_trained(models["incumbent"]):
            registry.serve(models["incumbent"])
            models["incumbent"] = load_model(spark, model_folder)
        scored = current.filter(~is_train)
        for role, model in models.items():
            scored = model.transform(scored).select(
                *scored.columns, col("prediction").alias(f"{role}_prediction")
            )
        scored = materialize(
            scored.select(
                *SALES_FACT_COLUMNS, *(f"{role}_prediction" for role in models)
            )
        )
        train_counts = {role: df.count() for role, df in training_sets.items()}

    metrics = {
        role: evaluate(scored.withColumnRenamed(f"{role}_prediction", "prediction"))
        for role in models
    }
    promoted = (
        metrics["challenger"].test_rows > 0
        and metrics["challenger"].rmse < metrics["incumbent"].rmse
    )
    decision_rows = [
        (role, train_counts[role], m.test_rows, m.rmse, m.mae, m.r2, promoted)
        for role, m in metrics.items()
    ]
    store_table(
        create_local_dataframe(spark, decision_rows, _DECISION_SCHEMA),
        f"{model_folder}/decision",
    )
    if promoted:
        registry.serve(models["challenger"])
    log.info("The %s is serving", "challenger" if promoted else "incumbent")
    return scored.withColumn("promoted", lit(promoted))
