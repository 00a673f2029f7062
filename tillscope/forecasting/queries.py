"""Named forecasting queries over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.enrichment.enrich import (
    enrich,
    materialize_enriched_sales,
    write_scratch_enriched_table,
)
from tillscope.forecasting.drift import compute_input_drift
from tillscope.forecasting.models import (
    build_boosted_trees,
    fit_input_preprocessor,
    get_feature_importances,
    build_random_forest,
    count_rows_per_store,
    train_model,
)
from tillscope.forecasting.promotion import retrain
from tillscope.forecasting.seasonal import (
    forecast_by_season,
    evaluate_seasonal_baseline,
)
from tillscope.forecasting.splits import (
    split_by_time,
    filter_valid_sales,
    with_random_split,
)
from tillscope.learning.preparation import FEATURES, preprocess
from tillscope.sources.schemas import SALES_FACT_COLUMNS
from tillscope.sources.scratch import new_scratch_path
from tillscope.sources.sinks import save_model, store_table
from tillscope.sources.tables import Tables, create_local_dataframe


def train_test_split(spark: SparkSession, data_folder: str) -> DataFrame:
    """Label each valid sales row as 'train' (80%) or 'test'."""
    return with_random_split(filter_valid_sales(Tables(spark, data_folder).sales))


def forecast_feature_vectors(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the sales models' feature vector for each valid sales row."""
    tables = Tables(spark, data_folder)
    valid_sales = filter_valid_sales(tables.sales)
    preprocessor = fit_input_preprocessor(
        count_rows_per_store(valid_sales, tables.stores)
    )
    return preprocess(
        preprocessor, enrich(valid_sales, tables.features, tables.stores)
    ).select(*SALES_FACT_COLUMNS, FEATURES)


def seasonal_baseline_metrics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute error metrics for the seasonal naive baseline, which repeats the same week of the previous year."""
    return evaluate_seasonal_baseline(Tables(spark, data_folder).sales)


def seasonal_level_forecast(spark: SparkSession, data_folder: str) -> DataFrame:
    """Forecast the last six months from each series' historical level and its department's seasonal factors."""
    return forecast_by_season(
        *split_by_time(
            filter_valid_sales(Tables(spark, data_folder).sales).select(
                *SALES_FACT_COLUMNS
            )
        )
    )


def model_input_drift(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure the drift of each sales model input between the training data and the scoring data."""
    tables = Tables(spark, data_folder)
    return compute_input_drift(
        tables.sales, tables.scoring, tables.features, tables.stores
    )


def retrain_and_promote(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score the last four weeks with the current and retrained forests, and report whether the latter was promoted."""
    return retrain(spark, data_folder, new_scratch_path(spark, "model-shelf"))
