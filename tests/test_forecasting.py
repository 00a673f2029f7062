import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, year

from tests.compare import assert_rows_equal
from tests.odd_tables import friday, sales_rows
from tillscope.enrichment.enrich import build_enriched_table
from tillscope.forecasting import queries
from tillscope.forecasting.seasonal import forecast_by_season
from tillscope.forecasting.splits import (
    split_by_time,
    filter_valid_sales,
    with_random_split,
)
from tillscope.learning.preparation import (
    encode_store_types,
    fit_preprocessor,
    fit_scaling,
    preprocess,
)
from tillscope.plans.execution import explain_string
from tillscope.sources import schemas
from tillscope.sources.tables import Tables

VALID_SALES_ROWS = [row for row in sales_rows() if row[3] is not None and row[3] >= 0]


@pytest.fixture(scope="module")
def enriched_folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("enriched"))


@pytest.fixture(scope="module")
def enriched(spark, odd_folder, enriched_folder):
    return build_enriched_table(spark, odd_folder, enriched_folder)


def r_squared(predictions) -> float:
    pdf = predictions.toPandas()
    return 1 - np.mean((pdf.prediction - pdf.weekly_sales) ** 2) / np.var(
        pdf.weekly_sales
    )


def test_preprocessor_matches_equivalent_mllib_pipeline(table):
    stores = [
        (1, 4.0, "B"),
        (2, None, "A"),
        (3, 1.0, "C"),
        (4, 9.0, "C"),
        (5, 2.0, None),
    ]
    df = table("id int, size double, store_type string", stores)
    stages = [
        Imputer(inputCol="size", outputCol="filled", strategy="median"),
        StringIndexer(inputCol="store_type", outputCol="index", handleInvalid="keep"),
        OneHotEncoder(inputCol="index", outputCol="slots"),
        VectorAssembler(inputCols=["filled", "slots"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
    ]
    expected = (
        Pipeline(stages=stages)
        .fit(df)
        .transform(df)
        .select("id", vector_to_array(col("scaled")))
    )
    preprocessor = fit_scaling(fit_preprocessor(df, ["size"], ["size"]), df)
    assert_rows_equal(preprocess(preprocessor, df).select("id", "features"), expected)


def test_saved_preprocessor_handles_all_null_columns_and_unseen_types(table, tmp_path):
    schema = "size double, empty double, store_type string"
    fitted = fit_preprocessor(
        table(schema, [(1.0, None, ""), (5.0, None, None)]),
        ["size", "empty"],
        ["size", "empty"],
    )
    fitted.save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    preprocessed = preprocess(
        loaded, table(schema, [(None, None, ""), (7.0, 2.0, "new")])
    )
    assert [row.features for row in preprocessed.collect()] == [
        [1.0, 0.0, 1.0],
        [7.0, 2.0, 0.0],
    ]


def test_one_hot_encoding_handles_high_cardinality_and_special_characters(table):
    names = sorted(
        [
            "it's",
            "a,b",
            "${x}",
            "\\",
            "é",
            *(f"type {number}" for number in range(10_001)),
        ]
    )
    stores = table(
        "store int, store_type string", [*enumerate(names), (len(names), None)]
    )
    in_subset = col("store").isin(0, 1, 2, 3, len(names) - 1, len(names))
    encoded = (
        encode_store_types(stores)
        .where(in_subset)
        .select("store", "type_index", "type_slots")
    )
    preprocessed = preprocess(
        fit_preprocessor(stores, ["store"], []), stores.where(in_subset)
    )
    expected = [
        (n, n, [float(index == n) for index in range(len(names))])
        for n, *_ in encoded.collect()
    ]
    assert len(expected) == 6
    assert_rows_equal(encoded, expected)
    assert_rows_equal(
        preprocessed.select("store", "features"),
        [(n, [float(n), *one_hot]) for n, _, one_hot in expected],
    )


def test_feature_vectors_query_pushes_down_sales_filter(spark, large_input, odd_folder):
    assert "GreaterThanOrEqual(weekly_sales,0.0)" in explain_string(
        queries.forecast_feature_vectors(spark, odd_folder)
    )


def test_split_preserves_valid_rows_and_group_ratios_regardless_of_partitioning(
    spark, medium_folder
):
    valid_df = filter_valid_sales(Tables(spark, medium_folder).sales)
    split = queries.train_test_split(spark, medium_folder)
    assert split.exceptAll(with_random_split(valid_df.repartition(5))).isEmpty()
    pdf = split.withColumn("year", year("week_date")).toPandas()
    assert len(pdf) == valid_df.count()
    groups = [
        pdf,
        *(
            group
            for key in ("store", "year")
            for _, group in pdf.groupby(key)
            if len(group) >= 1000
        ),
    ]
    assert all(
        abs((group.data_split == "test").mean() - 0.2) <= 2.5 / math.sqrt(len(group))
        for group in groups
    )


def test_time_split_includes_182_day_boundary_in_training_set(table):
    train_df, test_df = split_by_time(
        table(schemas.SALES, [(1, 1, friday(week), 1.0, False) for week in (0, 1, 26)])
    )
    assert (train_df.count(), test_df.count()) == (1, 2)


def test_seasonal_forecast_pools_seasonality_across_stores(table):
    history = [
        (1, 1, friday(0), 10.0),
        (1, 1, friday(1), 30.0),
        (2, 1, friday(5), 110.0),
        (2, 2, friday(5), 10.0),
    ]
    weeks = [
        (2, 1, friday(1), None),
        (2, 1, friday(9), None),
        (3, 1, friday(1), None),
        (3, 7, friday(1), None),
    ]
    forecast = forecast_by_season(
        *(table(schemas.SALES[:4], rows) for rows in (history, weeks))
    )
    assert_rows_equal(
        forecast,
        [
            (*week, value)
            for week, value in zip(weeks, [165.0, 110.0, 75.0, 40.0], strict=True)
        ],
    )


def test_seasonal_forecast_is_complete_and_accurate_on_holdout(spark, medium_folder):
    forecast = queries.seasonal_level_forecast(spark, medium_folder)
    assert forecast.where("prediction IS NULL").isEmpty()
    assert r_squared(forecast) >= 0.8
