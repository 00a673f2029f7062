"""Tests that compare column-expression scoring with each model's ``transform`` output."""

import datetime

import pytest
from pyspark.ml import PipelineModel

from tests.compare import assert_rows_equal
from tillscope.forecasting.models import (
    MODEL_INPUTS,
    predict,
    predict_all,
    build_random_forest,
    train_models,
)


@pytest.fixture(scope="module")
def sales(table):
    def make_row(n: int) -> tuple:
        features = [
            None if name == "store_size" and n % 7 == 0 else float(n % len(name))
            for name in MODEL_INPUTS
        ]
        return (
            *features,
            ["A", "B", None][n % 3],
            datetime.date(2020, 1, 3) + datetime.timedelta(7 * n),
            n % 15 * 10.0,
        )

    schema = ", ".join(f"{name} double" for name in MODEL_INPUTS)
    return table(
        f"{schema}, store_type string, week_date date, weekly_sales double",
        map(make_row, range(120)),
    )


@pytest.fixture(scope="module")
def forests(sales):
    return train_models(
        sales, [build_random_forest(numTrees=2, maxDepth=depth) for depth in (2, 4)]
    )


def test_predict_all_with_shared_feature_vectors_matches_each_model(sales, forests):
    df = sales.replace("B", "unseen")
    models_by_name = dict(zip("ab", forests, strict=True))
    scored_df = predict_all(models_by_name, df)
    for name, model in models_by_name.items():
        assert_rows_equal(
            scored_df.select("week_date", name),
            model.transform(df).select("week_date", "prediction").collect(),
        )


def test_predict_on_large_input_matches_transform_exactly_without_feature_vectors(
    sales, forests, large_input, monkeypatch
):
    df = sales.union(sales.replace("B", "unseen"))
    assert any(" in {" in model.stages[-1].toDebugString for model in forests)
    expected = [
        model.transform(df).select(*df.columns, "prediction").collect()
        for model in forests
    ]
    monkeypatch.setattr(
        PipelineModel, "transform", lambda *_: pytest.fail("The rows became vectors")
    )
    assert [predict(model, df).collect() for model in forests] == expected
