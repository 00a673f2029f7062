"""Tests comparing random forests and gradient-boosted trees trained on binned features with MLlib."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tillscope.learning.preparation import (
    fit_preprocessor,
    preprocess,
    with_feature_array,
)

ROWS = 4000


@pytest.fixture(scope="module")
def points(table):
    rng = np.random.default_rng(0)
    inputs = rng.integers(0, [20, 7, 2, 1, 12], (ROWS, 5)).astype(float)
    labels = inputs[:, 0] * inputs[:, 1] + 30 * inputs[:, 2] + rng.normal(0, 5, ROWS)
    rows = zip(
        inputs.tolist(),
        labels.tolist(),
        rng.integers(2**63, size=ROWS).tolist(),
        strict=True,
    )
    return table("inputs array<double>, label double, hash bigint", rows).coalesce(2)


def with_vectors(points):
    return points.select(
        "hash", "label", array_to_vector(col("inputs")).alias("features")
    )


def get_predictions(model, points):
    return model.transform(with_vectors(points)).select("hash", "prediction")


@pytest.mark.parametrize("types", [["B", "A", "B", None], [None] * 4])
def test_feature_arrays_match_preprocessor_output(table, types):
    df = table(
        "size double, store_type string", zip([1.0, None, 3.0, 4.0], types, strict=True)
    )
    preprocessor = fit_preprocessor(df, ["size"], ["size"])
    assert_rows_equal(
        with_feature_array(preprocessor, df),
        preprocess(preprocessor, df).drop("feature_vector"),
    )
