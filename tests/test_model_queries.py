"""Tests for model queries: challenger promotion and model export."""

import json
import math

import pytest

from tests.compare import assert_rows_equal
from tests.odd_tables import friday, utc_timestamp, write_rows, write_tables
from tillscope.enrichment.enrich import enriched_sales, write_scratch_enriched_table
from tillscope.forecasting.promotion import ModelRegistry, load_model, retrain
from tillscope.sources import schemas
from tillscope.sources.files import Folder
from tillscope.sources.tables import Tables
from tillscope.workflow.handover import hand_over_models


def r_squared(pdf, prediction_col: str = "prediction") -> float:
    return 1 - (
        (pdf[prediction_col] - pdf.weekly_sales) ** 2
    ).mean() / pdf.weekly_sales.var(ddof=0)


@pytest.mark.parametrize(("latest_amount", "promoted"), [(90.0, True), (10.0, False)])
def test_challenger_is_promoted_only_if_it_outperforms_incumbent(
    spark, tmp_path, monkeypatch, latest_amount, promoted
):
    input_dir = write_tables(tmp_path / "input")
    registry_dir = str(tmp_path / "shelf")
    weekly_amounts = [(0, 90.0), (1, 90.0), (9, latest_amount)]
    sent_at = utc_timestamp(friday(9), 0)
    write_rows(
        tmp_path / "input" / "dept_week_sales.parquet",
        schemas.SALES,
        [(1, 1, friday(0), 10.0, False)] * 40,
    )
    feed_rows = [
        (100 * n + dept, 1, dept, friday(n), amount, False, sent_at)
        for n, amount in weekly_amounts
        for dept in range(20)
    ]
    write_rows(tmp_path / "input" / "sales_feed.parquet", schemas.FEED, feed_rows)
    assert {row[4:] for row in retrain(spark, input_dir, registry_dir).collect()} == {
        (10.0, 90.0, promoted)
    }
    decision_df = spark.read.parquet(f"{registry_dir}/decision").select(
        "model", "train_rows", "promoted"
    )
    assert_rows_equal(
        decision_df, [("incumbent", 40, promoted), ("challenger", 40, promoted)]
    )

    registry = ModelRegistry(spark, registry_dir)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "create_json", lambda *_: 1 / 0)
        registry.serve(load_model(spark, registry.history()[0]))
    predictions_df = load_model(spark, registry_dir).transform(
        enriched_sales(Tables(spark, input_dir))
    )
    assert (len(registry.history()), predictions_df.first().prediction) == (
        1 + promoted,
        latest_amount,
    )


def test_exported_models_use_only_builtin_spark_ml_classes(spark, odd_folder, tmp_path):
    result_df = hand_over_models(
        spark, write_scratch_enriched_table(spark, odd_folder), str(tmp_path)
    )
    assignments_df = spark.read.parquet(f"{tmp_path}/clusters/assignments")
    assert_rows_equal(
        result_df.select("store", "cluster_id"),
        assignments_df.select("store", "cluster_id"),
    )
    classes = [
        json.loads(file.read_text())["class"]
        for file in tmp_path.glob("**/metadata/part-*")
    ]
    assert len(classes) == 11 and all(
        name.startswith("org.apache.spark.ml.") for name in classes
    )
