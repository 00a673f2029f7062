from pathlib import Path
from urllib.parse import urlparse

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from tillscope.forecasting import promotion
from tillscope.sources.scratch import store_step


def test_retrain_cleans_up_intermediate_tables(
    spark, odd_folder, monkeypatch, tmp_path
):
    scratch_files = []

    def fake_train_model(df):
        scratch_files.extend(
            Path(urlparse(file).path) for file in store_step(df).inputFiles()
        )
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 1.0D AS prediction FROM __THIS__")]
        )

    monkeypatch.setattr(promotion, "train_model", fake_train_model)
    assert not promotion.retrain(spark, odd_folder, str(tmp_path)).isEmpty()
    assert scratch_files and not any(file.exists() for file in scratch_files)
