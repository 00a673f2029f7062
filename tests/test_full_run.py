import pytest

from tests.compare import assert_matches_sql
from tillscope.sql_text import load_sql
from tillscope.workflow.full_run import STAGES, run_all


def test_restart_skips_completed_stages_and_reruns_failed_stage(
    spark, small_folder, tmp_path, monkeypatch
):
    def fail_after_partial_write(run):
        spark.range(3).write.parquet(f"{run.folder('forecast')}/predictions")
        raise RuntimeError("planned stop")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="planned stop"
    ):
        patch.setitem(STAGES, "forecast", fail_after_partial_write)
        run_all(spark, small_folder, str(tmp_path))
    files_before_restart = sorted(tmp_path.glob("enrich/*")) + sorted(
        tmp_path.glob("reports/*/*")
    )

    assert_matches_sql(
        run_all(spark, small_folder, str(tmp_path)),
        load_sql("restartable_full_run"),
        small_folder,
    )
    assert (
        sorted(tmp_path.glob("enrich/*")) + sorted(tmp_path.glob("reports/*/*"))
        == files_before_restart
    )
    for model in ("forecast/model", "clusters/model", "clusters/preparation"):
        assert (tmp_path / model / "metadata").is_dir()
    with pytest.raises(ValueError, match="other input"):
        run_all(spark, str(tmp_path / "elsewhere"), str(tmp_path))


def test_unknown_stage_is_rejected_before_any_stage_runs(spark, tmp_path):
    with pytest.raises(ValueError, match="no stage 'report'"):
        run_all(spark, str(tmp_path), str(tmp_path), stop_after="report")
    assert not list(tmp_path.iterdir())
