import pytest

from tests.compare import assert_matches_sql
from tests.odd_tables import feed_rows, sales_rows, scoring_rows, write_rows
from tillscope.catalog import discover_queries
from tillscope.cli import main
from tillscope.sources import schemas
from tillscope.sources.versioned import read_stored_table
from tillscope.sql_text import load_sql


def test_list_prints_one_line_description_per_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_unknown_query_is_rejected():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "folder"])


def test_query_prints_and_writes_result(spark, small_folder, tmp_path, capsys):
    main(["query", "peak_weeks", small_folder, "--output-folder", str(tmp_path)])
    assert "total_weekly_sales" in capsys.readouterr().out
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), load_sql("peak_weeks"), small_folder
    )


@pytest.mark.usefixtures("spark")
def test_verify_sql_and_report_run_on_enriched_table(odd_folder, tmp_path, capsys):
    main(
        [
            "--show",
            "1",
            "enrich",
            odd_folder,
            str(tmp_path),
            "--partition-by",
            "sales_year",
        ]
    )
    main(["verify", str(tmp_path)])
    assert (
        f"|row_count|{len(sales_rows())}|100000|false|"
        in capsys.readouterr().out.replace(" ", "")
    )
    main(["sql", str(tmp_path), "SELECT max(sales_year) FROM enriched"])
    assert "2022" in capsys.readouterr().out
    main(["--verbose", "report", "holiday_lift", str(tmp_path)])
    output = capsys.readouterr().out
    assert "Physical Plan" in output and "|holiday_impact_rank|" in output


def test_stream_processes_all_available_input(spark, odd_folder, tmp_path):
    write_rows(tmp_path / "inbox" / "all.parquet", schemas.FEED, feed_rows())
    main(
        [
            "stream",
            "quality",
            str(tmp_path / "inbox"),
            odd_folder,
            str(tmp_path / "output"),
        ]
    )
    assert_matches_sql(
        read_stored_table(spark, f"{tmp_path}/output/days"),
        load_sql("stream_feed_quality"),
        odd_folder,
    )


def test_merge_upserts_feed_idempotently(spark, odd_folder, tmp_path):
    for _ in range(2):
        main(["merge", odd_folder, str(tmp_path)])
    merged = read_stored_table(spark, str(tmp_path)).select(
        *schemas.SALES.names, "report_id", "change_kind"
    )
    assert_matches_sql(merged, load_sql("sales_feed_upsert"), odd_folder)


def test_trains_and_applies_models_after_refresh(spark, odd_folder, tmp_path):
    enriched, forest, clusters = (
        str(tmp_path / name) for name in ("enriched", "forest", "clusters")
    )
    main(["refresh", odd_folder, enriched])
    for _ in range(2):
        main(["train", enriched, forest])
        main(["cluster", enriched, clusters, "--k", "3"])
    main(["forecast", odd_folder, f"{forest}/model", f"{tmp_path}/forecasts"])
    main(["assign", enriched, clusters, f"{tmp_path}/placed"])
    assert read_stored_table(spark, f"{tmp_path}/forecasts").count() == len(
        set(scoring_rows())
    )
    assert spark.read.csv(f"{forest}/charts/histogram", header=True).count() == 50
    assert {
        row.cluster_id
        for row in read_stored_table(spark, f"{tmp_path}/placed").collect()
    } == {0, 1, 2}
