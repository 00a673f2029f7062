import pytest
from tests.llm.made_up import generate_text
from tillscope.llm.__main__ import main
from tillscope.llm.corpus import BENCHMARK_SCHEMA, Corpus

ITEM = generate_text(70, 30)
FOOTER = "Subscribe to the letter of the week and read it in a minute."


@pytest.fixture
def folder(table, tmp_path) -> str:
    table(BENCHMARK_SCHEMA, [(1, ITEM)]).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_cli_runs_single_operator(spark, small_folder, tmp_path):
    main(["token_counts", small_folder, str(tmp_path)])
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == Corpus(spark, small_folder).documents.count()
    )
