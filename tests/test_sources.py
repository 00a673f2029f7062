from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, expr, raise_error, when

from tests.compare import assert_rows_equal
from tillscope.session import temporary_settings
from tillscope.sources.files import Folder, to_qualified_uri
from tillscope.sources.schemas import require_columns
from tillscope.sources.scratch import (
    materialize,
    new_scratch_path,
    store_step,
    workspace,
)
from tillscope.sources.sinks import read_summary_csv, store_table, write_summary_csv
from tillscope.sources.versioned import VersionedTable, read_stored_table

SCHEMA = "year int, value string"


def test_require_columns_reports_all_missing_columns(table):
    df = table(SCHEMA, [])
    require_columns(df, ["YEAR"])
    with pytest.raises(ValueError, match="store, dept$"):
        require_columns(df, ["store", "year", "dept"])


def test_store_table_overwrites_existing_table_and_preserves_column_order(
    table, tmp_path
):
    store_table(table(SCHEMA, [(2020, "old")]), str(tmp_path), ["year"])
    assert store_table(
        table(SCHEMA, [(2021, "new")]), str(tmp_path), ["year"]
    ).collect() == [(2021, "new")]


def test_store_table_removes_old_partitions_even_in_dynamic_overwrite_mode(
    spark, table, tmp_path
):
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        store_table(table(SCHEMA, [(2020, "old")]), str(tmp_path), ["year"])
        assert store_table(
            table(SCHEMA, [(2021, "new")]), str(tmp_path), ["year"]
        ).collect() == [(2021, "new")]


@pytest.mark.parametrize("write", [store_table, write_summary_csv])
@pytest.mark.parametrize("target", ["", "stores.parquet"])
def test_writers_refuse_to_overwrite_non_output_files(table, tmp_path, write, target):
    (tmp_path / "stores.parquet").write_text("an input table")
    with pytest.raises(FileExistsError, match="not replaced"):
        write(table(SCHEMA, []), str(tmp_path / target))
    assert (tmp_path / "stores.parquet").read_text() == "an input table"


def test_summary_csv_round_trips_as_single_file(spark, table, tmp_path):
    texts = [
        None,
        "",
        " ",
        "B ",
        " a",
        "NA",
        "null",
        'x,"y"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf\r",
        "#1",
        '""',
    ]
    df = table(
        "number double, text string, flag boolean",
        [(0.1 + n, text, None) for n, text in enumerate(texts)],
    )
    for _ in range(2):
        write_summary_csv(df, str(tmp_path))
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text().startswith("number,text,flag\n")
    assert_rows_equal(read_summary_csv(spark, str(tmp_path), df.schema), df)


def _make_stub_session(master: str, checkpoint_dir: str | None) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = _make_stub_session("yarn", "hdfs:///shared/")
    first_path = new_scratch_path(cluster_session, "rows")
    second_path = new_scratch_path(cluster_session, "rows")
    assert first_path != second_path
    assert first_path.startswith("hdfs:///shared/tillscope-app-1/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(_make_stub_session(master, None), "rows")


def test_materialized_rows_are_not_recomputed(spark):
    df = materialize(spark.range(20).select(expr("uuid()").alias("token")))
    assert df.inputFiles()
    assert_rows_equal(df, df.repartition(3))


def test_workspace_cleans_up_only_its_own_tables_on_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), workspace(spark) as materialize_step:
        intermediate_df = materialize_step(spark.range(2).repartition(2)).union(
            store_step(spark.range(3))
        )
        result_df = materialize(intermediate_df)
        scratch_files = intermediate_df.inputFiles()
        raise ZeroDivisionError
    assert scratch_files and not any(
        Path(urlparse(file).path).exists() for file in scratch_files
    )
    assert (result_df.count(), spark.conf.getAll) == (5, original_conf)


def test_create_json_never_overwrites_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "new"))
    assert folder.names() == []
    folder.create_json("a.json", {"rows": 1})
    with pytest.raises(FileExistsError):
        folder.create_json("a.json", {"rows": 2})
    assert (folder.names("*.json"), folder.read_json("a.json")) == (
        ["a.json"],
        {"rows": 1},
    )


@pytest.fixture
def versioned(spark, table, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), ["year"])
    versioned_table.replace(
        table(SCHEMA, [(2020, "a"), (2021, "b"), (2022, "c"), (None, "d")])
    )
    return versioned_table


def test_replace_overwrites_or_clears_only_specified_partitions(
    spark, table, versioned, tmp_path
):
    snapshot_df = versioned.read()
    affected_partitions = versioned.partitions_of(
        table(SCHEMA, [(2021, ""), (2022, ""), (None, "")])
    )
    versioned.replace(
        table(SCHEMA, [(2021, "new"), (None, "also new")]), affected_partitions
    )
    assert_rows_equal(
        read_stored_table(spark, str(tmp_path)),
        [(2020, "a"), (2021, "new"), (None, "also new")],
    )
    assert_rows_equal(versioned.read(["year=2020", "year=1999"]), [(2020, "a")])
    assert snapshot_df.count() == 4


def test_failed_replace_leaves_table_unchanged(versioned):
    failing_df = versioned.read().withColumn(
        "value", when(col("year") == 2022, raise_error("stop")).otherwise("x")
    )
    with pytest.raises(Exception, match="stop"):
        versioned.replace(failing_df)
    assert_rows_equal(
        versioned.read(), [(2020, "a"), (2021, "b"), (2022, "c"), (None, "d")]
    )


def test_replace_is_idempotent_per_batch_id(table, versioned):
    versioned.replace(table(SCHEMA, [(2020, "first")]), batch=5)
    versioned.replace(table(SCHEMA, [(2020, "again")]), batch=5)
    assert (versioned.version(), versioned.read().collect()) == (1, [(2020, "first")])
    versioned.replace(table(SCHEMA, [(2020, "next")]), batch=6)
    assert (versioned.version(), versioned.read().collect()) == (2, [(2020, "next")])


def test_replace_with_empty_input_preserves_schema(table, versioned):
    versioned.replace(table(SCHEMA, []))
    assert (versioned.read().count(), versioned.read().dtypes) == (
        0,
        [("year", "int"), ("value", "string")],
    )


def test_path_without_scheme_resolves_to_default_file_system(spark, tmp_path):
    viewfs_conf = {
        "fs.defaultFS": "viewfs://cluster/",
        "fs.viewfs.mounttable.cluster.link./data": tmp_path.as_uri(),
    }
    with temporary_settings(spark, viewfs_conf):
        assert (
            to_qualified_uri(spark, "/data/week 1") == "viewfs://cluster/data/week%201"
        )
        assert to_qualified_uri(spark, "s3a://bucket/sales") == "s3a://bucket/sales"
