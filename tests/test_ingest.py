"""Tests for CSV ingestion. All CSV data, including the malformed lines, is synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_rows_equal
from tillscope.ingest.inference import infer_column_types
from tillscope.ingest.input_tables import load_input_tables
from tillscope.ingest.jobs import (
    enrich_raw_folder,
    load_by_header,
    profile_raw_folder,
    write_dataset,
)
from tillscope.ingest.lines import (
    LONG_TEXT_BYTES,
    validate_uploads,
    parse_valid_lines,
    get_rejected_lines,
    parse_uploads,
)
from tillscope.ingest.raw_folder import validate_raw_files, land_uploads
from tillscope.session import temporary_settings
from tillscope.sources import schemas
from tillscope.sources.tables import SALES, STORES, Tables

FEATURES_HEADER = ",".join(["Store", "Date", *schemas.MEASURES, "IsHoliday"])


@pytest.fixture
def uploads(table):
    return lambda *files: table(
        schemas.UPLOADS,
        [(n, name, None, text) for n, (name, text) in enumerate(files, 1)],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_parses_all_line_endings_and_unquotes_only_delivered_files(
    spark, uploads, tmp_path, line_end
):
    text = line_end.join(
        ["Store,Type,Size", "1,B ,100", "", '2,"A",NA', "x,A,1", "3,,-0"]
    )
    unquoted_rows = [(1, "B ", 100), (3, None, 0)]
    (tmp_path / "stores.csv").write_bytes(text.encode())
    assert_rows_equal(
        parse_valid_lines(validate_raw_files(spark, str(tmp_path), STORES), STORES),
        [*unquoted_rows, (2, "A", None)],
    )
    assert_rows_equal(
        parse_uploads(uploads(("stores.csv", text)), STORES),
        [*unquoted_rows, (2, '"A"', None)],
    )


def test_rejected_lines_include_line_number_text_and_reason(uploads):
    text = (
        "Store,Type,Size\r\n\r\n1,A\r\n1,A,5\nStore,Type,Size\r 2,A,5\r2,A,2147483648"
    )
    assert_rows_equal(
        get_rejected_lines(
            validate_uploads(uploads(("stores.csv", text), ("notes.txt", text)))
        ),
        [
            (1, 3, "stores.csv", "field_count", "1,A"),
            (1, 5, "stores.csv", "bad_value", "Store,Type,Size"),
            (1, 6, "stores.csv", "bad_value", " 2,A,5"),
            (1, 7, "stores.csv", "bad_value", "2,A,2147483648"),
        ],
    )


def test_write_dataset_logs_rejected_line_count(uploads, tmp_path, reported):
    text = "header\n1,2,2024-02-29,-3.5,TRUE\n1,2,2023-02-29,3,TRUE\n1,2"
    validated_df = validate_uploads(uploads(("train.csv", text)), [SALES])
    assert write_dataset(validated_df, SALES, str(tmp_path)).collect() == [
        (1, 2, date(2024, 2, 29), -3.5, True)
    ]
    assert "train.csv: 1 rows, 5 columns, 2 lines left out" in reported.text


def test_landing_overwrites_old_files_and_profiling_registers_views(
    spark, uploads, tmp_path, reported
):
    land_uploads(
        uploads(("stores.csv", "h\n9,Z,9"), ("test.csv", "h\n9,9,NA,NA")), str(tmp_path)
    )
    land_uploads(
        uploads(("stores.csv", "h\n1,A,NA\nbad"), ("stores.csv", "h\r2,NA,NA\r")),
        str(tmp_path),
    )
    counts = profile_raw_folder(spark, str(tmp_path)).collect()
    assert len(counts) == 24
    assert [tuple(row[1:]) for row in counts if row.row_count] == [
        ("store", 1, 2, 1, 0),
        ("store_type", 2, 2, 1, 1),
        ("store_size", 3, 2, 1, 2),
    ]
    assert_rows_equal(spark.sql("SELECT store FROM raw_stores"), [(1,), (2,)])
    assert "struct<store:bigint,store_type:string,store_size:int>" in reported.text


def test_builds_enriched_table_from_delivered_files(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        "Store,Dept,Date,Weekly_Sales,IsHoliday\n1,2,2022-01-01,9.5,FALSE\n"
    )
    (tmp_path / "features.csv").write_text(
        f"{FEATURES_HEADER}\n1,2022-01-01,40,3,1,NA,2,NA,NA,NA,6,FALSE\n"
    )
    with pytest.raises(FileNotFoundError, match="stores.csv"):
        enrich_raw_folder(spark, str(tmp_path), str(tmp_path / "out"))
    (tmp_path / "stores.csv").write_bytes(b"Store,Type,Size\r1,A,100")
    measures = (40.0, 3.0, 1.0, 0.0, 2.0, 0.0, 0.0, 0.0, 6.0)
    assert enrich_raw_folder(spark, str(tmp_path), str(tmp_path / "out")).collect() == [
        (1, date(2022, 1, 1), False, 2, 9.5, *measures, "A", 100, 2022, 1, 52, 3.0)
    ]


def test_load_quarantines_null_and_conflicting_keys_and_keeps_duplicate_sales(
    spark, uploads, tmp_path
):
    sales_csv = (
        "h\n1,1,2022-01-07,5,FALSE\n1,1,2022-01-07,5,FALSE\n1,NA,2022-01-07,5,FALSE"
    )
    stores_csv = "h\n1,A,10\n1,A,10\n2,A,10\n2,A,NA\nNA,A,10"
    land_uploads(
        uploads(("train.csv", sales_csv), ("stores.csv", stores_csv)), f"{tmp_path}/raw"
    )
    counts_df = load_input_tables(spark, f"{tmp_path}/raw", str(tmp_path))
    assert_rows_equal(
        counts_df.filter("stored_rows > 0"),
        [("dept_week_sales", 2, 1, 0), ("stores", 1, 1, 2)],
    )
    tables = Tables(spark, str(tmp_path))
    assert tables.sales.collect() == [(1, 1, date(2022, 1, 7), 5.0, False)] * 2
    assert tables.stores.collect() == [(1, "A", 10)]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/set_aside/stores"),
        [
            (2, "A", 10, "conflict"),
            (2, "A", None, "conflict"),
            (None, "A", 10, "null_key"),
        ],
    )


def test_infers_first_type_compatible_with_all_values(uploads):
    text = "a,b,c,d,e,f,g\n1,1,2020-02-29,TRUE,NA,1,2021-02-29\n-2,1234567890123456789,,false,,true,NA\nshort,line"
    actual = (
        infer_column_types(uploads(("test.csv", text), ("test.csv", "\n1,2")))
        .orderBy("column_position")
        .collect()
    )
    assert [
        (row.header_name, row.inferred_type, row.value_count) for row in actual
    ] == [
        ("a", "bigint", 2),
        ("b", "double", 2),
        ("c", "date", 1),
        ("d", "boolean", 2),
        ("e", "string", 0),
        ("f", "string", 2),
        ("g", "string", 1),
    ]


def test_large_upload_is_split_across_partitions_and_preserves_line_numbers(
    uploads, large_input
):
    lines = [
        "Store,Type,Size",
        *(
            f"{number},A,{'x' if number % 9999 == 0 else 5}"
            for number in range(2, 150_001)
        ),
    ]
    text = "\r\n".join(lines)
    assert len(text) > LONG_TEXT_BYTES
    validated_df = validate_uploads(uploads(("stores.csv", text)))
    expected = [
        (1, number, "stores.csv", "bad_value", f"{number},A,x")
        for number in range(9999, 150_001, 9999)
    ]
    assert_rows_equal(get_rejected_lines(validated_df), expected)
    partition_sizes = [
        row["count"]
        for row in validated_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(lines) - 1
    assert max(partition_sizes) < len(lines) / 3


def test_reads_delivered_and_landed_files_from_same_folder(spark, uploads, tmp_path):
    (tmp_path / "stores.csv").write_text("Size,Store,Type\n100,1,A\n   \n")
    land_uploads(uploads(("stores.csv", "header\n2,B,200")), str(tmp_path))
    validated_df = validate_raw_files(spark, str(tmp_path), STORES)
    assert_rows_equal(
        parse_valid_lines(validated_df, STORES), [(1, "A", 100), (2, "B", 200)]
    )
    assert validated_df.filter("NOT is_good").select(
        "line_number", "line_text"
    ).collect() == [(3, "   ")]


def test_invalid_header_raises_error_with_file_path(spark, tmp_path):
    (tmp_path / "stores.csv").mkdir()
    (tmp_path / "stores.csv" / "east.csv").write_text("Store,Type,Size\n1,A,100")
    (tmp_path / "stores.csv" / "west.csv").write_text("Store,Kind,Size\n2,A,100")
    with pytest.raises(ValueError, match=r"once in \S+/west.csv$"):
        validate_raw_files(spark, str(tmp_path), STORES)


def test_load_by_header_assigns_status_to_every_data_line(
    spark, uploads, tmp_path, reported
):
    cases = {
        '5,x,"A, ""big""","1"': ("loaded", 1, 'A, "big"', 5),
        '"NA","","",2': ("loaded", 2, None, None),
        '5,x,A"B,3': ("bad_line", None, None, None),
        '5,x,"A"B,3': ("bad_line", None, None, None),
        '5,x,"A,3': ("bad_line", None, None, None),
        "5,x,A,3,": ("bad_line", None, None, None),
        '" 5",x,A,3': ("bad_line", None, None, None),
    }
    text = "\r".join(['\ufeff"SIZE",note,type,Store', "", *cases])
    bad_header_csvs = [
        "Store,Type\n1,A",
        "Store,Type,Size,store\n1,A,5,1",
        "Store, Type,Size\n1,A,5",
        "\nStore,Type,Size",
    ]
    land_uploads(
        uploads(*(("stores.csv", text) for text in [text, *bad_header_csvs])),
        f"{tmp_path}/raw",
    )
    (tmp_path / "raw" / "stores.csv").write_bytes(text.encode())
    result_df = load_by_header(spark, f"{tmp_path}/raw", str(tmp_path))
    expected = [
        (upload_id, n, *values)
        for upload_id in (1, None)
        for n, values in enumerate(cases.values(), start=3)
    ]
    expected += [
        (upload_id, 2, "bad_header", None, None, None) for upload_id in range(2, 6)
    ]
    assert_rows_equal(
        result_df.select("upload_id", "line_number", "status", *schemas.STORES.names),
        expected,
    )
    assert_rows_equal(
        Tables(spark, str(tmp_path)).stores, [(1, 'A, "big"', 5), (2, None, None)] * 2
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows_equal(
        quarantine_df.filter("path IS NOT NULL").select("line_text"),
        [(line,) for line in list(cases)[2:]],
    )
    assert "upload 5 (stores.csv) is refused" in reported.text


def test_file_read_in_splits_preserves_header_and_line_numbers(
    spark, large_input, tmp_path
):
    lines = [
        "Size,Type,Store",
        *("" if number % 7 == 0 else f"5,A,{number}" for number in range(2, 3000)),
    ]
    (tmp_path / "stores.csv").write_text("\n".join(lines))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        parsed_df = parse_valid_lines(
            validate_raw_files(spark, str(tmp_path), STORES),
            STORES,
            keep=["line_number"],
        )
    assert_rows_equal(
        parsed_df, [(number, number, "A", 5) for number in range(2, 3000) if number % 7]
    )
