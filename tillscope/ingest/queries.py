"""Named CSV ingestion queries over a folder's csv_uploads table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.ingest.inference import infer_column_types
from tillscope.ingest.input_tables import load_input_tables
from tillscope.ingest.jobs import (
    enrich_raw_folder,
    load_by_header,
    profile_raw_folder,
    write_dataset,
)
from tillscope.ingest.lines import validate_uploads, get_rejected_lines
from tillscope.ingest.raw_folder import land_uploads
from tillscope.sources.scratch import new_scratch_path
from tillscope.sources.sinks import store_table
from tillscope.sources.tables import FEATURES, SALES, Dataset, Tables


def raw_files_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Land the uploads as raw files and count valid lines, invalid lines and nulls for each column."""
    raw_folder = new_scratch_path(spark, "raw")
    land_uploads(Tables(spark, data_folder).uploads, raw_folder)
    return profile_raw_folder(spark, raw_folder)


def csv_to_enriched_table(spark: SparkSession, data_folder: str) -> DataFrame:
    """Land the uploads as raw files, then build and write the enriched table."""
    scratch_folder = new_scratch_path(spark, "csv-enrichment")
    return enrich_raw_folder(
        spark,
        f"{scratch_folder}/raw",
        f"{scratch_folder}/enriched",
        Tables(spark, data_folder).uploads,
    )


def csv_to_input_tables(spark: SparkSession, data_folder: str) -> DataFrame:
    """Land the uploads and load them as input tables, counting the rows rejected for null or conflicting keys."""
    scratch_folder = new_scratch_path(spark, "csv-loading")
    land_uploads(Tables(spark, data_folder).uploads, f"{scratch_folder}/raw")
    return load_input_tables(spark, f"{scratch_folder}/raw", f"{scratch_folder}/tables")


def csv_load_by_header(spark: SparkSession, data_folder: str) -> DataFrame:
    """Land the uploads and load them by header name, returning each line's status and values."""
    scratch_folder = new_scratch_path(spark, "csv-by-header")
    land_uploads(Tables(spark, data_folder).uploads, f"{scratch_folder}/raw")
    lines = load_by_header(spark, f"{scratch_folder}/raw", f"{scratch_folder}/tables")
    return lines.drop("path").withColumn("line_number", col("line_number").cast("int"))


def ingest_sales_csv(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse all uploaded sales files into typed rows."""
    return _ingest(spark, data_folder, SALES)


def ingest_features_csv(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse all uploaded features files (weather, prices, promotions) into typed rows, with missing values as null."""
    return _ingest(spark, data_folder, FEATURES)


def csv_schema_inference(spark: SparkSession, data_folder: str) -> DataFrame:
    """Infer the column types of each upload from its values."""
    return infer_column_types(Tables(spark, data_folder).uploads)


def csv_rejected_lines(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write every malformed line to a quarantine table, with its lineage and rejection reason."""
    rejected_df = get_rejected_lines(
        validate_uploads(Tables(spark, data_folder).uploads)
    )
    return store_table(rejected_df, new_scratch_path(spark, "quarantine"))


def _ingest(spark: SparkSession, data_folder: str, dataset: Dataset) -> DataFrame:
    validated_df = validate_uploads(Tables(spark, data_folder).uploads, [dataset])
    return write_dataset(validated_df, dataset, new_scratch_path(spark, dataset.name))
