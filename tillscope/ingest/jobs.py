"""Ingestion and profiling jobs for raw CSV data."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from tillscope.enrichment.enrich import enrich
from tillscope.functions.csv_fields import is_null_text, cast_fields
from tillscope.ingest.headers import BAD_HEADER, LOADED, validate_by_header, file_label
from tillscope.ingest.lines import parse_valid_lines
from tillscope.ingest.raw_folder import (
    MAX_FILES_IN_MESSAGE,
    validate_raw_files,
    land_uploads,
    read_raw_lines,
)
from tillscope.operators.profile import log_preview, write_and_profile
from tillscope.plans.execution import map_concurrently
from tillscope.sources.scratch import materialize, new_scratch_path
from tillscope.sources.sinks import store_table
from tillscope.sources.tables import (
    FEATURES,
    RAW_DATASETS,
    SALES,
    STORES,
    Dataset,
    Tables,
)

log = logging.getLogger(__name__)

_LINEAGE_COLUMNS = ("upload_id", "line_number", "file_name", "path")


def write_dataset(validated_df: DataFrame, dataset: Dataset, path: str) -> DataFrame:
    """Write a dataset's valid lines as a typed table, and log how many lines were rejected."""
    observation = Observation()
    observed_df = validated_df.observe(
        observation, count("*").alias("lines"), count_if(~col("is_good")).alias("bad")
    )
    stored_df = store_table(parse_valid_lines(observed_df, dataset), path)
    line_count = observation.get["lines"]
    rejected_count = observation.get["bad"]
    log.info(
        "%s: %d rows, %d columns, %d lines left out",
        dataset.file_name,
        line_count - rejected_count,
        len(dataset.schema),
        rejected_count,
    )
    return stored_df


def enrich_raw_folder(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str,
    uploads: DataFrame | None = None,
) -> DataFrame:
    """Write the enriched table from raw CSV files. ``uploads``, if given, are first landed in the raw folder."""
    if uploads is not None:
        land_uploads(uploads, raw_folder)
    staging_folder = new_scratch_path(spark, "typed")

    def load_dataset(dataset: Dataset) -> DataFrame:
        return write_dataset(
            validate_raw_files(spark, raw_folder, dataset),
            dataset,
            f"{staging_folder}/{dataset.name}",
        )

    sales, features, stores = map_concurrently(
        spark, load_dataset, [SALES, FEATURES, STORES]
    )
    return write_and_profile(
        "enriched", enrich(sales, features, stores, may_conflict=True), output_folder
    )


def load_by_header(
    spark: SparkSession, raw_folder: str, output_folder: str
) -> DataFrame:
    """Load delivered files and landed uploads, mapping columns by header name and tracking every line's status.

    Writes the four typed tables, rejected lines with their lineage and raw text to ``quarantine``, and files without
    a valid header to ``refused_files``. Returns each data line's lineage, status and values.
    """

    def validate_and_load(dataset: Dataset) -> DataFrame:
        source_dfs = (
            validate_by_header(raw_df, dataset)
            for raw_df in read_raw_lines(spark, raw_folder, dataset).values()
        )
        is_loaded = col("status") == LOADED
        rejected_text = when(~is_loaded, col("line_text")).alias("line_text")
        typed_columns = cast_fields(when(is_loaded, col("fields")), dataset.schema)
        validated_df = materialize(
            reduce(DataFrame.union, source_dfs).select(
                *_LINEAGE_COLUMNS, "status", rejected_text, *typed_columns
            )
        )
        store_table(
            validated_df.filter(is_loaded).select(*dataset.schema.names),
            Tables(spark, output_folder).path(dataset),
        )
        return validated_df

    lines = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map_concurrently(spark, validate_and_load, RAW_DATASETS),
    )
    rejected_df = lines.filter(col("status") != LOADED).select(
        *_LINEAGE_COLUMNS, "status", "line_text"
    )
    invalid_header_df = store_table(rejected_df, f"{output_folder}/quarantine").filter(
        col("status") == BAD_HEADER
    )
    rejected_files = invalid_header_df.groupBy(file_label().alias("file")).agg(
        count("*").alias("lines")
    )
    for file, line_count in (
        store_table(rejected_files, f"{output_folder}/refused_files")
        .orderBy("file")
        .take(MAX_FILES_IN_MESSAGE)
    ):
        log.warning(
            "%s is refused with its %d lines: its header must name each column once",
            file,
            line_count,
        )
    return lines.drop("line_text")


def profile_raw_folder(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count valid lines, invalid lines and nulls for each column of the four raw datasets.

    Also logs each dataset's schema and first rows, and registers its valid rows as the
    temp view ``raw_<table name>`` for use in ``spark.sql``.
    """

    def profile_dataset(dataset: Dataset) -> DataFrame:
        validated_df = validate_raw_files(spark, raw_folder, dataset)
        typed_df = parse_valid_lines(validated_df, dataset)
        typed_df.createOrReplaceTempView(f"raw_{dataset.name}")
        log_preview(dataset.file_name, typed_df)
        return _count_lines_and_nulls(validated_df, dataset)

    return reduce(
        DataFrame.union, map_concurrently(spark, profile_dataset, RAW_DATASETS)
    )


def _count_lines_and_nulls(validated_df: DataFrame, dataset: Dataset) -> DataFrame:
    is_valid = col("is_good")
    column_names = dataset.schema.names
    null_counts = (
        count_if(is_valid & is_null_text(get("fields", index)))
        for index in range(len(column_names))
    )
    counts_df = validated_df.agg(
        count_if(is_valid).alias("row_count"),
        count_if(~is_valid).alias("bad_lines"),
        array(*null_counts).alias("nulls"),
    )
    return counts_df.select(
        "*", posexplode("nulls").alias("index", "null_count")
    ).select(
        lit(dataset.file_name).alias("file_name"),
        get(lit(column_names), col("index")).alias("column_name"),
        (col("index") + 1).alias("column_position"),
        "row_count",
        "bad_lines",
        "null_count",
    )
