"""Command-line interface. Commands take folders as arguments and show the first rows of their result."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillscope.catalog import discover_queries
from tillscope.clustering.store_features import compute_operational_features
from tillscope.clustering.stores import (
    assign_stores,
    run_store_clustering,
    summarize_clusters,
)
from tillscope.enrichment.enrich import build_enriched_table
from tillscope.enrichment.feed import update_enriched_table, update_history
from tillscope.enrichment.versions import sales_as_of, update_versions
from tillscope.forecasting.jobs import (
    forecast_weeks,
    store_chart_data,
    train_sales_forest,
)
from tillscope.forecasting.promotion import retrain
from tillscope.ingest.input_tables import load_input_tables
from tillscope.ingest.jobs import enrich_raw_folder, load_by_header, profile_raw_folder
from tillscope.quality.completeness import summarize_datasets, verify_stored_table
from tillscope.reports.suite import BUSINESS_REPORTS, run_report_suite
from tillscope.session import build_session
from tillscope.sources import schemas
from tillscope.sources.enriched import read_enriched, register_enriched
from tillscope.sources.sinks import store_table
from tillscope.sources.tables import Tables
from tillscope.streaming.batches import run_available_now, read_parquet_stream
from tillscope.streaming.monitoring import monitor_feed_quality
from tillscope.streaming.reports import enrich_feed, raise_alerts, score_feed
from tillscope.streaming.totals import track_store_weeks, track_top_departments
from tillscope.streaming.uploads import ingest_uploads
from tillscope.tuning.comparisons import (
    CACHE_REPORTS,
    LAYOUT_REPORTS,
    compare_caching,
    compare_layouts,
    compare_settings,
)
from tillscope.tuning.recorded_plans import record_plans
from tillscope.workflow.full_run import STAGES, run_all
from tillscope.workflow.handover import hand_over_models

_REPORTS = {
    report.name: report
    for report in (*BUSINESS_REPORTS, *CACHE_REPORTS, *LAYOUT_REPORTS)
}
_STREAM_JOBS = (
    "uploads",
    "enrich",
    "store-weeks",
    "top-departments",
    "quality",
    "alerts",
    "scores",
)

AddCommand = Callable[..., argparse.ArgumentParser]


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse ``arguments`` (``sys.argv[1:]`` by default) and run the selected command."""
    options = vars(_build_parser().parse_args(arguments))
    job, master, num_rows, verbose = (
        options.pop(name) for name in ("job", "master", "show", "verbose")
    )
    if job is None:
        for name, query in discover_queries().items():
            print(f"{name:<34}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillscope").setLevel(logging.DEBUG if verbose else logging.INFO)
    result_df = job(build_session(master), **options)
    if result_df is not None:
        if verbose:
            result_df.explain("extended")
        result_df.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillscope", description="Weekly retail sales analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, if spark-submit doesn't set it")
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to show",
    )
    parser.add_argument("--verbose", action="store_true", help="also show query plans")
    add_command = partial(
        _add_command, parser.add_subparsers(required=True, metavar="COMMAND")
    )
    _add_query_commands(add_command)
    _add_table_commands(add_command)
    _add_model_commands(add_command)
    _add_comparison_commands(add_command)
    _add_long_running_commands(add_command)
    return parser


def _add_command(
    commands, name: str, job: Callable | None, folders: str, purpose: str
) -> argparse.ArgumentParser:
    """Register a subcommand that calls ``job`` with a SparkSession and the parsed arguments.

    Each word in ``folders`` adds a positional ``<word>_folder`` argument.
    """
    subparser = commands.add_parser(
        name, help=purpose, description=purpose, argument_default=argparse.SUPPRESS
    )
    subparser.set_defaults(job=job)
    for folder in folders.split():
        subparser.add_argument(f"{folder}_folder")
    return subparser


def _add_query_commands(add_command: AddCommand) -> None:
    add_command("list", None, "", "list the named queries")
    query = add_command("query", _run_query, "", "run a named query")
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("input_folder")
    query.add_argument("--output-folder", help="store the whole result here as Parquet")
    sql = add_command(
        "sql", _run_sql, "enriched", "run Spark SQL over the enriched table"
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--view", help="the table's name in the statement, 'enriched' unless given"
    )
    sql.add_argument(
        "--header-names",
        action="store_true",
        help="name the columns like the CSV headers",
    )
    report = add_command(
        "report", _run_report, "", "show one report over the enriched table"
    )
    report.add_argument(
        "name", choices=_REPORTS, metavar="name", help=", ".join(_REPORTS)
    )
    report.add_argument("enriched_folder")
    add_command(
        "reports",
        run_report_suite,
        "enriched output",
        "store the twelve business reports",
    )


def _add_table_commands(add_command: AddCommand) -> None:
    add_command(
        "profile-csv",
        profile_raw_folder,
        "raw",
        "count lines and nulls in raw CSV files",
    )
    add_command(
        "load-csv",
        load_input_tables,
        "raw output",
        "load raw CSV files as the four input tables",
    )
    add_command(
        "load-by-header",
        load_by_header,
        "raw output",
        "load CSV files by their headers, with a quarantine",
    )
    add_command(
        "enrich-csv",
        enrich_raw_folder,
        "raw output",
        "build the enriched table from raw CSV files",
    )
    enrich = add_command(
        "enrich", build_enriched_table, "input output", "build the enriched table"
    )
    enrich.add_argument("--partition-by", nargs="+", choices=schemas.CALENDAR_COLUMNS)
    add_command(
        "verify",
        verify_stored_table,
        "table",
        "check the size and nulls of a stored table",
    )
    add_command(
        "check",
        _run_check,
        "input enriched",
        "sum up the raw tables and the enriched table",
    )
    add_command(
        "merge",
        update_history,
        "input table",
        "merge the feed into the stored sales history",
    )
    add_command(
        "refresh",
        update_enriched_table,
        "input table",
        "apply the feed to the enriched table stored by month",
    )
    add_command(
        "versions",
        update_versions,
        "input table",
        "add the feed to the table of all versions of the sales",
    )
    add_command(
        "as-of", sales_as_of, "table", "show the sales as they were known at a moment"
    ).add_argument("moment")


def _add_model_commands(add_command: AddCommand) -> None:
    add_command(
        "train",
        _run_training,
        "enriched output",
        "train, test and save the sales forest, with data for its charts",
    )
    add_command(
        "forecast",
        _run_forecast,
        "input model output",
        "forecast the scoring weeks with a saved forest",
    )
    add_command(
        "retrain",
        retrain,
        "input model",
        "retrain with the feed, and serve the new forest if it is better",
    )
    add_command(
        "hand-over",
        hand_over_models,
        "enriched output",
        "save the forest and the clusters for plain Spark",
    )
    cluster = add_command(
        "cluster", _run_clustering, "enriched output", "cluster the stores"
    )
    cluster.add_argument("--k", type=int, help="number of clusters")
    add_command(
        "assign",
        _run_cluster_assignment,
        "enriched clusters output",
        "place the stores of an enriched table in saved clusters",
    )


def _add_comparison_commands(add_command: AddCommand) -> None:
    cache = add_command(
        "compare-cache",
        compare_caching,
        "enriched csv",
        "time reports with and without cache",
    )
    layout = add_command(
        "compare-layout", compare_layouts, "enriched csv", "time reports on two layouts"
    )
    layout.add_argument("--partitions", type=int)
    adaptive = add_command(
        "compare-adaptive",
        compare_settings,
        "enriched csv",
        "time reports with and without adaptivity",
    )
    for subparser in (cache, layout, adaptive):
        subparser.add_argument(
            "--repeats",
            type=int,
            help="take the median of this many runs after a warm-up",
        )
    add_command(
        "plans",
        record_plans,
        "enriched output",
        "run three reports and store their plans",
    )


def _add_long_running_commands(add_command: AddCommand) -> None:
    run = add_command("run", run_all, "input output", "run or resume the whole chain")
    run.add_argument("--stop-after", choices=STAGES)
    stream = add_command(
        "stream",
        _run_stream,
        "",
        "run or resume a streaming job over the files that arrive in a folder",
    )
    stream.add_argument("name", choices=_STREAM_JOBS)
    for folder in ("inbox_folder", "input_folder", "output_folder"):
        stream.add_argument(folder)
    stream.add_argument("--model-folder", help="the saved forest, for 'scores'")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep looking for files this often, e.g. '1 minute'",
    )


def _run_query(
    spark: SparkSession, name: str, input_folder: str, output_folder: str | None = None
) -> DataFrame:
    result_df = discover_queries()[name](spark, input_folder)
    return store_table(result_df, output_folder) if output_folder else result_df


def _run_report(spark: SparkSession, name: str, enriched_folder: str) -> DataFrame:
    return _REPORTS[name].build(read_enriched(spark, enriched_folder))


def _run_sql(
    spark: SparkSession, enriched_folder: str, statement: str, **naming
) -> DataFrame:
    register_enriched(spark, enriched_folder, **naming)
    return spark.sql(statement)


def _run_check(
    spark: SparkSession, input_folder: str, enriched_folder: str
) -> DataFrame:
    return summarize_datasets(Tables(spark, input_folder), enriched_folder)


def _run_training(
    spark: SparkSession, enriched_folder: str, output_folder: str
) -> DataFrame:
    predictions_df = train_sales_forest(spark, enriched_folder, output_folder)
    store_chart_data(predictions_df, f"{output_folder}/charts")
    return predictions_df


def _run_forecast(
    spark: SparkSession, input_folder: str, model_folder: str, output_folder: str
) -> DataFrame:
    tables = Tables(spark, input_folder)
    return forecast_weeks(
        tables.scoring, tables.features, tables.stores, model_folder, output_folder
    )


def _run_clustering(spark: SparkSession, **arguments) -> DataFrame:
    return summarize_clusters(run_store_clustering(spark, **arguments))


def _run_cluster_assignment(
    spark: SparkSession, enriched_folder: str, clusters_folder: str, output_folder: str
) -> DataFrame:
    features_df = compute_operational_features(read_enriched(spark, enriched_folder))
    return store_table(assign_stores(features_df, clusters_folder), output_folder)


def _run_stream(
    spark: SparkSession,
    name: str,
    inbox_folder: str,
    input_folder: str,
    output_folder: str,
    model_folder: str | None = None,
    every: str | None = None,
) -> None:
    tables = Tables(spark, input_folder)
    stream_df = read_parquet_stream(
        spark, inbox_folder, schemas.UPLOADS if name == "uploads" else schemas.FEED
    )
    match name:
        case "uploads":
            writer = ingest_uploads(stream_df, output_folder)
        case "enrich":
            writer = enrich_feed(
                stream_df, tables.features, tables.stores, output_folder
            )
        case "store-weeks":
            writer = track_store_weeks(stream_df, output_folder)
        case "top-departments":
            writer = track_top_departments(stream_df, tables.stores, output_folder)
        case "quality":
            writer = monitor_feed_quality(stream_df, tables.stores, output_folder)
        case "alerts":
            writer = raise_alerts(stream_df, tables.sales, output_folder)
        case "scores" if model_folder:
            writer = score_feed(
                stream_df, tables.features, tables.stores, model_folder, output_folder
            )
        case _:
            raise SystemExit("The 'scores' job needs --model-folder")
    if every:
        writer.trigger(processingTime=every).start().awaitTermination()
    else:
        run_available_now(writer)
