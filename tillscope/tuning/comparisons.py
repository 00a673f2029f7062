"""Benchmark comparisons. Each returns its measurements and writes a summary to a single CSV file."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from tillscope.forecasting.evaluation import evaluate
from tillscope.forecasting.jobs import FOREST_COLUMNS, Holdout
from tillscope.forecasting.models import predict
from tillscope.forecasting.splits import filter_split
from tillscope.plans.execution import log_plan
from tillscope.plans.sizing import compute_task_count
from tillscope.reports import cubes, holidays, periods, stores
from tillscope.reports.suite import Report
from tillscope.session import temporary_settings
from tillscope.sources.enriched import read_enriched
from tillscope.sources.schemas import SALES_FACT_COLUMNS
from tillscope.sources.scratch import workspace
from tillscope.sources.sinks import write_summary_csv
from tillscope.sources.tables import create_local_dataframe
from tillscope.tuning.timing import (
    REPEATS,
    TimedReport,
    Variant,
    filled_cache,
    benchmark_variants,
    benchmark_reports,
    total_seconds,
)

log = logging.getLogger(__name__)

CACHE_REPORTS = (
    Report(stores.yearly_store_ranking, "avg_sales"),
    Report(periods.monthly_revenue_share, "monthly_revenue"),
    Report(cubes.store_holiday_cube, "total_weekly_sales"),
)
LAYOUT_REPORTS = (
    Report(stores.store_sales_statistics, "total_weekly_sales"),
    Report(stores.store_month_ranking, "total_weekly_sales"),
    Report(holidays.type_holiday_statistics, "avg_weekly_sales"),
)
LAYOUT_COLUMNS = (
    "store",
    "weekly_sales",
    "sales_year",
    "sales_month",
    "store_type",
    "is_holiday",
)
ADAPTIVE_EXECUTION = {
    "ADAPTIVE_OFF": {"spark.sql.adaptive.enabled": "false"},
    "ADAPTIVE_ON": {"spark.sql.adaptive.enabled": "true"},
}

_RUN_COLUMNS = (
    "run_label string, report string, result_rows bigint, control_total double"
)


def compare_caching(
    spark: SparkSession,
    enriched_folder: str,
    csv_folder: str,
    *,
    repeats: int = REPEATS,
) -> DataFrame:
    """Benchmark three reports with and without caching the full enriched table."""
    enriched = read_enriched(spark, enriched_folder)
    with _bounded_scan_partitions(enriched):
        uncached, cached = benchmark_reports(
            _build_cache_variants("enriched", enriched), CACHE_REPORTS, repeats
        ).values()

    summary = [
        ("NO_CACHE", *_get_timings_with_total(uncached)),
        ("WITH_CACHE", *_get_timings_with_total(cached)),
    ]
    summary_schema = (
        "label string, query_A double, query_B double, query_C double, total double"
    )
    write_summary_csv(
        create_local_dataframe(spark, summary, summary_schema),
        csv_folder,
        order_by=["label"],
    )
    records = [("NO_CACHE", *run, None) for run in uncached]
    for before, after in zip(uncached, cached, strict=True):
        records.append(
            (
                "WITH_CACHE",
                *after,
                100 * (before.seconds - after.seconds) / before.seconds,
            )
        )
    return create_local_dataframe(
        spark,
        records,
        f"{_RUN_COLUMNS}, elapsed_seconds double, speedup_percent double",
    )


def compare_layouts(
    spark: SparkSession,
    enriched_folder: str,
    csv_folder: str,
    *,
    partitions: int = 8,
    repeats: int = REPEATS,
) -> DataFrame:
    """Benchmark three reports on the fully cached table, as stored and repartitioned by store into ``partitions``.

    Repartitioning avoids later shuffles but puts a skewed store in a single task; the verdict shows the net effect.
    """
    enriched = read_enriched(spark, enriched_folder, required=LAYOUT_COLUMNS)
    layouts = {
        "DEFAULT": enriched,
        f"REPARTITION_{partitions}_STORE": enriched.repartition(partitions, "store"),
    }
    variants = {
        label: partial(filled_cache, label, layout) for label, layout in layouts.items()
    }
    with _bounded_scan_partitions(enriched):
        partition_counts = dict(
            zip(layouts, (enriched.rdd.getNumPartitions(), partitions), strict=True)
        )
        runs_by_variant = benchmark_reports(variants, LAYOUT_REPORTS, repeats)
    measurements = [
        (label, partition_counts[label], runs)
        for label, runs in runs_by_variant.items()
    ]

    summary = [
        (label, num_partitions, *_get_timings_with_total(runs))
        for label, num_partitions, runs in measurements
    ]
    summary_schema = "label string, num_partitions int, agg1 double, agg2 double, agg3 double, total double"
    write_summary_csv(
        create_local_dataframe(spark, summary, summary_schema),
        csv_folder,
        order_by=["label"],
    )
    before, after = (total_seconds(runs) for _, _, runs in measurements)
    outcome = verdict(before, after)
    log.info(
        "The layout by store changed the time by %+.1f%%: %s",
        100 * (after - before) / before,
        outcome,
    )
    records = [
        (
            label,
            run.report,
            run.result_rows,
            run.control_total,
            num_partitions,
            run.seconds,
            outcome,
        )
        for label, num_partitions, runs in measurements
        for run in runs
    ]
    return create_local_dataframe(
        spark,
        records,
        f"{_RUN_COLUMNS}, num_partitions int, elapsed_seconds double, verdict string",
    )


def compare_settings(
    spark: SparkSession,
    enriched_folder: str,
    csv_folder: str,
    *,
    variants: Mapping[str, Mapping[str, str]] = ADAPTIVE_EXECUTION,
    repeats: int = REPEATS,
) -> DataFrame:
    """Benchmark three reports under each labelled set of SQL settings. The session's settings are restored afterwards."""
    enriched = read_enriched(spark, enriched_folder)

    @contextmanager
    def apply_settings(settings: Mapping[str, str]) -> Iterator[DataFrame]:
        with temporary_settings(spark, settings):
            yield enriched

    results = benchmark_reports(
        {label: partial(apply_settings, variants[label]) for label in variants},
        CACHE_REPORTS,
        repeats,
    )
    records = [(label, *run) for label, runs in results.items() for run in runs]
    measurements = create_local_dataframe(
        spark, records, f"{_RUN_COLUMNS}, elapsed_seconds double"
    )
    write_summary_csv(measurements, csv_folder, order_by=["run_label", "report"])
    return measurements


def compare_evaluation_caching(
    holdout: Holdout, csv_folder: str, *, repeats: int = REPEATS
) -> DataFrame:
    """Benchmark evaluating the random forest on its test set, with and without cached predictions.

    The test set is materialized first, so timed runs don't re-read and re-split the full history.
    """
    with workspace(holdout.rows.sparkSession) as materialize:
        test_df = materialize(
            filter_split(holdout.rows, "test").select(*FOREST_COLUMNS)
        )
        predictions = predict(holdout.model, test_df).select(
            *SALES_FACT_COLUMNS, "prediction"
        )
        runs = benchmark_variants(
            _build_cache_variants("predictions", predictions), [_evaluate], repeats
        )
    train_count = filter_split(holdout.rows, "train").count()
    records = [
        (
            label,
            train_count,
            result.test_rows,
            result.rmse,
            result.mae,
            result.r2,
            result.test_variance,
            seconds,
        )
        for label, [(result, seconds)] in runs.items()
    ]
    schema = (
        "run_label string, train_rows bigint, test_rows bigint, rmse double, mae double, r2 double, "
        "test_variance double, eval_time_seconds double"
    )
    metrics = create_local_dataframe(predictions.sparkSession, records, schema)
    summary = metrics.withColumnRenamed("run_label", "mode").select(
        "mode", "rmse", "mae", "r2", "eval_time_seconds"
    )
    write_summary_csv(summary, csv_folder, order_by=["mode"])
    return metrics


def verdict(seconds_before: float, seconds_after: float) -> str:
    """Classify a change's effect on runtime as 'helped', 'hurt' or 'same'."""
    if seconds_after == seconds_before:
        return "same"
    return "helped" if seconds_after < seconds_before else "hurt"


def _bounded_scan_partitions(df: DataFrame) -> AbstractContextManager[None]:
    """Size scan partitions by the row count of ``df``. Spark splits by on-disk size, but cached data is many times larger."""
    spark = df.sparkSession
    conf_key = "spark.sql.files.minPartitionNum"
    min_partitions = int(
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism
    )
    return temporary_settings(
        spark, {conf_key: str(max(min_partitions, compute_task_count(df)))}
    )


def _build_cache_variants(name: str, df: DataFrame) -> dict[str, Variant]:
    return {
        "NO_CACHE": partial(nullcontext, df),
        "WITH_CACHE": partial(filled_cache, name, df),
    }


def _evaluate(predictions: DataFrame) -> Row:
    log_plan("the test predictions", predictions)
    return evaluate(predictions)


def _get_timings_with_total(runs: Sequence[TimedReport]) -> list[float]:
    return [*(run.seconds for run in runs), total_seconds(runs)]
