"""Utilities for benchmarking variants of the same workload under comparable conditions."""

import logging
import statistics
import time
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from itertools import groupby
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, Observation

from tillscope.plans.execution import cached, log_plan
from tillscope.reports.suite import Report

log = logging.getLogger(__name__)

Result = TypeVar("Result")
# Factory for a context manager that sets up a benchmark variant and yields its input DataFrame.
Variant = Callable[[], AbstractContextManager[DataFrame]]
REPEATS = 3


class TimedReport(NamedTuple):
    """A report's elapsed time, with the row count and control total used to check that runs agree."""

    report: str
    result_rows: int
    control_total: float
    seconds: float


def timed(action: Callable[[], Result]) -> tuple[Result, float]:
    """Run ``action`` and return its result and elapsed time in seconds."""
    start = time.perf_counter()
    return action(), time.perf_counter() - start


def benchmark_variants(
    variants: Mapping[str, Variant],
    actions: Sequence[Callable[[DataFrame], Result]],
    repeats: int = REPEATS,
) -> dict[str, list[tuple[Result, float]]]:
    """Return each action's result and median runtime over ``repeats`` runs, per variant.

    Each variant's first run is a warm-up, which excludes code generation and compilation from the timings. The
    variant order is then reversed on each pass to avoid ordering bias. Only one variant is set up at a time,
    because Spark matches cached data by query plan and would reuse it for the other variants.
    """
    if repeats < 1:
        raise ValueError("At least one timed run is needed")
    run_order = [
        label
        for iteration in range(repeats + 1)
        for label in list(variants)[:: -1 if iteration % 2 else 1]
    ]
    runs_by_variant = defaultdict(list)
    for label, consecutive_runs in groupby(run_order):
        with variants[label]() as df:
            runs_by_variant[label] += [
                [timed(partial(action, df)) for action in actions]
                for _ in consecutive_runs
            ]
    return {
        label: [
            (runs[0][0], statistics.median(seconds for _, seconds in runs))
            for runs in zip(*measured_runs, strict=True)
        ]
        for label, (_, *measured_runs) in runs_by_variant.items()
    }


def benchmark_reports(
    variants: Mapping[str, Variant], reports: Sequence[Report], repeats: int = REPEATS
) -> dict[str, list[TimedReport]]:
    """Benchmark reports with :func:`benchmark_variants`, forcing evaluation of every row and column."""
    results = benchmark_variants(
        variants, [partial(_compute_report, report) for report in reports], repeats
    )
    return {
        label: [TimedReport(**metrics, seconds=seconds) for metrics, seconds in runs]
        for label, runs in results.items()
    }


@contextmanager
def filled_cache(name: str, rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the context and log how long materialization took."""
    with cached(rows):
        row_count, seconds = timed(rows.count)
        log.info("%s: cached %d rows in %.3f s", name, row_count, seconds)
        yield rows


def total_seconds(runs: Sequence[TimedReport]) -> float:
    """Return the total elapsed time of the reports in seconds."""
    return sum(run.seconds for run in runs)


def _compute_report(report: Report, enriched: DataFrame) -> dict:
    report_df = report.build(enriched)
    observation = Observation()
    log_plan(report.name, report_df)
    # The noop sink forces full evaluation; a count or sum would let Spark drop sorts and prune unused columns.
    report_df.observe(observation, *report.controls()).write.format("noop").mode(
        "append"
    ).save()
    return {"report": report.name, **observation.get}
