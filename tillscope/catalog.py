"""Catalog of named queries. Each takes a SparkSession and a folder of input tables and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillscope.clustering import queries as clustering
from tillscope.enrichment import queries as enrichment
from tillscope.forecasting import queries as forecasting
from tillscope.ingest import queries as ingest
from tillscope.quality import queries as quality
from tillscope.reports import queries as reports
from tillscope.streaming import queries as streaming
from tillscope.tuning import queries as tuning
from tillscope.workflow import queries as workflow

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            enrichment,
            quality,
            reports,
            forecasting,
            clustering,
            tuning,
            streaming,
            workflow,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
