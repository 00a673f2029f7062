"""Measure feature drift between the training data and the weeks to forecast."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from tillscope.enrichment.enrich import enrich
from tillscope.forecasting.splits import filter_valid_sales
from tillscope.operators.ranking import Ranking
from tillscope.sources.schemas import FEATURES_JOIN_KEY, MEASURES
from tillscope.sources.scratch import materialize

DRIFT_INPUTS = ("store_size", *MEASURES)
_DATASET_NAMES = ("training", "scoring")
# Lower bound on bin fractions, which keeps the index finite when a bin is empty in one dataset.
_MIN_BIN_FRACTION = 0.0001


def compute_input_drift(
    sales: DataFrame,
    forecast_weeks: DataFrame,
    features: DataFrame,
    stores: DataFrame,
    *,
    bins: int = 10,
) -> DataFrame:
    """Return each input's means and population stability index (PSI) for valid ``sales`` vs. distinct ``forecast_weeks``.

    Bin edges are exact quantiles of the training values, and nulls get a separate bin. As a rule of thumb,
    a PSI above 0.25 calls for retraining. The result is empty if either dataset is empty.
    """
    value_counts = materialize(
        _count_input_values(
            features,
            stores,
            training=filter_valid_sales(sales),
            scoring=forecast_weeks.distinct(),
        )
    )
    value = col("value")
    weights = {name: col(name) for name in _DATASET_NAMES}
    training_values = value_counts.filter(value.isNotNull() & (weights["training"] > 0))
    ranked = Ranking("value", within=["input_name"], descending=False).positions(
        training_values, weight="training"
    )
    quantiles = (
        F.min(when(col("position") * bins >= col("group_size") * i, value))
        for i in range(1, bins)
    )
    bin_edges = broadcast(
        ranked.groupBy("input_name").agg(array(*quantiles).alias("cuts"))
    )
    with_edges = value_counts.join(bin_edges, "input_name", "left")
    bin_index = coalesce(
        array_size(F.filter("cuts", lambda edge: edge < value)), lit(0)
    )
    binned = with_edges.groupBy(
        "input_name", when(value.isNotNull(), bin_index).alias("bin")
    ).agg(
        *(F.sum(weights[name]).alias(name) for name in _DATASET_NAMES),
        *(F.sum(weights[name] * value).alias(f"{name}_sum") for name in _DATASET_NAMES),
    )
    totals = {
        name: F.sum(name).over(Window.partitionBy("input_name"))
        for name in _DATASET_NAMES
    }
    fractions = (
        when(
            totals[name] > 0,
            greatest(weights[name] / totals[name], lit(_MIN_BIN_FRACTION)),
        )
        for name in _DATASET_NAMES
    )
    training_frac, scoring_frac = fractions
    psi_terms = binned.withColumn(
        "term", (scoring_frac - training_frac) * log(scoring_frac / training_frac)
    )
    means = (
        try_divide(
            F.sum(f"{name}_sum"), F.sum(when(col("bin").isNotNull(), weights[name]))
        ).alias(f"{name}_mean")
        for name in _DATASET_NAMES
    )
    drift = psi_terms.groupBy("input_name").agg(
        *means, F.sum("term").alias("stability_index")
    )
    return drift.dropna(subset="stability_index")


def _count_input_values(
    features: DataFrame, stores: DataFrame, **datasets: DataFrame
) -> DataFrame:
    """Count rows per input value in each dataset. Aggregates first so each store-week is enriched only once."""
    first, second = (
        df.select(*FEATURES_JOIN_KEY, lit(name).alias("set"))
        for name, df in datasets.items()
    )
    counts = (count_if(col("set") == name).alias(name) for name in datasets)
    enriched = enrich(
        first.union(second).groupBy(*FEATURES_JOIN_KEY).agg(*counts), features, stores
    )
    unpivoted = enriched.unpivot(
        list(_DATASET_NAMES), list(DRIFT_INPUTS), "input_name", "value"
    )
    return unpivoted.groupBy("input_name", "value").agg(
        *(F.sum(name).alias(name) for name in _DATASET_NAMES)
    )
