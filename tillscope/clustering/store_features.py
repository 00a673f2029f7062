"""Per-store operational features used as input to store clustering."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from tillscope.enrichment.late_joins import (
    store_group_columns,
    with_measures,
    with_store_details,
)
from tillscope.forecasting.splits import filter_valid_sales
from tillscope.functions.money import exact_sum, ratio, round_double, remove_float_noise
from tillscope.functions.statistics import sample_stddev
from tillscope.learning.preparation import fit_preprocessor, fit_scaling
from tillscope.operators.totals import (
    RECORD_COUNT,
    group_sales,
    record_count,
    sales_sum,
)

CLUSTER_INPUTS = (
    "store_size",
    "total_departments",
    "avg_store_week_sales",
    "sales_per_size",
    "coefficient_variation",
    "avg_markdown",
    "holiday_sales_ratio",
)


def compute_operational_features(
    sales_df: DataFrame,
    features_df: DataFrame | None = None,
    stores_df: DataFrame | None = None,
) -> DataFrame:
    """Compute size, efficiency, volatility, promotion and holiday share features from each store's valid sales.

    Like the reports, this accepts either the enriched table alone or the three raw tables. Rows with a null store,
    which can occur in CSV input, are dropped.
    """
    valid_df = filter_valid_sales(sales_df).filter(col("store").isNotNull())
    group_cols = store_group_columns(sales_df)
    markdowns_df = with_measures(valid_df, features_df, ["markdown_total"])
    weekly_df = group_sales(
        markdowns_df.withColumn("spent", remove_float_noise(col("markdown_total"))),
        *group_cols,
        "week_date",
    ).agg(
        sales_sum().alias("sales"),
        sales_sum(col("is_holiday")).alias("holiday_sales"),
        exact_sum(col("spent"), times=col(RECORD_COUNT)).alias("markdowns"),
        record_count().alias("records"),
    )
    # Union weekly totals with distinct departments so one aggregation counts both, avoiding a join on nullable keys.
    unioned_df = weekly_df.unionByName(
        valid_df.select(*group_cols, "dept").distinct(), allowMissingColumns=True
    )
    store_totals_df = unioned_df.groupBy(*group_cols).agg(
        count("dept").alias("total_departments"),
        count("sales").alias("dates"),
        F.sum("records").alias("records"),
        sample_stddev(col("sales")).alias("spread"),
        *(
            exact_sum(col(name)).alias(name)
            for name in ("sales", "holiday_sales", "markdowns")
        ),
    )
    total_sales = col("sales")
    weekly_mean = ratio(total_sales, col("dates"))
    return with_store_details(store_totals_df, stores_df).select(
        "store",
        "store_type",
        "store_size",
        "total_departments",
        F.round(total_sales, 2).alias("total_sales"),
        F.round(weekly_mean, 2).alias("avg_store_week_sales"),
        F.round(ratio(total_sales, col("store_size")), 4).alias("sales_per_size"),
        round_double(try_divide("spread", weekly_mean), 4).alias(
            "coefficient_variation"
        ),
        F.round(ratio(col("markdowns"), col("records")), 2).alias("avg_markdown"),
        F.round(ratio(coalesce("holiday_sales", lit(0.0)), total_sales), 4).alias(
            "holiday_sales_ratio"
        ),
    )


def fit_store_preprocessor(features_df: DataFrame) -> PipelineModel:
    """Fit the imputation, encoding and scaling pipeline that weights all store features equally in distances."""
    return fit_scaling(
        fit_preprocessor(features_df, CLUSTER_INPUTS, median_inputs=CLUSTER_INPUTS),
        features_df,
    )
