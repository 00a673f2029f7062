"""Named queries that run the reports against a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.enrichment.enrich import write_scratch_enriched_table
from tillscope.reports import (
    conditions,
    cubes,
    departments,
    estimates,
    holidays,
    periods,
    promotions,
    series,
    stores,
)
from tillscope.reports.suite import run_report_suite
from tillscope.sources.scratch import new_scratch_path
from tillscope.sources.tables import Tables


def sales_report_suite(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the enriched table, run the twelve business reports on it and return their control totals."""
    return run_report_suite(
        spark,
        write_scratch_enriched_table(spark, data_folder),
        new_scratch_path(spark, "reports"),
    )


def store_efficiency_segments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the top stores of each type by total sales or sales per floor area."""
    tables = Tables(spark, data_folder)
    return stores.store_efficiency_segments(tables.sales, tables.stores)


def volatile_stores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the stores of each type with the most volatile weekly sales."""
    tables = Tables(spark, data_folder)
    return stores.volatile_stores(tables.sales, tables.stores)


def store_sales_statistics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute total, mean and maximum weekly department sales per store."""
    return stores.store_sales_statistics(Tables(spark, data_folder).sales)


def yearly_store_ranking(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank all stores by mean sales within each year."""
    return stores.yearly_store_ranking(Tables(spark, data_folder).sales)


def store_month_ranking(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank each store's months by total sales, highest first."""
    return stores.store_month_ranking(Tables(spark, data_folder).sales)


def store_rank_movement(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the month-over-month change in each store's chain-wide rank."""
    return stores.store_rank_movement(Tables(spark, data_folder).sales)


def store_scorecard(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each store's rank, top department, promotion share and holiday ratio."""
    tables = Tables(spark, data_folder)
    return stores.store_scorecard(tables.sales, tables.features, tables.stores)


def markdown_lift(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare mean sales with and without promotions, by store type and size."""
    tables = Tables(spark, data_folder)
    return promotions.markdown_lift(tables.sales, tables.features, tables.stores)


def promotion_dependency(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the stores of each type that depend most on promotion weeks."""
    tables = Tables(spark, data_folder)
    return promotions.promotion_dependency(tables.sales, tables.features, tables.stores)


def department_markdown_lift(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the sales lift from promotions for each store department."""
    tables = Tables(spark, data_folder)
    return promotions.department_markdown_lift(tables.sales, tables.features)


def markdown_return_by_kind(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute incremental sales per unit of markdown spend, by markdown kind and store type."""
    tables = Tables(spark, data_folder)
    return promotions.markdown_return_by_kind(
        tables.sales, tables.features, tables.stores
    )


def economic_condition_sales(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate sales for each combination of fuel price, CPI and unemployment."""
    tables = Tables(spark, data_folder)
    return conditions.economic_condition_sales(
        tables.sales, tables.features, tables.stores
    )


def external_factor_correlation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Correlate each department's sales with weather, economic indicators and promotions."""
    tables = Tables(spark, data_folder)
    return conditions.external_factor_correlation(tables.sales, tables.features)


def holiday_lift(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank store types and sizes by holiday sales lift."""
    tables = Tables(spark, data_folder)
    return holidays.holiday_lift(tables.sales, tables.stores)


def holiday_department_ranking(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank departments by holiday sales lift."""
    return holidays.holiday_department_ranking(Tables(spark, data_folder).sales)


def holiday_window_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Profile each department's sales in the weeks before and after a holiday."""
    tables = Tables(spark, data_folder)
    return holidays.holiday_window_profile(tables.sales, tables.features)


def type_holiday_statistics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the mean and dispersion of sales by store type and holiday flag."""
    tables = Tables(spark, data_folder)
    return holidays.type_holiday_statistics(tables.sales, tables.stores)


def leading_departments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the stores in which each department is the top seller."""
    return departments.leading_departments(Tables(spark, data_folder).sales)


def department_contribution(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each store's top three departments and their share of its sales."""
    tables = Tables(spark, data_folder)
    return departments.department_contribution(tables.sales, tables.stores)


def department_abc_classes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign each store's departments to ABC classes covering 80, 15 and 5 percent of its sales."""
    return departments.department_abc_classes(Tables(spark, data_folder).sales)


def store_department_outliers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the 20 store departments that deviate most from their department's mean."""
    tables = Tables(spark, data_folder)
    return departments.store_department_outliers(tables.sales, tables.stores)


def top_store_departments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the top 100 store departments by sales for each year."""
    tables = Tables(spark, data_folder)
    return departments.top_store_departments(tables.sales, tables.stores)


def department_seasonal_index(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each department's seasonal sales index by week of year."""
    return departments.department_seasonal_index(Tables(spark, data_folder).sales)


def peak_weeks(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the top three weeks by sales for each year."""
    return periods.peak_weeks(Tables(spark, data_folder).sales)


def monthly_moving_average(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute chain-wide monthly sales with a three-month moving average."""
    return periods.monthly_moving_average(Tables(spark, data_folder).sales)


def monthly_revenue_share(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each month's share of annual revenue."""
    return periods.monthly_revenue_share(Tables(spark, data_folder).sales)


def monthly_year_over_year(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare each store's monthly sales year over year."""
    return periods.monthly_year_over_year(Tables(spark, data_folder).sales)


def comparable_store_growth(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute like-for-like growth by month and store type, excluding the effect of openings and closures."""
    tables = Tables(spark, data_folder)
    return periods.comparable_store_growth(tables.sales, tables.stores)


def type_year_holiday_cube(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate sales by store type, year and holiday group, with all subtotals."""
    tables = Tables(spark, data_folder)
    return cubes.type_year_holiday_cube(tables.sales, tables.stores)


def store_holiday_cube(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate sales by store and holiday flag, with all subtotals."""
    return cubes.store_holiday_cube(Tables(spark, data_folder).sales)


def dashboard_sales_cube(spark: SparkSession, data_folder: str) -> DataFrame:
    """Publish sales by month, store type and holiday flag as one CSV file, and return its rows."""
    tables = Tables(spark, data_folder)
    return cubes.publish_dashboard(
        tables.sales, tables.stores, new_scratch_path(spark, "dashboard")
    )


def store_department_moving_average(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute a moving average of monthly sales for each store department."""
    return series.store_department_moving_average(Tables(spark, data_folder).sales)


def weekly_sales_anomalies(spark: SparkSession, data_folder: str) -> DataFrame:
    """Detect weeks with unusually high or low sales for each store department."""
    return series.weekly_sales_anomalies(Tables(spark, data_folder).sales)


def store_department_trend(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit a linear sales trend for each store department."""
    return series.store_department_trend(Tables(spark, data_folder).sales)


def approx_sales_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute approximate quantiles of weekly sales per department and year."""
    return estimates.approx_sales_quantiles(Tables(spark, data_folder).sales)


def approx_distinct_cube(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute approximate distinct counts of active stores and store departments, with all subtotals."""
    tables = Tables(spark, data_folder)
    return estimates.approx_distinct_cube(tables.sales, tables.stores)


def sampled_sales_estimate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate monthly sales from an eight percent sample."""
    return estimates.sampled_sales_estimate(Tables(spark, data_folder).sales)
