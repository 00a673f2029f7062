"""Sales cubes with subtotals for every combination of dimensions.

A cube expands each input row once per grouping set, so these reports first pre-aggregate sales
to a few rows per store.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count_distinct, grouping_id, struct

from tillscope.enrichment.late_joins import store_group_columns, with_store_details
from tillscope.functions.labels import holiday_group, subtotal_label
from tillscope.operators.totals import record_count, roll_up, sales_mean, sales_sum
from tillscope.sources.schemas import MONTH_KEY
from tillscope.sources.sinks import read_summary_csv, write_summary_csv

# Label shown for each dimension in its subtotal rows.
SUBTOTAL_LABELS = {
    "store_type": "ALL_TYPES",
    "sales_year": "ALL_YEARS",
    "holiday_group": "ALL_HOLIDAY_GROUPS",
}
DASHBOARD_DIMENSIONS = (*MONTH_KEY, "store_type", "is_holiday")


def build_labelled_cube(df: DataFrame, **measures: Column) -> DataFrame:
    """Cube ``measures`` by store type, year and holiday group (eight grouping sets), with labelled subtotals."""
    labels = struct(
        *(
            subtotal_label(name, label).alias(name)
            for name, label in SUBTOTAL_LABELS.items()
        )
    )
    cube = df.cube(*SUBTOTAL_LABELS).agg(
        labels.alias("labels"),
        *(measure.alias(name) for name, measure in measures.items())
    )
    return cube.select("labels.*", *measures)


def type_year_holiday_cube(
    sales: DataFrame, stores: DataFrame | None = None
) -> DataFrame:
    """Aggregate sales and store counts by store type, year and holiday group, with all subtotals."""
    per_store = roll_up(
        sales,
        *store_group_columns(sales),
        "sales_year",
        holiday_group().alias("holiday_group")
    )
    cube = build_labelled_cube(
        with_store_details(per_store, stores),
        total_records=record_count(),
        total_stores=count_distinct("store"),
        total_sales=F.round(sales_sum(), 2),
        avg_weekly_sales=F.round(sales_mean(), 2),
    )
    return cube.orderBy(*SUBTOTAL_LABELS)


def store_holiday_cube(sales: DataFrame) -> DataFrame:
    """Cube sales by store and holiday flag. grouping_level is a subtotal bitmask (2 = all stores, 1 = all flags)."""
    grouped = roll_up(sales, "store", "is_holiday").cube("store", "is_holiday")
    cube = grouped.agg(
        grouping_id().cast("int").alias("grouping_level"),
        sales_sum().alias("total_weekly_sales"),
        sales_mean().alias("avg_weekly_sales"),
        record_count().alias("record_count"),
    )
    sort_order = asc_nulls_last("store"), asc_nulls_last("is_holiday"), "grouping_level"
    return cube.orderBy(*sort_order)


def dashboard_sales_cube(
    sales: DataFrame, stores: DataFrame | None = None
) -> DataFrame:
    """Cube sales by year, month, store type and holiday flag; their subtotal bits in grouping_level are 8, 4, 2, 1."""
    # Partition by store so that partial aggregation emits each store once per cube cell, not once per month.
    per_store = roll_up(
        sales, *store_group_columns(sales), *MONTH_KEY, "is_holiday"
    ).repartition("store")
    cube = (
        with_store_details(per_store, stores)
        .cube(*DASHBOARD_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("grouping_level"),
            record_count().alias("total_records"),
            count_distinct("store").alias("total_stores"),
            sales_sum().alias("total_sales"),
            sales_mean().alias("avg_weekly_sales"),
        )
    )
    return cube.select(
        "grouping_level",
        *DASHBOARD_DIMENSIONS,
        "total_records",
        "total_stores",
        "total_sales",
        "avg_weekly_sales"
    )


def publish_dashboard(
    sales: DataFrame, stores: DataFrame | None, output_folder: str
) -> DataFrame:
    """Write the dashboard cube to one CSV file and read it back. Its size scales with date range, not sales volume."""
    cube = dashboard_sales_cube(sales, stores)
    write_summary_csv(
        cube, output_folder, order_by=["grouping_level", *DASHBOARD_DIMENSIONS]
    )
    return read_summary_csv(sales.sparkSession, output_folder, cube.schema)
