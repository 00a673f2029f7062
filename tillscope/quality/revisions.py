"""Summary of the feed's revisions to the closed sales history, for review before merging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tillscope.enrichment.feed import get_latest_reports, build_report_date_filter
from tillscope.functions.dates import with_calendar
from tillscope.functions.money import exact_sum, remove_float_noise
from tillscope.sources.schemas import MONTH_KEY, SALES_KEY


def summarize_revisions(sales: DataFrame, feed: DataFrame) -> DataFrame:
    """Count the feed's new, unchanged and changed keys per reported month, and sum their impact on sales."""
    new_amount = col("weekly_sales")
    old_amount = col("earlier")
    history = (
        sales.filter(build_report_date_filter(feed))
        .groupBy(*SALES_KEY)
        .agg(exact_sum(new_amount).alias("earlier"))
    )
    # Both sides have one row per key, so the join has no skew and needs no additional shuffle.
    joined = get_latest_reports(feed).join(
        history.withColumn("known", lit(True)), list(SALES_KEY), "left"
    )
    changes = joined.withColumn(
        "change",
        remove_float_noise(_zero_if_null(new_amount) - _zero_if_null(old_amount)),
    )
    change = col("change")
    by_month = with_calendar(changes).groupBy(*MONTH_KEY)
    is_new = col("known").isNull()
    is_unchanged = (change == 0) & (new_amount.isNull() == old_amount.isNull())
    return by_month.agg(
        count_if(is_new).alias("new_keys"),
        count_if(~is_new & is_unchanged).alias("confirmed_keys"),
        count_if(~is_new & ~is_unchanged).alias("changed_keys"),
        _zero_if_null(exact_sum(when(is_new, change))).alias("added_sales"),
        _zero_if_null(exact_sum(when(~is_new, change))).alias("net_revision"),
        _zero_if_null(exact_sum(when(~is_new, F.abs(change)))).alias("gross_revision"),
    )


def _zero_if_null(amount: Column) -> Column:
    return coalesce(amount, lit(0.0))
