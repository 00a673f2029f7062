"""Exact heavy-hitter detection without a full-table shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], *, share: float = 0.01
) -> DataFrame:
    """Return the values of ``columns`` (all of the same type) that occur in at least ``share`` of the rows.

    The first pass finds candidates with a Misra-Gries summary, which has no false negatives and keeps at most
    1/``share`` values per column. The second pass counts the candidates exactly and groups all other values together.
    """
    candidates = dict(
        zip(columns, df.freqItems(list(columns), share).first(), strict=True)
    )
    masked_columns = (
        when(col(name).isin(values), col(name)).alias(name)
        for name, values in candidates.items()
    )
    combinations_df = df.groupBy(*masked_columns).agg(count("*").alias("_rows"))
    unpivoted_df = combinations_df.unpivot(
        "_rows", list(columns), "key_column", "key_value"
    )
    counts_df = unpivoted_df.groupBy("key_column", "key_value").agg(
        F.sum("_rows").alias("approx_rows")
    )
    totals_df = counts_df.withColumn(
        "total_rows", F.sum("approx_rows").over(Window.partitionBy("key_column"))
    )
    return totals_df.filter(
        col("key_value").isNotNull() & (col("approx_rows") / col("total_rows") >= share)
    )
