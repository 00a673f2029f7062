"""Row filtering and train/test splits for the forecasting models."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tillscope.operators.copies import COPY_INDEX, number_duplicates
from tillscope.sources.schemas import SALES_FACT_COLUMNS

# Limit hashes to the range of integers that a double represents exactly.
_HASH_RANGE = 2**53


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Keep rows with non-negative sales. Null amounts and net returns are not useful for training."""
    return sales.filter(col("weekly_sales") >= 0)


def deterministic_rand(salt: str, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) for each row of :func:`number_duplicates`, independent per ``salt``.

    The value is a hash of the row, so it is stable across retries and repartitioning.
    """
    return (
        pmod(
            xxhash64(lit(salt), lit(seed), *SALES_FACT_COLUMNS, COPY_INDEX),
            lit(_HASH_RANGE),
        )
        / _HASH_RANGE
    )


def with_random_split(
    sales: DataFrame, *, train_fraction: float = 0.8, seed: int = 42
) -> DataFrame:
    """Add data_split ('train' or 'test'). Rows are assigned independently, so duplicates can't bias the split ratio."""
    data_split = when(
        deterministic_rand("split", seed) < train_fraction, "train"
    ).otherwise("test")
    return number_duplicates(sales).select(
        *sales.columns, data_split.alias("data_split")
    )


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the 'train' or 'test' rows from the output of :func:`with_random_split`."""
    return df.filter(col("data_split") == split_name)


def split_by_time(
    sales: DataFrame, *, test_days: int = 182
) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test), holding out rows less than ``test_days`` before the latest date."""
    (max_date,) = sales.agg(F.max("week_date")).first()
    if max_date is None:
        return sales.limit(0), sales.limit(0)
    is_test = col("week_date") > max_date - datetime.timedelta(test_days)
    return sales.filter(~is_test), sales.filter(is_test)
