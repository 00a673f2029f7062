"""Join sales with weekly features and store attributes."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillscope.functions.dates import with_calendar
from tillscope.functions.money import exact_sum, remove_float_noise
from tillscope.functions.promotions import markdown_total
from tillscope.operators.profile import log_shape, write_and_profile
from tillscope.operators.skew import (
    REQUIRE_ALL_CLUSTER_KEYS_CONF,
    HotKeys,
    join_lookup,
    row_block_id,
)
from tillscope.plans.execution import map_concurrently
from tillscope.plans.sizing import (
    ROWS_PER_TASK,
    is_small,
    ensure_min_parallelism,
    get_shuffle_partitions,
    compute_task_count,
)
from tillscope.session import temporary_settings
from tillscope.sources.schemas import FEATURES_JOIN_KEY, ENRICHED_COLUMNS, MEASURES
from tillscope.sources.scratch import materialize, new_scratch_path
from tillscope.sources.sinks import store_table
from tillscope.sources.tables import FEATURES, SALES, STORES, Tables

# Lets a join on store and week skip the shuffle when both sides are already partitioned by store.
_JOIN_WITHIN_STORES = {REQUIRE_ALL_CLUSTER_KEYS_CONF: "false"}


def enrich(
    sales: DataFrame,
    features: DataFrame,
    stores: DataFrame,
    *,
    keep_unknown: bool = False,
    may_conflict: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the nine weekly measures, store type and size, calendar columns and markdown_total to sales rows.

    Uses left joins, and null keys never match. Features and stores are deduplicated by join key. Set ``may_conflict``
    for raw files where rows with the same key can differ: each distinct row then produces an output row, at the cost
    of an extra shuffle. Null measures are filled with 0 unless ``keep_unknown`` is set. Extra ``sales`` columns come
    first, and weekly_sales is optional. ``keys_from`` can be a cheaper table to scan that has all keys of ``sales``.
    """
    tables_with_keys = [(stores, ["store"]), (features, list(FEATURES_JOIN_KEY))]
    lookups = [
        (df.distinct() if may_conflict else df.dropDuplicates(key), key)
        for df, key in tables_with_keys
    ]
    joined = sales
    # Run shuffle joins before broadcast joins so that fewer columns are shuffled.
    for lookup, key in sorted(lookups, key=lambda pair: is_small(pair[0])):
        joined = join_lookup(
            joined, lookup, key, keys_from=sales if keys_from is None else keys_from
        )
    filled_measures = (
        {} if keep_unknown else {name: coalesce(name, lit(0.0)) for name in MEASURES}
    )
    enriched = with_calendar(joined).withColumns(
        {**filled_measures, "markdown_total": markdown_total()}
    )
    extra_columns = [name for name in sales.columns if name not in ENRICHED_COLUMNS]
    return enriched.select(
        *extra_columns, *(name for name in ENRICHED_COLUMNS if name in enriched.columns)
    )


def enriched_sales(tables: Tables) -> DataFrame:
    """Return the enriched sales history without materializing it."""
    sales = tables.sales
    if is_small(tables.features):
        # Broadcast joins won't add parallelism. Keep adjacent rows together to preserve Parquet run-length encoding.
        sales = ensure_min_parallelism(sales, row_block_id(sales))
    return enrich(sales, tables.features, tables.stores)


@contextmanager
def enriched_by_store(
    tables: Tables, sales: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Yield the enriched history, or only its ``sales`` subset. Run actions on it inside the ``with`` block.

    Shuffling by store and week spreads each store across all partitions, so partial aggregation by store or department
    becomes less effective as the partition count grows. Instead, this partitions by store, sorts each store by week
    and scales the partition count with the row count. Only skewed stores (hot keys) span multiple partitions.
    """
    history = tables.sales
    features = tables.features
    stores = tables.stores
    if is_small(features):
        yield (
            enriched_sales(tables)
            if sales is None
            else enrich(sales, features, stores, keys_from=history)
        )
        return
    sales = history if sales is None else sales
    num_partitions = max(
        get_shuffle_partitions(tables.spark), compute_task_count(history)
    )
    hot_keys = HotKeys(history, ["store"])
    is_hot = hot_keys.is_hot() if hot_keys else lit(False)
    sales_by_store, features_by_store = (
        df.filter(~is_hot).repartition(num_partitions, "store")
        for df in (sales, features)
    )
    enriched = enrich(
        sales_by_store.sortWithinPartitions(*FEATURES_JOIN_KEY),
        features_by_store,
        stores,
        keys_from=history.filter(~is_hot),
    )
    with temporary_settings(tables.spark, _JOIN_WITHIN_STORES):
        if hot_keys:
            hot_enriched = enrich(
                sales.filter(is_hot),
                features.filter(is_hot),
                stores,
                keys_from=history.filter(is_hot),
            )
            enriched = hot_enriched.union(enriched)
        yield enriched


def control_totals() -> list[Column]:
    """Return total sales and total markdown aggregates for reconciling two copies of the enriched table."""
    return [
        exact_sum(col("weekly_sales")).alias("total_sales"),
        exact_sum(remove_float_noise(col("markdown_total"))).alias("total_markdown"),
    ]


def build_enriched_table(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write the 20-column enriched table used by reports and models, and return the written table.

    Logs the shape of each input and the remaining null count of each output column.
    """
    tables = Tables(spark, input_folder)
    map_concurrently(
        spark,
        lambda table: log_shape(table.name, tables.read(table)),
        [SALES, FEATURES, STORES],
    )
    with enriched_by_store(tables) as enriched:
        return write_and_profile("enriched", enriched, output_folder, partition_by)


def write_scratch_enriched_table(spark: SparkSession, input_folder: str) -> str:
    """Write the enriched table to scratch storage for a downstream job and return its path."""
    folder = new_scratch_path(spark, "enriched")
    # Cap rows per file: readers can't split a row group, and a full-size one would hold millions of these rows.
    file_size_conf = {"spark.sql.files.maxRecordsPerFile": str(ROWS_PER_TASK)}
    with temporary_settings(spark, file_size_conf), enriched_by_store(
        Tables(spark, input_folder)
    ) as enriched:
        store_table(enriched, folder)
    return folder


def materialize_enriched_sales(spark: SparkSession, input_folder: str) -> DataFrame:
    """Materialize the enriched sales history so that multi-pass jobs run the joins only once."""
    return materialize(enriched_sales(Tables(spark, input_folder)))
