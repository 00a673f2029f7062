"""Exact ranking within groups too large for a single task, such as all stores of one type.

A window function sends each group to one task. This module instead range-partitions the rows into evenly
sized slices, ranks them within each slice, and adds offsets from the preceding slices. The range key
includes the tie-break columns, so even a heavily skewed value is distributed across many tasks.
A plain window is used only for input that passes ``is_small``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from tillscope.operators.skew import join_lookup
from tillscope.plans.sizing import materialize_if_large, is_small
from tillscope.sources.scratch import store_step

_SLICE = "_slice"
_POSITION = "_position"
_RANK = "_rank"
_DENSE_RANK = "_dense_rank"
_GROUP_SIZE = "_group_size"


@dataclass(frozen=True)
class Ranking:
    """Sort order for the rows ``within`` each group: by ``value``, nulls last, then by ``tie_break`` ascending.

    Ranks depend only on ``value``; positions and tiles use the full sort order.
    """

    value: str
    within: Sequence[str] = ()
    tie_break: Sequence[str] = ()
    descending: bool = True

    def rank(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the rank: 1 plus the number of rows whose value sorts earlier."""
        return self._standings(df).select(
            *df.columns, col(_RANK).cast("int").alias(output_col)
        )

    def dense_rank(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the dense rank: 1 plus the number of distinct values that sort earlier."""
        return self._standings(df).select(
            *df.columns, col(_DENSE_RANK).cast("int").alias(output_col)
        )

    def ntile(self, df: DataFrame, output_col: str, num_tiles: int) -> DataFrame:
        """Assign each row to one of ``num_tiles`` near-equal tiles, numbered from 1 with larger tiles first."""
        index = col(_POSITION) - 1
        group_size = col(_GROUP_SIZE)
        base_size = floor(group_size / num_tiles)
        remainder = group_size % num_tiles
        in_larger_tile = index < remainder * (base_size + 1)
        tile = when(in_larger_tile, index / (base_size + 1)).otherwise(
            try_divide(index - remainder, base_size)
        )
        return self._standings(df).select(
            *df.columns, (floor(tile) + 1).cast("int").alias(output_col)
        )

    def positions(self, df: DataFrame, weight: str | None = None) -> DataFrame:
        """Add a 1-based ``position`` and ``group_size``. With ``weight``, the position is the cumulative weight."""
        output_columns = col(_POSITION).alias("position"), col(_GROUP_SIZE).alias(
            "group_size"
        )
        return self._standings(df, weight).select(*df.columns, *output_columns)

    def top_values(self, df: DataFrame, output_col: str, limit: int) -> DataFrame:
        """Return the rows with the top ``limit`` values per group, including ties, and add their dense rank.

        Spark applies the limit in each task before the shuffle, so only candidates are shuffled. Ties are
        unbounded, so for large input the distinct values are ranked and then joined back to the rows.
        """
        if not _can_push_down_limit(df, limit):
            return self.dense_rank(df, output_col).filter(col(output_col) <= limit)
        rank = F.dense_rank().over(
            Window.partitionBy(*self.within).orderBy(self._by_value())
        )
        if is_small(df):
            return df.withColumn(output_col, rank).filter(col(output_col) <= limit)
        # A struct join key is null-safe in its fields, so null groups and values also match their rank.
        df = store_step(df)
        join_key = struct(*self.within, self.value).alias("_standing")
        ranks_df = (
            df.select(*self.within, self.value)
            .distinct()
            .select(join_key, rank.alias(output_col))
        )
        top_df = store_step(ranks_df.filter(col(output_col) <= limit))
        return join_lookup(
            df.select("*", join_key), top_df, ["_standing"], "inner"
        ).select(*df.columns, output_col)

    def top_rows(self, df: DataFrame, output_col: str, limit: int) -> DataFrame:
        """Return the first ``limit`` rows per group with their row number.

        As in :meth:`top_values`, the limit is applied before the shuffle.
        """
        if not _can_push_down_limit(df, limit):
            top_df = self._standings(df).filter(col(_POSITION) <= limit)
            return top_df.select(
                *df.columns, col(_POSITION).cast("int").alias(output_col)
            )
        window = Window.partitionBy(*self.within).orderBy(
            self._by_value(), *self.tie_break
        )
        return df.withColumn(output_col, row_number().over(window)).filter(
            col(output_col) <= limit
        )

    def _by_value(self) -> Column:
        return (
            desc_nulls_last(self.value)
            if self.descending
            else asc_nulls_last(self.value)
        )

    def _standings(self, df: DataFrame, weight: str | None = None) -> DataFrame:
        df = materialize_if_large(df)
        if is_small(df):
            return self._window_standings(df, self.within, weight)
        partitioned_df = df.repartitionByRange(
            *self.within, self._by_value(), *self.tie_break
        )
        sliced_df = partitioned_df.withColumn(_SLICE, spark_partition_id())
        slice_key = [*self.within, _SLICE]
        # Range boundaries are sampled, so materialize the slices before reading them twice.
        ranked_df = store_step(self._window_standings(sliced_df, slice_key, weight))
        offsets = col("_shift")
        in_continued_tie = offsets.continues_tie & (col(_RANK) == 1)
        # A struct join key is null-safe in its fields, so null groups also match their offsets.
        joined_df = ranked_df.withColumn("_slice_key", struct(*slice_key)).join(
            self._shifts(ranked_df), "_slice_key"
        )
        return joined_df.withColumns(
            {
                _POSITION: col(_POSITION) + offsets.weight_before,
                _RANK: when(in_continued_tie, offsets.tie_rank).otherwise(
                    col(_RANK) + offsets.rows_before
                ),
                _DENSE_RANK: col(_DENSE_RANK) + offsets.values_before,
                _GROUP_SIZE: offsets.group_size,
            }
        )

    def _window_standings(
        self, df: DataFrame, partition_by: Sequence[str], weight: str | None
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by)
        rank_window = window.orderBy(self._by_value())
        cumulative_window = window.orderBy(
            self._by_value(), *self.tie_break
        ).rowsBetween(Window.unboundedPreceding, 0)
        total_weight = F.sum(weight or lit(1))
        return df.withColumns(
            {
                _POSITION: total_weight.over(cumulative_window),
                _RANK: F.rank().over(rank_window),
                _DENSE_RANK: F.dense_rank().over(rank_window),
                _GROUP_SIZE: total_weight.over(window),
            }
        )

    def _shifts(self, ranked_df: DataFrame) -> DataFrame:
        """Compute rank and position offsets per group and slice. These windows process only one row per slice."""
        slices_df = ranked_df.groupBy(*self.within, _SLICE).agg(
            count("*").alias("_rows"),
            F.max(_POSITION).alias("_weight"),
            F.max(_DENSE_RANK).alias("_values"),
            F.max(_RANK).alias("_last_rank"),
            min_by(self.value, _POSITION).alias("_first"),
            max_by(self.value, _POSITION).alias("_last"),
        )
        window = Window.partitionBy(*self.within)
        ordered_window = window.orderBy(_SLICE)
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

        def sum_preceding(column: str) -> Column:
            return coalesce(F.sum(column).over(preceding_window), lit(0))

        same_as_previous = col("_first").eqNullSafe(lag("_last").over(ordered_window))
        rows_before = sum_preceding("_rows")
        slices_df = slices_df.withColumns(
            {"_before": rows_before, "_continues": (rows_before > 0) & same_as_previous}
        )
        continues_tie = col("_continues")
        last_value_starts_in_slice = ~continues_tie | (col("_values") > 1)
        last_value_rank = when(
            last_value_starts_in_slice, col("_before") + col("_last_rank")
        )
        offsets = struct(
            continues_tie.alias("continues_tie"),
            F.max(last_value_rank).over(preceding_window).alias("tie_rank"),
            col("_before").alias("rows_before"),
            sum_preceding("_weight").alias("weight_before"),
            (
                sum_preceding("_values")
                - F.sum(continues_tie.cast("int")).over(ordered_window)
            ).alias("values_before"),
            F.sum("_weight").over(window).alias("group_size"),
        )
        return slices_df.select(
            struct(*self.within, _SLICE).alias("_slice_key"), offsets.alias("_shift")
        )


def _can_push_down_limit(df: DataFrame, limit: int) -> bool:
    """Return whether ``limit`` is small enough for Spark to apply a window group limit before the shuffle."""
    return limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def lower_medians(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, float]:
    """Return each column's exact lower median, omitting all-null columns. ``weight`` names a row frequency column."""
    if not columns:
        return {}
    row_weight = col(weight) if weight else lit(1)
    numeric_df = df.select(
        row_weight.alias("_copies"), *(col(name).cast("double") for name in columns)
    )
    unpivoted_df = numeric_df.unpivot("_copies", list(columns), "name", "value").filter(
        col("value").isNotNull()
    )
    counts_df = unpivoted_df.groupBy("name", "value").agg(
        F.sum("_copies").alias("copies")
    )
    ranked_df = Ranking("value", within=["name"], descending=False).positions(
        counts_df, weight="copies"
    )
    upper_half_df = ranked_df.filter(col("position") * 2 >= col("group_size"))
    return dict(upper_half_df.groupBy("name").agg(F.min("value")).collect())
