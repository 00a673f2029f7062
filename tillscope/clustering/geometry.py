"""Cluster centres, variances and silhouette scores using squared Euclidean distance.

A point's mean squared distance to a group equals its squared distance to the group's centre plus
the group's variance, so exact silhouette scores need no pairwise distances.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    lit,
    posexplode,
    try_divide,
    var_pop,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from tillscope.functions.statistics import stable_mean, is_non_constant
from tillscope.functions.vectors import squared_distances
from tillscope.learning.preparation import FEATURES


@dataclass(frozen=True)
class GroupStats:
    """Summary statistics for the points sharing a label. ``variance`` is their mean squared distance to ``centre``."""

    label: int | str | None
    size: int
    centre: list[float]
    variance: float


def compute_group_stats(points_df: DataFrame, label_col: str) -> list[GroupStats]:
    """Return GroupStats per value of ``label_col``, which must have low cardinality (e.g. cluster or store type)."""
    value = col("value")
    exploded_df = points_df.select(
        label_col, posexplode(FEATURES).alias("position", "value")
    )
    moments_df = exploded_df.groupBy(label_col, "position").agg(
        count("*").alias("size"),
        stable_mean(value).alias("mean"),
        when(is_non_constant(value), var_pop(value)).otherwise(0.0).alias("variance"),
    )
    moments_by_label = defaultdict(list)
    for row in sorted(moments_df.collect(), key=lambda row: row.position):
        moments_by_label[row[label_col]].append(row)
    return [
        GroupStats(
            label,
            rows[0].size,
            [row.mean for row in rows],
            sum(row.variance for row in rows),
        )
        for label, rows in moments_by_label.items()
    ]


def within_group_sum_of_squares(groups: Sequence[GroupStats]) -> float:
    """Return the sum of squared distances from each point to its group's centre."""
    return sum(group.size * group.variance for group in groups)


def with_nearest_centre(
    points_df: DataFrame, centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Add cluster_id (the index of the nearest centre) and squared_distance. Ties go to the lowest index."""
    distances_df = points_df.withColumn(
        "_distances", squared_distances(col(FEATURES), centres)
    )
    min_distance = array_min("_distances")
    cluster_id = (array_position("_distances", min_distance) - 1).cast("int")
    return distances_df.withColumns(
        {"cluster_id": cluster_id, "squared_distance": min_distance}
    ).drop("_distances")


def with_silhouette(
    points_df: DataFrame, label_col: str, groups: Sequence[GroupStats]
) -> DataFrame:
    """Add own_distance (to the rest of the point's group), other_distance (to the nearest other group) and silhouette.

    own_distance is null for a singleton group, and other_distance is null if there is no other group.
    In both cases the silhouette is 0.
    """
    index_by_label = {group.label: index for index, group in enumerate(groups)}
    labels = from_json(
        lit(json.dumps(list(index_by_label))),
        ArrayType(points_df.schema[label_col].dataType),
    )
    own_index = coalesce(
        array_position(labels, col(label_col)) - 1, lit(index_by_label.get(None))
    )
    variances = lit([group.variance for group in groups]).cast("array<double>")
    centre_distances = squared_distances(
        col(FEATURES), [group.centre for group in groups]
    )
    mean_distances_df = points_df.withColumns(
        {
            "_own": own_index.cast("int"),
            "_means": zip_with(
                centre_distances,
                variances,
                lambda distance, variance: distance + variance,
            ),
        }
    )
    group_size = get(
        lit([group.size for group in groups]).cast("array<bigint>"), col("_own")
    )
    distances_df = mean_distances_df.withColumns(
        {
            "own_distance": try_divide(
                get("_means", col("_own")) * group_size, group_size - 1
            ),
            "other_distance": array_min(
                F.filter("_means", lambda _, index: index != col("_own"))
            ),
        }
    )
    own_dist = col("own_distance")
    other_dist = col("other_distance")
    silhouette = coalesce(
        try_divide(other_dist - own_dist, greatest(own_dist, other_dist)), lit(0.0)
    )
    return distances_df.withColumn("silhouette", silhouette).drop("_own", "_means")


def mean_silhouette(
    points_df: DataFrame, label_col: str, groups: Sequence[GroupStats]
) -> float | None:
    """Return the mean silhouette score, or None if there are fewer than two groups."""
    if len(groups) < 2:
        return None
    return (
        with_silhouette(points_df, label_col, groups).agg(avg("silhouette")).first()[0]
    )
