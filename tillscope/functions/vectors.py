"""Distance functions for points stored as ``array<double>`` columns."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit, transform, zip_with


def literal_points(points: Sequence[Sequence[float]]) -> Column:
    """Build an ``array<array<double>>`` literal from a small set of points, passed to Spark in a single call."""
    return from_json(
        lit(json.dumps([list(point) for point in points])), "array<array<double>>"
    )


def squared_distance(left: Column, right: Column) -> Column:
    """Compute the squared Euclidean distance between two points."""
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def squared_distances(point: Column, centroids: Sequence[Sequence[float]]) -> Column:
    """Compute the squared distance from ``point`` to each of ``centroids``, preserving their order."""
    return transform(
        literal_points(centroids), lambda centroid: squared_distance(point, centroid)
    )
