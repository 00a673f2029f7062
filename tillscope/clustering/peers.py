"""Exact k-nearest-neighbour search over stores without an all-pairs comparison.

A k-d tree partitions the feature space into cells with roughly equal point counts. Each point searches its own cell
first. The distance to its k-th neighbour there is the search radius, and only cells within that radius are probed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillscope.learning.preparation import FEATURES
from tillscope.operators.ranking import Ranking
from tillscope.operators.skew import join_lookup
from tillscope.sources.scratch import Store, materialize, workspace

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SAMPLE_PER_CELL = 16
# Caps the sample used to choose splits. Past this depth cells get larger, but results are unchanged.
_MAX_TREE_DEPTH = 16
_MAX_VALUES_PER_BATCH = 1 << 22
_CELL_PROBES_SCHEMA = "cell bigint, point bigint, features array<double>"
_NEIGHBOURS_SCHEMA = "point bigint, other bigint, squared_distance double"


def find_nearest_stores(
    features_df: DataFrame, *, peers: int = 5, cell_size: int = 256
) -> DataFrame:
    """Return the ``peers`` nearest other stores per (store, features) row, ranked by squared distance, then store ID.

    Stores with identical features are deduplicated into one point, identified by their lowest store ID, so
    duplicates add no search cost.
    """
    with workspace(features_df.sparkSession) as persist:
        stores_df = persist(features_df.select("store", FEATURES))
        capped_df = Ranking("store", within=[FEATURES], descending=False).top_rows(
            stores_df, "number", peers + 1
        )
        id_aggs = F.min("store").alias("point"), collect_list("store").alias("twins")
        points_df = persist(capped_df.groupBy(FEATURES).agg(*id_aggs))
        nearest_df = persist(
            _find_nearest_points(
                points_df.select("point", FEATURES), peers + 1, cell_size, persist
            )
        )
        point_stores_df = points_df.select(
            col("point").alias("other"), explode("twins").alias("peer_store")
        )
        candidates = join_lookup(
            nearest_df, point_stores_df, ["other"], "inner"
        ).groupBy("point")
        candidates = candidates.agg(
            sort_array(collect_list(struct("squared_distance", "peer_store"))).alias(
                "offers"
            )
        )
        top_peers = F.slice(
            F.filter("offers", lambda candidate: candidate.peer_store != col("store")),
            1,
            peers,
        )
        store_candidates_df = join_lookup(
            stores_df, candidates.join(points_df, "point"), [FEATURES], "inner"
        )
        ranked_df = store_candidates_df.select(
            "store", posexplode(top_peers).alias("place", "peer")
        )
        rank = (col("place") + 1).alias("peer_rank")
        return materialize(
            ranked_df.select("store", rank, "peer.peer_store", "peer.squared_distance")
        )


def _find_nearest_points(
    points_df: DataFrame, k: int, cell_size: int, persist: Store
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each distinct point, including the point itself."""
    depth = min((points_df.count() // cell_size).bit_length(), _MAX_TREE_DEPTH)
    tree = _KDTree(
        _to_feature_matrix(
            points_df.orderBy(xxhash64("point"))
            .limit(_SAMPLE_PER_CELL << depth)
            .toArrow()
        ),
        depth,
    )
    indexed_df = persist(
        points_df.withColumn("reach", lit(-1.0)).mapInArrow(
            tree.visits, _CELL_PROBES_SCHEMA
        )
    )

    def search_cells(probes_df: DataFrame) -> DataFrame:
        cogrouped = probes_df.groupBy("cell").cogroup(
            indexed_df.toDF("home", "other", FEATURES).groupBy("home")
        )
        return cogrouped.applyInArrow(
            lambda probes, candidates: _find_nearest_in_cell(probes, candidates, k),
            _NEIGHBOURS_SCHEMA,
        )

    squared_radius = (
        when(count("*") == k, F.max("squared_distance"))
        .otherwise(float("inf"))
        .alias("reach")
    )
    bounded_df = points_df.join(
        persist(search_cells(indexed_df).groupBy("point").agg(squared_radius)), "point"
    )
    distance_ranking = Ranking(
        "squared_distance", within=["point"], tie_break=["other"], descending=False
    )
    return distance_ranking.top_rows(
        search_cells(bounded_df.mapInArrow(tree.visits, _CELL_PROBES_SCHEMA)),
        "number",
        k,
    )


class _KDTree:
    """A fixed-depth k-d tree split at the medians of a sample. The children of node n are 2n and 2n + 1."""

    def __init__(self, sample: np.ndarray, depth: int):
        self._levels = depth
        self._axes = np.zeros(1 << depth, int)
        self._cuts = np.zeros(1 << depth)
        points_by_node = {1: sample}
        for node in range(1, 1 << depth):
            points = points_by_node.pop(node)
            if len(points):
                self._axes[node], self._cuts[node] = _find_balanced_split(points)
            is_upper = points[:, self._axes[node]] > self._cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_upper],
                points[is_upper],
            )

    def visits(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each point once for its own cell and once per other cell within ``reach``, its squared search radius."""
        for chunk in (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        ):
            points = _to_feature_matrix(chunk)
            squared_radius = chunk["reach"].to_numpy()
            rows = np.arange(len(chunk))
            nodes = np.ones(len(chunk), np.int64)
            axis_distances = np.zeros_like(points)
            for _ in range(self._levels):
                split_offsets = points[rows, self._axes[nodes]] - self._cuts[nodes]
                far_distances = axis_distances.copy()
                far_distances[np.arange(len(rows)), self._axes[nodes]] = (
                    split_offsets**2
                )
                near_nodes = 2 * nodes + (split_offsets > 0)
                probe_far = far_distances.sum(axis=1) <= squared_radius[rows]
                rows = np.append(rows, rows[probe_far])
                nodes = np.append(near_nodes, near_nodes[probe_far] ^ 1)
                axis_distances = np.vstack([axis_distances, far_distances[probe_far]])
            yield chunk.select(["point", FEATURES]).take(rows).add_column(
                0, "cell", pa.array(nodes)
            )


def _find_balanced_split(points: np.ndarray) -> tuple[int, float]:
    """Return the axis and threshold (at or just below the median) that maximize balance times standard deviation."""
    medians = np.median(points, axis=0)
    thresholds = np.array([medians, np.nextafter(medians, -np.inf)])
    upper_ratio = (points[:, None] > thresholds).mean(axis=0)
    side, axis = np.unravel_index(
        (np.minimum(upper_ratio, 1 - upper_ratio) * points.std(axis=0)).argmax(),
        thresholds.shape,
    )
    return axis, thresholds[side, axis]


def _find_nearest_in_cell(probes: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates, k = candidates.sort_by("other"), min(k, len(candidates))
    probe_matrix = _to_feature_matrix(probes)
    candidate_matrix = _to_feature_matrix(candidates)
    indices = np.zeros((len(probes), k), int)
    distances = np.zeros((len(probes), k))
    step = _MAX_VALUES_PER_BATCH // max(candidate_matrix.size, 1) + 1
    for start in range(0, len(probes) if k else 0, step):
        pairwise_distances = np.square(
            probe_matrix[start : start + step, None] - candidate_matrix
        ).sum(axis=2)
        indices[start : start + step] = np.argsort(
            pairwise_distances, axis=1, kind="stable"
        )[:, :k]
        distances[start : start + step] = np.take_along_axis(
            pairwise_distances, indices[start : start + step], axis=1
        )
    point_ids = np.repeat(probes["point"].to_numpy(), k)
    neighbour_ids = candidates["other"].take(indices.ravel())
    return pa.table(
        {
            "point": point_ids,
            "other": neighbour_ids,
            "squared_distance": distances.ravel(),
        }
    )


def _to_feature_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows[FEATURES])
        .to_numpy()
        .reshape(len(rows), -1 if len(rows) else 0)
    )
