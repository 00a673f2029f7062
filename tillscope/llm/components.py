"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from tillscope.operators.skew import join_lookup
from tillscope.sources.scratch import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Label each non-isolated ``node`` in ``edges`` (a, b) with its smallest reachable node, as ``component``.

    In each iteration, a node points to the highest-degree node among itself and its neighbours, with ties broken by a
    reseeded hash, and is relabelled with the node three pointer hops away. Stars collapse immediately and chains shrink
    by a constant factor, so the number of iterations is logarithmic.
    """
    symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
    hub_mappings = []
    while not (
        symmetric_edges := store(
            symmetric_edges.filter(col("a") != col("b")).distinct()
        )
    ).isEmpty():
        parents = store(_select_hubs(symmetric_edges, seed=len(hub_mappings)))
        hubs = store(
            _relabel_nodes(_relabel_nodes(parents, "hub", parents), "hub", parents)
        )
        symmetric_edges = _relabel_nodes(
            _relabel_nodes(symmetric_edges, "a", hubs), "b", hubs
        )
        hub_mappings.append(hubs)
    if not hub_mappings:
        return symmetric_edges.toDF("node", "component")
    hubs = hub_mappings.pop()
    while hub_mappings:
        hubs = store(_relabel_nodes(hub_mappings.pop(), "hub", hubs))
    component_ids = hubs.groupBy("hub").agg(F.min("node").alias("component"))
    return join_lookup(hubs, component_ids, ["hub"], "inner").select(
        "node", "component"
    )


def _select_hubs(edges: DataFrame, seed: int) -> DataFrame:
    priority = struct(
        count("*").alias("degree"),
        xxhash64(lit(seed), "a").alias("draw"),
        col("a").alias("hub"),
    )
    priorities = edges.groupBy("a").agg(priority.alias("pull"))
    candidates = join_lookup(edges, priorities, ["a"], "inner").select(
        explode(array("a", "b")).alias("node"), "pull"
    )
    return candidates.groupBy("node").agg(F.max("pull").hub.alias("hub"))


def _relabel_nodes(df: DataFrame, column: str, hubs: DataFrame) -> DataFrame:
    mapping = hubs.select(col("node").alias(column), col("hub").alias("new_name"))
    return (
        join_lookup(df, mapping, [column])
        .withColumn(column, coalesce("new_name", column))
        .select(*df.columns)
    )
