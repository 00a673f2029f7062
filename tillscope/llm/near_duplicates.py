"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Deduplicate identical shingle sets, and index each set by the (coordinate, value) pairs of its signature.
2. Apply prefix filtering: two sets with enough collisions must collide in their prefixes (their rarest pairs). Most
   sets share no prefix key and are filtered out. Full shingle sets are built only for the remaining candidates.
3. Compare each candidate with one leader, the most central set in its prefix posting lists. Candidates that match
   are marked ``settled``: they are connected through the leader and need no pairwise comparison. This handles large
   clusters of near duplicates in linear time.
4. Collect the remaining comparisons as group pairs: unsettled groups with themselves, and different follower groups
   with each other. In large group pairs, first prune sets with too many unique shingles to match. This handles
   templated pages in linear time.
5. Split each group pair into blocks of bounded size and search them exhaustively, one tile (two blocks) per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillscope.llm.bloom import join_subset, anti_join_subset
from tillscope.llm.components import connected_components
from tillscope.llm.corpus import deduplicate_by_doc_id
from tillscope.llm.minhash import SimilarityConfig, spanning_links
from tillscope.operators.skew import join_lookup
from tillscope.sources.scratch import Store, materialize, workspace

BLOCK_VALUES = 1_000_000
# Identifies one side of a group pair: the sets in "group" to be compared with "other".
_SIDE_KEY = ["group", "other"]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return doc_id, ``n_shingles``, ``component_id`` and ``kept`` (true for the first document in each cluster).

    Texts are split on ASCII whitespace, with A to Z lower-cased, and are never truncated. A text shorter than the
    shingle size yields one shingle; null, empty and blank texts yield none and never match. ``component_id`` is the
    smallest doc_id in the connected component. Rows are deduplicated by doc_id, rows with a null doc_id are kept and
    never match, and other columns are ignored.

    ``block_values`` is the approximate number of hashes per block. It bounds task memory and doesn't affect results.
    """
    return _classes(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), similarity, block_values
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that :func:`cluster_near_duplicates` keeps, with all their columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = _classes(
        docs.select("doc_id", "text"), similarity, BLOCK_VALUES
    ).filter(~col("kept"))
    return anti_join_subset(docs, duplicates)


def _classes(
    docs: DataFrame, similarity: SimilarityConfig, block_values: int
) -> DataFrame:
    with workspace(docs.sparkSession) as store:
        sketches = store(
            docs.select("doc_id", similarity.sketch().alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        valid_sketches = sketches.filter(
            (col("n_shingles") > 0) & col("doc_id").isNotNull()
        )
        dedup_aggs = F.min("doc_id").alias("doc_id"), first("signature").alias(
            "signature"
        )
        distinct_sketches = store(valid_sketches.groupBy("digest").agg(*dedup_aggs))
        components = connected_components(
            _build_similarity_edges(
                docs, distinct_sketches, similarity, block_values, store
            ),
            store,
        )
        with_components = distinct_sketches.join(
            components, col("doc_id") == col("node"), "left"
        )
        cluster_lookup = with_components.select(
            "digest", coalesce("component", "doc_id").alias("first")
        )
        component_id = when(col("doc_id").isNotNull(), coalesce("first", "doc_id"))
        cluster_cols = component_id.alias("component_id"), component_id.eqNullSafe(
            col("doc_id")
        ).alias("kept")
        clustered = join_lookup(sketches.drop("signature"), cluster_lookup, ["digest"])
        return materialize(clustered.select("doc_id", "n_shingles", *cluster_cols))


def _build_similarity_edges(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block_values: int,
    store: Store,
) -> DataFrame:
    """Return verified edges (a, b) between distinct sets, with the same connected components as all similar pairs."""
    candidates = store(_find_candidates(sketches, similarity, store))
    with_leaders = join_subset(docs, store(_assign_leaders(candidates))).select(
        "doc_id", "leader", similarity.full_set().alias("set")
    )
    sets = store(with_leaders.select("doc_id", "leader", "set.*"))
    followers = store(_compare_with_leaders(sets, similarity))
    group_pairs = store(
        _find_candidate_group_pairs(store(followers.join(candidates, "doc_id")))
    )
    tiles = _replicate_to_tiles(
        join_subset(
            sets.drop("leader"),
            store(_assign_blocks(group_pairs, sets, similarity, block_values, store)),
        )
    )
    tile_edges = tiles.groupBy("tile").applyInArrow(
        lambda tile: spanning_links(tile, similarity), "a bigint, b bigint"
    )
    return store(
        tile_edges.union(
            followers.filter("group.settled").select("doc_id", "group.leader")
        )
    )


def _find_candidates(
    sketches: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return the sets that share enough posting lists, with their shared ``prefix`` keys and ``centrality``."""
    coordinates = sketches.select(
        "doc_id", posexplode("signature").alias("coordinate", "value")
    )
    postings = coordinates.select(
        "doc_id", xxhash64("coordinate", "value").alias("key")
    )
    key_counts = store(
        postings.groupBy("key")
        .agg(count("*").alias("length"))
        .filter(col("length") > 1)
    )
    keys_by_frequency = sort_array(collect_list(struct("length", "key"))).key
    shared_keys = join_lookup(postings, key_counts, ["key"], "inner").groupBy("doc_id")
    shared_keys = shared_keys.agg(
        keys_by_frequency.alias("keys"), F.sum("length").alias("centrality")
    )
    prefix_length = size("keys") - similarity.min_collisions + 1
    return shared_keys.filter(prefix_length > 0).select(
        "doc_id", "centrality", F.slice("keys", 1, prefix_length).alias("prefix")
    )


def _assign_leaders(candidates: DataFrame) -> DataFrame:
    postings = candidates.select("doc_id", "centrality", explode("prefix").alias("key"))
    key_leaders = postings.groupBy("key").agg(
        F.max(struct("centrality", "doc_id")).alias("head"), count("*").alias("n")
    )
    candidate_leaders = join_lookup(
        postings, key_leaders.filter(col("n") > 1), ["key"], "inner"
    )
    return candidate_leaders.groupBy("doc_id").agg(F.max("head").doc_id.alias("leader"))


def _compare_with_leaders(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's ``size`` and ``group``, which combines its leader and whether it matches (``settled``)."""
    leader_sets = join_subset(
        sets, sets.select(col("leader").alias("doc_id")).distinct()
    )
    leader_lookup = leader_sets.select(
        col("doc_id").alias("leader"), struct("shingles", "signature").alias("lead")
    )
    pairs = join_lookup(sets, leader_lookup, ["leader"], "inner")
    collisions = size(
        array_remove(
            zip_with("signature", "lead.signature", lambda a, b: a == b), False
        )
    )
    sets = (
        array_intersect("shingles", "lead.shingles"),
        col("shingles"),
        col("lead.shingles"),
    )
    is_similar = similarity.is_reached(
        *(size(shingles).cast("bigint") for shingles in sets)
    )
    matches_leader = (collisions >= similarity.min_collisions) & is_similar
    group = struct(matches_leader.alias("settled"), "leader")
    return pairs.select(
        "doc_id", size("shingles").cast("bigint").alias("size"), group.alias("group")
    )


def _find_candidate_group_pairs(candidates: DataFrame) -> DataFrame:
    """Pair each set with every ``other`` group that shares a prefix key and isn't already known to be connected."""
    postings = candidates.select(
        "doc_id", "size", "group", explode("prefix").alias("key")
    )
    groups_by_key = postings.select("key", col("group").alias("other")).distinct()
    needs_comparison = (col("other") != col("group")) | ~col("group.settled")
    return (
        join_lookup(postings, groups_by_key, ["key"], "inner")
        .filter(needs_comparison)
        .drop("key")
        .distinct()
    )


def _assign_blocks(
    group_pairs: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    block_values: int,
    store: Store,
) -> DataFrame:
    """Collect the group pairs to search for each set into ``meetings``, with the block count of both sides."""
    n_blocks = ceil(F.sum(col("size") + similarity.coordinates) / block_values)
    block_counts, is_large = (
        _with_side_aggregates(group_pairs, n_blocks, store),
        least("own", "facing") > 1,
    )
    large_pairs, small_pairs = (
        block_counts.filter(condition).select(*group_pairs.columns)
        for condition in (is_large, ~is_large)
    )
    if not large_pairs.isEmpty():
        remaining_pairs = store(
            small_pairs.union(
                _prune_by_similarity_bound(large_pairs, sets, similarity, store)
            )
        )
        block_counts = _with_side_aggregates(remaining_pairs, n_blocks, store)
    return block_counts.groupBy("doc_id", "group").agg(
        collect_list(struct("other", "own", "facing")).alias("meetings")
    )


def _prune_by_similarity_bound(
    group_pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Drop rows whose similarity upper bound against the opposite side is below the threshold. No match is lost.

    A shingle unique to one of these sets counts towards all of that set's unions and none of its intersections.
    """
    candidate_sets = join_subset(sets, group_pairs.select("doc_id").distinct())
    by_shingle = candidate_sets.select(
        "doc_id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("sets")
    ).filter(col("sets") == 1)
    unique_counts = unique_shingles.groupBy("doc_id").agg(count("*").alias("unique"))
    with_counts = store(
        group_pairs.join(unique_counts, "doc_id", "left").fillna(0, ["unique"])
    )
    n_common = col("size") - col("unique")
    bounds = struct(
        F.min("size").alias("size"),
        F.min("unique").alias("unique"),
        F.max(n_common).alias("common"),
    )
    max_intersection = least(n_common, "facing.common")
    other_size = greatest("facing.size", max_intersection + col("facing.unique"))
    could_match = similarity.is_reached(max_intersection, col("size"), other_size)
    return (
        _with_side_aggregates(with_counts, bounds, store)
        .filter(could_match)
        .select(*group_pairs.columns)
    )


def _with_side_aggregates(
    group_pairs: DataFrame, agg_expr: Column, store: Store
) -> DataFrame:
    """Add ``agg_expr`` over each row's side (``own``) and opposite side (``facing``), dropping unpaired rows."""
    sides = group_pairs.groupBy(*_SIDE_KEY).agg(agg_expr.alias("own"))
    return join_lookup(
        group_pairs,
        store(sides.join(sides.toDF(*reversed(_SIDE_KEY), "facing"), _SIDE_KEY)),
        _SIDE_KEY,
        "inner",
    )


def _replicate_to_tiles(candidate_sets: DataFrame) -> DataFrame:
    """Replicate each set to every tile that pairs its block with a block on the opposite side of a group pair."""
    exploded = candidate_sets.select(
        "doc_id", "group", "signature", "shingles", inline("meetings")
    )
    exploded = exploded.withColumn(
        "block", explode(sequence(lit(0), col("facing") - 1))
    )
    own_block = struct("group", pmod(xxhash64("doc_id"), col("own")).alias("block"))
    other_block = struct(col("other").alias("group"), "block")
    return exploded.select(
        xxhash64(least(own_block, other_block), greatest(own_block, other_block)).alias(
            "tile"
        ),
        when(col("group.settled"), col("group.leader"))
        .otherwise(col("doc_id"))
        .alias("anchor"),
        (own_block <= other_block).alias("probes"),
        (own_block >= other_block).alias("posted"),
        "signature",
        "shingles",
    )
