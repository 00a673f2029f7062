from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, spark_partition_id, when

from tests.compare import assert_rows_equal
from tillscope.operators.skew import SALT, HotKeys, join_lookup, apply_per_key
from tillscope.plans import sizing
from tillscope.plans.execution import explain_string
from tillscope.session import temporary_settings


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates with key 0, and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id") % 997)
    return spark.range(0, 60_000, 1, 12).select(
        key.alias("key"), when(key != 0, col("id")).alias("value")
    )


@pytest.fixture
def lookup(table):
    return table(
        "key int, label string",
        [(0, "twin"), (None, "nobody"), *((key, f"k{key}") for key in range(0, 900))],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(large_input, facts, lookup, how):
    assert_rows_equal(
        join_lookup(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_salting_splits_hot_keys_into_partition_sized_groups(facts):
    salt_counts_df = HotKeys(facts, ["key"]).scatter(facts).groupBy("key", SALT).count()
    assert salt_counts_df.agg(F.max("count")).first()[0] <= 1.2 * 60_000 / 8


def test_salt_is_independent_of_row_order_within_partition(facts):
    hot_keys = HotKeys(facts, ["key"])
    reordered_df = facts.sortWithinPartitions(rand(1))
    assert Counter(hot_keys.scatter(facts).collect()) == Counter(
        hot_keys.scatter(reordered_df).collect()
    )


def test_only_hot_keys_are_replicated(facts, lookup):
    replicas_df = HotKeys(facts, ["key"]).replicate(lookup).filter(col(SALT) > 0)
    assert {row.key for row in replicas_df.collect()} == {0, None}


def test_sampling_noise_in_small_table_produces_no_hot_keys(spark):
    assert len(HotKeys(spark.range(500), ["id"])) == 0


def test_lookup_is_broadcast_only_within_size_threshold(request, facts, lookup):
    assert "SortMergeJoin" not in explain_string(join_lookup(facts, lookup, ["key"]))
    request.getfixturevalue("large_input")
    assert "SortMergeJoin" in explain_string(join_lookup(facts, lookup, ["key"]))


def test_empty_facts(large_input, facts, lookup):
    assert join_lookup(facts.filter("key < 0"), lookup, ["key"]).count() == 0


def test_uses_shuffled_hash_join_when_lookup_partitions_are_within_size_threshold(
    spark, facts
):
    lookup_df = spark.range(1000).toDF("key")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        joined_df = join_lookup(facts, lookup_df, ["key"], "inner")
        assert "ShuffledHashJoin" in explain_string(joined_df)
        assert joined_df.count() == 50_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_small_fact_table_prefilters_large_lookup_with_broadcast_semi_join(
    spark, table, how
):
    small_facts_df = table(
        "key bigint, value int", [(1, 1), (1, 2), (None, 3), (-5, 4)]
    )
    lookup_df = spark.range(100_000).select(
        col("id").alias("key"), (col("id") * 2).alias("double")
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        joined_df = join_lookup(small_facts_df, lookup_df, ["key"], how)
        assert "BroadcastHashJoin LeftSemi" in explain_string(joined_df)
        assert_rows_equal(joined_df, small_facts_df.join(lookup_df, "key", how))


def _count_distinct_rows_by_key(rows):
    return rows.distinct().groupBy("key").count()


def test_apply_per_key_matches_direct_aggregation_with_hot_keys(large_input, facts):
    assert_rows_equal(
        apply_per_key(facts, ["key"], _count_distinct_rows_by_key),
        _count_distinct_rows_by_key(facts),
    )


def test_apply_per_key_shuffles_unskewed_keys_once(large_input, facts):
    plan = explain_string(
        apply_per_key(facts.filter("key > 0"), ["key"], _count_distinct_rows_by_key),
        "simple",
    )
    assert plan.count("Exchange") == 1


def test_apply_per_key_keeps_hot_keys_distributed(large_input, facts):
    partition_sizes_df = (
        apply_per_key(facts, ["key"], lambda rows: rows)
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] <= 60_000 / 8


def test_salted_join_distributes_duplicates_from_single_input_partition(
    spark, large_input, facts, lookup, tmp_path
):
    facts.coalesce(1).sortWithinPartitions("key").write.parquet(str(tmp_path / "facts"))
    stored_df = (
        spark.read.parquet(str(tmp_path / "facts"))
        .filter("key IS NOT NULL")
        .select("key", "value")
    )
    joined_df = join_lookup(stored_df, lookup.filter("label != 'twin'"), ["key"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert joined_df.columns == ["key", "value", "label"]
    assert sum(partition_sizes) == 50_000
    assert max(partition_sizes) < 50_000 / 5


def test_apply_per_key_scales_partition_count_with_row_count(
    spark, large_input, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    partition_counts = [
        apply_per_key(
            spark.range(size), ["id"], lambda rows: rows
        ).rdd.getNumPartitions()
        for size in (10_000, 40_000)
    ]
    assert partition_counts == [10, 40]
