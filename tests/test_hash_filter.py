import pytest
from pyspark.sql.functions import col, xxhash64

from tillscope.operators.hash_filter import BloomFilter


@pytest.mark.parametrize("members", [0, 20_000])
def test_bloom_filter_splits_all_rows_with_no_false_negatives_and_few_false_positives(
    spark, members
):
    df = spark.range(60_000).withColumn("hash", xxhash64("id"))
    bloom = BloomFilter(df.filter(col("id") < members).select("hash"), members)
    likely_ids, absent_ids = (
        filter_fn(df, "hash").toArrow()["id"].to_pylist()
        for filter_fn in (bloom.likely, bloom.absent)
    )
    assert sorted(likely_ids + absent_ids) == list(range(60_000))
    assert set(likely_ids) >= set(range(members)) and len(likely_ids) <= 1.02 * members
