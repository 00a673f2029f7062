import pytest

from tests.compare import assert_rows_equal
from tillscope.llm.bloom import left_join_subset, bloom_filter_rows
from tillscope.plans.execution import explain_string


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = {
        row.id
        for row in bloom_filter_rows(
            spark.range(100_000), spark.range(0, 100_000, 10), "id"
        ).collect()
    }
    assert matched_ids >= set(range(0, 100_000, 10)) and len(matched_ids) < 10_100


@pytest.mark.parametrize(("capacity", "is_sifted"), [(2, False), (3, True)])
def test_join_skips_over_capacity_bloom_filter_without_changing_results(
    table, capacity, is_sifted
):
    docs = table(
        "doc_id bigint, text string", [(1, "a"), (1, "a"), (2, "b"), (None, "c")]
    )
    joined = left_join_subset(
        docs, table("doc_id bigint, mark int", [(1, 10), (None, 20), (7, 30)]), capacity
    )
    assert ("Union" in explain_string(joined, "simple")) == is_sifted
    assert_rows_equal(
        joined, [(1, "a", 10), (1, "a", 10), (2, "b", None), (None, "c", 20)]
    )
