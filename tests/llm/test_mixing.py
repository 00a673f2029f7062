import random

import pytest

from tests.compare import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, split_words
from tillscope.llm import queries
from tillscope.llm.mixing import (
    SourceMix,
    assign_cyclic_weights,
    compute_source_targets,
)
from tillscope.plans.execution import explain_string
from tillscope.session import temporary_settings

WEIGHTS_SCHEMA = "source string, source_size bigint, weight double"
TARGETS_SCHEMA = "source string, source_size bigint, target double"


def assert_near_targets(plan) -> None:
    for _, rows in plan.toPandas().groupby("source", dropna=False):
        assert set(rows.source_size) == {rows["size"].sum()}
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= rows["size"].max()
        assert (
            rows.taken == rows.copies * rows["size"]
        ).all() and rows.copies.max() <= 2


def test_weights_cycle_in_code_point_order_with_nulls_last(table, large_input):
    sources = table(
        "source string, source_size bigint",
        [(name, 1) for name in (None, "😀", "\uffff", "a", "B", "")],
    )
    weights = dict(
        assign_cyclic_weights(sources, (3, 1, 2)).select("source", "weight").collect()
    )
    assert weights == {"": 3, "B": 1, "a": 2, "\uffff": 3, "😀": 1, None: 2}


@pytest.mark.parametrize(
    ("volume", "targets"),
    [
        (0.03, [15, 5, 10, 0, 0]),
        (1.5, [20, 880, 600, 0, 0]),
        (9, [20, 1280, 600, 0, 0]),
    ],
)
def test_redistributes_excess_until_no_target_exceeds_its_cap(table, volume, targets):
    weighted_sources = table(
        WEIGHTS_SCHEMA,
        [
            ("a", 10, 3.0),
            ("b", 640, 1.0),
            ("c", 300, 2.0),
            ("d", 0, 3.0),
            ("e", 50, None),
        ],
    )
    actual = (
        compute_source_targets(weighted_sources, volume).orderBy("source").collect()
    )
    assert [row.target for row in actual] == pytest.approx(targets)


def test_copy_counts_round_the_sampling_rate_and_are_independent_of_partitioning(
    spark, documents, table, large_input
):
    rng = random.Random(2)
    docs = documents(
        ["word " * (7 if i % 2 else rng.randrange(1, 400)) for i in range(2000)]
    )
    targets = table(TARGETS_SCHEMA, [("web", 1000, 1300.0)])
    plan = SourceMix(docs).plan(targets).toPandas()
    assert set(plan.copies) == {1, 2} and plan.copies.sum() == 2600
    assert abs(plan.taken.sum() - 1.3 * plan["size"].sum()) <= 400
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert_rows_equal(
            SourceMix(docs.repartition(5)).plan(targets), plan.itertuples(index=False)
        )


def test_sampling_is_unbiased_across_offsets(documents, table):
    names = [f"source {i}" for i in range(2000)]
    plan = SourceMix(documents(["a b"] * 2000, sources=names)).plan(
        table(TARGETS_SCHEMA, [(name, 2, 0.5) for name in names])
    )
    assert plan.toPandas().copies.mean() == pytest.approx(0.25, abs=0.04)


def test_sample_matches_plan_for_edge_case_and_duplicate_rows(documents):
    texts = [*EDGE_CASE_TEXTS, "word " * 100_000] * 3
    docs = documents(texts, ids=[*range(7), None] * 3, sources=["a"] * 16 + [None] * 8)
    mix = SourceMix(docs)
    targets = compute_source_targets(
        assign_cyclic_weights(mix.sources(), (3, 1, 2)), 1.5
    )
    plan = mix.plan(targets)
    sample = mix.sample(targets)
    assert_near_targets(plan)
    assert_rows_equal(
        plan.select("size"), [(len(split_words(text)),) for text in texts]
    )
    assert sample.columns == [*docs.columns, "copy"]
    assert_rows_equal(
        sample.select("doc_id", "copy"),
        [(r.doc_id, n + 1) for r in plan.collect() for n in range(r.copies)],
    )


def test_sample_shuffles_text_only_once(documents, table, large_input):
    sample = SourceMix(documents(["a b", "c"])).sample(
        table(TARGETS_SCHEMA, [("web", 3, 3.0)])
    )
    post_join_plan, *_ = explain_string(sample, "simple").split("SortMergeJoin")
    assert "Window" in post_join_plan and "Exchange" not in post_join_plan


def test_handles_empty_input(documents):
    mix = SourceMix(documents([]))
    assert (
        mix.sample(
            compute_source_targets(assign_cyclic_weights(mix.sources(), (1,)))
        ).collect()
        == []
    )


def test_source_mix_query_targets_150_percent_of_total_word_count(spark, medium_folder):
    plan = queries.source_mix(spark, medium_folder)
    assert_near_targets(plan)
    sources = plan.select("source", "source_size", "target").distinct().toPandas()
    assert sources.target.sum() == pytest.approx(1.5 * sources.source_size.sum())
