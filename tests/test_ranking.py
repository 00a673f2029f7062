"""Tests that compare range-partitioned ranking with a plain Python sort."""

import random
import statistics

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.compare import assert_rows_equal
from tillscope.operators.ranking import Ranking, lower_medians
from tillscope.session import temporary_settings

SCHEMA = "id int, team string, score int"


def _make_players() -> list[tuple]:
    """Build rows with ties spanning several slices, null scores, a null team and teams with fewer rows than tiles."""
    rng = random.Random(7)
    scores = (
        [("big", 50)] * 400
        + [("big", None)] * 150
        + [("big", rng.randrange(100)) for _ in range(250)]
    )
    scores += [(None, rng.choice([None, 1, 2, 3])) for _ in range(197)] + [
        ("one", 4),
        ("two", None),
        ("two", None),
    ]
    rng.shuffle(scores)
    return [(player_id, team, score) for player_id, (team, score) in enumerate(scores)]


PLAYERS = _make_players()


def _sorted_players_by_team(descending: bool = True) -> list[list[tuple]]:
    sign = -1 if descending else 1
    sorted_rows = sorted(
        PLAYERS, key=lambda row: (row[2] is None, sign * (row[2] or 0), row[0])
    )
    return [
        [row for row in sorted_rows if row[1] == team]
        for team in {row[1] for row in PLAYERS}
    ]


@pytest.fixture(params=["one window", "slices"])
def players(request, table):
    if request.param == "slices":
        request.getfixturevalue("large_input")
    return table(SCHEMA, PLAYERS)


@pytest.mark.parametrize("descending", [True, False])
def test_rank(players, descending):
    expected = [
        (*row, [other[2] for other in team].index(row[2]) + 1)
        for team in _sorted_players_by_team(descending)
        for row in team
    ]
    assert_rows_equal(
        Ranking("score", ["team"], ["id"], descending).rank(players, "place"), expected
    )


def test_dense_rank_and_top_values(players):
    expected = [
        (*row, list(dict.fromkeys(other[2] for other in team)).index(row[2]) + 1)
        for team in _sorted_players_by_team()
        for row in team
    ]
    ranking = Ranking("score", ["team"], ["id"])
    assert_rows_equal(ranking.dense_rank(players, "place"), expected)
    assert_rows_equal(
        ranking.top_values(players, "place", 2),
        [row for row in expected if row[-1] <= 2],
    )


def test_ntile_assigns_extra_rows_to_first_tiles(players):
    expected = []
    for team in _sorted_players_by_team():
        tiles = sorted(index % 4 + 1 for index in range(len(team)))
        expected += [(*row, tile) for row, tile in zip(team, tiles, strict=True)]
    assert_rows_equal(
        Ranking("score", ["team"], ["id"]).ntile(players, "tile", 4), expected
    )


def test_positions_and_top_rows(players):
    expected = [
        (*row, index + 1, len(team))
        for team in _sorted_players_by_team()
        for index, row in enumerate(team)
    ]
    ranking = Ranking("score", ["team"], ["id"])
    assert_rows_equal(ranking.positions(players), expected)
    assert_rows_equal(
        ranking.top_rows(players, "place", 3),
        [row[:-1] for row in expected if row[-2] <= 3],
    )


@pytest.mark.parametrize("top", [Ranking.top_values, Ranking.top_rows])
def test_top_n_is_unchanged_above_window_group_limit_threshold(spark, players, top):
    ranking = Ranking("score", ["team"], ["id"])
    expected = top(ranking, players, "place", 3).collect()
    with temporary_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        assert_rows_equal(top(ranking, players, "place", 3), expected)


def test_rank_returns_no_rows_for_empty_input(players):
    assert (
        Ranking("score", tie_break=["id"])
        .rank(players.filter("id < 0"), "place")
        .count()
        == 0
    )


def test_rank_distributes_tied_rows_across_slices(spark, large_input):
    ranked_df = Ranking("score", tie_break=["id"]).rank(
        spark.range(8000).withColumn("score", lit(1)), "place"
    )
    slice_counts_df = (
        spark.read.parquet(*ranked_df.inputFiles()).groupBy("_slice").count()
    )
    assert max(row["count"] for row in slice_counts_df.collect()) < 2000
    assert ranked_df.groupBy("place").count().collect() == [(1, 8000)]


def test_top_values_distributes_tied_rows_across_partitions(spark, large_input):
    top_df = Ranking("score").top_values(
        spark.range(400_000).withColumn("score", col("id") % 2), "place", 1
    )
    partition_sizes = [
        row["count"] for row in top_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 200_000 / 3


@pytest.mark.parametrize("sliced", [False, True])
def test_lower_medians_apply_weights_and_ignore_nulls(request, table, sliced):
    if sliced:
        request.getfixturevalue("large_input")
    rng = random.Random(8)
    rows = [
        (rng.choice([None, rng.random()]), i % 2, None, 1 + i // 2 % 5)
        for i in range(200)
    ]
    actual = lower_medians(
        table("a double, b int, c double, copies int", rows),
        ["a", "b", "c"],
        weight="copies",
    )
    values = [a for a, _, _, weight in rows if a is not None for _ in range(weight)]
    assert actual == {"a": statistics.median_low(values), "b": 0.0}
