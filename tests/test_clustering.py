"""Tests comparing clustering results with brute-force NumPy implementations."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    run_duckdb_sql,
    to_tuples,
)
from tests.odd_tables import sales_rows
from tillscope.clustering import queries, stores
from tillscope.clustering.kmeans import sweep_cluster_counts
from tillscope.clustering.peers import find_nearest_stores
from tillscope.clustering.seasons import build_seasonal_profiles
from tillscope.clustering.store_features import CLUSTER_INPUTS
from tillscope.enrichment.enrich import write_scratch_enriched_table
from tillscope.sql_text import load_sql

PREPARED_SCHEMA = (
    "store bigint, store_type string, total_sales double, features array<double>"
)


def load_prepared_rows(folder: str) -> list[tuple]:
    statement = f"""
        SELECT store, store_type, total_sales, features
        FROM ({load_sql("store_operational_features")}) JOIN ({load_sql("store_features_standardized")}) USING (store)
        ORDER BY total_sales, store
    """
    return to_tuples(run_duckdb_sql(statement, folder))


def pairwise_squared_distances(left, right) -> np.ndarray:
    return np.square(np.asarray(left)[:, None] - np.asarray(right)[None]).sum(axis=2)


def compute_cluster_quality(points, labels) -> tuple[float, float]:
    """Return the fraction of points nearest their own centroid and the within-cluster / total sum of squares ratio."""
    points, (cluster_ids, labels) = np.asarray(points), np.unique(
        labels, return_inverse=True
    )
    distances = pairwise_squared_distances(
        points,
        [points[labels == label].mean(axis=0) for label in range(len(cluster_ids))],
    )
    wcss = distances[np.arange(len(points)), labels].sum()
    return (distances.argmin(axis=1) == labels).mean(), wcss / np.square(
        points - points.mean(axis=0)
    ).sum()


@pytest.fixture(scope="module")
def clusters_folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("clusters"))


@pytest.fixture(scope="module")
def assignments(spark, medium_folder, clusters_folder):
    return stores.run_store_clustering(
        spark, write_scratch_enriched_table(spark, medium_folder), clusters_folder
    )


def test_clustering_preserves_features_and_forms_four_compact_clusters(
    spark, assignments, clusters_folder, medium_folder
):
    features_df = assignments.drop("cluster_id", "silhouette")
    assert_matches_sql(
        features_df, load_sql("store_operational_features"), medium_folder
    )
    points = assignments.join(
        spark.read.parquet(f"{clusters_folder}/vectors").select("store", "features"),
        "store",
    )
    rows = points.collect()
    assert {row.cluster_id for row in rows} == {0, 1, 2, 3}
    nearest_fraction, wcss_ratio = compute_cluster_quality(
        [row.features for row in rows], [row.cluster_id for row in rows]
    )
    assert nearest_fraction >= 0.95 and wcss_ratio <= 0.9
    vectors = points.withColumn("features", array_to_vector("features"))
    expected = ClusteringEvaluator(predictionCol="cluster_id").evaluate(vectors)
    assert all(row.silhouette == pytest.approx(expected) for row in rows)


def test_saved_models_reproduce_cluster_assignments(assignments, clusters_folder):
    predictions = stores.assign_stores(assignments.drop("cluster_id"), clusters_folder)
    assert_rows_equal(
        predictions.select("store", "cluster_id"),
        assignments.select("store", "cluster_id"),
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_stores_than_k_yields_singleton_clusters(assignments, tmp_path, count):
    subset_df = (
        assignments.drop("cluster_id", "silhouette").orderBy("store").limit(count)
    )
    clustered = stores.cluster_stores(subset_df, str(tmp_path)).select(
        "cluster_id", "silhouette"
    )
    assert_rows_equal(
        clustered,
        [(cluster_id, 0.0 if count > 1 else None) for cluster_id in range(count)],
    )


def test_summary_reports_feature_means_per_cluster(assignments):
    clusters = assignments.toPandas().groupby("cluster_id")
    for row in stores.summarize_clusters(assignments).collect():
        members = clusters.get_group(row.cluster_id)
        assert row.total_stores == len(members)
        for mean, feature, places in zip(
            row[2:], CLUSTER_INPUTS, [2, 2, 2, 4, 4, 2, 4], strict=True
        ):
            non_null = members[feature].dropna()
            assert mean == (
                pytest.approx(non_null.mean(), abs=0.501 * 10**-places)
                if len(non_null)
                else None
            )


def test_named_queries_match_assignments_and_summary(spark, medium_folder, assignments):
    assert_rows_equal(queries.store_clustering(spark, medium_folder), assignments)
    assert_rows_equal(
        queries.store_cluster_summary(spark, medium_folder),
        stores.summarize_clusters(assignments),
    )


def test_saved_model_scores_stored_vectors_without_preprocessing(
    spark, assignments, clusters_folder
):
    predictions = KMeansModel.load(f"{clusters_folder}/model").transform(
        spark.read.parquet(f"{clusters_folder}/vectors")
    )
    assert_rows_equal(
        predictions.select("store", "cluster_id"),
        assignments.select("store", "cluster_id"),
    )


def test_eight_clusters_explain_over_40_percent_of_variance(spark, medium_folder):
    sweep = queries.cluster_count_sweep(spark, medium_folder).collect()
    assert [row.cluster_count for row in sweep] == list(range(2, 9))
    assert sweep[-1].within_squares < min(
        sweep[0].within_squares, 0.6 * sweep[0].total_squares
    )


def test_each_version_of_a_new_store_is_assigned_to_nearest_centroid(spark, odd_folder):
    predictions = queries.assign_new_stores(spark, odd_folder).collect()
    matched_stores = [(501, "A", 120_000), (502, "B ", None), (502, "Z", 80_000)]
    unmatched_ids = [-7, 503]
    assert_rows_equal(
        [row[:3] for row in predictions],
        matched_stores + [(store, None, None) for store in unmatched_ids],
    )
    distances = pairwise_squared_distances(
        [row.features for row in predictions], [row.centre for row in predictions]
    )
    assert [row.squared_distance for row in predictions] == pytest.approx(
        distances.diagonal()
    )
    assert distances.diagonal() == pytest.approx(distances.min(axis=1))
    type_encodings = {row.store_type: row.features[7:] for row in predictions}
    assert type_encodings["Z"] == type_encodings[None] != type_encodings["A"]


def round_half_up(value: float, places: int) -> float:
    return float(
        Decimal(f"{value:.9f}").quantize(Decimal(10) ** -places, ROUND_HALF_UP)
    )


def reference_store_features(store_pdf: pd.DataFrame) -> list[float]:
    """Compute the seven numeric features from one store's enriched rows, with NaN for missing values."""
    weekly_totals = store_pdf.groupby("week_date", dropna=False).weekly_sales.sum()
    size = store_pdf.store_size.iloc[0]
    total = store_pdf.weekly_sales.sum()
    return [
        size,
        store_pdf.dept.nunique(),
        round_half_up(weekly_totals.mean(), 2),
        round_half_up(total / (size or np.nan), 4),
        round_half_up(weekly_totals.std() / (weekly_totals.mean() or np.nan), 4),
        round_half_up(store_pdf.markdown_total.mean(), 2),
        round_half_up(
            store_pdf.weekly_sales[store_pdf.is_holiday.eq(True)].sum()
            / (total or np.nan),
            4,
        ),
    ]


def test_new_stores_use_training_scaling_and_null_store_ids_are_dropped(
    spark, medium_folder
):
    train_pdf = run_duckdb_sql(
        load_sql("store_operational_features"), medium_folder
    ).to_pandas()
    types = sorted(
        train_pdf.store_type.dropna().unique(),
        key=lambda name: (-train_pdf.store_type.eq(name).sum(), name),
    )
    numeric_pdf = train_pdf[list(CLUSTER_INPUTS)]
    medians = numeric_pdf.quantile(0.5, interpolation="lower")
    points = np.column_stack(
        [
            numeric_pdf.fillna(medians),
            *(train_pdf.store_type.eq(name) for name in types),
        ]
    )

    uploaded = (
        run_duckdb_sql(load_sql("csv_to_enriched_table"), medium_folder)
        .to_pandas()
        .query("weekly_sales >= 0")
    )
    assert uploaded.store.isna().any()
    expected = []
    versions = uploaded.dropna(subset="store").groupby(
        ["store", "store_type", "store_size"], dropna=False
    )
    for (store, store_type, _), store_pdf in versions:
        features = np.array(reference_store_features(store_pdf))
        point = [
            *np.where(np.isnan(features), medians, features),
            *(store_type == name for name in types),
        ]
        expected.append(
            (
                int(store),
                list((point - points.mean(axis=0)) / points.std(axis=0, ddof=1)),
            )
        )
    assert_rows_equal(
        queries.assign_new_stores(spark, medium_folder).select("store", "features"),
        expected,
    )


def test_type_silhouettes_match_brute_force(spark, odd_folder):
    rows = load_prepared_rows(odd_folder)
    distances = pairwise_squared_distances(*[[row[3][:7] for row in rows]] * 2)
    expected = []
    for index, (store, store_type, *_) in enumerate(rows):
        by_type = defaultdict(list)
        for other_index, row in enumerate(rows):
            if other_index != index:
                by_type[row[1]].append(distances[index, other_index])
        intra = np.mean(by_type.pop(store_type)) if store_type in by_type else None
        inter = min(map(np.mean, by_type.values()))
        expected.append(
            (
                store,
                store_type,
                intra,
                inter,
                0.0 if intra is None else (inter - intra) / max(inter, intra),
            )
        )
    assert_rows_equal(queries.store_type_silhouette(spark, odd_folder), expected)


def test_silhouette_is_zero_for_single_type_or_identical_points(table):
    identical_stores = [(1, "A", 0.0, [0.1] * 7), (2, "A", 0.0, [0.1] * 7)]
    assert {
        row[2:]
        for row in stores.compute_type_silhouettes(
            table(PREPARED_SCHEMA, identical_stores)
        ).collect()
    } == {(0.0, None, 0.0)}
    mixed_types_df = table(
        PREPARED_SCHEMA, [*identical_stores, (3, None, 0.0, [0.1] * 7)]
    )
    assert {
        row.silhouette
        for row in stores.compute_type_silhouettes(mixed_types_df).collect()
    } == {0.0}


def reference_kmeans(rows: list[tuple]) -> list[tuple]:
    points = np.array([row[3] for row in rows])
    centroids = points[[len(rows) * (2 * index + 1) // 8 for index in range(4)]]
    for _ in range(20):
        labels = pairwise_squared_distances(points, centroids).argmin(axis=1)
        centroids = [
            (
                points[labels == index].mean(axis=0)
                if index in labels
                else centroids[index]
            )
            for index in range(4)
        ]
    distances = pairwise_squared_distances(points, centroids)
    return [
        (row[0], int(row_distances.argmin()), row_distances.min())
        for row, row_distances in zip(rows, distances, strict=True)
    ]


def test_fixed_init_kmeans_matches_lloyds_algorithm(spark, medium_folder):
    assert_rows_equal(
        queries.store_kmeans_fixed_start(spark, medium_folder),
        reference_kmeans(load_prepared_rows(medium_folder)),
    )


@pytest.mark.parametrize("count", [1, 2, 100])
def test_fixed_init_kmeans_handles_small_and_edge_case_inputs(
    table, large_input, odd_folder, count
):
    rows = load_prepared_rows(odd_folder)[:count]
    assert_rows_equal(
        stores.cluster_with_fixed_init(table(PREPARED_SCHEMA, rows)),
        reference_kmeans(rows),
    )


def brute_force_silhouette(points, labels) -> float:
    labels, scores = np.asarray(labels), []
    for distances, label in zip(
        pairwise_squared_distances(points, points), labels, strict=True
    ):
        intra = distances[labels == label].sum() / ((labels == label).sum() - 1)
        inter = min(
            distances[labels == other_label].mean()
            for other_label in set(labels) - {label}
        )
        scores.append((inter - intra) / max(intra, inter))
    return np.mean(scores)


def test_sweep_matches_brute_force_and_skips_infeasible_k(table):
    points = [[0.0, 0.0], [0.0, 1.0], [50.0, 0.0], [50.0, 1.0], [0.0, 90.0]] * 4
    sweep = sweep_cluster_counts(
        table("store bigint, features array<double>", enumerate(points))
    ).collect()
    assert [(row.cluster_count, row.is_best) for row in sweep] == [
        (2, False),
        (3, False),
        (4, True),
    ]
    assert {row.total_stores for row in sweep} == {20}
    assert sweep[1].silhouette == pytest.approx(
        brute_force_silhouette(points, [0, 0, 1, 1, 2] * 4)
    )
    assert sweep[2].silhouette == pytest.approx(
        brute_force_silhouette(points, [0, 3, 1, 1, 2] * 4)
    )
    assert sweep[1].within_squares == pytest.approx(16 * 0.25)
    assert sweep[0].total_squares == pytest.approx(20 * np.var(points, axis=0).sum())


def test_sweep_finds_three_synthetic_clusters(table):
    points = np.array([[0, 0], [50, 0], [0, 90]] * 20) + np.random.default_rng(
        4
    ).normal(size=(60, 2))
    sweep = sweep_cluster_counts(
        table("store bigint, features array<double>", enumerate(points.tolist()))
    )
    assert [(row.cluster_count, row.is_best) for row in sweep.collect()] == [
        (k, k == 3) for k in range(2, 9)
    ]


def test_seasonal_profiles_require_twelve_months_and_nonzero_sales(odd):
    amounts = defaultdict(lambda: defaultdict(list))
    for store, dept, day, amount, _ in sales_rows():
        if amount is not None and amount >= 0:
            amounts[store, dept][day.month].append(amount)
    means = {
        key: np.array([np.mean(months[month]) for month in sorted(months)])
        for key, months in amounts.items()
    }
    expected = [
        (*key, list(mean / mean.mean()))
        for key, mean in means.items()
        if len(mean) == 12 and mean.any()
    ]
    assert_rows_equal(build_seasonal_profiles(odd.sales), expected)


def test_seasonal_clusters_are_compact(spark, medium_folder):
    rows = queries.seasonal_shape_clusters(spark, medium_folder).collect()
    nearest_fraction, wcss_ratio = compute_cluster_quality(
        [row.monthly_shape for row in rows], [row.cluster_id for row in rows]
    )
    assert nearest_fraction >= 0.95 and wcss_ratio <= 0.6


def brute_force_neighbours(store_ids: list[int], points) -> list[tuple]:
    neighbours = []
    for store, distances in zip(
        store_ids,
        pairwise_squared_distances(points, points) if store_ids else [],
        strict=True,
    ):
        candidates = sorted(
            pair for pair in zip(distances, store_ids, strict=True) if pair[1] != store
        )
        neighbours += [
            (store, rank, neighbour, distance)
            for rank, (distance, neighbour) in enumerate(candidates[:5], start=1)
        ]
    return neighbours


@pytest.mark.parametrize("count", [0, 1, 4, 900])
def test_nearest_stores_match_brute_force_with_duplicates_and_ties(table, count):
    points = np.random.default_rng(2).integers(0, 6, (count, 4)).astype(float)
    points[::3] = 2.0
    features_df = table(
        "store bigint, features array<double>", enumerate(points.tolist())
    )
    assert_rows_equal(
        find_nearest_stores(features_df, cell_size=8),
        brute_force_neighbours(list(range(count)), points),
    )


def test_similar_stores_are_nearest_neighbours_by_standardised_features(
    spark, medium_folder
):
    rows = load_prepared_rows(medium_folder)
    expected = brute_force_neighbours(
        [row[0] for row in rows], [row[3] for row in rows]
    )
    assert_rows_equal(queries.similar_stores(spark, medium_folder), expected)
