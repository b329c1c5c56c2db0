import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from cohortwise.functions.columns import uniform
from cohortwise.operators import kmeans, passes, seeding
from cohortwise.operators.clustering import (
    cluster_agreement,
    cluster_customers,
    sweep_cluster_counts,
)
from cohortwise.operators.kmeans import Centres, fit_kmeans, refine_centres
from cohortwise.operators.scaling import Scaler
from cohortwise.operators.stability import bootstrap_weights, compute_cluster_stability
from cohortwise.sources.model_store import load_kmeans, save_kmeans
from tests import brute_force as brute
from tests.tables import make_blobs, customers, to_sorted_pandas, make_identity_scaler


def test_kmeans_fit_save_and_load_round_trip(spark, tmp_path):
    points = [12, 10, 2, 0]
    save_kmeans(
        spark,
        fit_kmeans(
            customers(spark, points), make_identity_scaler(points), n_clusters=2
        ),
        str(tmp_path),
    )
    model = load_kmeans(spark, str(tmp_path))
    assert (
        model.partition.centres.ravel().tolist() == [11, 1]
        and model.partition.inertia == 4
    )
    members = to_sorted_pandas(model.members(customers(spark, points)))
    assert list(members.cluster) == [0, 0, 1, 1] and list(members.distance) == [1] * 4


def test_recovers_true_clusters_from_few_candidates_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(seeding, "MIN_DRAWS_PER_ROUND", 30)
    points, true_labels = make_blobs([1_500, 700, 400, 1])
    points[true_labels == 3] = 300
    for n_partitions in (1, 7):
        actual = to_sorted_pandas(
            cluster_customers(customers(spark, points, n_partitions)).customers
        )
        assert_array_equal(actual.cluster, pd.factorize(true_labels)[0])


def test_rare_point_missed_by_seeding_gets_own_cluster(spark, monkeypatch):
    monkeypatch.setattr(seeding, "MIN_DRAWS_PER_ROUND", 1)
    model = cluster_customers(
        customers(spark, [-1] * 3_000 + [1] * 3_000 + [0.01])
    ).model
    assert model.partition.sizes.tolist() == [3_000, 3_000, 1]


def test_runs_ten_initializations_on_full_data_and_selects_lowest_inertia(
    spark, monkeypatch
):
    fits, lloyd = [], kmeans.lloyd

    def lloyd_spy(*args, **kwargs):
        fits.append((yield from lloyd(*args, **kwargs)))
        return fits[-1]

    monkeypatch.setattr(kmeans, "lloyd", lloyd_spy)
    points = make_blobs([900] * 7, spread=0.8)[0]
    model = fit_kmeans(
        customers(spark, points), make_identity_scaler(points), settled_share=0
    )
    assert [fit.sizes.sum() for fit in fits] == [len(points)] * 10
    assert model.partition.inertia == min(fit.inertia for fit in fits)
    assert_allclose(model.partition.centres, model.partition.means)


def test_nearest_two_matches_brute_force_with_many_centres(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(600, 3))
    centres = rng.normal(size=(1_500, 3))
    given_centres = Centres.given(
        make_identity_scaler(points), customers(spark, centres), order="customer_id"
    )
    actual = to_sorted_pandas(given_centres.nearest_two(customers(spark, points)))
    distances = brute.pairwise_distances(points, centres)
    assert_array_equal(
        actual[["cluster", "next_cluster"]], distances.argsort(axis=1)[:, :2]
    )
    assert_allclose(
        actual[["distance", "next_distance"]], np.sort(distances, axis=1)[:, :2]
    )


def test_sweep_skips_k_above_distinct_point_count(spark):
    df = customers(spark, [0, 0, 5, 9, 9])
    assert list(
        to_sorted_pandas(sweep_cluster_counts(df, Scaler.fit(df), [2, 3, 4]), "k").k
    ) == [2, 2, 3, 3, 3]


@pytest.mark.parametrize("max_moves", [0, 2, 300])
def test_refine_centres_matches_reference_lloyd_with_ties_and_empty_clusters(
    spark, monkeypatch, max_moves
):
    monkeypatch.setattr(passes, "FAN_IN", 2 if max_moves == 2 else 32)
    points = np.random.default_rng(3).integers(0, 6, (200, 2)).astype(float)
    initial_centres = np.array([[1.0, 1], [1, 1], [3, 1], [90, 90]])
    labels, centres, n_iterations = brute.lloyd(points, initial_centres, max_moves)
    model = refine_centres(
        customers(spark, points, 5),
        Centres(make_identity_scaler(points), initial_centres),
        max_moves,
    )
    assert model.partition.moves == n_iterations
    assert_allclose(model.partition.centres, centres)
    assert_array_equal(
        to_sorted_pandas(model.centres.assign(customers(spark, points))).cluster, labels
    )


def test_next_cluster_is_null_with_single_centre(spark):
    nearest_df = Centres(make_identity_scaler([0]), np.array([[1.0]])).nearest_two(
        customers(spark, [4])
    )
    assert tuple(nearest_df.first()) == (0, 0, 3.0, None, None)


def test_rejects_unknown_clustering_method(spark):
    with pytest.raises(ValueError, match="'spectral'.*kmeans, dbscan"):
        cluster_customers(customers(spark, [1, 2]), method="spectral")


def test_blob_clusters_are_stable_and_ring_clusters_are_not(spark):
    angles = np.linspace(0, 2 * np.pi, 900, endpoint=False)
    reports = []
    for points in (
        make_blobs([300, 300, 300])[0],
        np.column_stack([np.cos(angles), np.sin(angles)]),
    ):
        df = customers(spark, points)
        reports.append(
            to_sorted_pandas(
                compute_cluster_stability(df, fit_kmeans(df, Scaler.fit(df), 3), 8),
                "cluster",
            )
        )
    blob_report, ring_report = reports
    assert list(blob_report.mean_jaccard) == [1, 1, 1]
    assert set(blob_report.n_recovered) == {8} and set(blob_report.verdict) == {
        "stable"
    }
    assert ring_report.mean_jaccard.max() < 0.8 and ring_report.n_recovered.max() < 8


def test_singleton_cluster_stability_uses_only_resamples_containing_it(spark):
    points, true_labels = make_blobs([200, 200, 1])
    points[true_labels == 2] = 500
    df = customers(spark, points)
    labels = pd.factorize(true_labels)[0]
    report = to_sorted_pandas(
        compute_cluster_stability(
            df, fit_kmeans(df, make_identity_scaler(points), 3), 12, seed=1
        ),
        "cluster",
    )

    draws = to_sorted_pandas(
        df.selectExpr(
            "customer_id", f"""{uniform("customer_id", "'resample'")} AS draw"""
        )
    ).draw
    similarities = [[], [], []]
    for resample in range(12):
        sampled_ids = np.repeat(
            np.arange(len(points)),
            bootstrap_weights(1, resample, draws.to_numpy()[None]).astype(int),
        )
        if true_labels[sampled_ids].max() == 2:
            refit_labels = brute.lloyd(
                points[sampled_ids], brute.cluster_means(points, labels)
            )[0]
            for cluster, jaccard_scores in enumerate(similarities):
                before = set(sampled_ids[labels[sampled_ids] == cluster])
                after = set(sampled_ids[refit_labels == cluster])
                jaccard_scores.append(len(before & after) / len(before | after))
    [singleton] = report[report.n_customers == 1].itertuples()
    assert (
        0
        < singleton.n_resamples
        == len(similarities[singleton.cluster])
        < 12
        == report.n_resamples.max()
    )
    assert (singleton.mean_jaccard, singleton.verdict) == (
        np.mean(similarities[singleton.cluster]),
        "stable",
    )


@pytest.mark.parametrize(
    ("first", "second", "index"),
    [
        ([0, 0, 1, 1], [7, 7, 3, 3], 1),
        ([0, 0, 1, 1], [0, 1, 0, 1], -0.5),
        ([0, 0], [1, 1], 1),
        ([0], [0], 1),
    ],
)
def test_adjusted_rand_index(spark, first, second, index):
    rows = cluster_agreement(
        customers(spark, first, a=first, b=second), "a", "b"
    ).collect()
    assert [row.adjusted_rand for row in rows] == [pytest.approx(index)] * len(rows)
