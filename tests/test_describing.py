import pytest
from numpy.testing import assert_allclose

from cohortwise.functions.frames import create_small_df
from cohortwise.operators import joins, quality
from cohortwise.operators.profiles import assign_segment_names, profile_clusters
from cohortwise.operators.projection import Projection
from cohortwise.operators.quality import Separation, cluster_quality
from cohortwise.operators.scaling import Scaler
from tests import brute_force as brute
from tests.tables import (
    make_blobs,
    customers,
    to_sorted_pandas,
    collect_sorted_rows,
    make_identity_scaler,
)

RFM_SCHEMA = "cluster INT, recency DOUBLE, frequency DOUBLE, monetary DOUBLE"


@pytest.mark.parametrize(
    ("points", "labels", "expected"),
    [
        ([0, 2, 10, 12, 99], [0, 0, 1, 1, -1], (2, 1, 0.797980, 0.2)),
        ([0, 2, 10], [0, 0, -1], (1, 1, None, None)),
        ([0, 2], [-1, -1], (0, 2, None, None)),
        ([3, 3, 3, 3], [0, 0, 1, 1], (2, 0, 0, 0)),
        ([0, 2, 10], [0, 0, 5], (2, 0, (0.8 + 0.75) / 3, 1 / 9)),
    ],
)
def test_cluster_quality_on_small_inputs(spark, points, labels, expected):
    metrics = cluster_quality(
        customers(spark, points, cluster=labels), make_identity_scaler(points)
    )
    assert collect_sorted_rows(metrics) == [pytest.approx(expected, abs=1e-6)]


def test_cluster_quality_matches_brute_force_with_batched_broadcasts(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_WAVE_ROWS", 24)
    points, labels = make_blobs([2] * 25, spread=2)
    metrics = cluster_quality(
        customers(spark, points, cluster=labels), make_identity_scaler(points)
    ).first()
    assert metrics.silhouette == pytest.approx(brute.silhouettes(points, labels).mean())
    assert metrics.davies_bouldin == pytest.approx(brute.davies_bouldin(points, labels))


def test_sampled_silhouettes_are_robust_to_tiny_clusters_and_outliers(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "SILHOUETTE_SAMPLE", 2_000)
    points, labels = make_blobs([5_000, 2_500, 3], spread=3)
    points[:6] *= 400
    separation = Separation.of_customers(
        customers(spark, points, cluster=labels), make_identity_scaler(points)
    )
    exact = brute.silhouettes(points, labels)
    assert_allclose(
        to_sorted_pandas(separation.silhouettes()).silhouette, exact, atol=0.03
    )
    assert separation.mean_silhouettes().first().silhouette == pytest.approx(
        exact.mean(), abs=0.02
    )


def test_small_error_bound_gives_exact_silhouettes_across_multiple_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "SILHOUETTE_SAMPLE", 10)
    monkeypatch.setattr(quality, "VISITORS_PER_PANEL", 100)
    points, labels = make_blobs([900, *[3] * 400], spread=3)
    separation = Separation.of_customers(
        customers(spark, points, cluster=labels), make_identity_scaler(points)
    )
    actual = to_sorted_pandas(separation.silhouettes(error=0.03))
    assert_allclose(actual.silhouette, brute.silhouettes(points, labels), atol=1e-6)


@pytest.mark.parametrize(
    ("frequency", "name"), [(9.0, "At Risk / Dormant"), (20.0, "High Frequency")]
)
def test_assigns_segment_names_from_rfm_means(spark, frequency, name):
    means = [
        (0, 20.0, 15.0, 5000.0),
        (1, 50.0, frequency, 1000.0),
        (2, 10.0, 12.0, 2000.0),
        (3, 90.0, 4.0, 400.0),
    ]
    names = to_sorted_pandas(
        assign_segment_names(create_small_df(spark, means, RFM_SCHEMA)), "cluster"
    ).segment_name
    assert list(names) == ["High Value", name, "Recently Active", "At Risk / Dormant"]


def test_single_cluster_profile_uses_fallback_name_and_numpy_rounding(spark):
    profile = profile_clusters(
        create_small_df(spark, [(-1, 1.015, 0.545, 0.125)], RFM_SCHEMA)
    )
    assert collect_sorted_rows(profile) == [
        (-1, 1.01, 0.55, 0.12, 1, "At Risk / Dormant")
    ]


def test_collinear_points_have_one_principal_component(spark):
    df = customers(spark, [[11, 22], [12, 24], [13, 26]])
    projection = Projection.fit(df, Scaler.fit(df))
    assert_allclose(projection.variance_shares, [1, 0], atol=1e-12)
    assert_allclose(
        to_sorted_pandas(projection.coordinates(df)).pc1,
        [-1.732051, 0, 1.732051],
        atol=1e-6,
    )


def test_zero_variance_input_projects_to_origin(spark):
    df = customers(spark, [[0.1, 2]] * 3)
    projection = Projection.fit(df, Scaler.fit(df))
    assert collect_sorted_rows(projection.components(spark)) == []
    assert collect_sorted_rows(projection.coordinates(df)) == [
        (0, 0, 0),
        (1, 0, 0),
        (2, 0, 0),
    ]
