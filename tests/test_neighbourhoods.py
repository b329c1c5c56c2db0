import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from cohortwise.functions.box_tree import BoxTree
from cohortwise.operators import components, regions
from cohortwise.operators.dbscan import MIN_REGIONS_FOR_PROBES, dbscan, dbscan_at_radii
from cohortwise.operators.neighbours import core_distances, nearest_customers
from tests import brute_force as brute
from tests.query_checks import assert_within_dbscan_bounds
from tests.tables import (
    make_blobs,
    customers,
    to_sorted_pandas,
    collect_sorted_rows,
    make_identity_scaler,
)


@pytest.fixture
def tiny_regions(monkeypatch):
    """Lower the region limits so a few thousand points simulate a large bank's region count and query load."""
    for name, value in {
        "MIN_REGION_SIZE": 110,
        "REGION_SIZE": 110,
        "MAX_VISITORS": 100,
    }.items():
        monkeypatch.setattr(regions, name, value)


@pytest.fixture(scope="module")
def landscape() -> np.ndarray:
    """Return blobs, a long thin chain, uniform noise, a distant outlier and duplicates (a third of all points)."""
    rng = np.random.default_rng(2)
    chain = np.linspace([20, 0, 0], [20, 40, 9], 500)
    parts = [
        make_blobs([500, 300, 40], spread=0.6)[0],
        chain,
        rng.uniform(-8, 8, (200, 3)),
        [[900, 0, 0]],
    ]
    return rng.permutation(np.vstack([*parts, np.full((770, 3), 0.7)]))


def test_shared_border_point_gets_lower_cluster_id_without_merging_clusters(spark):
    points = [0, 0.25, 0.5, 1, 2, 3, 3.5, 3.75, 4, 10]
    actual = to_sorted_pandas(
        dbscan(
            customers(spark, points),
            make_identity_scaler(points),
            radius=1,
            min_points=4,
        )
    )
    assert list(actual.cluster) == [0, 0, 0, 0, 0, 1, 1, 1, 1, -1]
    assert list(actual.customer_id[~actual.is_core]) == [4, 9]


def test_dbscan_across_regions_matches_brute_force(spark, landscape, tiny_regions):
    df = customers(spark, landscape)
    radii = [0.35, 0.7]
    actual = to_sorted_pandas(
        dbscan_at_radii(df, make_identity_scaler(landscape), radii, min_points=8)
    )
    for radius in radii:
        rows = actual[actual.radius == radius]
        assert_array_equal(
            [rows.cluster, rows.is_core], brute.dbscan(landscape, radius, 8)
        )


def test_points_are_partitioned_once_for_all_radii(
    spark, landscape, tiny_regions, monkeypatch
):
    captured_dfs = []
    original_place = regions.Regions.place
    monkeypatch.setattr(
        regions.Regions,
        "place",
        lambda self, points: captured_dfs.append(points)
        or original_place(self, points),
    )
    points = np.unique(landscape, axis=0)
    radii = [1.9, 0.01, 0.45, 0.3]
    actual = to_sorted_pandas(
        dbscan_at_radii(
            customers(spark, points), make_identity_scaler(points), radii, min_points=9
        )
    )
    assert [df.count() for df in captured_dfs] == [len(points)]
    for radius in radii:
        rows = actual[actual.radius == radius]
        assert_array_equal(
            [rows.cluster, rows.is_core], brute.dbscan(points, radius, 9)
        )


def test_approximate_dbscan_is_bounded_by_exact_results(spark, landscape, tiny_regions):
    actual = to_sorted_pandas(
        dbscan(
            customers(spark, landscape),
            make_identity_scaler(landscape),
            0.5,
            min_points=12,
            slack=0.2,
        )
    )
    assert_within_dbscan_bounds(
        landscape, actual.cluster.to_numpy(), actual.is_core.to_numpy(), 0.4, 0.6, 12
    )


def test_duplicate_points_do_not_skew_region_sizes(spark, landscape, tiny_regions):
    points_df = make_identity_scaler(landscape).points(customers(spark, landscape))
    partitioner = regions.Regions.cut(points_df, len(landscape), width=3)
    assert partitioner.count >= MIN_REGIONS_FOR_PROBES
    assert (
        to_sorted_pandas(partitioner.place(points_df)).region.value_counts().max()
        < 1.5 * regions.REGION_SIZE
    )


@pytest.mark.parametrize("slack", [0, 0.3])
def test_core_distances_across_regions(spark, landscape, tiny_regions, slack):
    actual = to_sorted_pandas(
        core_distances(
            customers(spark, landscape), make_identity_scaler(landscape), 30, slack
        )
    ).core_distance
    expected = np.sort(brute.pairwise_distances(landscape, landscape))[:, 29]
    assert (
        (expected - 1e-9 <= actual) & (actual <= (1 + slack) * expected + 1e-7)
    ).all()


def test_nearest_customers_across_regions(spark, landscape, tiny_regions):
    query_points = np.vstack(
        [np.random.default_rng(4).uniform(-9, 22, (200, 3)), np.full((150, 3), 0.75)]
    )
    actual = nearest_customers(
        customers(spark, query_points),
        customers(spark, landscape),
        make_identity_scaler(landscape),
        3,
    )
    actual = to_sorted_pandas(actual, "customer_id", "position")
    assert_allclose(
        actual.distance,
        np.sort(brute.pairwise_distances(query_points, landscape))[:, :3].ravel(),
    )
    assert_allclose(
        actual.distance,
        np.linalg.norm(
            query_points[actual.customer_id] - landscape[actual.neighbour_id], axis=1
        ),
    )
    assert not actual.duplicated(["customer_id", "neighbour_id"]).any()


def test_too_few_neighbours(spark):
    df = customers(spark, [0, 1, 5])
    scaler = make_identity_scaler([0, 1, 5])
    assert collect_sorted_rows(core_distances(df, scaler, 4)) == [
        (0, None),
        (1, None),
        (2, None),
    ]
    nearest_df = nearest_customers(df.where("x0 = 5"), df.where("x0 < 5"), scaler, 5)
    assert collect_sorted_rows(nearest_df) == [(2, 1, 1, 4), (2, 2, 0, 5)]
    assert (
        collect_sorted_rows(nearest_customers(df, df.where("x0 < 0"), scaler, 5)) == []
    )


def test_connected_components_contracts_graph_too_large_for_one_task(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "MAX_LINKS_PER_TASK", 60)
    chain = np.arange(300)
    star = np.arange(1_000, 1_200)
    edges = pa.table(
        {"a": [*chain[1:], *star, 7, 7], "b": [*chain[:-1], *[1_100] * 200, 7, 8]}
    )
    expected = [*((node, 0) for node in chain), *((node, 1_000) for node in star)]
    assert (
        collect_sorted_rows(
            components.connected_components(spark.createDataFrame(edges))
        )
        == expected
    )


def test_box_tree_yields_each_pair_within_radius_exactly_once(landscape):
    pair_counts = np.zeros((300, len(landscape)), int)
    for point_indices, query_indices in BoxTree(landscape, leaf_size=20).near(
        landscape[:300], np.full(300, 1.5)
    ):
        pair_counts[np.ix_(query_indices, point_indices)] += 1
    assert (
        pair_counts[brute.pairwise_distances(landscape[:300], landscape) < 1.5] == 1
    ).all()
    assert pair_counts.max() == 1 and pair_counts.mean() < 0.5
