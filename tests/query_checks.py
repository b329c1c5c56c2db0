"""Brute-force result checks for queries that cannot be expressed in SQL. Each check is named after its query."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from cohortwise.schemas import FEATURES, PRODUCTS
from tests import brute_force as brute
from tests.comparison import index_by_customer, run_sql, run_reference_sql

FEATURE_COLUMNS = list(FEATURES)
CHECKS: dict[str, Callable[[pd.DataFrame, "Bank"], None]] = {}


def check(function):
    CHECKS[function.__name__] = function
    return function


class Bank:
    """The tables in a data directory and the reference results derived from them with SQL."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def sql(self, query: str) -> pd.DataFrame:
        return run_sql(self.data_dir, query).to_pandas()

    def per_customer(self, query_name: str) -> pd.DataFrame:
        return index_by_customer(run_reference_sql(self.data_dir, query_name))

    @cached_property
    def customers(self) -> pd.DataFrame:
        return self.per_customer("training_table")

    @cached_property
    def points(self) -> np.ndarray:
        return brute.z_scores(to_feature_matrix(self.customers))

    @cached_property
    def recent(self) -> pd.DataFrame:
        return self.per_customer("extract_recent_features").dropna()

    @cached_property
    def folds(self) -> pd.DataFrame:
        return self.per_customer("stratified_folds").join(
            self.customers[FEATURE_COLUMNS]
        )

    @cached_property
    def density(self) -> tuple[np.ndarray, np.ndarray]:
        return brute.dbscan(self.points, 0.8, 50)

    def labels(self, condition: str = "true") -> pd.Series:
        query = f"""SELECT customer_id, max(responded) AS responded
            FROM campaign_responses LEFT JOIN campaigns USING (campaign_id)
            WHERE customer_id IS NOT NULL AND responded IN (0, 1) AND {condition} GROUP BY ALL"""
        return self.sql(query).set_index("customer_id").responded

    def refined(self, customers: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        initial_centres = brute.z_scores(
            to_feature_matrix(self.sql("FROM start_centres ORDER BY centre_id")),
            like=to_feature_matrix(customers),
        )
        return brute.lloyd(
            brute.z_scores(to_feature_matrix(customers)), initial_centres
        )[:2]


def to_feature_matrix(customers: pd.DataFrame) -> np.ndarray:
    return customers[FEATURE_COLUMNS].to_numpy(float)


def align_to_ids(result: pd.DataFrame, ids: pd.Index) -> pd.DataFrame:
    result = result.set_index("customer_id").sort_index()
    assert_array_equal(result.index, ids.sort_values())
    return result


def get_trainable_groups(customers: pd.DataFrame, group_col: str) -> dict:
    groups = customers.dropna(subset="responded").groupby(group_col)
    return {
        key: rows
        for key, rows in groups
        if key != -1 and len(rows) >= 100 and rows.responded.nunique() == 2
    }


def fit_and_predict(
    train: pd.DataFrame, test: pd.DataFrame, c: float = 1.0
) -> pd.Series:
    if train.responded.nunique() < 2:
        return pd.Series(np.nan, test.index)
    return pd.Series(
        brute.predict(
            to_feature_matrix(train),
            train.responded.to_numpy(),
            to_feature_matrix(test),
            c,
        ),
        test.index,
    )


def calibrate_to_base_rate(scores: pd.Series, base_rate: float) -> pd.Series:
    return scores * base_rate / (scores * base_rate + (1 - scores) * (1 - base_rate))


def compute_group_scores(
    customers: pd.DataFrame, group_col: str, calibrated: bool = False
) -> pd.Series:
    scores = pd.Series(np.nan, customers.index)
    for key, train in get_trainable_groups(customers, group_col).items():
        predictions = fit_and_predict(train, customers[customers[group_col] == key])
        scores[predictions.index] = (
            calibrate_to_base_rate(predictions, train.responded.mean())
            if calibrated
            else predictions
        )
    return scores.dropna()


def compute_fold_aucs(
    eval_df: pd.DataFrame, train_df: pd.DataFrame, c: float = 1.0
) -> np.ndarray:
    test_folds = [eval_df[eval_df.fold == fold] for fold in range(5)]
    fold_scores = [
        fit_and_predict(train_df[train_df.fold != fold], test, c)
        for fold, test in enumerate(test_folds)
    ]
    return np.array(
        [
            brute.auc(scores.to_numpy(), test.responded.to_numpy())
            for scores, test in zip(fold_scores, test_folds)
        ]
    )


def assert_good_clustering(
    points: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    assert_array_equal(pd.unique(labels), range(k))
    centre_distances = brute.pairwise_distances(
        points, brute.cluster_means(points, labels)
    )
    assigned_distances = centre_distances[np.arange(len(points)), labels]
    assert (assigned_distances <= centre_distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (assigned_distances**2).sum() <= 1.02 * brute.median_inertia(
        points, k
    ) + 1e-9
    return assigned_distances


def assert_quality(row, points: np.ndarray, labels: np.ndarray) -> None:
    points = points[labels != -1]
    labels = labels[labels != -1]
    if len(set(labels)) < 2:
        assert pd.isna(row.silhouette) and pd.isna(row.get("davies_bouldin"))
        return
    tolerance = 1e-7 if len(points) <= 10_000 else 0.03
    assert row.silhouette == pytest.approx(
        brute.silhouettes(points, labels).mean(), abs=tolerance
    )
    if "davies_bouldin" in row:
        assert row.davies_bouldin == pytest.approx(brute.davies_bouldin(points, labels))


def assert_scored(
    result: pd.DataFrame, customers: pd.DataFrame, clusters: np.ndarray, bank: Bank
) -> None:
    customers = customers[FEATURE_COLUMNS].assign(cluster=clusters).join(bank.labels())
    expected = compute_group_scores(customers, "cluster")
    result = align_to_ids(result, expected.index)
    assert_array_equal(result.cluster, customers.cluster[expected.index])
    assert_allclose(result.propensity_score, expected, atol=1e-7)
    assert_array_equal(
        result.decile, brute.quantile_bins(result.propensity_score.to_numpy())
    )


def assert_scored_in_own_clusters(
    result: pd.DataFrame, customers: pd.DataFrame, bank: Bank
) -> None:
    clusters = result.set_index("customer_id").cluster.reindex(
        customers.index, fill_value=-1
    )
    assert_scored(result, customers, clusters.to_numpy(), bank)
    assert (
        bank.labels().reindex(clusters.index[clusters == -1]).count()
        < 100 * (4 - result.cluster.nunique()) + 1
    )


def assert_coefficients(
    result: pd.DataFrame, customers: pd.DataFrame, features: list[str]
) -> None:
    groups = get_trainable_groups(customers, "segment")
    assert len(result) == len(groups) * len(features)
    for segment, train in groups.items():
        actual = result[result.segment == segment].set_index("feature").loc[features]
        values = train[features].to_numpy(float)
        intercept, *coefficients = brute.fit_logistic_regression(
            values, train.responded.to_numpy()
        )
        assert set(actual.n_labelled) == {len(train)}
        assert_allclose(
            actual[["mean", "scale"]].T,
            [values.mean(axis=0), brute.scales(values)],
            rtol=1e-9,
        )
        assert_allclose(actual.coefficient, coefficients, atol=1e-7)
        assert_allclose(actual.intercept, intercept, atol=1e-7)


def get_complete_app_usage(bank: Bank) -> pd.DataFrame:
    usage = (
        bank.sql("FROM app_usage ORDER BY customer_id")
        .set_index("customer_id")
        .astype(float)
    )
    return usage[np.isfinite(usage).all(axis=1)]


@check
def kmeans_segments(result, bank):
    result = align_to_ids(result, bank.customers.index)
    assert_allclose(
        result.distance,
        assert_good_clustering(bank.points, result.cluster.to_numpy(), 4),
        atol=1e-9,
    )


@check
def cluster_any_numeric_table(result, bank):
    usage = get_complete_app_usage(bank)
    result = align_to_ids(result, usage.index)
    assigned_distances = assert_good_clustering(
        brute.z_scores(usage.to_numpy()), result.cluster.to_numpy(), 4
    )
    assert_allclose(result.distance, assigned_distances, atol=1e-9)


@check
def kmeans_from_start_centres(result, bank):
    result, (labels, centres) = align_to_ids(
        result, bank.customers.index
    ), bank.refined(bank.customers)
    assert_array_equal(result.cluster, labels)
    assert_allclose(
        result.distance,
        np.linalg.norm(bank.points - centres[labels], axis=1),
        atol=1e-9,
    )


@check
def kmeans_k_sweep(result, bank):
    assert set(result.k) == set(range(2, 9))
    for k, rows in result.sort_values("cluster").groupby("k"):
        centre_distances = brute.pairwise_distances(bank.points, np.stack(rows.centre))
        labels = centre_distances.argmin(axis=1)
        assert_good_clustering(bank.points, labels, k)
        assert_array_equal(rows.n_customers, np.bincount(labels))
        assert_allclose(rows.inertia, (centre_distances.min(axis=1) ** 2).sum())
        assert_quality(rows.iloc[0], bank.points, labels)


@check
def cluster_stability(result, bank):
    assert sorted(result.cluster) == [0, 1, 2, 3] and result.n_customers.sum() == len(
        bank.customers
    )
    assert (result.n_recovered + result.n_dissolved <= result.n_resamples).all()
    assert (
        (0 <= result.min_jaccard)
        & (result.min_jaccard <= result.mean_jaccard)
        & (result.mean_jaccard <= 1)
    ).all()


@check
def cluster_segment_agreement(result, bank):
    assignments = bank.customers.assign(cluster=bank.refined(bank.customers)[0]).query(
        "segment != -1"
    )
    counts = assignments.groupby(["cluster", "segment"]).size()
    result = result.sort_values(["cluster", "segment"])
    assert_array_equal(
        result[["cluster", "segment", "n_customers"]], counts.reset_index()
    )
    for column in ("cluster", "segment"):
        assert_allclose(
            result[f"share_of_{column}"],
            counts / counts.groupby(column).transform("sum"),
        )
    sizes = (
        counts,
        assignments.cluster.value_counts(),
        assignments.segment.value_counts(),
        np.array([len(assignments)]),
    )
    shared_pairs, cluster_pairs, segment_pairs, total_pairs = (
        (size * (size - 1) / 2).sum() for size in sizes
    )
    expected_pairs = cluster_pairs * segment_pairs / total_pairs
    assert_allclose(
        result.adjusted_rand,
        (shared_pairs - expected_pairs)
        / ((cluster_pairs + segment_pairs) / 2 - expected_pairs),
    )


@check
def segment_migration(result, bank):
    yearly_df = (
        run_reference_sql(bank.data_dir, "yearly_features")
        .to_pandas()
        .dropna()
        .set_index("customer_id")
    )
    previous_df = yearly_df[yearly_df.years_back == 1]
    current_df = yearly_df[yearly_df.years_back == 0]
    from_labels, centres = bank.refined(previous_df)
    to_labels = brute.pairwise_distances(
        brute.z_scores(
            to_feature_matrix(current_df), like=to_feature_matrix(previous_df)
        ),
        centres,
    ).argmin(axis=1)
    transitions = pd.DataFrame(
        {
            "a": pd.Series(from_labels, previous_df.index),
            "b": pd.Series(to_labels, current_df.index),
        }
    ).fillna(-1)
    counts = transitions.groupby(["a", "b"]).size()
    result = result.sort_values(["from_cluster", "to_cluster"])
    assert_array_equal(
        result[["from_cluster", "to_cluster", "n_customers"]], counts.reset_index()
    )
    assert_allclose(result.share, counts / counts.groupby("a").transform("sum"))


@check
def stream_kmeans_update(result, bank):
    first_batch, *later_batches = (
        rows.set_index("cluster").sort_index() for _, rows in result.groupby("batch")
    )
    assert len(later_batches) == 2 and first_batch.drift.max() < 1e-9
    assert (result.inertia <= result.untouched_inertia * (1 + 1e-9)).all()
    cutoff = f"TIMESTAMP '{bank.sql('SELECT max(loaded_at) FROM bank_transactions').iat[0, 0]}' - INTERVAL 14 DAYS"
    snapshot = index_by_customer(
        run_reference_sql(
            bank.data_dir,
            "customer_features",
            {"bank_transactions": f"loaded_at <= {cutoff}"},
        )
    )
    points, old_centres, new_centres = (
        brute.z_scores(
            to_feature_matrix(rows), like=to_feature_matrix(snapshot.dropna())
        )
        for rows in (bank.customers, *later_batches)
    )
    assert_allclose(
        new_centres, brute.lloyd(points, old_centres, max_moves=1)[1], atol=1e-9
    )
    assert_allclose(
        later_batches[-1].inertia,
        (brute.pairwise_distances(points, new_centres).min(axis=1) ** 2).sum(),
    )


@check
def dbscan_segments(result, bank):
    result = align_to_ids(result, bank.customers.index)
    assert_array_equal([result.cluster, result.is_core], bank.density)


@check
def dbscan_radius_sweep(result, bank):
    assert sorted(result.radius_tenths) == [4, 6, 8, 10]
    for radius_tenths, *counts in result.to_numpy():
        labels, is_core = brute.dbscan(bank.points, radius_tenths / 10, 50)
        max_cluster_size = np.bincount(labels[labels >= 0]).max(initial=0)
        assert counts == [
            labels.max() + 1,
            is_core.sum(),
            (~is_core & (labels >= 0)).sum(),
            (labels < 0).sum(),
            max_cluster_size,
        ]


def assert_within_dbscan_bounds(
    points: np.ndarray,
    labels: np.ndarray,
    is_core: np.ndarray,
    min_eps: float,
    max_eps: float,
    min_samples: int,
):
    (lower_labels, lower_core), (upper_labels, upper_core) = brute.dbscan(
        points, min_eps, min_samples
    ), brute.dbscan(points, max_eps, min_samples)
    assert (lower_core <= is_core).all() and (is_core <= upper_core).all()
    assert len(set(zip(lower_labels[lower_core], labels[lower_core]))) == len(
        set(lower_labels[lower_core])
    )
    assert len(set(zip(labels[is_core], upper_labels[is_core]))) == len(
        set(labels[is_core])
    )
    assert_array_equal(pd.unique(labels[is_core]), range(labels.max() + 1))
    for distances, label in zip(
        brute.distances_from_each(points[~is_core], points[is_core]), labels[~is_core]
    ):
        assert (
            (distances > min_eps).all()
            if label < 0
            else label in labels[is_core][distances <= max_eps]
        )


@check
def approx_dbscan_segments(result, bank):
    result = align_to_ids(result, bank.customers.index)
    assert_within_dbscan_bounds(
        bank.points,
        result.cluster.to_numpy(),
        result.is_core.to_numpy(),
        0.72,
        0.88,
        50,
    )


@check
def clustering_method_comparison(result, bank):
    for method, labels in {
        "kmeans": bank.refined(bank.customers)[0],
        "dbscan": bank.density[0],
    }.items():
        row = result.set_index("method").loc[method]
        assert (row.n_clusters, row.n_noise) == (
            len(set(labels) - {-1}),
            (labels == -1).sum(),
        )
        assert_quality(row, bank.points, labels)


@check
def approx_neighbour_distance(result, bank):
    actual = align_to_ids(result, bank.customers.index).core_distance
    exact = np.array(
        [
            np.partition(distances, 49)[49]
            for distances in brute.distances_from_each(bank.points, bank.points)
        ]
    )
    assert ((exact - 1e-9 <= actual) & (actual <= 1.1 * exact + 1e-7)).all()


@check
def lookalike_customers(result, bank):
    points = pd.DataFrame(bank.points, bank.customers.index)
    result = result.sort_values(["customer_id", "position"])
    prospects = points[bank.customers.responded.isna()]
    responders = points[bank.customers.responded == 1]
    assert_array_equal(result.customer_id, prospects.index.repeat(5))
    assert_array_equal(result.position, np.tile(range(1, 6), len(prospects)))
    assert result.equals(
        result.sort_values(["customer_id", "distance", "responder_id"])
    )
    assert not result.duplicated(["customer_id", "responder_id"]).any()
    offsets = (
        prospects.loc[result.customer_id].to_numpy()
        - responders.loc[result.responder_id].to_numpy()
    )
    assert_allclose(result.distance, np.linalg.norm(offsets, axis=1), atol=1e-9)
    kth_distances = np.sort(
        brute.pairwise_distances(prospects.to_numpy(), responders.to_numpy())
    )[:, 4]
    assert (result.distance <= kth_distances.repeat(5) + 1e-9).mean() >= 0.97


@check
def sampled_silhouette(result, bank):
    [(_, row)], segments = result.iterrows(), bank.customers.segment.to_numpy()
    assert (row.n_customers, row.n_segments) == (
        (segments != -1).sum(),
        len(set(segments) - {-1}),
    )
    assert_quality(row, bank.points, segments)


@check
def customer_silhouettes(result, bank):
    has_segment = (bank.customers.segment != -1).to_numpy()
    points = bank.points[has_segment]
    segments = bank.customers.segment[has_segment].to_numpy()
    result = align_to_ids(result, bank.customers.index[has_segment])
    assert_array_equal(result.segment, segments)
    tolerance = 1e-6 if len(points) <= 10_000 else 0.05
    assert (
        np.abs(result.silhouette - brute.silhouettes(points, segments)) <= tolerance
    ).mean() >= 0.99
    mean_distances = np.where(
        segments[:, None] == np.unique(segments),
        np.inf,
        brute.mean_distances(points, segments),
    )
    selected_distances = mean_distances[
        np.arange(len(points)),
        np.searchsorted(np.unique(segments), result.closest_segment),
    ]
    assert (selected_distances <= (1 + tolerance) * mean_distances.min(axis=1)).all()


@check
def pca_components(result, bank):
    loadings, variance_ratios = brute.principal_components(bank.points)
    assert_allclose(
        result.pivot(index="component", columns="feature", values="loading")[
            FEATURE_COLUMNS
        ],
        loadings,
        atol=1e-9,
    )
    assert_allclose(
        result.sort_values("component").variance_share, variance_ratios.repeat(10)
    )


@check
def pca_projection(result, bank):
    result = align_to_ids(result, bank.customers.index)
    assert_array_equal(result.segment, bank.customers.segment)
    assert_allclose(
        result[["pc1", "pc2"]],
        bank.points @ brute.principal_components(bank.points)[0].T,
        atol=1e-9,
    )


@check
def pca_density_grid(result, bank):
    cells = pd.DataFrame(
        bank.points @ brute.principal_components(bank.points)[0].T // 0.25,
        columns=["x", "y"],
    )
    counts = (
        cells.assign(segment=bank.customers.segment.to_numpy())
        .groupby(["x", "y", "segment"])
        .size()
    )
    result = result.sort_values(["cell_x", "cell_y", "segment"])
    assert_array_equal(result.drop(columns="share_of_cell"), counts.reset_index())
    assert_allclose(
        result.share_of_cell, counts / counts.groupby(["x", "y"]).transform("sum")
    )


@check
def approx_segment_quartiles(result, bank):
    assert len(result) == 10 * bank.customers.segment.nunique()
    for row in result.itertuples():
        values = bank.customers[row.feature][bank.customers.segment == row.segment]
        assert row.n_customers == len(values) and row.q25 <= row.q50 <= row.q75
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            rank_tolerance = 1 + 0.005 * len(values)
            is_tied = np.isclose(values, estimate, rtol=1e-9, atol=1e-12)
            assert ((values < estimate) & ~is_tied).sum() <= quantile * len(
                values
            ) + rank_tolerance
            assert ((values < estimate) | is_tied).sum() >= quantile * len(
                values
            ) - rank_tolerance


@check
def approx_active_customers(result, bank):
    transactions = bank.sql("""SELECT
            date_trunc('month', transaction_date)::TIMESTAMP AS month, coalesce(segment, -1) AS segment, customer_id
        FROM bank_transactions LEFT JOIN crm_customers USING (customer_id)
        WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL""")
    assert len(result) == transactions.groupby(["month", "segment"]).ngroups
    for row in result.itertuples():
        month = pd.Timestamp(row.month_start)
        segment_df = transactions[transactions.segment == row.segment]
        assert row.n_transactions == (segment_df.month == month).sum()
        for months_back, estimate in (
            (0, row.active_customers),
            (11, row.active_12_months),
        ):
            exact = segment_df.customer_id[
                segment_df.month.between(
                    month - pd.DateOffset(months=months_back), month
                )
            ].nunique()
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


@check
def approx_score_deciles(result, bank):
    exact = bank.per_customer("score_with_saved_models")
    result = align_to_ids(result, exact.index)
    assert_allclose(
        result[["segment", "propensity_score"]],
        exact[["segment", "propensity_score"]],
        atol=1e-12,
    )
    n = len(result)
    ranks = result.propensity_score.rank(method="min") - 1
    min_decile, max_decile = (
        np.ceil(10 * (ranks + sign * int(2 + 0.002 * n)) / (n - 1)).clip(1, 10)
        for sign in (-1, 1)
    )
    assert result.decile.between(min_decile, max_decile).all()
    assert result.sort_values("propensity_score").decile.is_monotonic_increasing


@check
def train_segment_models(result, bank):
    assert_coefficients(result, bank.customers, FEATURE_COLUMNS)


@check
def train_on_any_numeric_table(result, bank):
    usage = get_complete_app_usage(bank)
    assert_coefficients(
        result,
        bank.customers.join(usage, how="inner"),
        [*FEATURE_COLUMNS, *usage.columns],
    )


@check
def branch_models(result, bank):
    crm = bank.sql("FROM crm_customers").set_index("customer_id")
    branches = get_trainable_groups(bank.customers.join(crm.branch_id), "branch_id")
    assert sorted(result.branch_id) == sorted(branches)
    for branch, *actual in result.itertuples(index=False):
        labels = branches[branch].responded.to_numpy()
        assert_allclose(
            actual,
            [
                len(labels),
                labels.sum(),
                *brute.fit_logistic_regression(
                    to_feature_matrix(branches[branch]), labels
                ),
            ],
            atol=1e-7,
        )


@check
def out_of_fold_scores(result, bank):
    result = align_to_ids(result, bank.folds.index)
    assert_array_equal(
        result.drop(columns="score"), bank.folds[["segment", "fold", "responded"]]
    )
    for (segment, fold), test in bank.folds.groupby(["segment", "fold"]):
        train = bank.folds[(bank.folds.segment == segment) & (bank.folds.fold != fold)]
        assert_allclose(
            result.score[test.index], fit_and_predict(train, test), atol=1e-7
        )


@check
def cross_validated_auc(result, bank):
    statuses = run_reference_sql(bank.data_dir, "segment_eligibility").to_pandas()
    result = result.set_index("segment").sort_index()
    assert_array_equal(
        result[["n_labelled", "status"]],
        statuses.sort_values("segment")[["n_labelled", "status"]],
    )
    assert result.auc_mean[result.status != "trained"].isna().all()
    for segment, segment_df in bank.folds.groupby("segment"):
        aucs = compute_fold_aucs(segment_df, segment_df)
        assert_allclose(
            [result.auc_mean[segment], result.auc_std[segment]],
            [aucs.mean(), aucs.std()],
            atol=1e-6,
        )


@check
def penalty_sweep(result, bank):
    assert len(result) == 5 * bank.folds.segment.nunique()
    for segment, segment_df in bank.folds.groupby("segment"):
        actual = result[result.segment == segment].set_index("log10_c").sort_index()
        aucs = np.array(
            [
                compute_fold_aucs(segment_df, segment_df, 10.0**exponent)
                for exponent in range(-4, 1)
            ]
        )
        assert_allclose(
            [actual.auc_mean, actual.auc_std],
            [aucs.mean(axis=1), aucs.std(axis=1)],
            atol=1e-6,
        )
        assert list(actual.index[actual.is_best]) == list(
            actual.auc_mean.dropna().nlargest(1).index
        )


@check
def segment_vs_global_auc(result, bank):
    assert sorted(result.segment) == sorted(set(bank.folds.segment))
    for segment, *actual in result.itertuples(index=False):
        segment_df = bank.folds[bank.folds.segment == segment]
        assert_allclose(
            actual,
            [
                len(segment_df),
                compute_fold_aucs(segment_df, segment_df).mean(),
                compute_fold_aucs(segment_df, bank.folds).mean(),
            ],
            atol=1e-6,
        )


@check
def out_of_time_backtest(result, bank):
    latest_date = bank.sql("SELECT max(transaction_date) FROM bank_transactions").iat[
        0, 0
    ]
    cutoff = f"TIMESTAMP '{latest_date}' - INTERVAL 182 DAYS"
    as_of_filters = {
        "bank_transactions": f"loaded_at <= {cutoff}",
        "campaign_responses": f"recorded_at <= {cutoff}",
    }
    snapshot = index_by_customer(
        run_reference_sql(bank.data_dir, "training_table", as_of_filters)
    )
    snapshot["later"] = bank.labels(f"sent_at > {cutoff} AND recorded_at > {cutoff}")
    groups = get_trainable_groups(snapshot, "segment")
    assert sorted(result.segment) == sorted(groups)
    for segment, *actual in result.itertuples(index=False):
        test = snapshot[snapshot.segment == segment].dropna(subset="later")
        auc = brute.auc(
            fit_and_predict(groups[segment], test).to_numpy(), test.later.to_numpy()
        )
        assert_allclose(
            actual, [len(groups[segment]), len(test), test.later.sum(), auc], atol=1e-6
        )


@check
def calibrated_scores(result, bank):
    scores = compute_group_scores(bank.customers, "segment")
    result = align_to_ids(result, scores.index)
    assert_allclose(result.propensity_score, scores, atol=1e-7)
    assert_allclose(
        result.response_probability,
        compute_group_scores(bank.customers, "segment", calibrated=True),
        atol=1e-7,
    )
    assert_array_equal(
        result.decile, brute.quantile_bins(result.propensity_score.to_numpy())
    )
    assert_array_equal(
        result.calibrated_decile,
        brute.quantile_bins(result.response_probability.to_numpy()),
    )


@check
def calibration_by_decile(result, bank):
    predictions = bank.folds.assign(chance=np.nan)
    for (segment, fold), test in bank.folds.groupby(["segment", "fold"]):
        train = bank.folds[(bank.folds.segment == segment) & (bank.folds.fold != fold)]
        predictions.loc[test.index, "chance"] = calibrate_to_base_rate(
            fit_and_predict(train, test), train.responded.mean()
        )
    predictions = predictions.dropna().assign(
        error=(predictions.chance - predictions.responded) ** 2
    )
    deciles = predictions.groupby(brute.quantile_bins(predictions.chance.to_numpy()))
    expected = pd.concat(
        [deciles.size(), deciles[["chance", "responded", "error"]].mean()], axis=1
    )
    assert_allclose(result.sort_values("decile"), expected.reset_index(), atol=1e-7)


@check
def next_best_offer(result, bank):
    offers = bank.sql(
        "SELECT DISTINCT offer FROM campaigns WHERE offer IS NOT NULL"
    ).offer
    labelled = {
        offer: bank.customers.assign(responded=bank.labels(f"offer = '{offer}'"))
        for offer in offers
    }
    probabilities = pd.DataFrame(
        {
            offer: compute_group_scores(rows, "segment", calibrated=True)
            for offer, rows in labelled.items()
        }
    )
    result, probabilities = (
        align_to_ids(result, probabilities.index),
        probabilities.sort_index(),
    )
    assert_array_equal(result.n_offers, probabilities.count(axis=1))
    assert_allclose(result.response_probability, probabilities.max(axis=1), atol=1e-7)
    assert_allclose(
        [probabilities.at[item] for item in result.offer.items()],
        probabilities.max(axis=1),
        atol=1e-7,
    )


@check
def cluster_and_profile(result, bank):
    values = to_feature_matrix(bank.recent)
    result = result.sort_values("cluster")
    assert list(result.cluster) == [0, 1, 2, 3] and result.n_customers.sum() == len(
        values
    )
    assert_allclose(
        np.average(to_feature_matrix(result), axis=0, weights=result.n_customers),
        values.mean(axis=0),
        atol=0.006,
    )
    labels = brute.pairwise_distances(
        brute.z_scores(values), brute.z_scores(to_feature_matrix(result), like=values)
    ).argmin(axis=1)
    assert_allclose(
        np.bincount(labels, minlength=4), result.n_customers, atol=0.03 * len(values)
    )


@check
def weekly_retrain_and_publish(result, bank):
    assert_scored_in_own_clusters(result, bank.recent, bank)


@check
def weekly_tasks_on_plain_table(result, bank):
    earliest = bank.sql("""SELECT
            customer_id,
            first(age ORDER BY transaction_date, age) FILTER (age IS NOT NULL) AS age,
            first(tenure_months ORDER BY transaction_date, tenure_months) FILTER (tenure_months IS NOT NULL) AS tenure
        FROM bank_transactions
        WHERE customer_id IS NOT NULL
            AND transaction_date > (SELECT max(transaction_date) - INTERVAL 12 MONTHS FROM bank_transactions)
        GROUP BY customer_id""").set_index("customer_id")
    customers = bank.recent.assign(age=earliest.age, tenure_months=earliest.tenure)
    aligned_df = align_to_ids(result, customers.index)
    assert_array_equal(
        aligned_df[["age", "tenure_months"]], customers[["age", "tenure_months"]]
    )
    assert_good_clustering(
        brute.z_scores(to_feature_matrix(customers)), aligned_df.cluster.to_numpy(), 4
    )
    assert_scored(
        result.dropna(subset="decile"), customers, aligned_df.cluster.to_numpy(), bank
    )


@check
def wide_segment_and_score(result, bank):
    customers = bank.customers[FEATURE_COLUMNS].join(
        get_complete_app_usage(bank), how="inner"
    )
    result = align_to_ids(result, customers.index)
    values = customers.to_numpy(float)
    assert_array_equal(
        result.took_card, bank.labels("offer = 'credit_card'").reindex(customers.index)
    )
    assert_good_clustering(brute.z_scores(values), result.cluster.to_numpy(), 4)
    top_spend_cluster = result[
        result.cluster == customers.monetary.groupby(result.cluster).mean().idxmax()
    ]
    assert set(top_spend_cluster.segment_name) == {"High Value"}
    expected = np.full(len(result), np.nan)
    for cluster, train in get_trainable_groups(
        result.assign(responded=result.took_card), "cluster"
    ).items():
        train_features = customers.loc[train.index].to_numpy(float)
        in_cluster = result.cluster == cluster
        expected[in_cluster] = brute.predict(
            train_features, train.responded.to_numpy(), values[in_cluster]
        )
    assert_allclose(result.propensity_score, expected, atol=1e-7)
    assert_array_equal(
        result.decile.dropna(),
        brute.quantile_bins(result.propensity_score.dropna().to_numpy()),
    )


@check
def product_uptake_scores(result, bank):
    latest_date = bank.sql("SELECT max(transaction_date) FROM bank_transactions").iat[
        0, 0
    ]
    as_of_filter = f"loaded_at <= TIMESTAMP '{latest_date}' - INTERVAL 182 DAYS"
    n_scores = 0
    snapshot = index_by_customer(
        run_reference_sql(
            bank.data_dir, "training_table", {"bank_transactions": as_of_filter}
        )
    )
    source_sql = "bank_transactions WHERE customer_id IS NOT NULL"
    usage = bank.sql(
        f"SELECT customer_id, product_type, {as_of_filter} AS early FROM {source_sql}"
    )
    for product in PRODUCTS:
        users = usage[usage.product_type == product]
        eligible_df = snapshot[~snapshot.index.isin(users.customer_id[users.early])]
        eligible_df = eligible_df.assign(
            responded=eligible_df.index.isin(users.customer_id).astype(int)
        )
        prospects = bank.customers[~bank.customers.index.isin(users.customer_id)]
        product_scores = result[result.product_type == product]
        assert_array_equal(
            product_scores.decile,
            brute.quantile_bins(product_scores.propensity_score.to_numpy()),
        )
        for segment, train in get_trainable_groups(eligible_df, "segment").items():
            expected = fit_and_predict(train, prospects[prospects.segment == segment])
            actual = align_to_ids(
                product_scores[product_scores.segment == segment], expected.index
            )
            assert (
                actual[["n_train", "n_adopters"]] == [len(train), train.responded.sum()]
            ).all(axis=None)
            assert_allclose(actual.propensity_score, expected, atol=1e-6)
            n_scores += len(expected)
    assert len(result) == n_scores > 0


@check
def model_promotion(result, bank):
    scores = {"saved": bank.per_customer("score_with_saved_models").propensity_score}
    scores["new"] = compute_group_scores(bank.customers, "segment")
    saved_segments = set(
        bank.sql(
            "SELECT segment FROM saved_models QUALIFY saved_on = max(saved_on) OVER ()"
        ).segment
    )
    assert sorted(result.segment) == sorted(
        (saved_segments | set(bank.folds.segment)) - {-1}
    )
    for row in result.itertuples():
        segment_df = bank.folds[bank.folds.segment == row.segment]
        aucs = [np.nan, np.nan]
        if len(segment_df):
            aucs[1] = compute_fold_aucs(segment_df, segment_df).mean()
        if len(segment_df) and row.segment in saved_segments:
            folds = segment_df.assign(score=scores["saved"]).groupby("fold")
            aucs[0] = np.mean(
                [
                    brute.auc(test.score.to_numpy(), test.responded.to_numpy())
                    for _, test in folds
                ]
            )
        assert_allclose([row.saved_auc, row.new_auc], aucs, atol=1e-6)
        assert row.chosen == (
            "new"
            if row.segment not in saved_segments or row.new_auc > row.saved_auc
            else "saved"
        )
        expected = scores[row.chosen][
            bank.customers.index[bank.customers.segment == row.segment]
        ]
        assert_allclose(
            [row.n_scored, row.mean_score], [len(expected), expected.mean()], atol=1e-7
        )


@check
def rescore_without_retraining(result, bank):
    cutoff = f"TIMESTAMP '{bank.sql('SELECT max(loaded_at) FROM bank_transactions').iat[0, 0]}' - INTERVAL 7 DAYS"
    as_of_filters = {"bank_transactions": f"loaded_at <= {cutoff}"}
    snapshot = index_by_customer(
        run_reference_sql(bank.data_dir, "extract_recent_features", as_of_filters)
    )
    snapshot = snapshot.dropna().join(bank.labels(f"recorded_at <= {cutoff}"))
    snapshot["cluster"], centres = bank.refined(snapshot)
    clusters = brute.pairwise_distances(
        brute.z_scores(
            to_feature_matrix(bank.recent), like=to_feature_matrix(snapshot)
        ),
        centres,
    ).argmin(axis=1)
    groups = get_trainable_groups(snapshot, "cluster")
    result = align_to_ids(result, bank.recent.index[np.isin(clusters, list(groups))])
    for cluster, train in groups.items():
        expected = fit_and_predict(train, bank.recent[clusters == cluster])
        assert_allclose(
            result.propensity_score[result.cluster == cluster], expected, atol=1e-7
        )


@check
def csv_segment_and_score(result, bank):
    assert_scored_in_own_clusters(
        result, bank.per_customer("features_from_csv").dropna(), bank
    )


@check
def density_segment_and_score(result, bank):
    assert_scored(result, bank.customers, bank.density[0], bank)


@check
def weekly_run_summary(result, bank):
    [(_, row)], all_customers = result.iterrows(), bank.per_customer(
        "extract_recent_features"
    )
    customers = bank.recent.assign(cluster=bank.refined(bank.recent)[0]).join(
        bank.labels()
    )
    scores = compute_group_scores(customers, "cluster")
    dates = bank.sql("SELECT transaction_date FROM bank_transactions").transaction_date
    assert row.to_dict() == {
        "as_of": dates.max(),
        "n_transactions": (dates > dates.max() - pd.DateOffset(months=12)).sum(),
        "n_customers": len(all_customers),
        "n_incomplete": len(all_customers) - len(customers),
        "n_clusters": customers.cluster.nunique(),
        "n_models": len(get_trainable_groups(customers, "cluster")),
        "n_scored": len(scores),
        "n_unscored": len(customers) - len(scores),
        "n_top_decile": (brute.quantile_bins(scores.to_numpy()) == 10).sum(),
    }
