"""Common entry point for clustering customers, and functions for comparing clusterings."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from cohortwise.functions.columns import named_exprs, string
from cohortwise.functions.frames import create_small_df
from cohortwise.functions.threads import run_concurrently
from cohortwise.operators.dbscan import MIN_POINTS, RADIUS, dbscan
from cohortwise.operators.kmeans import (
    N_CLUSTERS,
    SEED,
    Centres,
    KMeansModel,
    fit_kmeans,
    fit_kmeans_sweep,
    label_points,
    refine_centres,
)
from cohortwise.operators.quality import Separation, cluster_quality
from cohortwise.operators.scaling import Scaler
from cohortwise.schemas import CUSTOMER_ID, NOISE
from cohortwise.storage import materialize

log = logging.getLogger(__name__)

METHODS = ("kmeans", "dbscan")


@dataclass(frozen=True)
class Clustering:
    """A clustering result: customers with a ``cluster`` column, the fitted scaler and, for K-Means, the model."""

    customers: DataFrame
    scaler: Scaler
    model: KMeansModel | None = None

    def quality(self) -> DataFrame:
        """Return one row with ``n_clusters``, ``n_noise``, ``silhouette`` and ``davies_bouldin``."""
        return cluster_quality(self.customers, self.scaler)


def cluster_customers(
    customers: DataFrame,
    n_clusters: int = N_CLUSTERS,
    method: str = "kmeans",
    *,
    features: Sequence[str] | None = None,
    start_centres: DataFrame | None = None,
    seed: int = SEED,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
) -> Clustering:
    """Standardise the features (by default, every column except the id) and cluster the customers.

    ``"kmeans"`` fits ``n_clusters`` clusters, or refines ``start_centres`` if provided. ``"dbscan"`` ignores
    both, infers the number of clusters from the data, and labels outliers as ``NOISE``. Missing feature
    values raise an error, so filter out those customers first.
    """
    if method not in METHODS:
        raise ValueError(
            f"Unknown clustering method {method!r}; choose one of {', '.join(METHODS)}."
        )
    customers = materialize(customers)
    scaler = Scaler.fit(customers, features)
    if method == "dbscan":
        labels = log_dbscan_summary(dbscan(customers, scaler, radius, min_points))
        return Clustering(
            materialize(customers.join(labels.drop("is_core"), CUSTOMER_ID)), scaler
        )
    if start_centres is None:
        model = fit_kmeans(customers, scaler, n_clusters, seed=seed)
    else:
        model = refine_centres(customers, Centres.given(scaler, start_centres))
    return Clustering(model.centres.assign(customers), scaler, model)


def log_dbscan_summary(labels: DataFrame) -> DataFrame:
    """Log the number of clusters and noise points found by ``dbscan``, and return the materialized labels."""
    labels = materialize(labels)
    counts = labels.selectExpr(
        f"coalesce(max(cluster), {NOISE}) + 1", f"count_if(cluster = {NOISE})"
    ).first()
    log.info("DBSCAN found %d clusters and %d noise points", *counts)
    return labels


def compare_methods(customers: DataFrame, **options) -> DataFrame:
    """Compute quality metrics for each ``method`` on the same data, passing ``options`` to ``cluster_customers``."""
    customers = materialize(customers)

    def evaluate_method(method: str) -> DataFrame:
        quality = cluster_customers(customers, method=method, **options).quality()
        return quality.selectExpr(f"{string(method)} AS method", "*")

    results = run_concurrently(
        customers.sparkSession,
        *(partial(evaluate_method, method) for method in METHODS),
    )
    return reduce(DataFrame.unionByName, results)


def sweep_cluster_counts(
    customers: DataFrame, scaler: Scaler, cluster_counts: Sequence[int]
) -> DataFrame:
    """Return K-Means centres, cluster sizes and quality metrics for each ``k`` that yields exactly ``k`` clusters."""
    models = fit_kmeans_sweep(customers, scaler, cluster_counts)
    partitions = [
        model.partition
        for k, model in models.items()
        if len(model.partition.sizes) == k
    ]
    rows = [
        (
            scheme,
            len(partition.sizes),
            cluster,
            centre.tolist(),
            int(size),
            partition.inertia_at_centres,
        )
        for scheme, partition in enumerate(partitions)
        for cluster, (centre, size) in enumerate(
            zip(partition.centres, partition.sizes)
        )
    ]
    schema = "scheme INT, k INT, cluster INT, centre ARRAY<DOUBLE>, n_customers BIGINT, inertia DOUBLE"
    labelled = label_points(
        scaler.points(customers), [partition.centres for partition in partitions]
    )
    quality = Separation.of_points(labelled, len(scaler.features)).summary()
    return (
        create_small_df(customers.sparkSession, rows, schema)
        .join(quality.select("scheme", "davies_bouldin", "silhouette"), "scheme")
        .drop("scheme")
    )


def cluster_agreement(customers: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Cross-tabulate two clusterings, adding the adjusted Rand index (Hubert and Arabie, 1985) to every row."""
    marginals = named_exprs(
        in_first=f"sum(n) OVER (PARTITION BY {col_a})",
        in_second=f"sum(n) OVER (PARTITION BY {col_b})",
    )
    crosstab = materialize(
        customers.groupBy(col_a, col_b)
        .agg(*named_exprs(n="count(*)"))
        .select("*", *marginals)
    )
    pair_counts = crosstab.agg(
        *named_exprs(
            in_all="double(sum(n)) * (sum(n) - 1) / 2",
            in_both="sum(double(n) * (n - 1)) / 2",
            in_first="sum(double(n) * (in_first - 1)) / 2",
            in_second="sum(double(n) * (in_second - 1)) / 2",
        )
    )
    expected_index = "in_first * try_divide(in_second, in_all)"
    max_index = "(in_first + in_second) / 2"
    ari = pair_counts.selectExpr(
        f"coalesce(try_divide(in_both - {expected_index}, {max_index} - {expected_index}), 1D)"
    )
    shares = {f"share_of_{col_a}": "n / in_first", f"share_of_{col_b}": "n / in_second"}
    return crosstab.select(
        col_a,
        col_b,
        *named_exprs(n_customers="n", **shares),
        ari.scalar().alias("adjusted_rand"),
    )


def cluster_migration(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Count customers per ``cluster`` transition. A customer missing from a snapshot counts as ``NOISE`` there."""
    before = previous.selectExpr(CUSTOMER_ID, "cluster AS from_cluster")
    after = current.selectExpr(CUSTOMER_ID, "cluster AS to_cluster")
    return (
        before.join(after, CUSTOMER_ID, "full")
        .fillna(NOISE, ["from_cluster", "to_cluster"])
        .groupBy("from_cluster", "to_cluster")
        .agg(*named_exprs(n_customers="count(*)"))
        .selectExpr(
            "*",
            "n_customers / sum(n_customers) OVER (PARTITION BY from_cluster) AS share",
        )
    )
