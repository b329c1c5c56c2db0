"""Cluster separation metrics: silhouette scores (Rousseeuw, 1987) and the Davies-Bouldin index (1979).

Both use plain Euclidean distances, which MLlib's evaluator does not support.
Multiple clusterings of the same customers, identified by a ``scheme`` column, are evaluated in the same passes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.functions.columns import (
    array,
    array_elements,
    named_exprs,
    squared_distance,
    uniform,
)
from cohortwise.functions.frames import repartition_across_cores
from cohortwise.functions.vectors import (
    TILE_SIZE,
    split_by,
    squared_distances,
    squared_norms,
    to_list_array,
    to_matrix,
    to_vector,
    with_columns,
)
from cohortwise.operators.joins import join_lookup, fold_broadcast_batches
from cohortwise.operators.scaling import Scaler
from cohortwise.schemas import CUSTOMER_ID, NOISE
from cohortwise.storage import materialize

# Silhouettes are exact up to this many customers. Above that, their mean uses a sample of about this size.
SILHOUETTE_SAMPLE = 10_000
REFERENCE_SAMPLE_ERROR = 0.02

# A task holds one cluster's reference sample and about this many query points to compare against it.
VISITORS_PER_PANEL = 8_192

_KEYS = ["scheme", "cluster"]
_REFERENCE_SAMPLE_DRAW = uniform(CUSTOMER_ID, "'panel'")
_SAMPLE_DRAW = uniform(CUSTOMER_ID, "'silhouette'")

# Distances below this are treated as zero, to allow for floating-point error.
_DISTANCE_EPSILON = 1e-10

_BatchUpdate = Callable[[pa.RecordBatch, pa.Table], pa.RecordBatch]


@dataclass(frozen=True)
class Separation:
    """Clustered points excluding noise, and per-cluster statistics in ``shapes``: size, centroid and scatter."""

    members: DataFrame
    shapes: DataFrame
    width: int

    @classmethod
    def of_customers(
        cls, customers: DataFrame, scaler: Scaler, cluster: str = "cluster"
    ) -> "Separation":
        """Build from a single clustering stored in a column of ``customers``."""
        points = scaler.points(customers, "0 AS scheme", f"int({cluster}) AS cluster")
        return cls.of_points(points, len(scaler.features))

    @classmethod
    def of_points(cls, points: DataFrame, width: int) -> "Separation":
        """Build from rows of ``scheme``, ``cluster``, ``customer_id`` and ``point``, which are scanned several times."""
        members = points.filter(f"cluster != {NOISE}").select(
            *_KEYS, CUSTOMER_ID, "point"
        )
        agg_exprs = named_exprs(
            n_customers="count(*)",
            centroid=array(f"avg({value})" for value in array_elements("point", width)),
        )
        centroids = materialize(members.groupBy(*_KEYS).agg(*agg_exprs))
        cluster_stats = (
            join_lookup(members, centroids, _KEYS)
            .groupBy(*_KEYS)
            .agg(
                *agg_exprs,
                *named_exprs(scatter=f"avg({_centroid_distance_sql(width)})"),
            )
            .selectExpr(
                "*", "sum(n_customers) OVER (PARTITION BY scheme) AS n_clustered"
            )
        )
        return cls(members, materialize(cluster_stats), width)

    def overlaps(self) -> DataFrame:
        """Find each cluster's ``worst_cluster``: the one with the highest ratio of summed scatter to centroid distance."""
        initial_ratios = self.shapes.select(
            "*", *named_exprs(worst_cluster=str(NOISE), worst_ratio="-1D")
        )
        return self._against_shapes(initial_ratios, _update_max_davies_bouldin).select(
            *_KEYS,
            "n_customers",
            "scatter",
            *named_exprs(
                worst_cluster=f"nullif(worst_cluster, {NOISE})",
                worst_ratio="nullif(worst_ratio, -1D)",
            ),
        )

    def silhouettes(
        self, sample_size: int | None = None, error: float = REFERENCE_SAMPLE_ERROR
    ) -> DataFrame:
        """Compute ``silhouette`` and ``closest_cluster`` for every customer, or about ``sample_size`` per scheme.

        Results are exact up to ``SILHOUETTE_SAMPLE`` customers. Above that, the mean distance to a cluster is
        estimated from its *reference sample*: about ``1 / error**2`` members (all of a smaller cluster), plus any
        members selected by ``sample_size``. The mean distance to the centroid is known, so the reference sample
        only estimates how much farther the members are from the customer than from their centroid. That
        difference is at most the mean distance being estimated, so the relative standard error is at most
        ``error`` for any data, including outliers.

        Centroids and scatters are used to prune clusters that cannot be a customer's closest. The customer is then
        compared against the reference samples of the remaining candidates on the executors.
        """
        if error <= 0:
            raise ValueError("The error must be positive.")
        members = join_lookup(self.members, self.shapes, _KEYS)
        in_query_sample = f"{_SAMPLE_DRAW} * n_clustered < {sample_size or 0}"
        in_reference_sample = (
            f"{_REFERENCE_SAMPLE_DRAW} * n_customers < {math.ceil(error**-2)}"
        )
        reference_samples = members.filter(
            f"n_clustered <= {SILHOUETTE_SAMPLE} OR {in_query_sample} OR {in_reference_sample}"
        ).selectExpr(
            "scheme",
            "cluster AS host",
            "point",
            "n_customers",
            "scatter",
            f"{_centroid_distance_sql(self.width)} AS offset",
        )
        queries = (
            members.filter(in_query_sample) if sample_size else self.members
        ).select(
            *_KEYS,
            CUSTOMER_ID,
            "point",
            *named_exprs(
                limit="double('inf')", hosts="array(cluster)", floors="array(0D)"
            ),
        )
        candidates = materialize(
            self._against_shapes(queries, _update_candidate_clusters).drop(
                "limit", "floors"
            )
        )
        distances = _compute_candidate_distances(
            candidates.selectExpr("* EXCEPT (hosts)", "explode(hosts) AS host"),
            reference_samples,
        )
        customer_distances = distances.groupBy(*_KEYS, CUSTOMER_ID).agg(
            *named_exprs(
                own="max(distance) FILTER (WHERE host = cluster)",
                rival="min(struct(distance, host)) FILTER (WHERE host != cluster)",
            )
        )
        denominator = "greatest(own, rival.distance)"
        silhouette = f"""CASE
            WHEN rival IS NULL THEN NULL
            WHEN isnan(own) OR {denominator} < {_DISTANCE_EPSILON} THEN 0D
            ELSE (rival.distance - own) / {denominator} END"""
        return customer_distances.select(
            *_KEYS,
            CUSTOMER_ID,
            *named_exprs(closest_cluster="rival.host", silhouette=silhouette),
        )

    def mean_silhouettes(self) -> DataFrame:
        """Return ``n_customers``, ``n_clusters`` and the mean ``silhouette`` (null for a single cluster) per scheme."""
        return self._with_mean_silhouette(self.shapes)

    def summary(self) -> DataFrame:
        """Return ``mean_silhouettes`` plus each scheme's ``davies_bouldin`` index, the mean of its worst ratios."""
        return self._with_mean_silhouette(
            self.overlaps(), davies_bouldin="avg(worst_ratio)"
        )

    def _with_mean_silhouette(
        self, clusters: DataFrame, **extra_aggs: str
    ) -> DataFrame:
        combined = clusters.unionByName(
            self.silhouettes(SILHOUETTE_SAMPLE), allowMissingColumns=True
        )
        count_exprs = named_exprs(
            n_customers="sum(n_customers)", n_clusters="count(n_customers)"
        )
        return combined.groupBy("scheme").agg(
            *count_exprs, *named_exprs(silhouette="avg(silhouette)", **extra_aggs)
        )

    def _against_shapes(self, queries: DataFrame, update_fn: _BatchUpdate) -> DataFrame:
        """Fold all clusters of each row's scheme into its accumulator columns with ``update_fn(batch, cluster_stats)``."""
        schema = ", ".join(f"{name} {data_type}" for name, data_type in queries.dtypes)
        return fold_broadcast_batches(
            queries,
            self.shapes,
            _KEYS,
            lambda df, stats_batch: df.mapInArrow(
                partial(_apply_cluster_updates, update_fn, stats_batch), schema
            ),
        )


def cluster_quality(
    customers: DataFrame, scaler: Scaler, cluster: str = "cluster"
) -> DataFrame:
    """Return one row with ``n_clusters``, ``n_noise`` and both metrics (noise excluded, null below two clusters)."""
    noise_count = customers.selectExpr(f"count_if({cluster} = {NOISE}) AS n_noise")
    metrics = named_exprs(
        n_clusters="coalesce(max(n_clusters), 0)",
        n_noise="max(n_noise)",
        silhouette="max(silhouette)",
        davies_bouldin="max(davies_bouldin)",
    )
    summary = Separation.of_customers(customers, scaler, cluster).summary()
    return summary.unionByName(noise_count, allowMissingColumns=True).agg(*metrics)


def _centroid_distance_sql(width: int) -> str:
    return f"sqrt({squared_distance(array_elements('point', width), array_elements('centroid', width))})"


def _apply_cluster_updates(
    update_fn: _BatchUpdate, stats_batch: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    stats_by_scheme = split_by(stats_batch.sort_by("cluster"), "scheme")
    for batch in batches:
        for scheme, queries in split_by(batch, "scheme").items():
            cluster_stats = stats_by_scheme.get(scheme, ())
            for start in range(0, len(cluster_stats), TILE_SIZE):
                queries = update_fn(queries, cluster_stats[start : start + TILE_SIZE])
            yield queries


def _distances_to_centroids(points: pa.Array, cluster_stats: pa.Table) -> np.ndarray:
    """Return the point-by-centroid distance matrix. Subtracts directly so that identical points are exactly 0 apart."""
    points = to_matrix(points)
    return np.sqrt(
        [
            squared_norms(points - centroid)
            for centroid in to_matrix(cluster_stats["centroid"])
        ]
    ).T


def _update_max_davies_bouldin(
    clusters: pa.RecordBatch, cluster_stats: pa.Table
) -> pa.RecordBatch:
    """Keep the highest Davies-Bouldin ratio; ties go to the lowest cluster ID, and identical centroids give 0."""
    distances = _distances_to_centroids(clusters["centroid"], cluster_stats)
    cluster_ids = to_vector(cluster_stats["cluster"])
    scatter_sums = to_vector(clusters["scatter"])[:, None] + to_vector(
        cluster_stats["scatter"]
    )
    ratios = scatter_sums / np.where(distances > _DISTANCE_EPSILON, distances, np.inf)
    ratios[to_vector(clusters["cluster"])[:, None] == cluster_ids] = -np.inf
    max_ratio = ratios.max(axis=1)
    candidate_id = cluster_ids[ratios.argmax(axis=1)]
    worst_ratio = to_vector(clusters["worst_ratio"])
    worst_id = to_vector(clusters["worst_cluster"])
    is_worse = (max_ratio > worst_ratio) | (
        (max_ratio == worst_ratio) & (candidate_id < worst_id)
    )
    return with_columns(
        clusters,
        worst_cluster=np.where(is_worse, candidate_id, worst_id),
        worst_ratio=max_ratio.clip(worst_ratio),
    )


def _update_candidate_clusters(
    customers: pa.RecordBatch, cluster_stats: pa.Table
) -> pa.RecordBatch:
    """Update ``hosts`` to hold the customer's own cluster and the remaining candidates for the closest other one.

    The mean distance to a cluster is at least the distance to its centroid (stored in ``floors``) and at most that
    plus its scatter. ``limit`` is the running minimum of these upper bounds.
    """
    lower_bounds = _distances_to_centroids(customers["point"], cluster_stats)
    cluster_ids = to_vector(cluster_stats["cluster"])
    is_other = to_vector(customers["cluster"])[:, None] != cluster_ids
    upper_bounds = (
        lower_bounds + to_vector(cluster_stats["scatter"]) + _DISTANCE_EPSILON
    ).min(axis=1, where=is_other, initial=np.inf)
    limit = np.minimum(to_vector(customers["limit"]), upper_bounds)
    new_rows, new_cols = np.nonzero(is_other & (lower_bounds <= limit[:, None]))
    rows = np.concatenate(
        [to_vector(customers["hosts"].value_parent_indices()), new_rows]
    )
    candidate_ids = np.concatenate(
        [to_vector(customers["hosts"].flatten()), cluster_ids[new_cols]]
    )
    lower_bounds = np.concatenate(
        [to_vector(customers["floors"].flatten()), lower_bounds[new_rows, new_cols]]
    )
    valid_indices = np.flatnonzero(lower_bounds <= limit[rows])
    valid_indices, counts = valid_indices[
        np.argsort(rows[valid_indices], kind="stable")
    ], np.bincount(rows[valid_indices])
    return with_columns(
        customers,
        limit=limit,
        hosts=to_list_array(candidate_ids[valid_indices], counts),
        floors=to_list_array(lower_bounds[valid_indices], counts),
    )


def _compute_candidate_distances(
    candidates: DataFrame, reference_samples: DataFrame
) -> DataFrame:
    """Compute each customer's mean ``distance`` to each candidate ``host`` cluster. Hot keys are salted to limit skew."""
    keys = ["scheme", "host"]
    salt_counts = materialize(
        candidates.groupBy(*keys).agg(
            *named_exprs(n_copies=f"int(ceil(count(*) / {VISITORS_PER_PANEL}))")
        )
    )
    queries = join_lookup(candidates, salt_counts, keys).select(
        *candidates.columns, *named_exprs(copy="pmod(hash(customer_id), n_copies)")
    )
    references = join_lookup(reference_samples, salt_counts, keys).select(
        *reference_samples.columns,
        *named_exprs(copy="explode(sequence(0, n_copies - 1))"),
    )
    # Both sides derive from the same DataFrame, so re-alias their columns to avoid ambiguity in the cogroup.
    queries, references = (
        repartition_across_cores(df.toDF(*df.columns), *keys, "copy").groupBy(
            *keys, "copy"
        )
        for df in (queries, references)
    )
    return queries.cogroup(references).applyInArrow(
        _mean_distances_to_sample,
        f"{candidates.drop('point').schema.toDDL()}, distance DOUBLE",
    )


def _mean_distances_to_sample(
    customers: pa.Table, reference_sample: pa.Table
) -> pa.Table:
    """Compute each customer's mean distance to the other members of the sampled cluster; NaN if there are none."""
    points = to_matrix(customers["point"])
    ref_points = to_matrix(reference_sample["point"])
    cluster, size, scatter = (
        reference_sample[name][0].as_py() for name in ("host", "n_customers", "scatter")
    )
    means = np.zeros(len(points))
    for start in range(0, len(points), TILE_SIZE):
        for ref_start in range(0, len(ref_points), TILE_SIZE):
            squared = squared_distances(
                points[start : start + TILE_SIZE],
                ref_points[ref_start : ref_start + TILE_SIZE],
            )
            means[start : start + TILE_SIZE] += np.sqrt(
                np.abs(squared, out=squared), out=squared
            ).sum(axis=1) / len(ref_points)
    if len(ref_points) < size:
        means = (means - to_vector(reference_sample["offset"]).mean() + scatter).clip(
            min=0
        )
    self_exclusion_factor = size / (size - 1) if size > 1 else np.nan
    distance = np.where(
        to_vector(customers["cluster"]) == cluster, means * self_exclusion_factor, means
    )
    return with_columns(customers.drop_columns(["point", "copy"]), distance=distance)
