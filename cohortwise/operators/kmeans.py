"""K-Means clustering of customers, from random initialisations or from user-supplied centres.

MLlib's ``KMeans`` supports neither initial centres nor multiple initialisations. Here all initialisations, and
all values of k in a sweep, share the same passes over the data.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from cohortwise.functions.columns import array, named_exprs
from cohortwise.functions.frames import require_columns
from cohortwise.functions.vectors import squared_norms, to_list_array, to_matrix
from cohortwise.operators.lloyd import Partition, cached_points, lloyd, nearest_centre
from cohortwise.operators.passes import Blocks
from cohortwise.operators.scaling import Scaler
from cohortwise.operators.seeding import build_micro_clusters
from cohortwise.schemas import CUSTOMER_ID

log = logging.getLogger(__name__)

# Defaults: four clusters, the best of ten initialisations with at most 300 iterations each, and seed 42.
N_CLUSTERS = 4
N_STARTS = 10
MAX_ITERATIONS = 300
SEED = 42
CONVERGENCE_FRACTION = 0.002

# Points closer than this are treated as duplicates when deciding whether another cluster can be formed.
_SAME_POINT_TOLERANCE = 1e-5

_ASSIGNMENT_SCHEMA = (
    "cluster INT, distance DOUBLE, next_cluster INT, next_distance DOUBLE"
)


@dataclass(frozen=True)
class Centres:
    """Cluster centres as z-scores, one per row, with the scaler that maps customers to the same space."""

    scaler: Scaler
    points: np.ndarray

    @classmethod
    def given(
        cls, scaler: Scaler, table: DataFrame, order: str = "centre_id"
    ) -> "Centres":
        """Build centres from a table of unscaled features, sorted by the ``order`` column and numbered from 0."""
        require_columns(table, [order, *scaler.features])
        rows = table.selectExpr(order, array(scaler.z_scores())).collect()
        if not rows:
            raise ValueError("At least one centre must be given.")
        return cls(scaler, np.array([point for _, point in sorted(rows)]))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the ``cluster`` of the nearest centre, breaking ties by lowest cluster id."""
        return customers.withColumn("cluster", self.placement()["cluster"])

    def nearest_two(self, customers: DataFrame) -> DataFrame:
        """Return each customer's nearest and second-nearest cluster, with the distances to their centres."""
        return customers.select(CUSTOMER_ID, self.placement().alias("placed")).select(
            CUSTOMER_ID, "placed.*"
        )

    def placement(self, reference_points: np.ndarray | None = None) -> Column:
        """Return the ``nearest_two`` fields as a struct; they are null if there are no centres or a feature is missing.

        If ``reference_points`` is set (one per cluster), distances are measured to those instead of the centres.
        """
        centres = self.points

        def assign_clusters(points: pa.Array) -> pa.Array:
            return _compute_assignments(
                centres,
                centres if reference_points is None else reference_points,
                to_matrix(points),
            )

        return arrow_udf(assign_clusters, _ASSIGNMENT_SCHEMA)(
            expr(array(self.scaler.z_scores()))
        )


@dataclass(frozen=True)
class KMeansModel:
    """A fitted K-Means model: its scaler and a ``Partition`` with centres, sizes, inertia and iteration count."""

    scaler: Scaler
    partition: Partition

    @property
    def centres(self) -> Centres:
        """The centres used for cluster assignment."""
        return Centres(self.scaler, self.partition.centres)

    def members(self, customers: DataFrame) -> DataFrame:
        """Return each customer's ``cluster`` and ``distance`` to the cluster mean."""
        assignments = customers.select(
            CUSTOMER_ID, self.centres.placement(self.partition.means).alias("placed")
        )
        return assignments.select(CUSTOMER_ID, "placed.cluster", "placed.distance")


def fit_kmeans(
    customers: DataFrame,
    scaler: Scaler,
    n_clusters: int = N_CLUSTERS,
    n_starts: int = N_STARTS,
    max_moves: int = MAX_ITERATIONS,
    seed: int = SEED,
    settled_share: float = CONVERGENCE_FRACTION,
) -> KMeansModel:
    """Fit K-Means and return the run with the lowest inertia, with clusters ordered by minimum customer id.

    Every run is initialised and fitted on the full dataset. It stops after ``max_moves`` iterations, or once an
    iteration reassigns at most ``settled_share`` of the customers; 0 requires full convergence.

    No cluster is empty. There are fewer than ``n_clusters`` only if there are fewer distinct points.
    """
    return fit_kmeans_sweep(
        customers, scaler, [n_clusters], n_starts, max_moves, seed, settled_share
    )[n_clusters]


def fit_kmeans_sweep(
    customers: DataFrame,
    scaler: Scaler,
    cluster_counts: Sequence[int],
    n_starts: int = N_STARTS,
    max_moves: int = MAX_ITERATIONS,
    seed: int = SEED,
    settled_share: float = CONVERGENCE_FRACTION,
) -> dict[int, KMeansModel]:
    """Fit one model per cluster count as in ``fit_kmeans``, sharing passes until the slowest run finishes."""
    if min(cluster_counts) < 1 or n_starts < 1:
        raise ValueError("The numbers of clusters and of starts must be positive.")
    if not scaler.n_customers:
        return {
            k: KMeansModel(scaler, Partition.empty(np.empty(scaler.shape)))
            for k in cluster_counts
        }
    fit = partial(lloyd, max_moves=max_moves, settled_share=settled_share)
    with cached_points(customers, scaler) as blocks:
        [micro_clusters] = build_micro_clusters(
            blocks, scaler.shape, max(cluster_counts), seed
        )
        starts = product(cluster_counts, range(n_starts))
        results = blocks.run(
            [
                fit(
                    micro_clusters.start(
                        k, max_moves, np.random.default_rng([seed, k, n])
                    )
                )
                for k, n in starts
            ]
        )
        best_runs = (
            min(runs, key=lambda partition: partition.inertia)
            for runs in batched(results, n_starts)
        )
        reseeded = [
            _reseed_empty_clusters(run, k, customers, scaler, blocks, fit)
            for k, run in zip(cluster_counts, best_runs)
        ]
    for k, partition in zip(cluster_counts, reseeded):
        log.info(
            "K-Means with k=%d: inertia %.6g after %d moves",
            k,
            partition.inertia,
            partition.moves,
        )
    relabelled = _relabel_by_min_customer_id(scaler.points(customers), reseeded)
    return {
        k: KMeansModel(scaler, partition)
        for k, partition in zip(cluster_counts, relabelled)
    }


def refine_centres(
    customers: DataFrame, start: Centres, max_moves: int = MAX_ITERATIONS
) -> KMeansModel:
    """Run K-Means to convergence from the given centres. The fit is deterministic and preserves cluster ids."""
    if not start.scaler.n_customers:
        return KMeansModel(start.scaler, Partition.empty(start.points))
    with cached_points(customers, start.scaler) as blocks:
        [partition] = blocks.run([lloyd(start.points, max_moves)])
    log.info(
        "K-Means from given centres: inertia %.6g after %d moves",
        partition.inertia,
        partition.moves,
    )
    return KMeansModel(start.scaler, partition)


def label_points(points: DataFrame, centre_sets: Sequence[np.ndarray]) -> DataFrame:
    """Return one row per point and centre set, with the set's index as ``scheme`` and the assigned ``cluster``."""
    schema = f"{points.schema.toDDL()}, clusters ARRAY<INT>"
    labelled = points.mapInArrow(partial(_label_batches, list(centre_sets)), schema)
    return labelled.selectExpr(
        "* EXCEPT (clusters)", "posexplode(clusters) AS (scheme, cluster)"
    )


def _reseed_empty_clusters(
    partition: Partition,
    k: int,
    customers: DataFrame,
    scaler: Scaler,
    blocks: Blocks,
    fit: Callable,
) -> Partition:
    """Reseed each empty or missing cluster at the customer farthest from its nearest cluster mean, then refit."""
    while len((partition := partition.take(np.flatnonzero(partition.sizes))).sizes) < k:
        distances = customers.withColumn(
            "gap_", Centres(scaler, partition.means).placement()["distance"]
        )
        distance, point = distances.selectExpr(
            f"max(struct(gap_, {array(scaler.z_scores())}))"
        ).first()[0]
        if distance < _SAME_POINT_TOLERANCE:
            break
        [partition] = blocks.run([fit(np.vstack([partition.means, point]))])
    return partition


def _relabel_by_min_customer_id(
    points: DataFrame, partitions: Sequence[Partition]
) -> list[Partition]:
    labelled = label_points(points, [partition.centres for partition in partitions])
    min_ids = (
        labelled.groupBy("scheme", "cluster")
        .agg(*named_exprs(first="min(customer_id)"))
        .collect()
    )
    min_ids.sort(key=lambda row: row.first)
    return [
        partition.take([row.cluster for row in min_ids if row.scheme == scheme])
        for scheme, partition in enumerate(partitions)
    ]


def _label_batches(
    centre_sets: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = to_matrix(batch["point"]).T
        clusters = np.array(
            [nearest_centre(centres, points) for centres in centre_sets], np.int32
        )
        yield batch.append_column(
            "clusters",
            to_list_array(clusters.T.ravel(), np.full(len(batch), len(centre_sets))),
        )


def _compute_assignments(
    centres: np.ndarray, reference_points: np.ndarray, points: np.ndarray
) -> pa.Array:
    fields, clusters = [], None
    for rank in range(2):
        if rank < len(centres):
            clusters = nearest_centre(centres, points.T, other_than=clusters)
            fields += [
                clusters,
                np.sqrt(squared_norms(points - reference_points[clusters])),
            ]
        else:
            fields += [
                pa.nulls(len(points), pa.int32()),
                pa.nulls(len(points), pa.float64()),
            ]
    names = ["cluster", "distance", "next_cluster", "next_distance"]
    return pa.StructArray.from_arrays(
        fields, names, mask=pa.array(~np.isfinite(points).all(axis=1))
    )
