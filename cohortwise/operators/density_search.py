"""Task-local DBSCAN steps, run on one region's reference points and the query points routed to it."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortwise.functions.box_tree import BoxTree, BoxPredicate
from cohortwise.functions.vectors import (
    squared_distances,
    to_list_array,
    to_matrix,
    to_vector,
    with_columns,
)
from cohortwise.operators.components import union_sets
from cohortwise.schemas import CUSTOMER_ID

# Sentinel in ``pieces`` for a radius at which the point is not core. It is greater than any local cluster id.
NO_LOCAL_CLUSTER = (1 << 63) - 1

# Keeps a distance that equals the radius inside it despite floating-point error.
_TOLERANCE_FACTOR = 1 + 1e-10


@dataclass(frozen=True)
class DensitySearch:
    """Neighbour search at several ascending ``radii`` at once. A *layer* is an index into ``radii``.

    A point's ``n_near`` (neighbour counts) and ``pieces`` (local cluster ids) have one element per layer. The point
    is core in layer ``first_core`` and all later ones.
    """

    radii: tuple[float, ...]
    min_points: int
    slack: float

    @property
    def reaches(self) -> np.ndarray:
        """The search radius per layer, within which every neighbour must be found."""
        return np.array(self.radii) * _TOLERANCE_FACTOR * (1 - self.slack)

    @property
    def sparse_reaches(self) -> np.ndarray:
        """The search radius of a point's last non-core layer, indexed by ``first_core``; 0 if there is none."""
        return np.append(0.0, self.reaches)

    @property
    def _limits(self) -> np.ndarray:
        """The maximum squared distance per layer at which a point may count as a neighbour."""
        return (np.array(self.radii) * _TOLERANCE_FACTOR * (1 + self.slack)) ** 2

    def count_at_home(self, region: pa.Table) -> pa.Table:
        """Count neighbours within the region, adding ``seat`` (the row index), ``n_near`` and ``first_core``."""
        points = to_matrix(region["point"])
        counts = self._count(
            points, points, np.zeros((len(region), len(self.radii)), np.int32)
        )
        row_indices = np.arange(len(region))
        return with_columns(
            region,
            seat=row_indices,
            first_core=self._first_core(counts),
            n_near=_to_layer_lists(counts),
        )

    def count_abroad(self, queries: pa.Table, references: pa.Table) -> pa.Table:
        """Count each query point's additional neighbours in this region, keyed by its own ``region`` and ``seat``."""
        local_counts = to_matrix(queries["n_near"])
        remote_counts = (
            self._count(
                to_matrix(queries["point"]),
                to_matrix(references["point"]),
                local_counts.copy(),
            )
            - local_counts
        )
        return with_columns(
            queries.select(["region", "seat"]), n_near=_to_layer_lists(remote_counts)
        ).filter(remote_counts.any(axis=1))

    def form_pieces(self, region: pa.Table, remote_counts: pa.Table) -> pa.Table:
        """Sum the local and remote counts, and group the region's connected core points into local clusters.

        Each layer starts from the previous layer's local clusters. Every new edge has an endpoint outside the largest
        of these, so the points of the largest need not be queried again.

        A local cluster's id encodes its region, layer and first point, minus a large multiple of the logarithm of its
        size. Points are only routed to lower ids, so those of the largest cluster are not sent to other regions.
        """
        region = region.sort_by("seat")
        points = to_matrix(region["point"])
        counts = to_matrix(region["n_near"]).copy()
        if len(remote_counts):
            counts[to_vector(remote_counts["seat"])] += to_matrix(
                remote_counts["n_near"]
            )
        first_core = self._first_core(counts)
        roots = np.arange(len(region))
        cluster_ids = np.full(counts.shape, NO_LOCAL_CLUSTER)
        for layer in range(first_core.min(), len(self.radii)):
            core_idx = np.flatnonzero(first_core <= layer)
            query_idx = core_idx[
                roots[core_idx] != np.bincount(roots[core_idx]).argmax()
            ]
            self._connect(
                layer, roots, points[query_idx], query_idx, points[core_idx], core_idx
            )
            size_class = np.log2(np.bincount(roots)[roots[core_idx]]).astype(int)
            base_id = (region["region"][0].as_py() << 32) + layer * len(region)
            cluster_ids[core_idx, layer] = (
                base_id + roots[core_idx] - (size_class << 56)
            )
        return with_columns(
            region,
            first_core=first_core,
            n_near=_to_layer_lists(counts),
            pieces=_to_layer_lists(cluster_ids),
        )

    def link_pieces(self, queries: pa.Table, references: pa.Table) -> pa.Table:
        """Return edges ``(a, b)`` connecting the queries' local clusters to adjacent lower ids, at most one per id."""
        query_points = to_matrix(queries["point"])
        ref_points = to_matrix(references["point"])
        all_ids = np.vstack(
            [to_matrix(queries["pieces"]), to_matrix(references["pieces"])]
        )
        cluster_ids = np.unique(all_ids)
        roots = np.arange(len(cluster_ids))
        for layer, nodes in enumerate(np.searchsorted(cluster_ids, all_ids).T):
            query_nodes, ref_nodes = np.split(nodes, [len(queries)])
            is_active = (cluster_ids[query_nodes] != NO_LOCAL_CLUSTER) & (
                query_nodes > ref_nodes.min()
            )
            is_core = cluster_ids[ref_nodes] != NO_LOCAL_CLUSTER
            self._connect(
                layer,
                roots,
                query_points[is_active],
                query_nodes[is_active],
                ref_points[is_core],
                ref_nodes[is_core],
            )
        return pa.table({"a": cluster_ids, "b": cluster_ids[roots]}).filter(
            cluster_ids != cluster_ids[roots]
        )

    def touched_pieces(self, queries: pa.Table, references: pa.Table) -> pa.Table:
        """Return one row per query point and adjacent local cluster in this region, for each of its non-core layers."""
        query_points = to_matrix(queries["point"])
        ref_points = to_matrix(references["point"])
        first_core = to_vector(queries["first_core"])
        ref_clusters = to_matrix(references["pieces"])
        cluster_ids, first_idx, inverse = np.unique(
            ref_clusters, return_index=True, return_inverse=True
        )
        thresholds = self._limits
        encoded_pairs = [np.empty(0, int)]
        for layer, radius in enumerate(self.reaches):
            # A query point's last non-core layer includes its core neighbours from all earlier layers.
            active_idx = np.flatnonzero(first_core == layer + 1)
            core_idx = np.flatnonzero(ref_clusters[:, layer] != NO_LOCAL_CLUSTER)
            for ref_idx, query_idx, sq_dists in _tiles(
                query_points[active_idx],
                ref_points[core_idx],
                np.full(len(active_idx), radius),
            ):
                matches = np.flatnonzero(sq_dists <= thresholds[layer])
                query_rows = active_idx[query_idx[matches // len(ref_idx)]]
                ref_rows = core_idx[ref_idx[matches % len(ref_idx)]]
                adjacent = sq_dists.ravel()[matches, None] <= thresholds[: layer + 1]
                adjacent &= ref_clusters[ref_rows, : layer + 1] != NO_LOCAL_CLUSTER
                encoded_pairs.append(
                    np.unique(
                        (
                            query_rows[:, None] * len(cluster_ids)
                            + inverse[ref_rows, : layer + 1]
                        )[adjacent]
                    )
                )
        query_rows, cluster_idx = np.divmod(
            np.unique(np.concatenate(encoded_pairs)), len(cluster_ids)
        )
        matched = queries.select([CUSTOMER_ID, "first_core"]).take(query_rows)
        return with_columns(
            matched,
            layer=(first_idx[cluster_idx] % len(thresholds)).astype(np.int32),
            piece=cluster_ids[cluster_idx],
        )

    def _first_core(self, counts: np.ndarray) -> np.ndarray:
        return (counts < self.min_points).sum(axis=1, dtype=np.int32)

    def _count(
        self, query_points: np.ndarray, ref_points: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Add neighbours to ``counts``, capped at ``min_points``, searching only up to a point's last non-core layer."""
        first_core = self._first_core(counts)
        thresholds = self._limits
        non_core_radii = self.sparse_reaches
        search_radii = non_core_radii[first_core]
        for _, query_idx, sq_dists in _tiles(query_points, ref_points, search_radii):
            min_sq_dists = sq_dists.min(axis=1)
            for layer, threshold in enumerate(thresholds):
                if len(
                    rows := np.flatnonzero(
                        (min_sq_dists <= threshold) & (first_core[query_idx] > layer)
                    )
                ):
                    non_core_idx = query_idx[rows]
                    adjacent = (
                        sq_dists if len(rows) == len(query_idx) else sq_dists[rows]
                    ) <= threshold
                    counts[non_core_idx, layer] += adjacent.sum(axis=1, dtype=np.int16)
                    first_core[
                        non_core_idx[counts[non_core_idx, layer] >= self.min_points]
                    ] = layer
            search_radii[query_idx] = non_core_radii[first_core[query_idx]]
        counts[np.arange(len(thresholds)) >= first_core[:, None]] = self.min_points
        return counts

    def _connect(
        self,
        layer: int,
        roots: np.ndarray,
        query_points: np.ndarray,
        query_nodes: np.ndarray,
        ref_points: np.ndarray,
        ref_nodes: np.ndarray,
    ) -> None:
        """Union the sets of neighbouring points. ``query_nodes`` and ``ref_nodes`` are their indices in ``roots``."""

        def is_unconnected(ref_idx: np.ndarray, query_idx: np.ndarray) -> np.ndarray:
            ref_roots = roots[ref_nodes[ref_idx]]
            return (roots[query_nodes[query_idx]] != ref_roots[0]) | (
                ref_roots != ref_roots[0]
            ).any()

        search_radii = np.full(len(query_points), self.reaches[layer])
        threshold = self._limits[layer]
        for ref_idx, query_idx, sq_dists in _tiles(
            query_points, ref_points, search_radii, is_unconnected
        ):
            left = query_nodes[query_idx]
            right = ref_nodes[ref_idx]
            adjacent = sq_dists <= threshold
            while len(matched_rows := np.flatnonzero(adjacent.any(axis=1))):
                left = left[matched_rows]
                adjacent = adjacent[matched_rows]
                union_sets(roots, left, right[adjacent.argmax(axis=1)])
                adjacent &= roots[left][:, None] != roots[right]


def _tiles(
    query_points: np.ndarray,
    ref_points: np.ndarray,
    search_radii: np.ndarray,
    predicate: BoxPredicate | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per tile, the indices of its reference points and nearby query points, and their squared distances."""
    if len(query_points):
        for ref_idx, query_idx in BoxTree(ref_points).near(
            query_points, search_radii, predicate
        ):
            yield ref_idx, query_idx, squared_distances(
                query_points[query_idx], ref_points[ref_idx]
            )


def _to_layer_lists(values: np.ndarray) -> pa.ListArray:
    return to_list_array(values.ravel(), np.full(len(values), values.shape[1]))
