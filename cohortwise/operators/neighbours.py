"""Nearest-neighbour search in standardised feature space.

Each query point first searches its own region. The k-th distance found there is an upper bound, so only
regions within that bound are searched next. With ``slack``, the search is approximate and prunes regions that
could improve the bound by less than that fraction: each returned distance is at most ``1 + slack`` times
the exact distance at the same rank.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortwise.functions.box_tree import BoxTree
from cohortwise.functions.columns import double, named_exprs
from cohortwise.functions.vectors import (
    squared_distances,
    squared_norms,
    to_list_array,
    to_matrix,
    to_vector,
    with_columns,
)
from cohortwise.operators.regions import Regions
from cohortwise.operators.scaling import Scaler
from cohortwise.schemas import CUSTOMER_ID
from cohortwise.storage import materialize

# Even with zero slack, prune regions of duplicate points that lie exactly at the current bound.
_MIN_SLACK = 1e-12


def core_distances(
    customers: DataFrame, scaler: Scaler, k: int, slack: float = 0.0
) -> DataFrame:
    """Return each customer's distance to their ``k``-th nearest neighbour, counting themselves; null if there is none."""
    points = scaler.points(customers)
    regions = Regions.cut(points, scaler.n_customers, len(scaler.features))
    assigned = materialize(regions.place(points))
    kth_distance = f"get(sort_array(flatten(collect_list(distances))), {k - 1})"
    candidates = _candidates(assigned, assigned.drop(CUSTOMER_ID), regions, k, slack)
    return candidates.groupBy(CUSTOMER_ID).agg(*named_exprs(core_distance=kth_distance))


def nearest_customers(
    customers: DataFrame, targets: DataFrame, scaler: Scaler, k: int, slack: float = 0.0
) -> DataFrame:
    """Return each customer's ``k`` nearest targets, with their ``position``, ``neighbour_id`` and ``distance``."""
    points = scaler.points(targets)
    regions = Regions.cut(points, targets.count(), len(scaler.features))
    queries = materialize(regions.place(scaler.points(customers)))
    references = materialize(regions.place(points))
    nearest = f"slice(sort_array(flatten(collect_list(arrays_zip(distances, neighbours)))), 1, {k})"
    return (
        _candidates(queries, references, regions, k, slack)
        .groupBy(CUSTOMER_ID)
        .agg(*named_exprs(nearest=nearest))
        .selectExpr(CUSTOMER_ID, "posexplode(nearest) AS (index, found)")
        .select(
            CUSTOMER_ID,
            *named_exprs(
                position="index + 1",
                neighbour_id="found.neighbours",
                distance="found.distances",
            ),
        )
    )


def _candidates(
    queries: DataFrame, references: DataFrame, regions: Regions, k: int, slack: float
) -> DataFrame:
    """Return up to ``k`` ``distances`` per query and searched region, plus ``neighbours`` if references have ids."""
    if k < 1 or slack < 0:
        raise ValueError("k must be positive and slack must not be negative.")
    stretch = 1 + max(slack, _MIN_SLACK)
    search = partial(_find_k_nearest, k, stretch)
    id_type = queries.schema[CUSTOMER_ID].dataType.simpleString()
    result_fields = "distances ARRAY<DOUBLE>" + (
        f", neighbours ARRAY<{id_type}>" if CUSTOMER_ID in references.columns else ""
    )

    probes = queries.selectExpr(
        CUSTOMER_ID, "point", "region AS host", "double('inf') AS bound"
    )
    schema = f"customer_id {id_type}, point ARRAY<DOUBLE>, host INT, {result_fields}"
    local_matches = materialize(
        regions.meet(
            probes, references, partial(search, [CUSTOMER_ID, "point", "host"]), schema
        )
    )

    bound = f"if(size(distances) = {k}, array_max(distances), double('inf')) AS bound"
    bounded_queries = local_matches.selectExpr(
        CUSTOMER_ID, "point", "host AS region", bound
    )
    probes = regions.trips(
        bounded_queries, references, reach=f"bound / {double(stretch)}"
    )
    cross_region_matches = regions.meet(
        probes,
        references,
        partial(search, [CUSTOMER_ID]),
        f"customer_id {id_type}, {result_fields}",
    )
    return local_matches.drop("point", "host").unionByName(
        cross_region_matches.filter("size(distances) > 0")
    )


def _find_k_nearest(
    k: int, stretch: float, keep: list[str], queries: pa.Table, references: pa.Table
) -> pa.Table:
    """Find up to ``k`` nearest reference points for each query, among those closer than its ``bound``.

    Each candidate is packed into an int64: the bits of its squared distance, which preserve sort order, with the
    low bits replaced by the reference row index. Top-k selection is then a single ``ndarray.partition`` call.
    """
    query_points = to_matrix(queries["point"])
    ref_points = to_matrix(references["point"]).reshape(-1, query_points.shape[1])
    bound = to_vector(queries["bound"])
    index_mask = (1 << len(ref_points).bit_length()) - 1
    top_k = np.repeat((bound**2).view(np.int64)[:, None] | index_mask, k, axis=1)
    radii = bound / stretch
    for members, active in BoxTree(ref_points).near(query_points, radii):
        sq_distances = squared_distances(query_points[active], ref_points[members])
        candidates = np.abs(sq_distances, out=sq_distances).view(np.int64)
        improved = candidates.min(axis=1) < top_k[active, -1]
        active = active[improved]
        pool = np.hstack([top_k[active], candidates[improved]])
        pool[:, k:] &= ~index_mask
        pool[:, k:] |= members
        pool.partition(k - 1, axis=1)
        top_k[active] = pool[:, :k]
        radii[active] = np.sqrt((pool[:, k - 1] & ~index_mask).view(float)) / stretch

    # The matrix product is precise enough for selection, but small distances must be recomputed by subtraction.
    ref_indices = top_k & index_mask
    query_indices, slots = np.nonzero(ref_indices != index_mask)
    pairs = zip(
        np.array_split(query_indices, k),
        np.array_split(ref_indices[query_indices, slots], k),
    )
    sq_distances = np.concatenate(
        [
            squared_norms(query_points[rows] - ref_points[ref_rows])
            for rows, ref_rows in pairs
        ]
    )
    lengths = np.bincount(query_indices, minlength=len(query_points))
    results = {"distances": np.sqrt(sq_distances)}
    if CUSTOMER_ID in references.column_names:
        results["neighbours"] = (
            references[CUSTOMER_ID]
            .combine_chunks()
            .take(ref_indices[query_indices, slots])
        )
    return with_columns(
        queries.select(keep),
        **{name: to_list_array(values, lengths) for name, values in results.items()},
    )
