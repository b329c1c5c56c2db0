"""Density-based clustering (DBSCAN; Ester et al., 1996) that never materializes the neighbour pairs.

At a fixed radius the number of pairs is quadratic in the number of customers, so each step computes only what it
needs and terminates early:

1. Find the core points. Counting stops at ``min_points``, which a point in a dense area reaches in its own region.
2. Connect the core points. Each region groups its own into *local clusters* (the ``piece`` and ``pieces`` columns).
   A point then queries only regions with a local cluster that is not known to be connected to its own, and tasks
   emit only edges between local clusters.
3. Assign the border points. They have few neighbours, and only those neighbours' distinct local clusters are returned.

Multiple radii share one copy of the points and the same distances: a point that is core at one radius is core at all
larger ones, and points that are connected at one radius stay connected at larger ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwise.functions.columns import array, double, array_elements, named_exprs
from cohortwise.functions.frames import create_small_df
from cohortwise.functions.threads import run_concurrently
from cohortwise.operators.components import connected_components
from cohortwise.operators.density_search import NO_LOCAL_CLUSTER, DensitySearch
from cohortwise.operators.joins import fits_broadcast, join_lookup
from cohortwise.operators.ranking import running_totals
from cohortwise.operators.regions import Regions
from cohortwise.operators.scaling import Scaler
from cohortwise.schemas import CUSTOMER_ID, NOISE
from cohortwise.storage import materialize

# The default neighbourhood: 50 customers within 0.8 standard deviations.
RADIUS = 0.8
MIN_POINTS = 50

# With many regions, a few core points per region are queried first. These probes connect nearly all local clusters
# of a dense cluster, so very few of the remaining points have to be shuffled to other regions.
MIN_REGIONS_FOR_PROBES = 24
PROBES_PER_REGION = 16


def dbscan(
    customers: DataFrame,
    scaler: Scaler,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
    slack: float = 0.0,
) -> DataFrame:
    """Return each customer's ``cluster``, or ``NOISE``, and whether they are a core point.

    Clusters are numbered by their lowest core customer id, and a border point is assigned to the lowest adjacent
    cluster. With ``slack``, distances within that fraction of the radius may count as inside or outside, which avoids
    many cross-region queries: the result then lies between the exact ones at ``radius * (1 - slack)`` and
    ``radius * (1 + slack)`` (Gan and Tao, 2015).
    """
    return dbscan_at_radii(customers, scaler, [radius], min_points, slack).drop(
        "radius"
    )


def dbscan_at_radii(
    customers: DataFrame,
    scaler: Scaler,
    radii: Sequence[float],
    min_points: int = MIN_POINTS,
    slack: float = 0.0,
) -> DataFrame:
    """Run ``dbscan`` for several radii with shared shuffles, returning one row per ``radius`` and customer."""
    if not radii or min(radii) <= 0 or min_points < 1 or not 0 <= slack < 1:
        raise ValueError(
            "Radii and min_points must be positive, and slack must be in [0, 1)."
        )
    search = DensitySearch(tuple(sorted(set(radii))), min_points, slack)
    points = scaler.points(customers)
    regions = Regions.cut(points, scaler.n_customers, len(scaler.features))
    assigned = _assign_local_clusters(points, regions, search)
    core = assigned.filter(f"first_core < {len(search.radii)}").select(
        "region", "seat", CUSTOMER_ID, "point", "pieces"
    )
    memberships = assigned.selectExpr(
        CUSTOMER_ID, "first_core", "posexplode(pieces) AS (layer, piece)"
    )
    clusters, adjacent = run_concurrently(
        customers.sparkSession,
        lambda: _assign_cluster_ids(
            memberships.filter("layer >= first_core"),
            _connect_local_clusters(core, regions, search),
        ),
        lambda: _find_adjacent_local_clusters(
            assigned.filter("get(n_near, first_core - 1) > 1"), core, regions, search
        ),
    )
    min_clusters = array(
        f"min(cluster) FILTER (WHERE layer = {layer})"
        for layer in range(len(search.radii))
    )
    label_exprs = named_exprs(
        cluster=f"coalesce(clusters[layer], {NOISE})", is_core="layer >= first_core"
    )
    return (
        join_lookup(memberships.unionByName(adjacent), clusters, ["piece"], "left")
        .groupBy(CUSTOMER_ID)
        .agg(*named_exprs(clusters=min_clusters, first_core="min(first_core)"))
        .selectExpr(
            "*", f"posexplode({array(map(double, search.radii))}) AS (layer, radius)"
        )
        .select("radius", CUSTOMER_ID, *label_exprs)
    )


def density_counts(labels: DataFrame, radii: Sequence[float]) -> DataFrame:
    """Count the clusters and the core, border and noise points for each radius of ``dbscan_at_radii``."""
    clusters = labels.groupBy("radius", "cluster").agg(
        *named_exprs(size="count(*)", n_core="count_if(is_core)")
    )
    zero_counts = create_small_df(
        labels.sparkSession,
        [(float(radius), NOISE, 0, 0) for radius in radii],
        clusters.schema,
    )
    count_exprs = named_exprs(
        n_clusters=f"count_if(cluster != {NOISE})",
        n_core="sum(n_core)",
        n_border=f"sum(if(cluster != {NOISE}, size - n_core, 0))",
        n_noise=f"sum(if(cluster = {NOISE}, size, 0))",
        largest_cluster=f"max(if(cluster != {NOISE}, size, 0))",
    )
    return clusters.unionByName(zero_counts).groupBy("radius").agg(*count_exprs)


def _assign_local_clusters(
    points: DataFrame, regions: Regions, search: DensitySearch
) -> DataFrame:
    """Add each point's ``region``, ``seat`` (row index in the region), ``first_core``, ``n_near`` and ``pieces``."""
    partitioned = regions.place(points)
    schema = (
        f"{partitioned.schema.toDDL()}, seat BIGINT, first_core INT, n_near ARRAY<INT>"
    )
    local_counts = materialize(regions.apply(partitioned, search.count_at_home, schema))
    references = local_counts.select("region", "point")
    radius_sql = f"{array(map(double, search.sparse_reaches))}[first_core]"
    routed_queries = regions.trips(
        local_counts.filter("first_core > 0"), references, radius_sql
    )
    capped_sums = array(
        f"int(least(sum({count}), {search.min_points}))"
        for count in array_elements("n_near", len(search.radii))
    )
    remote_counts = (
        regions.meet(
            routed_queries,
            references,
            search.count_abroad,
            "region INT, seat BIGINT, n_near ARRAY<INT>",
        )
        .groupBy("region", "seat")
        .agg(*named_exprs(n_near=capped_sums))
    )
    return materialize(
        regions.apply_to_both(
            local_counts,
            remote_counts,
            search.form_pieces,
            f"{schema}, pieces ARRAY<BIGINT>",
        )
    )


def _connect_local_clusters(
    core: DataFrame, regions: Regions, search: DensitySearch
) -> DataFrame:
    """Map each local cluster (``piece``) that has an edge to the lowest id in its connected component (``merged``)."""
    id_exprs = array_elements("pieces", len(search.radii))
    radius_exprs = [
        f"if({id_expr} = {NO_LOCAL_CLUSTER}, 0D, {double(radius)})"
        for id_expr, radius in zip(id_exprs, search.reaches)
    ]

    def find_edges(queries: DataFrame, references: DataFrame) -> DataFrame:
        references = references.select("region", "point", "pieces")
        routed_queries = regions.joint_trips(
            queries, references, list(zip(radius_exprs, id_exprs))
        )
        return regions.meet(
            routed_queries, references, search.link_pieces, "a BIGINT, b BIGINT"
        )

    if regions.count < MIN_REGIONS_FOR_PROBES:
        return connected_components(find_edges(core, core)).toDF("piece", "merged")
    probe_components = connected_components(
        find_edges(core.filter(f"seat < {PROBES_PER_REGION}"), core)
    )
    core = _merge_local_clusters(
        core, probe_components.toDF("piece", "merged"), len(search.radii)
    )
    return connected_components(
        find_edges(core, core).unionByName(probe_components.toDF("a", "b"))
    ).toDF("piece", "merged")


def _merge_local_clusters(
    core: DataFrame, components: DataFrame, n_layers: int
) -> DataFrame:
    """Replace the ids in ``pieces`` with their ``merged`` ids. Each join maps the first id and moves it to the end."""
    for _ in range(n_layers):
        core = join_lookup(
            core.selectExpr("*", "pieces[0] AS piece"), components, ["piece"], "left"
        ).selectExpr(
            "* EXCEPT (pieces, piece, merged)",
            f"concat(slice(pieces, 2, {n_layers}), array(coalesce(merged, piece))) AS pieces",
        )
        if not fits_broadcast(components):
            core = materialize(core)
    return core


def _assign_cluster_ids(core: DataFrame, components: DataFrame) -> DataFrame:
    """Map every local cluster (``piece``) to its global ``cluster`` id."""
    local_clusters = materialize(
        core.groupBy("layer", "piece")
        .agg(*named_exprs(first_customer="min(customer_id)"))
        .join(components, "piece", "left")
        .selectExpr("* EXCEPT (merged)", "coalesce(merged, piece) AS merged")
    )
    first_customers = local_clusters.groupBy("layer", "merged").agg(
        *named_exprs(first_customer="min(first_customer)")
    )
    ranks = running_totals(
        first_customers, ["layer"], ["first_customer"], position="1"
    ).select("merged", "position")
    return materialize(
        local_clusters.join(ranks, "merged").selectExpr(
            "piece", "int(position - 1) AS cluster"
        )
    )


def _find_adjacent_local_clusters(
    non_core: DataFrame, core: DataFrame, regions: Regions, search: DensitySearch
) -> DataFrame:
    """Return one row per point and adjacent local cluster, for each ``layer`` in which the point is not core."""
    references = core.select("region", "point", "pieces")
    queries = non_core.select(CUSTOMER_ID, "first_core", "point", "pieces")
    search_specs = [
        (f"if(first_core = {layer + 1}, {double(radius)}, 0D)", f"pieces[{layer}]")
        for layer, radius in enumerate(search.reaches)
    ]
    routed_queries = regions.joint_trips(
        queries, references, search_specs, skip="-1"
    ).drop("pieces")
    schema = (
        f"{queries.drop('point', 'pieces').schema.toDDL()}, layer INT, piece BIGINT"
    )
    return materialize(
        regions.meet(routed_queries, references, search.touched_pieces, schema)
    )
