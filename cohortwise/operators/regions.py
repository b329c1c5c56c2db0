"""Distributed neighbour search: partition feature space into regions and shuffle query points between them.

A grid does not work in ten dimensions: a cell has 59,049 neighbours, and dense cells grow with the data.
Regions adapt to the data instead. Each holds about the same number of points, regardless of density and
even with many duplicate points. A query point first searches its own region. Only if that is inconclusive is it
replicated to the regions within its search radius, and only results are returned, never pairs of points.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast

from cohortwise.functions.box_tree import BoxTree
from cohortwise.functions.columns import (
    array,
    double,
    array_elements,
    named_exprs,
    uniform,
)
from cohortwise.functions.vectors import to_list_array, to_matrix, to_vector
from cohortwise.storage import materialize

Search = Callable[[pa.Table, pa.Table], pa.Table]

# A task holds one region and a subset of its query points at a time. Small inputs get smaller regions to use every core.
MIN_REGION_SIZE = 2_048
REGION_SIZE = 16_384
MAX_VISITORS = 32_768
REGIONS_PER_TASK = 8

# Traversing the bounding-box tree has a per-region cost, so amortize it over several Arrow batches.
BATCHES_PER_TRAVERSAL = 5

# Sizing of the sample used to compute the region boundaries.
SAMPLES_PER_REGION = 64
MIN_SAMPLES_PER_REGION = 8
SUFFICIENT_SAMPLE_SIZE = 1 << 20

_SAMPLE_RANDOM_SQL = uniform("customer_id", "'sample'")
_TIEBREAK_RANDOM_SQL = uniform("customer_id", "'tie'")


@dataclass(frozen=True)
class Regions:
    """A spatial partitioning for tables with a ``customer_id`` and a ``point`` of ``width`` coordinates."""

    tree: BoxTree
    width: int

    @classmethod
    def cut(cls, points: DataFrame, n_points: int, width: int) -> "Regions":
        """Compute boundaries for regions of up to about ``REGION_SIZE`` points, regardless of input size.

        The sampling fraction drops as the sample nears ``SUFFICIENT_SAMPLE_SIZE``, down to a few points per region.
        """
        n_cores = points.sparkSession.sparkContext.defaultParallelism
        region_size = min(max(n_points / n_cores, MIN_REGION_SIZE), REGION_SIZE)
        fraction = min(
            SAMPLES_PER_REGION / region_size,
            max(
                SUFFICIENT_SAMPLE_SIZE / max(n_points, 1),
                MIN_SAMPLES_PER_REGION / region_size,
            ),
            1.0,
        )
        sample = (
            points.filter(f"{_SAMPLE_RANDOM_SQL} < {double(fraction)}")
            .selectExpr("point", f"{_TIEBREAK_RANDOM_SQL} AS draw")
            .toArrow()
        )
        leaf_size = max(math.ceil(region_size * fraction), MIN_SAMPLES_PER_REGION)
        return cls(
            BoxTree(
                to_matrix(sample["point"]),
                leaf_size=leaf_size,
                draws=to_vector(sample["draw"]),
            ),
            width,
        )

    @property
    def count(self) -> int:
        """The number of regions."""
        return self.tree.n_leaves

    def place(self, points: DataFrame) -> DataFrame:
        """Assign each point to a ``region``."""
        schema = f"{points.schema.toDDL()}, region INT"
        return points.selectExpr("*", f"{_TIEBREAK_RANDOM_SQL} AS draw").mapInArrow(
            partial(_assign_regions, self.tree), schema
        )

    def apply(
        self, table: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the rows of each ``region``."""
        return self._dealt(table, "region").applyInArrow(
            lambda rows: func(rows.drop_columns("task")), schema
        )

    def apply_to_both(
        self,
        first: DataFrame,
        second: DataFrame,
        func: Search,
        schema: str,
        keys: Sequence[str] = ("region",),
    ) -> DataFrame:
        """Cogroup two tables by region and apply ``func`` to each pair of groups."""
        cogrouped = self._dealt(first, *keys).cogroup(self._dealt(second, *keys))
        return cogrouped.applyInArrow(
            lambda left, right: func(left.drop_columns("task"), right), schema
        )

    def trips(
        self,
        queries: DataFrame,
        references: DataFrame,
        reach: str,
        skip: str = "region",
        rank: str | None = None,
    ) -> DataFrame:
        """Replicate each query point to every ``host`` region whose reference bounding box is closer than ``reach``.

        The ``skip`` region is excluded. If ``rank`` names a column of both tables, regions with no reference
        point ranked lower than the query point are also excluded.
        """
        return self.joint_trips(queries, references, [(reach, rank)], skip)

    def joint_trips(
        self,
        queries: DataFrame,
        references: DataFrame,
        search_specs: Sequence[tuple[str, str | None]],
        skip: str = "region",
    ) -> DataFrame:
        """Like ``trips`` for several ``(reach, rank)`` pairs, deduplicated by query point and target region."""
        coordinates = array_elements("point", self.width)
        boxes = references.groupBy("region").agg(
            *named_exprs(
                low=array(f"min({value})" for value in coordinates),
                high=array(f"max({value})" for value in coordinates),
                ranks=array(f"min({rank or 0})" for _, rank in search_specs),
            )
        )
        radii = array(f"double({radius})" for radius, _ in search_specs)
        ranks = array(rank or "1" for _, rank in search_specs)
        routing_input = queries.select(
            "*", *named_exprs(reaches_=radii, ranks_=ranks, skip_=skip)
        )
        schema = f"{queries.schema.toDDL()}, hosts ARRAY<INT>"
        routed = materialize(
            routing_input.mapInArrow(
                partial(_route_to_regions, _Directory.of(boxes.toArrow())), schema
            )
        )
        return routed.selectExpr("* EXCEPT (hosts)", "explode(hosts) AS host")

    def meet(
        self,
        routed_queries: DataFrame,
        references: DataFrame,
        search_fn: Search,
        schema: str,
    ) -> DataFrame:
        """Run ``search_fn(queries, references)`` in every ``host`` region of ``routed_queries``.

        A region with more than ``MAX_VISITORS`` query points is salted: each replica receives a subset of them.
        """
        # Small enough to broadcast: one row per region, and the sample size bounds the number of regions.
        salt_counts = broadcast(
            routed_queries.groupBy("host").agg(
                *named_exprs(n_copies=f"int(ceil(count(*) / {MAX_VISITORS}))")
            )
        )
        salted_queries = routed_queries.join(salt_counts, "host").selectExpr(
            "* EXCEPT (n_copies)", "pmod(hash(customer_id), n_copies) AS copy"
        )
        # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguity in the cogroup.
        replicated_references = (
            references.toDF(
                *("host" if name == "region" else name for name in references.columns)
            )
            .join(salt_counts, "host")
            .selectExpr(
                "* EXCEPT (n_copies)", "explode(sequence(0, n_copies - 1)) AS copy"
            )
        )
        return self.apply_to_both(
            salted_queries,
            replicated_references,
            search_fn,
            schema,
            keys=("host", "copy"),
        )

    def _dealt(self, table: DataFrame, *keys: str) -> GroupedData:
        """Assign regions to tasks round-robin. Hash partitioning so few keys would give some tasks twice the work."""
        n_cores = table.sparkSession.sparkContext.defaultParallelism
        n_tasks = n_cores * math.ceil(self.count / (n_cores * REGIONS_PER_TASK))
        with_task_id = table.selectExpr(
            "*", f"pmod({' + '.join(keys)}, {n_tasks}) AS task"
        )
        return with_task_id.repartitionById(n_tasks, "task").groupBy("task", *keys)


@dataclass(frozen=True)
class _Directory:
    """A spatial index of non-empty regions, with each one's bounding box, ID and minimum rank per search spec."""

    tree: BoxTree
    regions: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, boxes: pa.Table) -> "_Directory":
        tree = BoxTree(to_matrix(boxes["low"]), to_matrix(boxes["high"]), leaf_size=1)
        return cls(tree, to_vector(boxes["region"]), to_matrix(boxes["ranks"]))

    def hosts_for(
        self, points: np.ndarray, radii: np.ndarray, ranks: np.ndarray, skip: np.ndarray
    ) -> pa.ListArray:
        """Return the regions to search for each point. ``radii`` and ``ranks`` have one column per search spec."""
        packed_pairs = [np.empty(0, int)]
        for radius, rank, min_ranks in zip(radii.T, ranks.T, self.ranks.T):
            for [box], query_indices in self.tree.near(
                points, radius, partial(_exceeds_min_rank, rank, min_ranks)
            ):
                packed_pairs.append(
                    query_indices[skip[query_indices] != self.regions[box]] << 32
                    | self.regions[box]
                )
        packed_pairs = np.sort(np.concatenate(packed_pairs))
        point_indices, region_ids = np.divmod(
            packed_pairs[np.diff(packed_pairs, prepend=-1) != 0], 1 << 32
        )
        return to_list_array(
            region_ids.astype(np.int32),
            np.bincount(point_indices, minlength=len(points)),
        )


def _exceeds_min_rank(
    ranks: np.ndarray,
    min_ranks: np.ndarray,
    box_indices: np.ndarray,
    query_indices: np.ndarray,
) -> np.ndarray:
    return ranks[query_indices] > min_ranks[box_indices].min()


def _assign_regions(
    tree: BoxTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        region_ids = tree.leaf_of(to_matrix(batch["point"]), to_vector(batch["draw"]))
        yield batch.drop_columns("draw").append_column(
            "region", pa.array(region_ids, pa.int32())
        )


def _route_to_regions(
    region_index: _Directory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in map(pa.concat_batches, batched(batches, BATCHES_PER_TRAVERSAL)):
        points, radii, ranks = (
            to_matrix(batch[name]) for name in ("point", "reaches_", "ranks_")
        )
        target_regions = region_index.hosts_for(
            points, radii, ranks, to_vector(batch["skip_"])
        )
        routed = batch.drop_columns(["reaches_", "ranks_", "skip_"]).append_column(
            "hosts", target_regions
        )
        yield routed.filter(to_vector(target_regions.value_lengths()) > 0)
