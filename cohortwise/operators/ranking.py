"""Exact ranks and quantile bins, without sorting a whole table or group in a single task."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from cohortwise.functions.columns import array, double, named_exprs, total
from cohortwise.storage import materialize

SKETCH_ACCURACY = 10_000
MAX_SKETCHED_VALUES = 10_000_000
MAX_LISTED_VALUES = 500


def running_totals(
    table: DataFrame,
    groups: Sequence[str],
    order: Sequence[str | Column],
    **sum_exprs: str,
) -> DataFrame:
    """Add running sums within each group; ``position="1"`` numbers the rows.

    For every ``name="SQL"`` the result has ``name``, the sum up to and including the row, and
    ``name_total``, the sum over the group. Group keys must not be null, and ``order`` must have no ties.

    Rows are range-partitioned evenly regardless of group skew. Each partition is summed independently, then
    offset by the total of the preceding partitions, which needs only one subtotal per partition and group.
    """
    partitioned = materialize(
        table.repartitionByRange(*groups, *order).withColumn(
            "range_", spark_partition_id()
        )
    )
    keys = [*groups, "range_"]
    partition_clause = f"PARTITION BY {', '.join(groups)}"
    offsets = (
        partitioned.groupBy(*keys)
        .agg(*named_exprs(**{name: f"sum({sql})" for name, sql in sum_exprs.items()}))
        .selectExpr(
            *keys,
            *(
                f"sum({name}) OVER ({partition_clause} ORDER BY range_) - {name} AS {name}_before"
                for name in sum_exprs
            ),
            *(
                f"sum({name}) OVER ({partition_clause}) AS {name}_total"
                for name in sum_exprs
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.sum(expr(sql)).over(running_window) + col(f"{name}_before")
        for name, sql in sum_exprs.items()
    }
    return (
        partitioned.join(offsets, keys)
        .withColumns(sums)
        .drop("range_", *(f"{name}_before" for name in sum_exprs))
    )


def quantile_bins(table: DataFrame, n_bins: int, **measures: str) -> DataFrame:
    """Add the exact quantile bin, from 1 to ``n_bins``, for every ``name="SQL"``. Values must be finite.

    With ``n`` rows of which ``b`` have a strictly lower value, the bin is ``n_bins * b / (n - 1)`` rounded up
    and at least 1. Equal values share a bin, even if that leaves other bins empty.

    Only the values at the bin edges are needed. Finding them takes a few scans and does not shuffle
    the rows.
    """
    table = materialize(table)
    n_rows = table.count()
    positions = _edge_positions(n_rows, n_bins) if n_rows else []
    values_by_rank = _values_at_ranks(table, n_rows, list(measures.values()), positions)
    edges = {
        name: [values_by_rank[sql, position] for position in positions]
        for name, sql in measures.items()
    }
    return _with_bins(table, measures, edges)


def approximate_quantile_bins(
    table: DataFrame, n_bins: int, **measures: str
) -> DataFrame:
    """Approximate ``quantile_bins`` in one scan; an edge may be off by ``1 + n_rows / SKETCH_ACCURACY`` rows."""
    table = materialize(table)
    n_rows = max(table.count(), 1)
    probabilities = [
        (position + 0.5) / n_rows for position in _edge_positions(n_rows, n_bins)
    ]
    edges = table.select(*named_exprs(**measures)).approxQuantile(
        list(measures), probabilities, 1 / SKETCH_ACCURACY
    )
    return _with_bins(table, measures, dict(zip(measures, edges)))


def value_at_rank(table: DataFrame, measure: str, position: int) -> float:
    """Return the exact value of a finite measure at a zero-based rank in a materialized table."""
    return _values_at_ranks(table, table.count(), [measure], [position])[
        measure, position
    ]


def _edge_positions(n_rows: int, n_bins: int) -> list[int]:
    return [edge * (n_rows - 1) // n_bins for edge in range(1, n_bins)]


def _with_bins(
    table: DataFrame, measures: Mapping[str, str], edges: Mapping[str, list[float]]
) -> DataFrame:
    bin_exprs = {
        name: "1 + " + total(f"int(({sql}) > {double(edge)})" for edge in edges[name])
        for name, sql in measures.items()
    }
    return table.select("*", *named_exprs(**bin_exprs))


@dataclass(frozen=True)
class _RankRange:
    """The rows ranked ``start`` to ``start + size - 1`` when sorted by ``measure``."""

    measure: str
    condition: str
    start: int
    size: int

    def holds(self, position: int) -> bool:
        return self.start <= position < self.start + self.size


def _values_at_ranks(
    table: DataFrame, n_rows: int, measures: Sequence[str], positions: Sequence[int]
) -> dict[tuple[str, int], float]:
    """Find the value of each measure at each rank by iteratively narrowing the ranges that contain those ranks.

    The quantile sketch only proposes pivots. Ranks come from the row counts of the subranges, so the result is exact.
    Each iteration shrinks a range by a factor of about 1,000.
    """
    values_by_rank = {}
    rank_ranges = [
        _RankRange(measure, "true", 0, n_rows) for measure in measures if positions
    ]
    while rank_ranges:
        starts = [rank_range.start for rank_range in rank_ranges]
        next_ranges = []
        for index, low, high, size in _split_ranges(
            table, rank_ranges, _choose_pivots(table, rank_ranges, positions)
        ):
            measure = rank_ranges[index].measure
            subrange = _RankRange(
                measure, _between_sql(measure, low, high), starts[index], size
            )
            starts[index] += size
            target_positions = [
                position for position in positions if subrange.holds(position)
            ]
            if low == high:
                values_by_rank.update(
                    {(measure, position): low for position in target_positions}
                )
            elif target_positions:
                next_ranges.append(subrange)
        rank_ranges = next_ranges
    return values_by_rank


def _choose_pivots(
    table: DataFrame, stretches: Sequence[_RankRange], positions: Sequence[int]
) -> dict[_RankRange, list]:
    """Choose pivots just below and just above each target rank, for every range that is too large to collect.

    Very large ranges are sketched from a sample, which bounds the input of the task that merges the sketches.
    """
    stretches = [
        rank_range for rank_range in stretches if rank_range.size > MAX_LISTED_VALUES
    ]
    if not stretches:
        return {}
    fraction = min(
        MAX_SKETCHED_VALUES / min(rank_range.size for rank_range in stretches), 1.0
    )
    margin = 2 / SKETCH_ACCURACY + (
        2 / math.sqrt(MAX_SKETCHED_VALUES) if fraction < 1 else 0
    )
    sketches = []
    for rank_range in stretches:
        probabilities = array(
            double(
                min(
                    max(
                        (position - rank_range.start + sign) / rank_range.size
                        + sign * margin,
                        0,
                    ),
                    1,
                )
            )
            for position in filter(rank_range.holds, positions)
            for sign in (-1, 1)
        )
        sketch = f"percentile_approx(double({rank_range.measure}), {probabilities}, {SKETCH_ACCURACY})"
        sketches.append(f"{sketch} FILTER (WHERE {rank_range.condition})")
    return dict(
        zip(stretches, table.sample(fraction, seed=0).selectExpr(*sketches).first())
    )


def _split_ranges(
    table: DataFrame, stretches: Sequence[_RankRange], pivots: Mapping[_RankRange, list]
) -> list[tuple]:
    """Split the ranges at their pivots and return sorted ``(range index, min, max, count)`` tuples, one per subrange.

    Each pivot gets its own subrange, so a value with many ties is resolved in one pass. Each distinct value
    also gets its own subrange wherever there are known to be few.
    """
    stack_rows = []
    for index, rank_range in enumerate(stretches):
        value_sql, range_pivots = f"double({rank_range.measure})", pivots.get(
            rank_range, []
        )
        bucket_sql = total(
            f"signum({value_sql} - {double(pivot)})"
            for pivot in sorted(set(range_pivots))
        )
        stack_rows.append(
            f"{index}, {rank_range.condition}, {value_sql}, double({bucket_sql}), {_exact_count_condition(rank_range, range_pivots)}"
        )
    subrange_stats = (
        table.filter(" OR ".join(rank_range.condition for rank_range in stretches))
        .selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (stretch, inside, value, gap, is_listed)"
        )
        .filter("inside")
        .groupBy("stretch", "gap", expr("if(is_listed, value, NULL)"))
        .agg(*named_exprs(low="min(value)", high="max(value)", size="count(*)"))
    )
    return sorted(
        map(tuple, subrange_stats.select("stretch", "low", "high", "size").collect())
    )


def _exact_count_condition(rank_range: _RankRange, pivots: list[float]) -> str:
    """Build the predicate for values to count individually: all of a small range, or those between two close pivots."""
    if not pivots:
        return "true"
    # Paired pivots are at most twice the margin plus twice the sketch error apart.
    if rank_range.size * 6 / SKETCH_ACCURACY > MAX_LISTED_VALUES:
        return "false"
    return " OR ".join(
        _between_sql(rank_range.measure, low, high) for low, high in batched(pivots, 2)
    )


def _between_sql(measure: str, low: float, high: float) -> str:
    return f"({measure}) BETWEEN {double(low)} AND {double(high)}"
