"""Point-in-time aggregation: for each key and instant, aggregate the rows that are valid at that instant."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, desc

from cohortwise.functions.frames import repartition_across_cores
from cohortwise.operators.joins import join_lookup, materialize_lookup
from cohortwise.operators.ranking import running_totals
from cohortwise.storage import materialize

MAX_LISTED_INSTANTS = 64

Aggregate = Callable[[DataFrame, list[str]], DataFrame]


def summarise_at(
    instants: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    summarise: Aggregate,
    merge: Aggregate,
) -> DataFrame:
    """For each key and instant, summarise the rows where ``valid_from <= instant <= valid_to``.

    ``instants`` has the keys and a timestamp column ``instant``, and is read several times. ``summarise(df, by)``
    aggregates rows into summaries by the given columns, and ``merge(summaries, by)`` aggregates summaries further.

    For a key with few instants, they are collected into a short array and joined to its rows. With many instants that
    would be a large per-key cross join, so the key's rows are summarised per block of consecutive instants instead.
    """
    keys = list(keys)
    instants = instants.select(*keys, "instant").dropna()
    df = df.dropna(subset=keys).filter("valid_from <= valid_to")
    skewed_keys = (
        instants.groupBy(*keys)
        .count()
        .filter(f"count > {MAX_LISTED_INSTANTS}")
        .drop("count")
    )
    if skewed_keys.isEmpty():
        return _aggregate_by_list(instants, df, keys, summarise)
    skewed_keys = materialize(skewed_keys)
    non_skewed_df = _aggregate_by_list(
        join_lookup(instants, skewed_keys, keys, "left_anti"), df, keys, summarise
    )
    intervals = summarise(
        join_lookup(df, skewed_keys, keys), [*keys, "valid_from", "valid_to"]
    )
    return non_skewed_df.unionByName(
        _aggregate_by_block(
            join_lookup(instants, skewed_keys, keys).distinct(), intervals, keys, merge
        )
    )


def _aggregate_by_list(
    instants: DataFrame, df: DataFrame, keys: list[str], summarise: Aggregate
) -> DataFrame:
    instants_by_key = materialize_lookup(
        instants.groupBy(*keys).agg(collect_set("instant").alias("instants"))
    )
    matched = (
        join_lookup(df, instants_by_key, keys)
        .selectExpr("* EXCEPT (instants)", "explode(instants) AS instant")
        .filter("instant BETWEEN valid_from AND valid_to")
    )
    return summarise(matched, [*keys, "instant"])


def _aggregate_by_block(
    instants: DataFrame, intervals: DataFrame, keys: list[str], merge: Aggregate
) -> DataFrame:
    """Index each key's instants, and join them to the intervals on aligned blocks of 2^level indices.

    As in a segment tree, the instants in an interval are the disjoint union of at most two blocks per level, and an
    instant lies in one block per level. So an instant matches each interval that contains it in exactly one block.
    """
    indexed = _with_index_ranges(instants, intervals, keys)
    levels_sql = "explode(sequence(0, length(bin(n_instants)) - 1)) AS level"
    instant_blocks = (
        repartition_across_cores(
            indexed.filter("instant IS NOT NULL"), *keys, "instant"
        )
        .selectExpr(*keys, "instant", "start", levels_sql)
        .selectExpr("* EXCEPT (start)", "shiftright(start, level) AS block")
    )
    boundary_blocks = (
        "array(if(head % 2 = 1, head, NULL), if(tail % 2 = 0, tail, NULL))"
    )
    interval_blocks = (
        indexed.filter("instant IS NULL")
        .selectExpr("*", levels_sql)
        .selectExpr(
            "*",
            "-shiftright(-start, level) AS head",
            "shiftright(stop, level) - 1 AS tail",
        )
        .filter("head <= tail")
        .selectExpr("*", f"explode({boundary_blocks}) AS block")
        .filter("block IS NOT NULL")
    )
    join_keys = [*keys, "level", "block"]
    return merge(
        join_lookup(
            instant_blocks, materialize(merge(interval_blocks, join_keys)), join_keys
        ),
        [*keys, "instant"],
    )


def _with_index_ranges(
    instants: DataFrame, intervals: DataFrame, keys: list[str]
) -> DataFrame:
    """Union intervals and instants, adding the range ``[start, stop)`` of the key's instant indices each row covers."""
    points = instants.selectExpr("*", "instant AS valid_from", "instant AS valid_to")
    df = intervals.unionByName(points, allowMissingColumns=True).selectExpr(
        "*", "int(instant IS NOT NULL) AS is_instant"
    )
    df = running_totals(
        df, keys, ["valid_from", "is_instant", "valid_to"], start="is_instant"
    )
    df = running_totals(
        df, keys, ["valid_to", desc("is_instant"), "valid_from"], stop="is_instant"
    )
    return df.selectExpr(
        "* EXCEPT (start)", "start - is_instant AS start", "stop_total AS n_instants"
    )
