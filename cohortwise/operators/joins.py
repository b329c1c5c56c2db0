"""Skew-aware joins that keep partitions balanced when one key holds a large share of the rows."""

import math
from collections.abc import Callable, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from cohortwise.functions.columns import named_exprs, quoted, total
from cohortwise.storage import materialize

MAX_BROADCAST_BYTES = 32 << 20
MAX_WAVE_ROWS = 200_000

# A key is hot if it has more rows than this, and more than an average shuffle partition.
HOT_KEY_ROWS = 100_000
_HOT_KEY_SAMPLE_FRACTION = 0.01

_table_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table is small enough to broadcast. The size is cached per DataFrame."""
    if table not in _table_size_cache:
        _table_size_cache[table] = table.selectExpr(_table_size_sql(table)).first()[0]
    return _table_size_cache[table] <= MAX_BROADCAST_BYTES


def materialize_lookup(table: DataFrame) -> DataFrame:
    """Materialize a table and record its size in the same pass, so ``fits_broadcast`` needs no extra scan."""
    observation = Observation()
    materialized = materialize(
        table.observe(observation, *named_exprs(n_bytes=_table_size_sql(table)))
    )
    _table_size_cache[materialized] = observation.get["n_bytes"]
    return materialized


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose join keys may be heavily skewed, to a lookup table with one or a few rows per key.

    A lookup whose measured size is small is broadcast. For a larger one, only the rows for hot keys are broadcast, so
    only the facts of the remaining, evenly distributed keys are shuffled. Both tables may
    be read more than once: materialize them if they are expensive to compute.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    skewed_keys = hot_keys(facts, keys)
    if skewed_keys.isEmpty():
        return facts.join(lookup, keys, how)
    skewed_df = filter_by_keys(facts, skewed_keys).join(
        broadcast(filter_by_keys(lookup, skewed_keys)), keys, how
    )
    return skewed_df.unionByName(
        filter_by_keys(facts, skewed_keys, "left_anti").join(lookup, keys, how)
    )


def filter_by_keys(
    table: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows that match a row of ``keys``, or with ``"left_anti"`` those that do not. The join is null-safe."""
    join_condition = " AND ".join(f"{key} <=> {key}_" for key in keys.columns)
    return table.join(
        keys.toDF(*(f"{key}_" for key in keys.columns)), expr(join_condition), how
    )


def fold_broadcast_batches(
    table: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    update: Callable[[DataFrame, pa.Table], DataFrame],
) -> DataFrame:
    """Fold all of ``side`` into every row of ``table``, one broadcast-sized batch at a time.

    ``update`` folds a batch into the table's accumulator columns. Rows of ``side`` with the same keys go in
    the same batch, so there must be few per key. There is almost always a single batch.
    """
    first_batch = side.limit(MAX_WAVE_ROWS + 1).toArrow()
    if first_batch.num_rows <= MAX_WAVE_ROWS:
        return update(table, first_batch)
    side = materialize(side)
    n_batches = math.ceil(2 * side.count() / MAX_WAVE_ROWS)
    for batch_idx in range(n_batches):
        batch = side.filter(
            pmod(xxhash64(*keys), lit(n_batches)) == batch_idx
        ).toArrow()
        table = materialize(update(table, batch))
    return table


def hot_keys(
    facts: DataFrame, keys: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Find the keys that would skew a shuffle, by sampling. There are fewer of them than shuffle partitions."""
    sample_counts = materialize(
        facts.select(*keys)
        .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .count()
    )
    n_partitions = n_partitions or int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    avg_partition_rows = (
        sample_counts.selectExpr("sum(count)").first()[0] or 0
    ) / n_partitions
    skewed_keys = sample_counts.filter(
        col("count") > max(HOT_KEY_ROWS * _HOT_KEY_SAMPLE_FRACTION, avg_partition_rows)
    )
    return broadcast(materialize(skewed_keys.drop("count")))


def _table_size_sql(table: DataFrame) -> str:
    """Return SQL that estimates the table's broadcast size in bytes."""
    row_bytes = total(
        [
            "16",
            *(
                _value_size_sql(quoted(column.name), column.dataType)
                for column in table.schema
            ),
        ]
    )
    return f"coalesce(sum({row_bytes}), 0)"


def _value_size_sql(value: str, data_type: DataType) -> str:
    """Return SQL that estimates the size in bytes of a value in a broadcast row."""
    if _is_fixed_size(data_type):
        return "8"
    if isinstance(data_type, StructType):
        return total(
            [
                "16",
                *(
                    _value_size_sql(f"{value}.{quoted(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType) and _is_fixed_size(data_type.elementType):
        return f"24 + 8 * coalesce(array_size({value}), 0)"
    return f"8 + octet_length(to_json(struct({value})))"


def _is_fixed_size(data_type: DataType) -> bool:
    return isinstance(data_type, AtomicType) and not isinstance(
        data_type, StringType | BinaryType
    )
