"""Persist stream history as month-partitioned Parquet instead of in a state store.

Rows may arrive arbitrarily late, so no watermark could ever evict this state. On disk it uses no memory, and each
micro-batch reads only the month partitions it needs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cohortwise.functions.columns import named_exprs
from cohortwise.functions.frames import create_small_df
from cohortwise.operators.joins import join_lookup
from cohortwise.storage import MaterializeFn, list_matching, materialize


def month_index_sql(time_expr: str) -> str:
    """Return a SQL expression for a timestamp's month index. Null timestamps map to month 0."""
    return f"coalesce(year({time_expr}) * 12 + month({time_expr}), 0)"


def get_months_spanned(days_df: DataFrame, start_expr: str, end_expr: str) -> list[int]:
    """Return the sorted month indexes covered by any row's date range, whose bounds are SQL expressions."""
    month_ranges = days_df.selectExpr(
        month_index_sql(start_expr), month_index_sql(end_expr)
    ).collect()
    return sorted(
        {
            month
            for bounds in month_ranges
            for month in range(min(bounds), max(bounds) + 1)
        }
    )


def materialize_with_days(
    df: DataFrame,
    time_col: str,
    group_cols: Sequence[str] = (),
    materialize_fn: MaterializeFn = materialize,
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` and return it with a small DataFrame of its distinct ``day`` values per ``group_cols``.

    The days are collected by an ``Observation`` during materialization, which avoids a second scan.
    """
    # Collect dates as epoch days, because Python's date range is narrower than Spark's.
    fields = [*group_cols, f"unix_date(date({time_col})) AS day"]
    observation = Observation()
    materialized_df = materialize_fn(
        df.observe(
            observation, *named_exprs(days=f"collect_set(struct({', '.join(fields)}))")
        )
    )
    days_df = create_small_df(
        df.sparkSession, observation.get["days"], df.selectExpr(*fields).schema
    )
    return materialized_df, days_df.selectExpr(
        *group_cols, "date_from_unix_date(day) AS day"
    )


@dataclass(frozen=True)
class Journal:
    """A Parquet table partitioned by the month of ``time`` and by batch. A retry overwrites its own partitions."""

    spark: SparkSession
    folder: str
    schema: StructType
    time: str

    def append(self, df: DataFrame, batch_id: int, order: str) -> None:
        """Write a micro-batch, sorted by the ``order`` column to enable data skipping for range scans."""
        output_df = df.select(
            *self.schema.names,
            *named_exprs(month=month_index_sql(self.time), batch=f"{batch_id}L"),
        )
        writer = (
            output_df.hint("rebalance", "month")
            .sortWithinPartitions("month", "batch", order)
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, "overwrite", ["month", "batch"]
        )

    def read(self, months: Sequence[int]) -> DataFrame:
        """Read the given months, including the ``batch`` column, without listing files in other partitions."""
        partition_paths = list_matching(
            self.spark, f"{self.folder}/month={{{','.join(map(str, months))}}}"
        )
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("batch", "long")
        )
        return (
            (reader.option("basePath", self.folder) if partition_paths else reader)
            .parquet(*partition_paths)
            .drop("month")
        )


def deduplicate_across_batches(
    batch_df: DataFrame, batch_id: int, folder: str, key: str, time_col: str
) -> DataFrame:
    """Deduplicate a materialized micro-batch by ``key``, dropping keys seen in earlier batches.

    Assumes duplicates are identical in all columns, so ``time_col`` puts them in the same month partition.
    """
    batch_keys = batch_df.select(key)
    journal = Journal(batch_df.sparkSession, folder, batch_keys.schema, time_col)
    months, min_key, max_key = batch_df.selectExpr(
        f"collect_set({month_index_sql(time_col)})", f"min({key})", f"max({key})"
    ).first()
    seen_keys = (
        journal.read(months)
        .filter((col("batch") < batch_id) & col(key).between(min_key, max_key))
        .select(key)
    )
    duplicate_keys = materialize(
        join_lookup(seen_keys, batch_keys, [key], "left_semi").distinct()
    )
    deduplicated_df = materialize(
        join_lookup(batch_df, duplicate_keys, [key], "left_anti").distinct()
    )
    journal.append(deduplicated_df, batch_id, order=key)
    return deduplicated_df
