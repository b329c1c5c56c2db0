"""Read the bank's input tables, each stored as a Parquet dataset under a common directory."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.columns import timestamp_literal
from cohortwise.storage import generate_unique_name


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the warehouse table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def register_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register a warehouse table as a temporary view and return the generated view name."""
    view_name = generate_unique_name(name)
    read_table(spark, data_dir, name).createTempView(view_name)
    return view_name


def split_by_arrival(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[datetime | None]
) -> list[DataFrame]:
    """Split ``df`` into incremental loads by arrival time: one per inclusive cutoff, plus one for the remainder."""
    predicates = [
        "false",
        *(f"{arrival_col} <= {timestamp_literal(cutoff)}" for cutoff in cutoffs),
        "true",
    ]
    return [
        df.filter(f"NOT {previous} AND {current}")
        for previous, current in pairwise(predicates)
    ]


def get_recent_cutoffs(
    df: DataFrame, arrival_col: str, n_loads: int, period: timedelta
) -> list[datetime | None]:
    """Return cutoffs that split ``df`` into a historical load and the last ``n_loads`` periods."""
    last = df.selectExpr(f"max({arrival_col})").first()[0]
    return [
        last and last - period * periods_back for periods_back in range(n_loads, 0, -1)
    ]


def get_evenly_spaced_cutoffs(
    df: DataFrame, arrival_col: str, n_loads: int
) -> list[datetime | None]:
    """Return cutoffs that split ``df`` into ``n_loads`` periods of equal length."""
    first, last = df.selectExpr(f"min({arrival_col})", f"max({arrival_col})").first()
    return [
        first and first + (last - first) * load_index / n_loads
        for load_index in range(1, n_loads)
    ]
