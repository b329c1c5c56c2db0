"""Helpers for building test DataFrames and collecting results."""

from collections.abc import Sequence
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.frames import create_small_df
from cohortwise.operators.scaling import Scaler
from cohortwise.schemas import TRANSACTION_TYPES

_WAREHOUSE_TRANSACTION_TYPES = {
    "txn_id": "BIGINT",
    **TRANSACTION_TYPES,
    "loaded_at": "TIMESTAMP_NTZ",
}


def make_transactions(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Build a transactions DataFrame from rows in warehouse column order, with timestamps as ISO strings.

    Omitted values are null, except ``loaded_at``, which defaults to the transaction date.
    """
    padded_rows = [
        [*row, *[None] * (len(_WAREHOUSE_TRANSACTION_TYPES) - len(row))] for row in rows
    ]
    for row in padded_rows:
        row[2], row[-1] = (
            timestamp and datetime.fromisoformat(timestamp)
            for timestamp in (row[2], row[-1] or row[2])
        )
    return create_small_df(
        spark,
        padded_rows,
        ", ".join(
            f"{name} {data_type}"
            for name, data_type in _WAREHOUSE_TRANSACTION_TYPES.items()
        ),
    )


def customers(
    spark: SparkSession, values, n_partitions: int = 3, **columns
) -> DataFrame:
    """Build an unordered DataFrame with customer IDs 0, 1, ..., features ``x0``, ``x1``, ... and any extra columns."""
    values = np.asarray(values, dtype=float).reshape(len(values), -1)
    features = {f"x{index}": column for index, column in enumerate(values.T)}
    table = pa.table({"customer_id": np.arange(len(values)), **features, **columns})
    return spark.createDataFrame(table).repartition(n_partitions, "customer_id")


def make_identity_scaler(values) -> Scaler:
    """Return a scaler that leaves the features built by ``customers`` unchanged."""
    n_features = np.asarray(values).reshape(len(values), -1).shape[1]
    return Scaler(
        tuple(f"x{index}" for index in range(n_features)),
        np.zeros(n_features),
        np.ones(n_features),
        len(values),
    )


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    """Convert to a pandas DataFrame sorted by ``sort_cols`` (``customer_id`` by default)."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_cols or ["customer_id"]), ignore_index=True)
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def make_blobs(
    sizes: Sequence[int], width: int = 3, spread: float = 0.3, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate Gaussian blobs around well-separated centres and return the shuffled points and their labels."""
    rng = np.random.default_rng(seed)
    labels = rng.permutation(np.repeat(np.arange(len(sizes)), sizes))
    centres = (
        4 * np.arange(len(sizes))[:, None] * rng.choice([-1, 1], (len(sizes), width))
    )
    return centres[labels] + rng.normal(0, spread, (len(labels), width)), labels.astype(
        np.int32
    )
