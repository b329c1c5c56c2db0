"""Persist fitted models as plain Parquet tables, which are portable across engines and library versions."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from cohortwise.functions.frames import create_small_df
from cohortwise.functions.threads import run_concurrently
from cohortwise.operators.kmeans import KMeansModel
from cohortwise.operators.lloyd import Partition
from cohortwise.operators.scaling import SCALER_SCHEMA, Scaler
from cohortwise.sources.outputs import write_parquet

_CENTRES_SCHEMA = "cluster INT, centre ARRAY<DOUBLE>, mean ARRAY<DOUBLE>, n_customers BIGINT, inertia DOUBLE, moves INT"


def get_model_set(models_df: DataFrame, versions_back: int = 0) -> DataFrame:
    """Return the response models from ``versions_back`` versions before the latest ``saved_on``; empty if absent."""
    dates = (
        models_df.select("saved_on")
        .distinct()
        .orderBy(desc("saved_on"))
        .limit(versions_back + 1)
        .collect()
    )
    return models_df.filter(
        col("saved_on").isin([row.saved_on for row in dates[versions_back:]])
    )


def save_scaler(spark: SparkSession, scaler: Scaler, model_dir: str) -> None:
    """Write each feature's mean and scale to the ``scaler`` table under ``model_dir``."""
    write_parquet(scaler.to_table(spark).coalesce(1), f"{model_dir}/scaler")


def save_kmeans(spark: SparkSession, model: KMeansModel, model_dir: str) -> None:
    """Write the ``scaler`` and ``centres`` tables. ``centres`` also stores the inertia and iteration count."""
    clustering = model.partition
    clusters = zip(
        clustering.centres.tolist(),
        clustering.means.tolist(),
        map(int, clustering.sizes),
    )
    rows = [
        (cluster, *values, clustering.inertia, clustering.moves)
        for cluster, values in enumerate(clusters)
    ]
    centres = create_small_df(spark, rows, _CENTRES_SCHEMA).coalesce(1)
    run_concurrently(
        spark,
        lambda: save_scaler(spark, model.scaler, model_dir),
        lambda: write_parquet(centres, f"{model_dir}/centres"),
    )


def load_kmeans(spark: SparkSession, model_dir: str) -> KMeansModel:
    """Load a model saved by ``save_kmeans``."""
    scaler = Scaler.from_table(
        spark.read.schema(SCALER_SCHEMA).parquet(f"{model_dir}/scaler")
    )
    rows = sorted(
        spark.read.schema(_CENTRES_SCHEMA).parquet(f"{model_dir}/centres").collect()
    )
    shape = (len(rows), len(scaler.features))
    clustering = Partition(
        centres=np.reshape([row.centre for row in rows], shape),
        means=np.reshape([row.mean for row in rows], shape),
        sizes=np.array([row.n_customers for row in rows], float),
        inertia=rows[0].inertia if rows else 0.0,
        moves=rows[0].moves if rows else 0,
    )
    return KMeansModel(scaler, clustering)
