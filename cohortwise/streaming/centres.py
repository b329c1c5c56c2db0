"""Incrementally update cluster centres to track customer behaviour between full clustering runs."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortwise.functions.columns import array, timestamp_literal
from cohortwise.functions.frames import create_small_df
from cohortwise.operators.features import (
    complete_rows,
    features_from_totals,
    latest_date,
)
from cohortwise.operators.kmeans import Centres
from cohortwise.operators.lloyd import Partition, cached_points, lloyd
from cohortwise.schemas import CUSTOMER_ID
from cohortwise.sources.upsert_table import UpsertTable
from cohortwise.storage import materialize
from cohortwise.streaming.batches import for_each_batch, upsert_batch
from cohortwise.streaming.customers import running_customer_totals

_HISTORY_COLUMNS = """
    batch BIGINT, cluster INT, as_of TIMESTAMP_NTZ, n_customers BIGINT,
    drift DOUBLE, inertia DOUBLE, untouched_inertia DOUBLE
"""


def maintain_centres(
    transactions: DataFrame,
    trained: Centres,
    base_dir: str,
    iterations_per_batch: int = 1,
) -> DataStreamWriter:
    """Update the centres after each micro-batch by running Lloyd iterations on all customers' current features.

    Inactive customers are included, since their recency grows with the stream's latest date. Iterations read one
    stored row of totals per customer, never the raw transactions. The scaler and cluster ids stay fixed.
    The stream must start with the transaction history, from which the totals are built.
    """
    spark = transactions.sparkSession
    scaler = trained.scaler
    totals = UpsertTable(spark, f"{base_dir}/customers", [CUSTOMER_ID])
    history = _get_centres_table(spark, base_dir)
    schema = ", ".join(
        [_HISTORY_COLUMNS, *(f"{name} DOUBLE" for name in scaler.features)]
    )

    def get_previous_centres(batch_id: int) -> np.ndarray:
        if not history.exists:
            return trained.points
        rows = (
            history.read()
            .filter(f"batch = {batch_id - 1}")
            .selectExpr("cluster", array(scaler.z_scores()))
            .collect()
        )
        return (
            np.array([point for _, point in sorted(rows)]) if rows else trained.points
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_batch(totals, batch_df, batch_id)
        if history.has_applied(batch_id):
            return
        as_of = latest_date(totals.versions(), "last_date")
        customers = complete_rows(
            features_from_totals(totals.read(), timestamp_literal(as_of)),
            scaler.features,
        )
        updated, baseline = _update_centres(
            materialize(customers),
            trained,
            get_previous_centres(batch_id),
            iterations_per_batch,
        )
        drifts = np.linalg.norm(updated.centres - trained.points, axis=1)
        inertias = updated.inertia_at_centres, baseline.inertia_at_centres
        rows = [
            (
                batch_id,
                cluster,
                as_of,
                int(updated.sizes[cluster]),
                drifts[cluster],
                *inertias,
                *centre,
            )
            for cluster, centre in enumerate(scaler.unscale(updated.centres))
        ]
        history.upsert(create_small_df(spark, rows, schema).coalesce(1), batch_id)

    return for_each_batch(
        running_customer_totals(transactions), process_batch, base_dir
    )


def read_centre_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return the unscaled centres after each batch, with cluster sizes and ``drift`` in z-score units.

    ``inertia`` is the total for the batch's updated centres; ``untouched_inertia`` is the trained centres' baseline.
    """
    return _get_centres_table(spark, base_dir).read()


def _update_centres(
    customers: DataFrame, trained: Centres, centres: np.ndarray, n_iterations: int
) -> list[Partition]:
    """Return the clustering results for the updated centres and for the trained baseline."""
    if customers.isEmpty() or not len(centres):
        return [Partition.empty(centres), Partition.empty(trained.points)]
    with cached_points(customers, trained.scaler) as blocks:
        return blocks.run([lloyd(centres, n_iterations), lloyd(trained.points, 0)])


def _get_centres_table(spark: SparkSession, base_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{base_dir}/centres", ["batch", "cluster"])
