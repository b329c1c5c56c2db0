"""Incrementally update weekly totals per segment from a stream of transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cohortwise.operators.activity import weekly_totals
from cohortwise.schemas import CUSTOMER_ID
from cohortwise.sources.upsert_table import UpsertTable
from cohortwise.storage import materialize
from cohortwise.streaming.batches import upsert_each_batch
from cohortwise.streaming.journal import deduplicate_across_batches

_KEYS = ["week_start", "segment"]


def maintain_weekly_activity(
    transactions: DataFrame, crm: DataFrame, base_dir: str
) -> DataStreamWriter:
    """Deduplicate transactions and aggregate them by event-time week, no matter how late they arrive."""
    activity_table = _get_activity_table(transactions.sparkSession, base_dir)

    def merge_totals(batch_df: DataFrame, batch_id: int) -> DataFrame:
        totals = weekly_totals(
            deduplicate_across_batches(
                batch_df, batch_id, f"{base_dir}/seen", "txn_id", "transaction_date"
            ),
            crm,
        )
        if activity_table.exists:
            totals = materialize(totals)
            sums = [
                F.sum(name).alias(name) for name in totals.columns if name not in _KEYS
            ]
            totals = (
                activity_table.matching(totals)
                .unionByName(totals)
                .groupBy(*_KEYS)
                .agg(*sums)
            )
        return totals

    input_df = transactions.select(
        "txn_id", CUSTOMER_ID, "transaction_date", "amount", "channel"
    )
    return upsert_each_batch(
        input_df.dropna(subset=[CUSTOMER_ID, "transaction_date"]),
        activity_table,
        base_dir,
        merge_totals,
    )


def current_weekly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return the transaction count, total spend and digital ratio per week and segment."""
    totals = _get_activity_table(spark, base_dir).read()
    return totals.selectExpr(
        *_KEYS,
        "n_transactions",
        "total_amount",
        "n_digital / n_transactions AS digital_ratio",
    )


def _get_activity_table(spark: SparkSession, base_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{base_dir}/weeks", _KEYS)
