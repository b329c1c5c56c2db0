"""Incrementally update each customer's training label from the campaign response stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortwise.functions.columns import named_exprs
from cohortwise.operators.labels import BEST_OUTCOME
from cohortwise.schemas import CUSTOMER_ID
from cohortwise.sources.upsert_table import UpsertTable
from cohortwise.streaming.batches import upsert_each_batch
from cohortwise.streaming.journal import deduplicate_across_batches


def maintain_labels(responses: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert the labels changed by each micro-batch. Each response counts once, even if late or duplicated."""
    labels_table = _get_labels_table(responses.sparkSession, folder)

    def compute_label_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
        partial_totals = deduplicate_across_batches(
            batch_df, batch_id, f"{folder}/seen", "response_id", "recorded_at"
        ).select(
            CUSTOMER_ID,
            "responded",
            *named_exprs(
                n_entries="1L",
                first_response_at="if(responded = 1, recorded_at, NULL)",
                last_sent_at="sent_at",
            ),
        )
        if labels_table.exists:
            partial_totals = partial_totals.unionByName(
                labels_table.matching(partial_totals)
            )
        agg_exprs = named_exprs(
            n_entries="sum(n_entries)",
            responded=BEST_OUTCOME,
            first_response_at="min(first_response_at)",
            last_sent_at="max(last_sent_at)",
        )
        return partial_totals.groupBy(CUSTOMER_ID).agg(*agg_exprs)

    projected_df = responses.select(
        "response_id", CUSTOMER_ID, "responded", "sent_at", "recorded_at"
    )
    return upsert_each_batch(
        projected_df.filter("customer_id IS NOT NULL"),
        labels_table,
        folder,
        compute_label_updates,
    )


def current_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contacted customer's label, entry count, first response time and last send time."""
    return _get_labels_table(spark, folder).read()


def _get_labels_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/labels", [CUSTOMER_ID])
