"""Incrementally update customer features and scores from a transaction stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cohortwise.functions.columns import named_exprs, timestamp_literal
from cohortwise.functions.frames import require_columns
from cohortwise.operators.features import (
    OTHER_PRODUCT,
    complete_rows,
    features_from_totals,
    latest_date,
    transaction_totals,
)
from cohortwise.operators.joins import join_lookup
from cohortwise.operators.labels import with_segments
from cohortwise.operators.scoring import with_scores, filter_out_noise
from cohortwise.schemas import CUSTOMER_ID, FEATURES, TRANSACTION_COLUMNS
from cohortwise.sources.upsert_table import UpsertTable
from cohortwise.streaming.batches import upsert_each_batch


def running_customer_totals(transactions: DataFrame) -> DataFrame:
    """Return a streaming aggregate of running totals per customer. Null customer IDs form their own group.

    There is no watermark, since late transactions must always be counted. State rows have a fixed size: products
    outside the catalogue increment a counter on a customer's first use instead of being collected in a set.
    """
    require_columns(transactions, [*TRANSACTION_COLUMNS, "txn_id"])
    distinct_other_products = (
        transactions.selectExpr(CUSTOMER_ID, OTHER_PRODUCT).dropna().dropDuplicates()
    )
    return (
        transactions.unionByName(distinct_other_products, allowMissingColumns=True)
        .groupBy(CUSTOMER_ID)
        .agg(
            *transaction_totals(), *named_exprs(n_other_products="count(other_product)")
        )
    )


def maintain_features(transactions: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert each micro-batch's updated customer totals into the table that ``current_features`` reads."""
    totals_table = _get_customer_table(transactions.sparkSession, folder, "customers")
    return upsert_each_batch(
        running_customer_totals(transactions), totals_table, folder
    )


def current_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's ten features, with recency measured from the latest transaction seen so far."""
    totals_table = _get_customer_table(spark, folder, "customers")
    return features_from_totals(
        totals_table.read(),
        timestamp_literal(latest_date(totals_table.versions(), "last_date")),
    )


def maintain_scores(
    transactions: DataFrame, crm: DataFrame, models: DataFrame, folder: str
) -> DataStreamWriter:
    """Rescore the customers updated in each micro-batch, as of their own latest transaction."""
    scores_table = _get_customer_table(transactions.sparkSession, folder, "scores")

    def score_batch(totals: DataFrame, batch_id: int) -> DataFrame:
        features = complete_rows(
            features_from_totals(totals, "last_date", keep=["last_date"]), FEATURES
        )
        matched_crm = join_lookup(
            crm, totals.select(CUSTOMER_ID), [CUSTOMER_ID], "left_semi"
        )
        scored_df = with_scores(
            filter_out_noise(with_segments(features, matched_crm), "segment"),
            models,
            ["segment"],
            FEATURES,
        )
        return scored_df.selectExpr(
            CUSTOMER_ID, "segment", "last_date AS scored_as_of", "propensity_score"
        )

    return upsert_each_batch(
        running_customer_totals(transactions), scores_table, folder, score_batch
    )


def current_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest score for each scored customer."""
    return _get_customer_table(spark, folder, "scores").read()


def _get_customer_table(spark: SparkSession, folder: str, name: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/{name}", [CUSTOMER_ID])
