"""Streaming jobs fed by replaying historical warehouse data. Each job stops and resumes between two loads."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.columns import named_exprs
from cohortwise.operators.features import complete_rows, customer_features
from cohortwise.operators.kmeans import refine_centres
from cohortwise.queries.inputs import start_centres, materialize_and_fit_scaler
from cohortwise.sources.csv_archive import unpack_lines
from cohortwise.sources.model_store import get_model_set
from cohortwise.sources.warehouse import (
    get_evenly_spaced_cutoffs,
    read_table,
    get_recent_cutoffs,
    split_by_arrival,
)
from cohortwise.storage import fresh_folder
from cohortwise.streaming import activity, centres, customers, ingest, labels, uptake
from cohortwise.streaming.replay import ReplaySource, replay

N_LOADS = 3


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the secondary ledger's CSV files exactly once as they arrive and return per-file totals."""
    lines = read_table(spark, data_dir, "csv_export_lines")
    landing_dir = fresh_folder(spark, "inbox")
    output_dir = fresh_folder(spark, "ingest")
    loads = (
        lines.filter(f"pmod(xxhash64(file_name), {N_LOADS}) = {load_index}")
        for load_index in range(N_LOADS)
    )
    replay(
        spark,
        (unpack_lines(load, landing_dir) for load in loads),
        lambda: ingest.ingest_csv(spark, landing_dir, output_dir),
    )
    agg_exprs = named_exprs(
        n_rows="count(*)",
        n_customers="count(DISTINCT customer_id)",
        total_amount="coalesce(sum(amount), 0D)",
        last_date="max(transaction_date)",
    )
    return (
        ingest.ingested_transactions(spark, output_dir)
        .groupBy("file_name")
        .agg(*agg_exprs)
    )


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the ten customer features from the transaction stream and return the final table."""
    source = _create_transaction_source(spark, data_dir)
    output_dir = fresh_folder(spark, "features")
    replay(
        spark,
        source.deliveries(),
        lambda: customers.maintain_features(source.stream(), output_dir),
    )
    return customers.current_features(spark, output_dir)


def stream_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore customers with the saved models as their transactions arrive and return the latest scores."""
    source = _create_transaction_source(spark, data_dir)
    output_dir = fresh_folder(spark, "scores")
    crm = read_table(spark, data_dir, "crm_customers")
    models = get_model_set(read_table(spark, data_dir, "saved_models"))
    replay(
        spark,
        source.deliveries(),
        lambda: customers.maintain_scores(source.stream(), crm, models, output_dir),
    )
    return customers.current_scores(spark, output_dir)


def stream_response_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's training label from the response stream and return the final table."""
    source = _create_response_source(spark, data_dir)
    output_dir = fresh_folder(spark, "labels")
    replay(
        spark,
        source.deliveries(),
        lambda: labels.maintain_labels(source.stream(), output_dir),
    )
    return labels.current_labels(spark, output_dir)


def stream_weekly_segment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly transactions, spend and digital share by segment, deduplicating redelivered rows."""
    source = _create_transaction_source(spark, data_dir)
    output_dir = fresh_folder(spark, "activity")
    crm = read_table(spark, data_dir, "crm_customers")
    replay(
        spark,
        source.deliveries(),
        lambda: activity.maintain_weekly_activity(source.stream(), crm, output_dir),
    )
    return activity.current_weekly_activity(spark, output_dir)


def stream_offer_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the contact and transaction streams to find customers who used the offered product within 30 days."""
    contacts = _create_response_source(spark, data_dir)
    transactions = _create_transaction_source(spark, data_dir)
    campaigns = read_table(spark, data_dir, "campaigns")
    output_dir = fresh_folder(spark, "uptake")
    replay(
        spark,
        zip(contacts.deliveries(), transactions.deliveries()),
        lambda: uptake.maintain_uptake(
            contacts.stream(), transactions.stream(), campaigns, output_dir
        ),
    )
    return uptake.current_uptake(spark, output_dir)


def stream_kmeans_update(
    spark: SparkSession, data_dir: str, weeks: int = 2
) -> DataFrame:
    """Fit K-Means on data as of ``weeks`` weeks ago, then update the centres with each later week's transactions.

    Returns all centres after each batch. Batch 0 is the historical load, which leaves the centres unchanged.
    """
    transactions = read_table(spark, data_dir, "bank_transactions")
    cutoffs = get_recent_cutoffs(transactions, "loaded_at", weeks, timedelta(weeks=1))
    loads = split_by_arrival(transactions, "loaded_at", cutoffs)
    initial_features, scaler = materialize_and_fit_scaler(
        complete_rows(customer_features(loads[0]))
    )
    model = refine_centres(initial_features, start_centres(spark, data_dir, scaler))
    source = ReplaySource(loads)
    output_dir = fresh_folder(spark, "centres")
    replay(
        spark,
        source.deliveries(),
        lambda: centres.maintain_centres(source.stream(), model.centres, output_dir),
    )
    return centres.read_centre_history(spark, output_dir)


def _create_transaction_source(spark: SparkSession, data_dir: str) -> ReplaySource:
    return _create_replay_source(
        read_table(spark, data_dir, "bank_transactions"), "loaded_at"
    )


def _create_response_source(spark: SparkSession, data_dir: str) -> ReplaySource:
    return _create_replay_source(
        read_table(spark, data_dir, "campaign_responses"), "recorded_at"
    )


def _create_replay_source(table: DataFrame, arrival_col: str) -> ReplaySource:
    return ReplaySource(
        split_by_arrival(
            table, arrival_col, get_evenly_spaced_cutoffs(table, arrival_col, N_LOADS)
        )
    )
