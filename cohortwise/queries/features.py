"""Queries that build feature tables and run data quality checks."""

from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.columns import named_exprs, timestamp_literal, total
from cohortwise.operators import audit, drift, features, history, profiles
from cohortwise.plans import weekly
from cohortwise.plans.backfill import backfill_features
from cohortwise.plans.incremental import FeatureStore
from cohortwise.plans.stages import Run
from cohortwise.queries.inputs import (
    load_complete_customers,
    materialize_and_fit_scaler,
)
from cohortwise.schemas import CUSTOMER_ID, FEATURES
from cohortwise.sources.model_store import save_scaler
from cohortwise.sources.outputs import write_parquet
from cohortwise.sources.warehouse import read_table, get_recent_cutoffs, register_table
from cohortwise.storage import fresh_folder


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM, behavioural and demographic features from their full transaction history."""
    return features.customer_features(_read_transactions(spark, data_dir))


def extract_recent_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the weekly extract stage and return the saved features for the last twelve months."""
    run = Run(spark, output or fresh_folder(spark, "extract"))
    weekly.weekly_task(
        run,
        "extract",
        spark.table(register_table(spark, data_dir, "bank_transactions")),
    )
    return run.stored("features")


def transaction_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls and unexpected values in each transaction column, for review before a run."""
    return audit.audit_columns(_read_transactions(spark, data_dir))


def incomplete_customers(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine customers who cannot be clustered, listing their missing features.

    With ``strict``, raise after writing the quarantine output if it is not empty.
    """
    customers = features.customer_features(
        _read_transactions(spark, data_dir), keep=["n_rows AS n_transactions"]
    )
    missing_features = audit.find_missing_features(customers, keep=["n_transactions"])
    output = output or fresh_folder(spark, "quarantine")
    quarantined = write_parquet(missing_features, f"{output}/incomplete")
    if strict:
        audit.require_complete(quarantined)
    return quarantined


def standardized_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return z-scores for customers with complete features. Save the means and scales as a table under ``output``."""
    customers, scaler = materialize_and_fit_scaler(
        load_complete_customers(spark, data_dir)
    )
    save_scaler(spark, scaler, output or fresh_folder(spark, "scaler"))
    return scaler.transform(customers)


def incremental_feature_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the historical load and the last four weekly loads into a feature store, delivering one load twice.

    ``first_load`` and ``last_load`` index these five loads from 0, even if the store already holds earlier loads.
    """
    transactions = _read_transactions(spark, data_dir)
    cutoffs = get_recent_cutoffs(transactions, "loaded_at", 4, timedelta(weeks=1))
    load_windows = list(
        pairwise([None, *cutoffs, cutoffs[-1] and cutoffs[-1] + timedelta(weeks=1)])
    )
    store = FeatureStore(spark, output or fresh_folder(spark, "feature_store"))
    for load_index in (0, 1, 2, 3, 3, 4):
        store.apply(transactions, *load_windows[load_index])
    load_index_exprs = {
        f"{prefix}_load": total(
            f"int({prefix}_loaded_at > {timestamp_literal(cutoff)})"
            for cutoff in cutoffs
        )
        for prefix in ("first", "last")
    }
    return store.features().select(
        CUSTOMER_ID, *FEATURES, *named_exprs(**load_index_exprs)
    )


def weekly_feature_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None, weeks: int = 13
) -> DataFrame:
    """Backfill features for recent weekly runs, using the warehouse data as of each run's start time."""
    transactions = _read_transactions(spark, data_dir)
    run_times = history.weekly_run_times(
        features.latest_date(transactions, "loaded_at"), weeks
    )
    return backfill_features(
        transactions, run_times, output or fresh_folder(spark, "backfill")
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign contact's outcome with the features available when the offer was sent."""
    responses = read_table(spark, data_dir, "campaign_responses")
    return history.features_at_contact(_read_transactions(spark, data_dir), responses)


def rfm_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5, as a baseline for learned segments."""
    return profiles.rfm_grades(customer_features(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the last twelve months and the preceding twelve."""
    return drift.feature_drift(
        *history.last_two_years(_read_transactions(spark, data_dir))
    )


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_transactions")
