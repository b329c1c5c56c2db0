"""Queries that fit, apply and evaluate K-Means models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.frames import resolve_feature_columns
from cohortwise.operators import clustering, stability
from cohortwise.operators.audit import find_missing_features
from cohortwise.operators.features import complete_rows
from cohortwise.operators.history import last_two_years
from cohortwise.operators.kmeans import (
    N_CLUSTERS,
    KMeansModel,
    fit_kmeans,
    refine_centres,
)
from cohortwise.operators.scaling import Scaler
from cohortwise.operators.scoring import filter_out_noise
from cohortwise.queries.inputs import (
    load_complete_customers,
    load_segmented_customers,
    start_centres,
    materialize_and_fit_scaler,
)
from cohortwise.sources.model_store import load_kmeans, save_kmeans
from cohortwise.sources.outputs import write_parquet
from cohortwise.sources.warehouse import read_table
from cohortwise.storage import fresh_folder


def kmeans_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_clusters: int = N_CLUSTERS,
) -> DataFrame:
    """Cluster customers using the best of ten initializations. Save the scaler, centres and inertia to ``output``."""
    customers, scaler = materialize_and_fit_scaler(
        load_complete_customers(spark, data_dir)
    )
    return _save_model(
        spark, fit_kmeans(customers, scaler, n_clusters), output
    ).members(customers)


def kmeans_from_start_centres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run K-Means from business-defined initial centres, so cluster IDs are consistent across runs."""
    customers, scaler = materialize_and_fit_scaler(
        load_complete_customers(spark, data_dir)
    )
    return _save_model(
        spark, refine_centres(customers, start_centres(spark, data_dir, scaler)), output
    ).members(customers)


def nearest_centre_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's two nearest predefined centres, to identify customers near a cluster boundary."""
    customers, scaler = materialize_and_fit_scaler(
        load_complete_customers(spark, data_dir)
    )
    return start_centres(spark, data_dir, scaler).nearest_two(customers)


def kmeans_k_sweep(
    spark: SparkSession, data_dir: str, cluster_counts: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Return the centres, inertia and quality metrics for each cluster count, to help select k."""
    return clustering.sweep_cluster_counts(
        *materialize_and_fit_scaler(load_complete_customers(spark, data_dir)),
        cluster_counts,
    )


def cluster_any_numeric_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "app_usage",
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Cluster any numeric customer table and quarantine incomplete rows. Features default to all non-ID columns."""
    customers = read_table(spark, data_dir, table)
    features = resolve_feature_columns(customers, features)
    output = output or fresh_folder(spark, "kmeans")
    write_parquet(find_missing_features(customers, features), f"{output}/incomplete")
    customers = complete_rows(customers, features)
    return _save_model(
        spark, fit_kmeans(customers, Scaler.fit(customers, features)), output
    ).members(customers)


def cluster_segment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate learned clusters against manually defined marketing segments and measure their agreement."""
    customers, scaler = materialize_and_fit_scaler(
        load_segmented_customers(spark, data_dir)
    )
    clustered = refine_centres(
        customers, start_centres(spark, data_dir, scaler)
    ).centres.assign(customers)
    return clustering.cluster_agreement(
        filter_out_noise(clustered, "segment"), "cluster", "segment"
    )


def cluster_stability(
    spark: SparkSession, data_dir: str, n_resamples: int = 20
) -> DataFrame:
    """Measure how often each ``kmeans_segments`` cluster is recovered when refitting on resampled customers."""
    customers, scaler = materialize_and_fit_scaler(
        load_complete_customers(spark, data_dir)
    )
    return stability.compute_cluster_stability(
        customers, fit_kmeans(customers, scaler), n_resamples
    )


def segment_migration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute year-over-year cluster transitions using last year's saved model; -1 marks new or departed customers."""
    previous_year, current_year = map(
        complete_rows, last_two_years(read_table(spark, data_dir, "bank_transactions"))
    )
    previous_year, scaler = materialize_and_fit_scaler(previous_year)
    output = output or fresh_folder(spark, "kmeans")
    model = _save_model(
        spark,
        refine_centres(previous_year, start_centres(spark, data_dir, scaler)),
        output,
    )
    return clustering.cluster_migration(
        model.centres.assign(previous_year),
        load_kmeans(spark, output).centres.assign(current_year),
    )


def _save_model(
    spark: SparkSession, model: KMeansModel, output: str | None
) -> KMeansModel:
    save_kmeans(spark, model, output or fresh_folder(spark, "kmeans"))
    return model
