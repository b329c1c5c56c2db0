"""Neighbourhood queries: density-based clustering, core distances and lookalike customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.clustering import compare_methods, log_dbscan_summary
from cohortwise.operators.dbscan import (
    MIN_POINTS,
    RADIUS,
    dbscan,
    dbscan_at_radii,
    density_counts,
)
from cohortwise.operators.labels import with_outcomes
from cohortwise.operators.neighbours import core_distances, nearest_customers
from cohortwise.queries.inputs import (
    load_complete_customers,
    materialize_and_fit_scaler,
)
from cohortwise.sources.warehouse import read_table

DEFAULT_TOLERANCE = 0.1


def dbscan_segments(
    spark: SparkSession,
    data_dir: str,
    radius: float = RADIUS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Cluster customers with exact DBSCAN. Outliers are labelled as noise (cluster -1)."""
    return log_dbscan_summary(
        dbscan(
            *materialize_and_fit_scaler(load_complete_customers(spark, data_dir)),
            radius,
            min_points
        )
    )


def approx_dbscan_segments(
    spark: SparkSession, data_dir: str, slack: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Run approximate DBSCAN with radius tolerance ``slack``, for data too dense for exact neighbour search."""
    return dbscan(
        *materialize_and_fit_scaler(load_complete_customers(spark, data_dir)),
        slack=slack
    )


def dbscan_radius_sweep(
    spark: SparkSession, data_dir: str, radius_tenths: Sequence[int] = (4, 6, 8, 10)
) -> DataFrame:
    """Count clusters and core, border and noise points at each candidate radius, to help tune the radius."""
    radii = [tenths / 10 for tenths in radius_tenths]
    labels = dbscan_at_radii(
        *materialize_and_fit_scaler(load_complete_customers(spark, data_dir)), radii
    )
    return density_counts(labels, radii).selectExpr(
        "int(rint(radius * 10)) AS radius_tenths", "* EXCEPT (radius)"
    )


def clustering_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare K-Means and DBSCAN on the same customers by cluster count, noise and both quality metrics."""
    centres = read_table(spark, data_dir, "start_centres")
    return compare_methods(
        load_complete_customers(spark, data_dir), start_centres=centres
    )


def approx_neighbour_distance(
    spark: SparkSession,
    data_dir: str,
    min_points: int = MIN_POINTS,
    slack: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Approximate each customer's core distance, overestimating by a relative error of at most ``slack``."""
    return core_distances(
        *materialize_and_fit_scaler(load_complete_customers(spark, data_dir)),
        min_points,
        slack
    )


def lookalike_customers(
    spark: SparkSession,
    data_dir: str,
    n_responders: int = 5,
    slack: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Find the nearest neighbours among past responders for each customer without a campaign outcome."""
    responses = read_table(spark, data_dir, "campaign_responses")
    customers, scaler = materialize_and_fit_scaler(
        with_outcomes(load_complete_customers(spark, data_dir), responses)
    )
    prospects = customers.filter("responded IS NULL")
    responders = customers.filter("responded = 1")
    neighbours = nearest_customers(prospects, responders, scaler, n_responders, slack)
    return neighbours.withColumnRenamed("neighbour_id", "responder_id")
