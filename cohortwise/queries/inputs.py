"""Derived input tables shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.features import complete_rows, customer_features
from cohortwise.operators.kmeans import Centres
from cohortwise.operators.labels import with_outcomes, with_segments
from cohortwise.operators.scaling import Scaler
from cohortwise.schemas import FEATURES
from cohortwise.sources.csv_archive import unpack_lines
from cohortwise.sources.warehouse import read_table
from cohortwise.storage import fresh_folder, materialize


def load_complete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers with all ten features populated."""
    return complete_rows(
        customer_features(read_table(spark, data_dir, "bank_transactions"))
    )


def load_segmented_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load customers with complete features and add their marketing ``segment``."""
    return with_segments(
        load_complete_customers(spark, data_dir),
        read_table(spark, data_dir, "crm_customers"),
    )


def load_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load segmented customers and add their ``responded`` label."""
    return with_outcomes(
        load_segmented_customers(spark, data_dir),
        read_table(spark, data_dir, "campaign_responses"),
    )


def materialize_and_fit_scaler(customers: DataFrame) -> tuple[DataFrame, Scaler]:
    """Materialize customers for reuse and return them with a scaler fitted on the ten features."""
    customers = materialize(customers)
    return customers, Scaler.fit(customers, FEATURES)


def start_centres(spark: SparkSession, data_dir: str, scaler: Scaler) -> Centres:
    """Load the business-defined initial centres, standardized with ``scaler``."""
    return Centres.given(scaler, read_table(spark, data_dir, "start_centres"))


def unpack_csv_archive(spark: SparkSession, data_dir: str) -> str:
    """Extract the secondary ledger's CSV files from the warehouse archive to a new directory and return its path."""
    csv_dir = fresh_folder(spark, "ledger")
    unpack_lines(read_table(spark, data_dir, "csv_export_lines"), csv_dir)
    return csv_dir
