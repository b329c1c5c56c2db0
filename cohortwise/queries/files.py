"""Queries over the secondary ledger's CSV files."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.plans.one_shot import csv_features, load_csv
from cohortwise.queries.inputs import unpack_csv_archive
from cohortwise.sources.csv_files import Delivery
from cohortwise.storage import fresh_folder


def csv_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load CSV files with differing schemas into one typed table and quarantine malformed records."""
    return load_csv(
        spark,
        unpack_csv_archive(spark, data_dir),
        output or fresh_folder(spark, "csv_load"),
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing required columns and the number of parseable rows in each file."""
    return Delivery.read(spark, unpack_csv_archive(spark, data_dir)).audit()


def features_from_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the ten customer features from parseable CSV rows and quarantine the rest under ``output``."""
    return csv_features(spark, unpack_csv_archive(spark, data_dir), output)
