"""Queries over historical campaign responses."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators import campaigns
from cohortwise.sources.warehouse import read_table


def campaign_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of each campaign's list score."""
    return campaigns.list_score_auc(
        _read_responses(spark, data_dir), read_table(spark, data_dir, "campaigns")
    )


def list_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact list score deciles across all campaigns, keeping ties in the same decile."""
    return campaigns.list_deciles(_read_responses(spark, data_dir))


def segment_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response rates by segment and campaign."""
    tables = (
        read_table(spark, data_dir, name) for name in ("campaigns", "crm_customers")
    )
    return campaigns.response_rates(_read_responses(spark, data_dir), *tables)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_responses")
