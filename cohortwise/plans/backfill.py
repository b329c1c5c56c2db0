"""Backfill the feature tables for past weekly runs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from cohortwise.operators.history import features_as_of_runs
from cohortwise.sources.outputs import replace_partitions


def backfill_features(
    transactions: DataFrame, run_times: Sequence[datetime], output_dir: str
) -> DataFrame:
    """Overwrite only the given runs' ``run_date`` partitions with their features, and return the full table."""
    return replace_partitions(
        features_as_of_runs(transactions, run_times), output_dir, "run_date"
    )
