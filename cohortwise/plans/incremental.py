"""Update a feature table incrementally without rescanning the transaction history."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.columns import named_exprs, timestamp_literal
from cohortwise.functions.frames import require_columns
from cohortwise.operators.features import (
    features_from_totals,
    latest_date,
    merge_summaries,
    roll_up,
    summarise,
)
from cohortwise.schemas import CUSTOMER_ID, TRANSACTION_COLUMNS
from cohortwise.sources.upsert_table import UpsertTable
from cohortwise.storage import materialize

log = logging.getLogger(__name__)

_LOAD_TIME_AGGREGATES = {
    "first_loaded_at": "min(first_loaded_at)",
    "last_loaded_at": "max(last_loaded_at)",
}


class FeatureStore:
    """A file-backed store of mergeable per-customer summaries and the load intervals they cover.

    Recency is computed at read time, so a load rewrites only the affected customers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._state = UpsertTable(spark, path, [CUSTOMER_ID, "other_product"])

    def apply(
        self, transactions: DataFrame, after: datetime | None, until: datetime | None
    ) -> bool:
        """Merge the rows with ``loaded_at`` in ``(after, until]``. A bound of None means ``datetime.min``.

        Intervals may overlap or arrive out of order: only unprocessed ranges are merged. Loads are therefore
        idempotent, and repeating one returns False.
        """
        require_columns(transactions, [*TRANSACTION_COLUMNS, "txn_id", "loaded_at"])
        interval = after or datetime.min, until or datetime.min
        gaps = self._gaps(*interval)
        if self._state.exists and not gaps:
            log.info("The load from %s to %s has already been applied", *interval)
            return False
        new_rows_filter = " OR ".join(
            f"loaded_at > {timestamp_literal(start)} AND loaded_at <= {timestamp_literal(end)}"
            for start, end in gaps
        )
        load_times = named_exprs(
            first_loaded_at="min(loaded_at)", last_loaded_at="max(loaded_at)"
        )
        summaries = summarise(
            transactions.filter(new_rows_filter or "false"), extra=load_times
        )
        if self._state.exists:
            summaries = materialize(summaries)
            summaries = merge_summaries(
                self._state.matching(summaries).unionByName(summaries),
                extra=_LOAD_TIME_AGGREGATES,
            )
        return self._state.upsert(
            summaries,
            "_".join(bound.isoformat().replace(":", "") for bound in interval),
        )

    def features(self) -> DataFrame:
        """Return each customer's ten features over all applied loads, with ``first_loaded_at`` and ``last_loaded_at``."""
        as_of_sql = timestamp_literal(latest_date(self._state.versions(), "last_date"))
        return features_from_totals(
            roll_up(self._state.read(), extra=_LOAD_TIME_AGGREGATES),
            as_of_sql,
            keep=list(_LOAD_TIME_AGGREGATES),
        )

    def _gaps(
        self, after: datetime, until: datetime
    ) -> list[tuple[datetime, datetime]]:
        """Return the ranges within ``(after, until]`` that no applied load covers."""
        applied_intervals = sorted(
            tuple(map(datetime.fromisoformat, batch_id.split("_")))
            for batch_id in self._state.batches
        )
        gaps = []
        for start, end in [*applied_intervals, (until, until)]:
            if after < min(start, until):
                gaps.append((after, min(start, until)))
            after = max(after, end)
        return gaps
