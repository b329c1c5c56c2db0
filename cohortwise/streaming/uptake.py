"""Join the campaign contact and transaction streams to measure offer uptake.

Either side may arrive arbitrarily late, so a stream-stream join could never evict state, and it would keep
a high-volume account's entire history in one state partition. Both sides are written to a journal instead.
Each micro-batch reads only the month partitions around its events and recomputes uptake for its customers' contacts.
Recomputing keeps the job idempotent when rows are redelivered or batches are retried.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import DataStreamWriter

from cohortwise.functions.columns import finite_or_null, named_exprs
from cohortwise.operators.intervals import summarise_at
from cohortwise.operators.joins import fits_broadcast, join_lookup, materialize_lookup
from cohortwise.schemas import CUSTOMER_ID
from cohortwise.sources.upsert_table import UpsertTable
from cohortwise.storage import materialize
from cohortwise.streaming.batches import for_each_batch
from cohortwise.streaming.journal import (
    Journal,
    materialize_with_days,
    get_months_spanned,
)

UPTAKE_DAYS = 30

_JOIN_KEYS = [CUSTOMER_ID, "product_type"]
_UPTAKE_AGGREGATES = {
    "n_transactions": "sum(n_transactions)",
    "first_use_at": "min(first_use_at)",
    "total_amount": "sum(total_amount)",
}


def maintain_uptake(
    responses: DataFrame,
    transactions: DataFrame,
    campaigns: DataFrame,
    folder: str,
    days: int = UPTAKE_DAYS,
) -> DataStreamWriter:
    """Track each contact's usage of the offered product within ``days`` days after the offer was sent."""
    spark = responses.sparkSession
    uptake_table = _get_uptake_table(spark, folder)
    offers = campaigns.selectExpr("campaign_id", "offer AS product_type")

    def recompute_uptake(events: DataFrame, batch_id: int) -> None:
        events, event_days = materialize_with_days(events, "instant")
        journal = Journal(spark, f"{folder}/history", events.schema, "instant")
        # Sorting by campaign_id separates transactions from contacts in each file, so a scan for one skips the other.
        journal.append(events, batch_id, order="campaign_id")
        contacts = join_lookup(
            _find_affected_contacts(journal, events, event_days, days),
            offers,
            ["campaign_id"],
        )
        contacts, offer_days = materialize_with_days(
            contacts, "instant", ["product_type"], materialize_lookup
        )
        usage_df = journal.read(
            get_months_spanned(offer_days, "day", f"day + {days}")
        ).filter("txn_id IS NOT NULL")
        if not fits_broadcast(contacts):
            # Without a broadcast, the join shuffles the transactions and scans them repeatedly to isolate skewed keys.
            usage_df = materialize(_filter_to_offer_windows(usage_df, offer_days, days))
        uptake_table.upsert(_compute_uptake(contacts, usage_df, days), batch_id)

    return for_each_batch(
        _union_events(responses, transactions), recompute_uptake, folder
    )


def current_uptake(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction count, first use time and total amount for each contact with a matching transaction."""
    return _get_uptake_table(spark, folder).read()


def _union_events(responses: DataFrame, transactions: DataFrame) -> DataFrame:
    """Union both streams. Contact events have a ``campaign_id`` and transaction events have a ``txn_id``."""
    contacts = responses.selectExpr(CUSTOMER_ID, "sent_at AS instant", "campaign_id")
    usage_df = transactions.selectExpr(
        CUSTOMER_ID,
        "transaction_date AS instant",
        "txn_id",
        "product_type",
        f"{finite_or_null('amount')} AS amount",
    )
    return contacts.unionByName(usage_df, allowMissingColumns=True).dropna(
        subset=[CUSTOMER_ID, "instant"]
    )


def _find_affected_contacts(
    journal: Journal, events: DataFrame, event_days: DataFrame, days: int
) -> DataFrame:
    """Return the contacts whose uptake may be affected by the new events."""
    lookback_months = get_months_spanned(event_days, f"day - {days}", "day")
    contacts = journal.read(lookback_months).filter("campaign_id IS NOT NULL")
    customers = materialize_lookup(events.select(CUSTOMER_ID).distinct())
    affected_contacts = join_lookup(contacts, customers, [CUSTOMER_ID], "left_semi")
    return affected_contacts.select("campaign_id", CUSTOMER_ID, "instant").distinct()


def _filter_to_offer_windows(
    usage_df: DataFrame, offer_days: DataFrame, days: int
) -> DataFrame:
    """Keep transactions dated 0 to ``days`` days after an offer of the same product, since no others can match."""
    window_days = offer_days.selectExpr(
        "product_type", f"explode(sequence(day, day + {days})) AS day"
    )
    usage_with_day = usage_df.selectExpr(
        *_JOIN_KEYS, "instant", "txn_id", "amount", "date(instant) AS day"
    )
    return usage_with_day.join(
        broadcast(window_days), ["product_type", "day"], "left_semi"
    ).drop("day")


def _compute_uptake(contacts: DataFrame, usage_df: DataFrame, days: int) -> DataFrame:
    usage_exprs = named_exprs(
        valid_from=f"instant - INTERVAL {days} DAYS",
        valid_to="instant - INTERVAL 1 MICROSECOND",
        n_transactions="1",
        first_use_at="instant",
        total_amount="coalesce(amount, 0D)",
    )
    usage_totals = summarise_at(
        contacts,
        usage_df.select(*_JOIN_KEYS, "txn_id", *usage_exprs),
        _JOIN_KEYS,
        _aggregate_distinct_usage,
        _aggregate_usage,
    )
    return contacts.join(usage_totals, [*_JOIN_KEYS, "instant"]).selectExpr(
        "campaign_id", CUSTOMER_ID, "instant AS sent_at", *_UPTAKE_AGGREGATES
    )


def _aggregate_distinct_usage(usage_df: DataFrame, by: list[str]) -> DataFrame:
    return _aggregate_usage(
        usage_df.select(*by, "txn_id", *_UPTAKE_AGGREGATES).distinct(), by
    )


def _aggregate_usage(usage_df: DataFrame, by: list[str]) -> DataFrame:
    return usage_df.groupBy(*by).agg(*named_exprs(**_UPTAKE_AGGREGATES))


def _get_uptake_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{folder}/uptake", ["campaign_id", CUSTOMER_ID, "sent_at"]
    )
