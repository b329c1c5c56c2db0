"""Time-windowed features: the trailing twelve months, weekly backfills and point-in-time features for offers."""

import calendar
import math
from collections.abc import Sequence
from datetime import datetime, time, timedelta
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame

from cohortwise.functions.columns import array, named_exprs, timestamp_literal, total
from cohortwise.functions.frames import require_columns
from cohortwise.operators.features import (
    customer_features,
    features_from_totals,
    latest_date,
    merge_summaries,
    roll_up,
    summarise,
)
from cohortwise.operators.intervals import summarise_at
from cohortwise.operators.joins import hot_keys, filter_by_keys
from cohortwise.operators.labels import BEST_OUTCOME
from cohortwise.schemas import CUSTOMER_ID, TRANSACTION_COLUMNS
from cohortwise.storage import materialize

WINDOW_MONTHS = 12

# Each run in a pass takes one bit of a 64-bit integer mask.
RUNS_PER_PASS = 63

# A task keeps about this many totals in memory: one per customer and run, and at most one per transaction.
TOTALS_PER_TASK = 500_000

# The weekly run starts on Mondays at 06:00.
_RUN_WEEKDAY = calendar.MONDAY
_RUN_TIME = time(6)


def window_start(
    as_of: datetime | None, months: int = WINDOW_MONTHS
) -> datetime | None:
    """Subtract calendar months from ``as_of``, keeping the time of day and clamping the day to the month's end."""
    if as_of is None:
        return None
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    return as_of.replace(
        year, month + 1, min(as_of.day, calendar.monthrange(year, month + 1)[1])
    )


def in_window(as_of: datetime | None, months: int = WINDOW_MONTHS) -> str:
    """Return a SQL predicate for dates in ``(window_start, as_of]``, using literals to allow predicate pushdown."""
    start = window_start(as_of, months)
    return f"transaction_date > {timestamp_literal(start)} AND transaction_date <= {timestamp_literal(as_of)}"


def window_features(
    transactions: DataFrame,
    as_of: datetime | None,
    months: int = WINDOW_MONTHS,
    order: str | None = None,
) -> DataFrame:
    """Compute ``customer_features`` over the ``months`` up to ``as_of``. The result is empty if ``as_of`` is None."""
    require_columns(transactions, TRANSACTION_COLUMNS)
    return customer_features(
        transactions.filter(in_window(as_of, months)), order, snapshot=as_of
    )


def last_two_years(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the features for the previous and the latest twelve-month window, in that order."""
    as_of = latest_date(transactions)
    return window_features(transactions, window_start(as_of)), window_features(
        transactions, as_of
    )


def weekly_run_times(until: datetime | None, weeks: int) -> list[datetime]:
    """Return the start times of the latest weekly runs at or before ``until``, oldest first."""
    if until is None:
        return []
    latest = datetime.combine(
        until.date() - timedelta((until.weekday() - _RUN_WEEKDAY) % 7), _RUN_TIME
    )
    if latest > until:
        latest -= timedelta(weeks=1)
    return [latest - timedelta(weeks=weeks_ago) for weeks_ago in reversed(range(weeks))]


def features_as_of_runs(
    transactions: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Backfill the twelve-month features for each ``run_date``, using only the rows loaded by that run's start.

    The transactions are shuffled by customer once per ``RUNS_PER_PASS`` runs, into enough partitions for the totals to
    fit in memory. They are then aggregated by the set of runs they belong to, and only these summaries are exploded
    per run. Hot keys (accounts with too many rows for one task) are pre-aggregated before the shuffle.
    """
    require_columns(transactions, [*TRANSACTION_COLUMNS, "txn_id", "loaded_at"])
    run_batches = batched(run_times or [None], RUNS_PER_PASS)
    return reduce(
        DataFrame.unionByName,
        (_features_for_run_batch(transactions, batch) for batch in run_batches),
    )


def _features_for_run_batch(
    transactions: DataFrame, run_times: Sequence[datetime | None]
) -> DataFrame:
    run_starts = [timestamp_literal(run_time) for run_time in run_times]
    as_of_dates = transactions.selectExpr(
        *(
            f"max(transaction_date) FILTER (WHERE loaded_at <= {start})"
            for start in run_starts
        )
    ).first()
    runs_by_bit = {
        1 << index: run for index, run in enumerate(zip(run_starts, as_of_dates))
    }
    run_mask_sql = total(
        f"if(loaded_at <= {start} AND {in_window(as_of)}, {bit}L, 0L)"
        for bit, (start, as_of) in runs_by_bit.items()
    )
    runs_sql = array(
        f"struct({bit}L AS bit, date({start}) AS run_date, {timestamp_literal(as_of)} AS as_of)"
        for bit, (start, as_of) in runs_by_bit.items()
    )
    min_window_start = min(
        (window_start(as_of) for as_of in as_of_dates if as_of), default=None
    )
    df = transactions.filter(
        f"customer_id IS NOT NULL AND transaction_date > {timestamp_literal(min_window_start)}"
    ).selectExpr("*", f"{run_mask_sql} AS run_set")
    n_rows, n_customers = df.selectExpr(
        "count(*)", "approx_count_distinct(customer_id)"
    ).first()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil((n_rows + n_customers * len(runs_by_bit)) / TOTALS_PER_TASK), n_cores
    )
    skewed_keys = hot_keys(df, [CUSTOMER_ID], n_partitions)
    non_skewed_df = filter_by_keys(df, skewed_keys, "left_anti").repartition(
        n_partitions, CUSTOMER_ID
    )
    return _features_per_run(filter_by_keys(df, skewed_keys), runs_sql).unionByName(
        _features_per_run(non_skewed_df, runs_sql)
    )


def _features_per_run(df: DataFrame, runs_sql: str) -> DataFrame:
    """Compute the features for each run in the ``run_set`` bitmask. Input partitioned by customer needs no shuffle."""
    run_summaries = (
        summarise(df, [CUSTOMER_ID, "run_set"])
        .selectExpr("*", f"inline({runs_sql})")
        .filter("run_set & bit != 0")
    )
    keys = ["run_date", "as_of", CUSTOMER_ID]
    totals = roll_up(merge_summaries(run_summaries, keys), keys)
    return features_from_totals(totals, "as_of", ["run_date", CUSTOMER_ID])


def features_at_contact(
    transactions: DataFrame, responses: DataFrame, days: int = 365
) -> DataFrame:
    """Return each contact's outcome with the customer's point-in-time features as of when the offer was sent.

    A contact's history is the transactions dated in the ``days`` before ``sent_at`` and loaded by then, which prevents
    later data from leaking into training. Contacts without a history are dropped.
    """
    require_columns(transactions, [*TRANSACTION_COLUMNS, "txn_id", "loaded_at"])
    keys = [CUSTOMER_ID, "instant"]
    valid_responses = responses.withColumnRenamed("sent_at", "instant").dropna(
        subset=keys
    )
    contacts = materialize(
        valid_responses.groupBy(*keys).agg(*named_exprs(responded=BEST_OUTCOME))
    )
    history = transactions.selectExpr(
        "*",
        "greatest(transaction_date + INTERVAL 1 MICROSECOND, loaded_at) AS valid_from",
        f"transaction_date + INTERVAL {days} DAYS AS valid_to",
    )
    totals = roll_up(
        summarise_at(contacts, history, [CUSTOMER_ID], summarise, merge_summaries), keys
    )
    features = features_from_totals(
        totals.join(contacts, keys), "instant", keys, keep=["responded"]
    )
    return features.withColumnRenamed("instant", "sent_at")
