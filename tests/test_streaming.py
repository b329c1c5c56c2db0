"""Test the streaming jobs with out-of-order rows, duplicates across batches, and batch replay after a crash."""

import re
from collections.abc import Iterable, Iterator
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from cohortwise.functions.frames import create_small_df
from cohortwise.operators import joins
from cohortwise.operators.kmeans import Centres
from cohortwise.operators.scaling import Scaler
from cohortwise.sources.csv_archive import unpack_lines
from cohortwise.sources.model_store import get_model_set
from cohortwise.sources.warehouse import read_table
from cohortwise.streaming import activity, centres, customers, ingest, labels, uptake
from cohortwise.streaming.journal import (
    Journal,
    materialize_with_days,
    get_months_spanned,
)
from cohortwise.streaming.replay import ReplaySource, replay
from tests.comparison import assert_same_table, run_reference_sql
from tests.tables import to_sorted_pandas, make_transactions, collect_sorted_rows


@pytest.fixture
def table(spark, odd_bank):
    return lambda name: read_table(spark, odd_bank, name)


@pytest.fixture
def shuffled(table):
    """Batch a table by row index. ``odd_bank`` is randomly ordered, so duplicates span batches and events arrive out of order."""
    return lambda name: ReplaySource(
        [
            table(name).where(f"_metadata.row_index % 3 = {batch_id}")
            for batch_id in range(3)
        ]
    )


@pytest.fixture
def run_with_crash(spark, tmp_path):
    """Like ``replay``, but simulate a crash by deleting the second batch's checkpoint commit before the last batch runs."""

    def inject_crash(deliveries: Iterable) -> Iterator:
        for batch_id, delivery in enumerate(deliveries):
            if batch_id == 2:
                (tmp_path / "progress/commits/1").unlink()
            yield delivery

    return lambda deliveries, job: replay(spark, inject_crash(deliveries), job)


def test_customer_features(spark, odd_bank, shuffled, run_with_crash, tmp_path):
    source = shuffled("bank_transactions")
    output_dir = str(tmp_path)
    run_with_crash(
        source.deliveries(),
        lambda: customers.maintain_features(source.stream(), output_dir),
    )
    assert_same_table(
        customers.current_features(spark, output_dir).toArrow(),
        run_reference_sql(odd_bank, "customer_features"),
    )


def test_scores(spark, odd_bank, table, shuffled, run_with_crash, tmp_path):
    source = shuffled("bank_transactions")
    output_dir = str(tmp_path)
    static_dfs = table("crm_customers"), get_model_set(table("saved_models"))
    run_with_crash(
        source.deliveries(),
        lambda: customers.maintain_scores(source.stream(), *static_dfs, output_dir),
    )
    assert_same_table(
        customers.current_scores(spark, output_dir).toArrow(),
        run_reference_sql(odd_bank, "stream_propensity_scores"),
    )


def test_labels(spark, odd_bank, shuffled, run_with_crash, tmp_path):
    source = shuffled("campaign_responses")
    output_dir = str(tmp_path)
    run_with_crash(
        source.deliveries(), lambda: labels.maintain_labels(source.stream(), output_dir)
    )
    assert_same_table(
        labels.current_labels(spark, output_dir).toArrow(),
        run_reference_sql(odd_bank, "stream_response_labels"),
    )
    assert not (tmp_path / "progress/state").exists()


def test_weekly_activity(spark, odd_bank, table, shuffled, run_with_crash, tmp_path):
    source = shuffled("bank_transactions")
    crm_df = table("crm_customers")
    output_dir = str(tmp_path)
    run_with_crash(
        source.deliveries(),
        lambda: activity.maintain_weekly_activity(source.stream(), crm_df, output_dir),
    )
    expected = run_reference_sql(odd_bank, "stream_weekly_segment_activity")
    assert_same_table(
        activity.current_weekly_activity(spark, output_dir).toArrow(), expected
    )
    assert not (tmp_path / "progress/state").exists()


def test_offer_uptake(spark, odd_bank, table, shuffled, run_with_crash, tmp_path):
    contact_source = shuffled("campaign_responses")
    txn_source = shuffled("bank_transactions")
    output_dir = str(tmp_path)
    deliveries = zip(contact_source.deliveries(), txn_source.deliveries())
    campaigns_df = table("campaigns")
    run_with_crash(
        deliveries,
        lambda: uptake.maintain_uptake(
            contact_source.stream(), txn_source.stream(), campaigns_df, output_dir
        ),
    )
    assert_same_table(
        uptake.current_uptake(spark, output_dir).toArrow(),
        run_reference_sql(odd_bank, "stream_offer_uptake"),
    )


def test_csv_ingest(spark, odd_bank, table, run_with_crash, tmp_path):
    input_dir = f"{tmp_path}/inbox"
    output_dir = str(tmp_path)
    lines_df = table("csv_export_lines")
    deliveries = (
        unpack_lines(lines_df.where(f"ascii(file_name) % 3 = {batch_id}"), input_dir)
        for batch_id in range(3)
    )
    run_with_crash(deliveries, lambda: ingest.ingest_csv(spark, input_dir, output_dir))
    assert_same_table(
        ingest.ingested_transactions(spark, output_dir).toArrow(),
        run_reference_sql(odd_bank, "csv_transactions"),
    )
    n_rejected = sum(
        run_reference_sql(odd_bank, "csv_file_audit")["n_rejected"].to_pylist()
    )
    assert spark.read.parquet(f"{output_dir}/rejected_lines").count() == n_rejected


def test_ingested_table_is_empty_before_first_file(spark, tmp_path):
    assert (
        ingest.ingested_transactions(spark, str(tmp_path))
        .select("file_name", "amount")
        .count()
        == 0
    )


def test_late_row_scans_only_surrounding_month_partitions(spark, tmp_path, monkeypatch):
    days = [f"2024-{month:02d}-10" for month in range(1, 13)]
    contact_rows = [(1, datetime.fromisoformat(day), 7) for day in days]
    contacts_df = create_small_df(
        spark, contact_rows, "customer_id LONG, sent_at TIMESTAMP_NTZ, campaign_id LONG"
    )
    on_time_df = make_transactions(
        spark,
        [
            (txn_id, 1, f"{day} 12:00", 1.0, "atm", "loan")
            for txn_id, day in enumerate(days)
        ],
    )
    late_df = make_transactions(spark, [(99, 1, "2024-03-20", 1.0, "atm", "loan")])
    contact_source = ReplaySource([contacts_df, contacts_df.limit(0)])
    txn_source = ReplaySource([on_time_df, late_df])
    campaigns_df = create_small_df(
        spark, [(7, "loan")], "campaign_id LONG, offer STRING"
    )
    scanned_months = set()
    original_read = Journal.read

    def read_spy(journal, months):
        df = original_read(journal, months)
        scanned_months.update(
            int(re.search(r"month=(\d+)", file)[1]) - 2024 * 12
            for file in df.inputFiles()
        )
        return df

    monkeypatch.setattr(Journal, "read", read_spy)
    deliveries = (
        scanned_months.clear()
        for _ in zip(contact_source.deliveries(), txn_source.deliveries())
    )
    replay(
        spark,
        deliveries,
        lambda: uptake.maintain_uptake(
            contact_source.stream(), txn_source.stream(), campaigns_df, str(tmp_path)
        ),
    )
    assert scanned_months == {2, 3, 4}
    # The February offer's 30-day window includes March's on-time transaction; the March offer's includes the late one.
    assert (
        list(
            to_sorted_pandas(
                uptake.current_uptake(spark, str(tmp_path)), "sent_at"
            ).n_transactions
        )
        == [1, 2, 2] + [1] * 9
    )


@pytest.mark.parametrize(
    ("times", "months"),
    [
        ([], []),
        ([None], [0]),
        (
            ["2024-03-01 23:59:59", "2024-03-01", "2024-07-31"],
            [2024 * 12 + month for month in (1, 2, 3, 7)],
        ),
        (["0001-01-01", "+10000-01-31"], [12, 13, 120_001]),
    ],
)
def test_get_months_spanned_triggers_no_jobs_after_materialization(
    spark, without_jobs, times, months
):
    df = create_small_df(spark, [(time,) for time in times], "time STRING")
    materialized_df, days = materialize_with_days(
        df.selectExpr("CAST(time AS TIMESTAMP_NTZ) AS instant"), "instant"
    )
    assert materialized_df.count() == len(times)
    assert without_jobs(lambda: get_months_spanned(days, "day - 30", "day")) == months


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_uptake_handles_edge_case_rows_and_empty_batches(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    sent_at = datetime(2024, 1, 31, 18)
    contact_rows = [
        (1, sent_at, 7),
        (1, sent_at, 7),
        (1, sent_at, 8),
        (1, sent_at, None),
        (None, sent_at, 7),
        (1, None, 7),
    ]
    contacts_df = create_small_df(
        spark, contact_rows, "customer_id LONG, sent_at TIMESTAMP_NTZ, campaign_id LONG"
    )
    matched_rows = [
        (1, 1, "2024-01-31 18:00:01", 1.0, "atm", "loan"),
        (2, 1, "2024-03-01 18:00", np.nan, "atm", "loan"),
    ]
    unmatched_rows = [
        (3, 1, "2024-01-31 18:00", 1.0, "atm", "loan"),
        (4, 1, "2024-03-01 18:00:01", 1.0, "atm", "loan"),
        (5, 1, "2024-02-10", 1.0, "atm", None),
        (6, 1, "2024-02-10", 1.0, "atm", "Loan"),
        (7, None, "2024-02-10", 1.0, "atm", "loan"),
        (8, 1, None, 1.0, "atm", "loan"),
    ]
    contact_source = ReplaySource(
        [contacts_df.limit(0), contacts_df.limit(0), contacts_df]
    )
    txn_source = ReplaySource(
        [
            make_transactions(spark, rows)
            for rows in ([], matched_rows + unmatched_rows, matched_rows[:1])
        ]
    )
    campaigns_df = create_small_df(
        spark, [(7, "loan"), (8, None)], "campaign_id LONG, offer STRING"
    )
    deliveries = zip(contact_source.deliveries(), txn_source.deliveries())
    replay(
        spark,
        deliveries,
        lambda: uptake.maintain_uptake(
            contact_source.stream(), txn_source.stream(), campaigns_df, str(tmp_path)
        ),
    )
    first_use_at = datetime(2024, 1, 31, 18, 0, 1)
    assert collect_sorted_rows(uptake.current_uptake(spark, str(tmp_path))) == [
        (7, 1, sent_at, 2, first_use_at, 1.0)
    ]


def test_large_batch_scans_transactions_once_and_joins_only_those_following_an_offer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    contact_rows = [(customer_id, datetime(2024, 1, 10), 7) for customer_id in (1, 2)]
    contact_source = ReplaySource(
        [
            create_small_df(
                spark,
                contact_rows,
                "customer_id LONG, sent_at TIMESTAMP_NTZ, campaign_id LONG",
            )
        ]
    )
    product_usage = [
        ("2024-01-09", "loan"),
        ("2024-01-20", "loan"),
        ("2024-01-20", "savings"),
        ("2024-02-10", "loan"),
    ]
    txn_rows = [
        (txn_id, 1 + txn_id % 2, day, 1.0, "atm", product)
        for txn_id, (day, product) in enumerate(product_usage)
    ]
    txn_source = ReplaySource([make_transactions(spark, txn_rows)])
    campaigns_df = create_small_df(
        spark, [(7, "loan")], "campaign_id LONG, offer STRING"
    )
    join_inputs = []
    original_summarise_at = uptake.summarise_at

    def summarise_at_spy(contacts_df, candidates_df, *args):
        join_inputs.append(
            (
                collect_sorted_rows(candidates_df.select("txn_id")),
                candidates_df.inputFiles(),
            )
        )
        return original_summarise_at(contacts_df, candidates_df, *args)

    monkeypatch.setattr(uptake, "summarise_at", summarise_at_spy)
    deliveries = zip(contact_source.deliveries(), txn_source.deliveries())
    replay(
        spark,
        deliveries,
        lambda: uptake.maintain_uptake(
            contact_source.stream(), txn_source.stream(), campaigns_df, str(tmp_path)
        ),
    )
    assert join_inputs == [([(1,)], [])]
    assert collect_sorted_rows(
        uptake.current_uptake(spark, str(tmp_path)).select(
            "customer_id", "n_transactions"
        )
    ) == [(2, 1)]
    [january_file] = tmp_path.glob(f"history/month={2024 * 12 + 1}/*/*.parquet")
    assert pq.ParquetFile(january_file).read()["campaign_id"].to_pylist() == [
        None,
        None,
        None,
        7,
        7,
    ]


def test_centres_are_stable_on_stationary_data_and_track_drift(
    spark, run_with_crash, tmp_path
):
    def make_batch(day: str, balances: dict[int, float]):
        return make_transactions(
            spark,
            [
                (n, n, day, 10.0, "atm", "loan", balance, 30, 5)
                for n, balance in balances.items()
            ],
        )

    baseline_balances = {1: 90.0, 2: 110.0, 3: 890.0, 4: 910.0}
    scaler = Scaler(("recency", "avg_balance"), np.zeros(2), np.ones(2), 4)
    trained_centres = Centres(scaler, np.array([[0.0, 100], [0, 900]]))
    source = ReplaySource(
        [
            make_batch("2024-01-01", baseline_balances),
            make_batch("2024-01-11", baseline_balances),
            make_batch("2024-01-21", {1: 390.0, 2: 410.0}),
        ]
    )
    run_with_crash(
        source.deliveries(),
        lambda: centres.maintain_centres(
            source.stream(), trained_centres, str(tmp_path)
        ),
    )
    history_pdf = to_sorted_pandas(
        centres.read_centre_history(spark, str(tmp_path)), "cluster", "batch"
    )
    assert_allclose(history_pdf.avg_balance, [100, 100, 200, 900, 900, 900])
    assert_allclose(history_pdf.recency, [0, 0, 0, 0, 0, 10])
    assert_allclose(history_pdf.drift, [0, 0, 100, 0, 0, 10])
    assert_allclose(
        [history_pdf.inertia[:3], history_pdf.untouched_inertia[:3]],
        [[400, 400, 400], [400, 400, 20_600]],
    )
