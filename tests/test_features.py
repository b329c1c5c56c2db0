from datetime import date, datetime, timedelta

import numpy as np
import pytest
from numpy.testing import assert_allclose

from cohortwise.operators import history, intervals, joins
from cohortwise.operators.audit import find_missing_features, require_complete
from cohortwise.operators.drift import feature_drift
from cohortwise.operators.features import complete_rows, customer_features
from cohortwise.operators.scaling import Scaler
from cohortwise.plans.backfill import backfill_features
from cohortwise.plans.incremental import FeatureStore
from cohortwise.queries.features import point_in_time_features, weekly_feature_backfill
from cohortwise.sources.demo_data import demo_responses, demo_transactions
from cohortwise.sources.warehouse import read_table
from tests.comparison import assert_same_table, run_reference_sql
from tests.tables import (
    customers,
    to_sorted_pandas,
    make_transactions,
    collect_sorted_rows,
)

EDGE_CASES = [
    (1, 1, "2023-12-01 00:00", 10.0, "digital", "checking", 100.0, None, 12),
    (2, 1, "2023-12-30 23:00", 30.0, None, "checking", 300.0, 40, 13),
    (3, 1, None, 20.0, "Digital", None, float("nan"), 41, 14),
    (4, 2, "2023-12-31 01:00", 5.0, "atm", "loan", 50.0, 30, 1),
    (5, 3, "2023-12-21 01:30", float("inf"), "branch", "", None, 55, 60),
    (6, None, "2023-12-31 02:00", 99.0, "digital", "savings", 1.0, 22, 2),
]


def test_customer_features_handle_edge_cases(spark):
    assert collect_sorted_rows(
        customer_features(make_transactions(spark, EDGE_CASES).repartition(3))
    ) == [
        (
            1,
            0,
            2,
            60.0,
            20.0,
            pytest.approx(10),
            pytest.approx(1 / 3),
            1,
            200.0,
            40,
            12,
        ),
        (2, 0, 1, 5.0, 5.0, 0.0, 0.0, 1, 50.0, 30, 1),
        (3, 10, 1, 0.0, None, 0.0, 0.0, 1, None, 55, 60),
    ]


def test_first_value_orders_by_date_then_value_without_txn_id(spark):
    ages = [
        (1, None, 1),
        (1, "2024-01-02", 2),
        (1, "2024-01-01", None),
        (1, "2024-01-01", 9),
        (1, "2024-01-01", 8),
    ]
    ages += [
        (2, None, 5),
        (2, None, 4),
        (3, "1900-01-01", 2**63 - 1),
        (3, "1900-01-01 00:00:00.000001", -(2**63)),
    ]
    transactions = make_transactions(
        spark,
        [
            (0, customer, day, 1.0, "digital", "loan", 1.0, age, 1)
            for customer, day, age in ages
        ],
    )
    features = customer_features(
        transactions.drop("txn_id", "loaded_at").repartition(3)
    )
    assert collect_sorted_rows(
        features.select("customer_id", "age", "digital_ratio")
    ) == [(1, 8, 1), (2, 4, 1), (3, 2**63 - 1, 1)]


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="balance"):
        customer_features(make_transactions(spark, EDGE_CASES).drop("balance"))


def test_incomplete_customers_are_reported_filtered_or_rejected(spark):
    features = customer_features(make_transactions(spark, EDGE_CASES))
    assert collect_sorted_rows(find_missing_features(features)) == [
        (3, "avg_balance"),
        (3, "avg_txn_amount"),
    ]
    assert list(to_sorted_pandas(complete_rows(features)).customer_id) == [1, 2]
    with pytest.raises(ValueError, match="avg_balance"):
        require_complete(find_missing_features(features))
    with pytest.raises(ValueError, match="avg_txn_amount, avg_balance"):
        Scaler.fit(features)


def test_scaler_uses_population_stddev_and_maps_constant_features_to_zero(spark):
    df = customers(spark, [[1, 0.1], [2, 0.1], [3, 0.1]])
    scaler = Scaler.from_table(Scaler.fit(df).to_table(spark))
    scaled = to_sorted_pandas(scaler.transform(df))
    assert_allclose(scaled.z_x0, [-1.224745, 0, 1.224745], atol=1e-6)
    assert list(scaled.z_x1) == [0, 0, 0] and scaler.scales[1] == 1


def test_non_numeric_feature_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="town is string"):
        Scaler.fit(customers(spark, [1, 2], town=["A", "B"]))


def test_window_start_and_weekly_run_times():
    assert history.window_start(datetime(2024, 2, 29, 7)) == datetime(2023, 2, 28, 7)
    monday = datetime(2024, 3, 4, 6)
    assert history.weekly_run_times(monday, 2) == [monday - timedelta(7), monday]
    assert history.weekly_run_times(monday - timedelta(seconds=1), 1) == [
        monday - timedelta(7)
    ]
    assert history.weekly_run_times(None, 13) == []


def test_backfill_rerun_overwrites_only_requested_week(spark, tmp_path):
    first_run = datetime(2024, 3, 4, 6)
    second_run = datetime(2024, 3, 11, 6)
    late_arriving_row = (2, 1, "2024-03-02", 7.0, *[None] * 5, "2024-03-09")
    backfill_features(
        make_transactions(spark, [(1, 1, "2024-03-01", 5.0), late_arriving_row]),
        [first_run, second_run],
        str(tmp_path),
    )
    weekly_features = backfill_features(
        make_transactions(spark, [(1, 2, "2024-03-01", 6.0)]),
        [first_run],
        str(tmp_path),
    )
    assert collect_sorted_rows(
        weekly_features.select("run_date", "customer_id", "monetary")
    ) == [
        (date(2024, 3, 4), 2, 6.0),
        (date(2024, 3, 11), 1, 12.0),
    ]


def test_backfill_handles_more_weeks_than_fit_in_one_pass(spark):
    run_times = history.weekly_run_times(datetime(2025, 6, 2, 6), 70)
    transactions = make_transactions(
        spark,
        [
            (week, 1, run_time.isoformat(), 1.0)
            for week, run_time in enumerate(run_times)
        ],
    )
    weekly_features = history.features_as_of_runs(transactions, run_times).select(
        "run_date", "frequency"
    )
    assert collect_sorted_rows(weekly_features) == [
        (run_time.date(), min(week + 1, 53)) for week, run_time in enumerate(run_times)
    ]


def test_backfill_matches_reference_with_hot_keys_preaggregated(
    spark, odd_bank, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 0)
    hot_keys_df = joins.hot_keys(
        read_table(spark, odd_bank, "bank_transactions"),
        ["customer_id"],
        n_partitions=1_000,
    )
    assert not hot_keys_df.isEmpty()
    monkeypatch.setattr(history, "hot_keys", lambda *_: hot_keys_df)
    assert_same_table(
        weekly_feature_backfill(spark, odd_bank).toArrow(),
        run_reference_sql(odd_bank, "weekly_feature_backfill"),
    )


def test_point_in_time_features_match_reference_with_time_buckets(
    spark, odd_bank, monkeypatch
):
    monkeypatch.setattr(intervals, "MAX_LISTED_INSTANTS", 0)
    assert_same_table(
        point_in_time_features(spark, odd_bank).toArrow(),
        run_reference_sql(odd_bank, "point_in_time_features"),
    )


def test_feature_store_counts_rows_once_across_overlapping_and_out_of_order_loads(
    spark, tmp_path
):
    transactions = make_transactions(
        spark, [(*row, f"2024-01-0{row[0] + 1}") for row in EDGE_CASES]
    )
    load_windows = [
        [datetime(2024, 1, day) for day in days]
        for days in ((3, 5), (1, 2), (3, 4), (1, 8), (2, 7))
    ]
    applied = [
        FeatureStore(spark, str(tmp_path)).apply(transactions, *window)
        for window in load_windows
    ]
    assert applied == [True, True, False, True, False]
    stored_features = FeatureStore(spark, str(tmp_path)).features()
    load_days = stored_features.selectExpr(
        "customer_id", "day(first_loaded_at)", "day(last_loaded_at)"
    )
    assert collect_sorted_rows(load_days) == [(1, 2, 4), (2, 5, 5), (3, 6, 6)]
    assert_same_table(
        stored_features.drop("first_loaded_at", "last_loaded_at").toArrow(),
        customer_features(transactions).toArrow(),
    )


def test_merged_stddev_is_numerically_stable_for_large_amounts(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    for day, amounts in {
        "2024-01-01": [1e9 + 0.01] * 3,
        "2024-01-02": [1e9 + 0.02],
    }.items():
        transactions = make_transactions(
            spark, [(1, 1, day, amount) for amount in amounts] + [(9, 2, day, 1234.56)]
        )
        store.apply(transactions, None, datetime.fromisoformat(day))
    expected = [np.std([0.01, 0.01, 0.01, 0.02], ddof=1), 0]
    assert_allclose(
        to_sorted_pandas(store.features()).std_txn_amount, expected, rtol=1e-4
    )


def test_feature_drift_handles_ties_and_empty_baseline(spark):
    baseline_df = customers(spark, [[1, np.nan], [2, np.nan], [2, np.nan], [3, np.nan]])
    assert collect_sorted_rows(
        feature_drift(baseline_df, customers(spark, [[2, 5], [4, 7]]))
    ) == [
        ("x0", 4, 2, 2.0, 3.0, 0.5),
        ("x1", 0, 2, None, 6.0, None),
    ]


def test_demo_data_has_expected_size_and_distributions(spark):
    transactions = to_sorted_pandas(demo_transactions(spark, 3_000), "txn_id")
    assert len(transactions) == 36_000 and transactions.notna().all().all()
    assert transactions.equals(
        to_sorted_pandas(demo_transactions(spark, 3_000), "txn_id")
    )
    assert transactions.transaction_date.between("2022-01-01", "2023-12-31").all()
    min_max = transactions[["customer_id", "age", "tenure_months"]].agg(["min", "max"])
    assert min_max.values.tolist() == [[1, 22, 1], [3_000, 74, 119]]
    tier_stats = (
        np.log(transactions.amount)
        .groupby(transactions.customer_id % 3)
        .agg(["mean", "std"])
    )
    assert_allclose(tier_stats, [[5.5, 0.8], [4.0, 0.6], [3.0, 0.5]], atol=0.03)
    assert_allclose(
        np.log(transactions.balance).agg(["mean", "std"]), [8, 1.2], atol=0.03
    )
    channel_shares = transactions.channel.value_counts(normalize=True)
    assert_allclose(
        channel_shares[["digital", "branch", "atm"]], [0.6, 0.25, 0.15], atol=0.01
    )
    assert_allclose(
        transactions.product_type.value_counts(normalize=True), [0.25] * 4, atol=0.01
    )
    responses = to_sorted_pandas(demo_responses(spark, 9_000))
    assert_allclose(
        responses.responded.groupby(responses.customer_id % 3).mean(),
        [0.25, 0.08, 0.08],
        atol=0.025,
    )
