import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_array_equal
from pyspark.sql.functions import desc

from cohortwise.functions.frames import create_small_df
from cohortwise.operators import campaigns, joins, ranking
from tests import brute_force as brute
from tests.tables import customers, to_sorted_pandas, collect_sorted_rows


@pytest.mark.parametrize(
    ("scores", "deciles"),
    [
        (range(12), [1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 10]),
        ([0.5] * 12, [1] * 12),
        ([3], [1]),
        ([0.0, -0.0, 1], [1, 1, 10]),
    ],
)
def test_deciles_for_small_inputs(spark, scores, deciles):
    assert (
        list(
            to_sorted_pandas(
                ranking.quantile_bins(customers(spark, scores), 10, decile="x0")
            ).decile
        )
        == deciles
    )


@pytest.mark.parametrize("n_scores", range(1, 13))
def test_approximate_deciles_are_exact_for_small_inputs(spark, n_scores):
    binned_df = ranking.approximate_quantile_bins(
        spark.range(n_scores, numPartitions=1), 10, decile="id"
    )
    assert_array_equal(
        to_sorted_pandas(binned_df, "id").decile,
        brute.quantile_bins(np.arange(n_scores)),
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([0.0, 0.5]) | st.floats(allow_nan=False, allow_infinity=False),
        min_size=20,
    )
)
def test_quantile_bins_match_brute_force_for_finite_floats(spark, values):
    binned = to_sorted_pandas(
        ranking.quantile_bins(customers(spark, values), 7, bin="x0")
    )
    assert_array_equal(binned.bin, brute.quantile_bins(np.array(values), 7))


def test_quantile_bins_are_exact_with_low_sketch_accuracy(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SKETCH_ACCURACY", 20)
    monkeypatch.setattr(ranking, "MAX_SKETCHED_VALUES", 2_000)
    monkeypatch.setattr(ranking, "MAX_LISTED_VALUES", 5)
    values = np.concatenate(
        [np.random.default_rng(0).lognormal(0, 9, 4_000), np.full(2_000, 0.5)]
    )
    binned = to_sorted_pandas(
        ranking.quantile_bins(customers(spark, values), 10, up="x0", down="-x0")
    )
    assert_array_equal(
        [binned.up, binned.down],
        [brute.quantile_bins(values), brute.quantile_bins(-values)],
    )


def test_running_totals_span_range_partitions_of_large_group(spark, many_tasks):
    rng = np.random.default_rng(1)
    df = customers(
        spark, rng.integers(3, size=900), team=rng.choice([1, 1, 1, 2, 3], 900)
    )
    order_by = [desc("x0"), "customer_id"]
    actual = to_sorted_pandas(
        ranking.running_totals(df, ["team"], order_by, position="1", running="x0")
    )
    values_by_team = (
        actual.sort_values("x0", ascending=False, kind="stable").groupby("team").x0
    )
    assert_array_equal(actual.position, values_by_team.cumcount().sort_index() + 1)
    assert_array_equal(actual.running, values_by_team.cumsum().sort_index())
    assert_array_equal(
        actual.running_total, values_by_team.transform("sum").sort_index()
    )


def test_top_customers_large_n_path_matches_merge_path(spark, monkeypatch, many_tasks):
    scores_df = customers(spark, np.arange(200) % 7).withColumnRenamed(
        "x0", "propensity_score"
    )
    expected = collect_sorted_rows(campaigns.top_customers(scores_df, 40))
    monkeypatch.setattr(campaigns, "MAX_MERGED_TOP", 0)
    assert (
        collect_sorted_rows(campaigns.top_customers(scores_df, 40)) == expected
        and len(expected) == 40
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key_rows", [500, 10**9])
def test_join_lookup_above_broadcast_threshold_matches_regular_join(
    spark, monkeypatch, how, hot_key_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    facts_df = spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 9_000, 2).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        joins.join_lookup(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(facts_df.join(lookup_df, "key", how))


def test_fits_broadcast_accounts_for_row_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    schema = "text STRING, numbers ARRAY<DOUBLE>"
    cases = [("short", [1.0]), ("long" * 300, [1.0]), ("short", [1.0] * 300)]
    assert [
        joins.fits_broadcast(create_small_df(spark, [row], schema)) for row in cases
    ] == [True, False, False]


@pytest.mark.parametrize(("n_rows", "fits"), [(0, True), (10, True), (11, False)])
def test_lookup_size_is_measured_during_materialization(
    spark, monkeypatch, without_jobs, n_rows, fits
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 240)
    lookup_df = spark.range(n_rows).selectExpr("nullif(id, 0) AS key").distinct()
    materialized_df = joins.materialize_lookup(lookup_df)
    assert materialized_df.count() == n_rows
    assert (
        without_jobs(lambda: joins.fits_broadcast(materialized_df))
        == joins.fits_broadcast(lookup_df)
        == fits
    )
