"""Test scalability properties that results on small data cannot reveal: query plans and intermediate storage."""

import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from cohortwise.operators import history
from cohortwise.operators.features import complete_rows, customer_features
from cohortwise.operators.kmeans import Centres
from cohortwise.operators.labels import with_segments
from cohortwise.operators.scoring import with_scores
from cohortwise.queries import features, files, responses, training
from cohortwise.schemas import FEATURES
from cohortwise.sources import csv_files
from cohortwise.sources.model_store import get_model_set
from cohortwise.sources.warehouse import read_table
from cohortwise.storage import materialize, scratch_tables, get_checkpoint_dir
from tests.tables import customers as customer_points
from tests.tables import make_transactions, make_identity_scaler

# The JVM does not JIT-compile methods with more bytes of bytecode than this, so they run many times slower.
HUGE_METHOD_LIMIT = 8_000


@pytest.fixture
def plan_of(configure, capsys):
    """Return a function that captures a DataFrame's query plan with automatic broadcast joins and AQE disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_training_table_shuffles_each_input_once_after_partial_aggregation(
    spark, odd_bank, plan_of
):
    plan = plan_of(training.training_table(spark, odd_bank))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n.*?\) (\w+)", plan)
    # Totals, rare products (twice) and responses are aggregated before the shuffle; the CRM has one row per key.
    assert len(shuffle_inputs) == 5 and shuffle_inputs.count("HashAggregate") == 4


def test_backfill_shuffles_non_skewed_accounts_once_with_partition_count_scaled_to_data(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(history, "TOTALS_PER_TASK", 2)
    transactions_df = make_transactions(
        spark, [(i, i, "2023-12-01", 1.0) for i in range(100)]
    )
    plan = plan_of(
        history.features_as_of_runs(
            transactions_df, history.weekly_run_times(datetime(2024, 3, 4, 6), 13)
        )
    )
    non_skewed_plan = plan.rpartition("\n+- ")[2]
    [(partition_key, n_partitions)] = re.findall(
        r"Exchange hashpartitioning\((\w+).*?, (\d+)\)", non_skewed_plan
    )
    assert partition_key == "customer_id" and int(n_partitions) == pytest.approx(
        700, rel=0.15
    )


def test_scans_prune_unused_columns(spark, odd_bank, plan_of):
    plan = plan_of(features.customer_features(spark, odd_bank), "formatted")
    column_counts = sorted(
        schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)
    )
    assert column_counts == [2, 9] and "Not(In(product_type" in plan


def test_scoring_uses_native_expressions_within_jit_limit(spark, odd_bank, plan_of):
    customers_df = complete_rows(
        customer_features(read_table(spark, odd_bank, "bank_transactions"))
    )
    customers_df = with_segments(
        customers_df, read_table(spark, odd_bank, "crm_customers")
    )
    scores_df = with_scores(
        customers_df,
        get_model_set(read_table(spark, odd_bank, "saved_models")),
        ["segment"],
        FEATURES,
    )
    assert not re.search("Python|Arrow|hashpartitioning.segment", plan_of(scores_df))
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", plan_of(scores_df, "codegen")),
            )
        )
        < HUGE_METHOD_LIMIT
    )


def test_cluster_assignment_codegen_stays_within_jit_limit_with_many_clusters(
    spark, plan_of
):
    points = np.random.default_rng(0).random((32, 10))
    assigned_df = Centres(make_identity_scaler(points), points).assign(
        customer_points(spark, points)
    )
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", plan_of(assigned_df, "codegen")),
            )
        )
        < HUGE_METHOD_LIMIT
    )


def test_features_without_transaction_key_avoid_sort_aggregate(
    spark, odd_bank, plan_of
):
    features_df = customer_features(
        read_table(spark, odd_bank, "bank_transactions").drop("txn_id")
    )
    assert "SortAggregate" not in plan_of(
        files.features_from_csv(spark, odd_bank)
    ) + plan_of(features_df)


def test_csv_header_detection_avoids_sort_aggregate(
    spark, odd_bank, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        csv_files,
        "materialize",
        lambda df: plans.append(plan_of(df)) or materialize(df),
    )
    files.csv_file_audit(spark, odd_bank)
    [plan] = plans
    assert "min_by" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize(
    "query",
    [
        features.point_in_time_features,
        features.rfm_quintiles,
        features.feature_drift,
        responses.campaign_score_auc,
        training.stratified_folds,
    ],
)
def test_plan_has_no_single_partition_or_cartesian_product(
    spark, odd_bank, plan_of, query
):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop", plan_of(query(spark, odd_bank))
    )


def test_checkpoint_dir_is_required_on_spark_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )


def test_scratch_tables_are_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with scratch_tables(spark) as save:
        written_files = [
            Path(file.removeprefix("file://"))
            for file in save(spark.range(3)).inputFiles()
        ]
        assert all(
            file.exists()
            and get_checkpoint_dir(spark).removeprefix("file:") in str(file)
            for file in written_files
        )
    assert written_files and not any(file.exists() for file in written_files)
