"""Test the outputs that queries write in addition to the DataFrame they return."""

import pytest

from cohortwise.queries import clusters, features, scores
from cohortwise.sources.model_store import load_kmeans
from cohortwise.sources.upsert_table import UpsertTable
from tests.comparison import assert_same_table, run_reference_sql
from tests.tables import to_sorted_pandas, collect_sorted_rows


def test_strict_mode_quarantines_rows_then_raises_with_feature_names(
    spark, odd_bank, tmp_path
):
    with pytest.raises(ValueError, match="age.*recency"):
        features.incomplete_customers(spark, odd_bank, str(tmp_path), strict=True)
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/incomplete").toArrow(),
        run_reference_sql(odd_bank, "incomplete_customers"),
    )


def test_clustering_saves_model_and_quarantined_rows(spark, odd_bank, tmp_path):
    feature_cols = ("log.ins", "session `minutes`")
    members = to_sorted_pandas(
        clusters.cluster_any_numeric_table(
            spark, odd_bank, str(tmp_path), features=feature_cols
        )
    )
    model = load_kmeans(spark, str(tmp_path))
    assert (
        model.scaler.features == feature_cols
        and model.partition.inertia == pytest.approx((members.distance**2).sum())
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/incomplete")) == [
        (id_, feature_cols[1]) for id_ in (100, 101, 102)
    ]


def test_change_feed_upserts_deciles_idempotently(spark, odd_bank, tmp_path):
    expected = run_reference_sql(odd_bank, "score_with_saved_models").select(
        ["customer_id", "decile"]
    )
    for _ in range(2):
        scores.score_change_feed(spark, odd_bank, str(tmp_path))
        assert_same_table(
            UpsertTable(spark, str(tmp_path), ["customer_id"]).read().toArrow(),
            expected,
        )


def test_audience_output_is_partitioned_by_segment(spark, odd_bank, tmp_path):
    segments = set(
        to_sorted_pandas(
            scores.top_decile_audience(spark, odd_bank, str(tmp_path))
        ).segment
    )
    files = list(tmp_path.glob("audience/*/*.csv"))
    assert {file.parent.name for file in files} == {
        f"segment={segment}" for segment in segments
    }
    assert all(
        file.read_text().startswith(
            "customer_id,segment_name,propensity_score,position\n"
        )
        for file in files
    )
