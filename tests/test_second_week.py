"""Test that jobs run over the previous week's output produce the same results as a fresh run."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cohortwise.queries import features, runs, scores
from cohortwise.sources.upsert_table import UpsertTable
from cohortwise.storage import generate_unique_name
from tests.comparison import assert_same_table, run_reference_sql
from tests.odd_bank import LAST_LOAD
from tests.query_checks import CHECKS, Bank


@pytest.fixture(scope="module")
def last_week(odd_bank, tmp_path_factory) -> str:
    """Return the path to a snapshot of `odd_bank` without its last eight days of loads and its latest model set."""
    snapshot_dir = tmp_path_factory.mktemp("last_week")
    cutoff = LAST_LOAD - timedelta(8)
    filters_by_table = {
        "bank_transactions": pc.field("loaded_at") <= cutoff,
        "campaign_responses": pc.field("recorded_at") <= cutoff,
        "saved_models": pc.field("saved_on") < date(2024, 2, 19),
    }
    for file in Path(odd_bank).glob("*.parquet"):
        pq.write_table(
            pq.read_table(file, filters=filters_by_table.get(file.stem)),
            snapshot_dir / file.name,
        )
    return str(snapshot_dir)


def test_weekly_summary_reflects_new_data_on_second_run(
    spark, last_week, odd_bank, tmp_path
):
    table_name = generate_unique_name("scores")
    previous_df, current_df = (
        runs.weekly_run_summary(spark, data_dir, str(tmp_path), table_name)
        for data_dir in (last_week, odd_bank)
    )
    assert (
        previous_df.first().as_of < current_df.first().as_of
        and spark.table(table_name).count() == current_df.first().n_scored
    )
    CHECKS["weekly_run_summary"](current_df.toPandas(), Bank(odd_bank))


def test_incremental_feature_upsert_matches_full_recompute(
    spark, last_week, odd_bank, tmp_path
):
    for data_dir in (last_week, odd_bank):
        features_df = features.incremental_feature_upsert(
            spark, data_dir, str(tmp_path)
        )
        assert_same_table(
            features_df.toArrow(),
            run_reference_sql(data_dir, "incremental_feature_upsert"),
        )


def test_incremental_decile_upsert_matches_full_recompute(
    spark, last_week, odd_bank, tmp_path
):
    for data_dir in (last_week, odd_bank):
        scores.score_change_feed(spark, data_dir, str(tmp_path))
        expected = run_reference_sql(data_dir, "score_with_saved_models").select(
            ["customer_id", "decile"]
        )
        assert_same_table(
            UpsertTable(spark, str(tmp_path), ["customer_id"]).read().toArrow(),
            expected,
        )
