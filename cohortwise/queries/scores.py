"""Queries that score customers with saved models and publish, export or analyse the scores."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.threads import run_concurrently
from cohortwise.operators import campaigns
from cohortwise.operators.features import complete_rows, customer_features
from cohortwise.operators.joins import join_lookup
from cohortwise.operators.labels import with_segments
from cohortwise.operators.profiles import profile_clusters
from cohortwise.operators.scoring import score_customers, get_top_contributions
from cohortwise.plans import stages
from cohortwise.queries.inputs import load_segmented_customers
from cohortwise.schemas import CUSTOMER_ID
from cohortwise.sources.model_store import get_model_set
from cohortwise.sources.outputs import replace_table, write_csv
from cohortwise.sources.upsert_table import UpsertTable
from cohortwise.sources.warehouse import read_table
from cohortwise.storage import fresh_folder, generate_unique_name, materialize


def score_with_saved_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the weekly scoring stage: score with the latest model set, assign deciles and write the score file."""
    run = stages.Run(spark, output or fresh_folder(spark, "score"), "segment")
    stages.write_scores(run, _compute_scores(spark, data_dir))
    return run.scores()


def approx_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the latest model set and assign approximate deciles from a single quantile sketch."""
    return score_customers(
        load_segmented_customers(spark, data_dir),
        _load_models(spark, data_dir),
        "segment",
        exact=False,
    )


def publish_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Run the weekly publish stage: overwrite the table of last week's scores with this week's score file."""
    run = stages.Run(spark, output or fresh_folder(spark, "publish"), "segment")
    table = table or generate_unique_name("scores")
    previous_scores, current_scores = _score_last_two_weeks(spark, data_dir)
    replace_table(previous_scores, table)
    stages.write_scores(run, current_scores)
    stages.publish(run, table)
    return spark.table(table)


def score_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the decile inserts, updates and deletes from the latest model set and merge them into a decile table.

    Both model sets score current features, so the table is first overwritten with the previous set's deciles,
    regardless of its contents.
    """
    previous_scores, current_scores = _score_last_two_weeks(spark, data_dir)
    decile_table = UpsertTable(
        spark, output or fresh_folder(spark, "deciles"), [CUSTOMER_ID]
    )
    decile_table.replace(
        previous_scores.select(CUSTOMER_ID, "decile"), generate_unique_name("old")
    )
    changes = materialize(
        campaigns.decile_changes(previous_scores, current_scores, "segment")
    )
    change_feed = changes.selectExpr(CUSTOMER_ID, "new_decile AS decile")
    decile_table.upsert(
        change_feed, generate_unique_name("feed"), delete_when="decile IS NULL"
    )
    return changes


def top_decile_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten customers in the top decile, as a sanity check after scoring."""
    preview = campaigns.top_decile_preview(_compute_scores(spark, data_dir), "segment")
    return preview.selectExpr("position", "* EXCEPT (position)")


def campaign_top_customers(
    spark: SparkSession, data_dir: str, size: int = 1_000
) -> DataFrame:
    """Return the top ``size`` customers by propensity score, for a campaign with a limited budget."""
    top_customers = campaigns.top_customers(_compute_scores(spark, data_dir), size)
    return top_customers.select(
        CUSTOMER_ID, "position", "segment", "propensity_score", "decile"
    )


def top_decile_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the full top decile as CSV partitioned by segment, with segment names and within-segment ranks."""
    customers = materialize(load_segmented_customers(spark, data_dir))
    ranked = campaigns.ranked_audience(
        score_customers(customers, _load_models(spark, data_dir), "segment"), "segment"
    )
    profiles = profile_clusters(
        customers, "segment", ["recency", "frequency", "monetary"]
    )
    audience = join_lookup(ranked, profiles, ["segment"]).select(
        CUSTOMER_ID, "segment", "segment_name", "propensity_score", "position"
    )
    output = output or fresh_folder(spark, "export")
    return write_csv(audience, f"{output}/audience", partition_by=["segment"])


def decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response rate, lift and cumulative gain for each decile."""
    return campaigns.decile_lift(
        _compute_scores(spark, data_dir),
        read_table(spark, data_dir, "campaign_responses"),
    )


def decile_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's decile distribution over all customers, with decile 0 for unscored customers."""
    all_customers = customer_features(read_table(spark, data_dir, "bank_transactions"))
    all_customers = materialize(
        with_segments(all_customers, read_table(spark, data_dir, "crm_customers"))
    )
    scores = score_customers(
        complete_rows(all_customers), _load_models(spark, data_dir), "segment"
    )
    return campaigns.decile_distribution(all_customers, scores, "segment")


def score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that contribute most to each customer's score."""
    return get_top_contributions(
        load_segmented_customers(spark, data_dir),
        _load_models(spark, data_dir),
        "segment",
    )


def _load_models(spark: SparkSession, data_dir: str, age: int = 0) -> DataFrame:
    return get_model_set(read_table(spark, data_dir, "saved_models"), age)


def _compute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_customers(
        load_segmented_customers(spark, data_dir),
        _load_models(spark, data_dir),
        "segment",
    )


def _score_last_two_weeks(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    customers = materialize(load_segmented_customers(spark, data_dir))
    scoring_jobs = [
        partial(
            score_customers, customers, _load_models(spark, data_dir, age), "segment"
        )
        for age in (1, 0)
    ]
    return run_concurrently(spark, *scoring_jobs)
