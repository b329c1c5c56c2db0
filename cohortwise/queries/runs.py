"""End-to-end pipeline runs, from transactions to scored customers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.columns import timestamp_literal
from cohortwise.operators.features import customer_features
from cohortwise.operators.joins import join_lookup
from cohortwise.operators.labels import with_outcomes
from cohortwise.plans import one_shot, stages, weekly
from cohortwise.plans.cross_sell import score_product_uptake
from cohortwise.plans.promotion import promote_models
from cohortwise.plans.stages import Run, StageMetrics
from cohortwise.queries.inputs import unpack_csv_archive, load_labelled_customers
from cohortwise.schemas import CUSTOMER_ID, TRANSACTION_COLUMNS
from cohortwise.sources.model_store import get_model_set
from cohortwise.sources.warehouse import read_table, get_recent_cutoffs
from cohortwise.storage import fresh_folder, generate_unique_name


def weekly_retrain_and_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the weekly pipeline, fitting clusters from scratch, and return the published scores and deciles.

    With ``resume``, skip stages that a previous attempt already completed in ``output``.
    """
    run = Run(spark, output or fresh_folder(spark, "weekly"))
    table = table or generate_unique_name("scores")
    _run_weekly(run, data_dir, table, redo_from=None if resume else "extract")
    return spark.table(table)


def weekly_run_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Run the weekly pipeline from predefined centres for reproducibility and return a one-row summary."""
    run = Run(spark, output or fresh_folder(spark, "weekly"))
    centres = read_table(spark, data_dir, "start_centres")
    return weekly.summary(
        run,
        _run_weekly(
            run,
            data_dir,
            table or generate_unique_name("scores"),
            start_centres=centres,
        ),
    )


def weekly_tasks_on_plain_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Run the weekly pipeline as separate tasks on transactions with no primary key, ordered by transaction date.

    Returns each clustered customer with the age and tenure used and their published score, if any.
    """
    run = Run(spark, output or fresh_folder(spark, "weekly"))
    table = table or generate_unique_name("scores")
    transactions = read_table(spark, data_dir, "bank_transactions").select(
        *TRANSACTION_COLUMNS
    )
    weekly.weekly_task(
        run, "extract", transactions=transactions, order="transaction_date"
    )
    weekly.weekly_task(run, "cluster")
    weekly.weekly_task(run, "describe")
    weekly.weekly_task(
        run, "train", responses=read_table(spark, data_dir, "campaign_responses")
    )
    weekly.weekly_task(run, "score")
    weekly.weekly_task(run, "publish", table=table)
    customers = run.stored("clustered").select(
        CUSTOMER_ID, "age", "tenure_months", "cluster"
    )
    return customers.join(spark.table(table).drop("cluster"), CUSTOMER_ID, "left")


def cluster_and_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the extract, cluster and describe stages on the last twelve months and return the named cluster profiles."""
    run = Run(spark, output or fresh_folder(spark, "weekly"))
    weekly.weekly_task(run, "extract", read_table(spark, data_dir, "bank_transactions"))
    stages.cluster(run)
    stages.describe(run)
    return run.profiles()


def rescore_without_retraining(
    spark: SparkSession, data_dir: str, days_ago: int = 7
) -> DataFrame:
    """Train on warehouse data as of ``days_ago`` days ago, then score current customers with the saved models."""
    run = Run(spark, fresh_folder(spark, "weekly"))
    transactions = read_table(spark, data_dir, "bank_transactions")
    [cutoff] = get_recent_cutoffs(transactions, "loaded_at", 1, timedelta(days_ago))
    weekly.weekly_task(
        run, "extract", transactions.filter(f"loaded_at <= {timestamp_literal(cutoff)}")
    )
    stages.cluster(run, start_centres=read_table(spark, data_dir, "start_centres"))
    stages.train(
        run,
        read_table(spark, data_dir, "campaign_responses").filter(
            f"recorded_at <= {timestamp_literal(cutoff)}"
        ),
    )
    return weekly.rescore(run, transactions)


def csv_segment_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the one-shot pipeline on the secondary ledger's CSV files and return the saved scores."""
    run = Run(spark, output or fresh_folder(spark, "one_shot"))
    one_shot.segment_and_score_csv(
        run,
        unpack_csv_archive(spark, data_dir),
        read_table(spark, data_dir, "campaign_responses"),
    )
    return run.scores()


def density_segment_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the one-shot pipeline with DBSCAN and return the saved scores. Noise points are not scored."""
    run = Run(spark, output or fresh_folder(spark, "one_shot"))
    features = customer_features(read_table(spark, data_dir, "bank_transactions"))
    one_shot.segment_and_score(
        run,
        features,
        read_table(spark, data_dir, "campaign_responses"),
        method="dbscan",
    )
    return run.scores()


def wide_segment_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the one-shot pipeline on combined transaction and app features to predict credit card offer uptake.

    Returns each clustered customer with their label, segment name and score, if any.
    """
    run = Run(spark, output or fresh_folder(spark, "one_shot"), target="took_card")
    features = customer_features(read_table(spark, data_dir, "bank_transactions"))
    card_offers = (
        read_table(spark, data_dir, "campaigns")
        .filter("offer = 'credit_card'")
        .select("campaign_id")
    )
    responses = read_table(spark, data_dir, "campaign_responses").withColumnRenamed(
        "responded", run.target
    )
    responses = join_lookup(responses, card_offers, ["campaign_id"], "left_semi")
    one_shot.segment_and_score(
        run,
        features.join(read_table(spark, data_dir, "app_usage"), CUSTOMER_ID),
        responses,
    )

    customers = with_outcomes(
        run.stored("clustered").select(CUSTOMER_ID, "cluster"), responses, run.target
    )
    scored = customers.join(run.scores().drop("cluster"), CUSTOMER_ID, "left")
    enriched = join_lookup(
        scored, run.profiles().select("cluster", "segment_name"), ["cluster"]
    )
    return enriched.select(
        CUSTOMER_ID, run.target, "cluster", "segment_name", "propensity_score", "decile"
    )


def model_promotion(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Promote each segment's retrained model only if its cross-validated AUC is higher than the saved model's.

    The resulting model set is dated one week after the saved set, and its scores are published.
    """
    run = Run(spark, output or fresh_folder(spark, "promotion"), "segment")
    saved_models = get_model_set(read_table(spark, data_dir, "saved_models"))
    [promotion_date] = saved_models.selectExpr(
        "coalesce(max(saved_on) + 7, current_date())"
    ).first()
    return promote_models(
        run,
        load_labelled_customers(spark, data_dir),
        saved_models,
        promotion_date,
        table or generate_unique_name("scores"),
    )


def product_uptake_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """For each product, score and rank the customers who do not hold it, based on uptake in the last six months."""
    transactions = read_table(spark, data_dir, "bank_transactions")
    crm = read_table(spark, data_dir, "crm_customers")
    return score_product_uptake(
        transactions, crm, output or fresh_folder(spark, "cross_sell")
    )


def _run_weekly(run: Run, data_dir: str, table: str, **options) -> StageMetrics:
    sources = (
        read_table(run.spark, data_dir, name)
        for name in ("bank_transactions", "campaign_responses")
    )
    return weekly.weekly_run(run, *sources, table, **options)
