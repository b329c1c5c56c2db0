"""Queries that fit and validate response models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.columns import named_exprs, timestamp_literal
from cohortwise.functions.frames import resolve_feature_columns
from cohortwise.operators import scoring, validation
from cohortwise.operators.correlations import correlations
from cohortwise.operators.features import complete_rows, customer_features, latest_date
from cohortwise.operators.labels import outcome_labels, with_outcomes, with_segments
from cohortwise.operators.logistic import ModelSpec, fit_models
from cohortwise.operators.propensity import (
    coefficient_table,
    next_best_offers,
    train_propensity_models,
)
from cohortwise.operators.scoring import filter_out_noise
from cohortwise.plans import stages
from cohortwise.queries.inputs import (
    load_complete_customers,
    load_labelled_customers,
    load_segmented_customers,
)
from cohortwise.schemas import CUSTOMER_ID, FEATURES
from cohortwise.sources.outputs import write_parquet
from cohortwise.sources.warehouse import read_table
from cohortwise.storage import fresh_folder, materialize

_SEGMENT_MODEL_SPEC = ModelSpec(("segment",), FEATURES)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training data: features, segment and campaign outcome for each customer with complete features."""
    return load_labelled_customers(spark, data_dir)


def segment_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's training eligibility, any reason for exclusion, and balanced class weights."""
    return validation.check_training_eligibility(
        training_table(spark, data_dir), _SEGMENT_MODEL_SPEC
    )


def segment_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-segment Pearson and Spearman correlations among the features and with the response label."""
    return correlations(training_table(spark, data_dir), "segment")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five deterministic folds per eligible segment, stratified by response label."""
    labels = materialize(
        training_table(spark, data_dir).select(CUSTOMER_ID, "segment", "responded")
    )
    return validation.stratified_folds(labels, _SEGMENT_MODEL_SPEC).select(
        *labels.columns, "fold"
    )


def train_segment_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the weekly training stage on marketing segments and return the saved coefficients, one row per feature."""
    run = stages.Run(spark, output or fresh_folder(spark, "train"), "segment")
    write_parquet(load_segmented_customers(spark, data_dir), run.path("clustered"))
    stages.train(run, read_table(spark, data_dir, "campaign_responses"))
    return coefficient_table(run.stored("models"), "segment")


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores for all labelled customers, for unbiased lift analysis."""
    folds = validation.stratified_folds(
        _materialize_training_table(spark, data_dir), _SEGMENT_MODEL_SPEC
    )
    models = fit_models(folds, _SEGMENT_MODEL_SPEC, validation.build_fold_variants())
    scored = validation.score_held_out_folds(
        folds, models, _SEGMENT_MODEL_SPEC, how="left"
    )
    return scored.selectExpr(
        CUSTOMER_ID, "segment", "fold", "responded", "propensity_score AS score"
    )


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's training status and the mean and standard deviation of its five-fold AUC."""
    report = train_propensity_models(
        training_table(spark, data_dir), group="segment"
    ).report
    return report.select("segment", "n_labelled", "status", "auc_mean", "auc_std")


def segment_vs_global_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the AUC of per-segment models with that of a single global model."""
    return validation.compare_with_global_model(
        _materialize_training_table(spark, data_dir), _SEGMENT_MODEL_SPEC
    )


def penalty_sweep(
    spark: SparkSession, data_dir: str, exponents: Sequence[int] = range(-4, 1)
) -> DataFrame:
    """Compute each segment's cross-validated AUC for each ``c = 10 ** exponent`` and flag the best value."""
    c_values = [10.0**exponent for exponent in exponents]
    sweep = validation.sweep_penalties(
        _materialize_training_table(spark, data_dir), _SEGMENT_MODEL_SPEC, c_values
    )
    return sweep.selectExpr(
        "segment", "int(rint(log10(c))) AS log10_c", "auc_mean", "auc_std", "is_best"
    )


def out_of_time_backtest(
    spark: SparkSession, data_dir: str, days_back: int = 182
) -> DataFrame:
    """Train on data available ``days_back`` days before the latest transaction and test on later campaigns."""
    transactions = read_table(spark, data_dir, "bank_transactions")
    responses = read_table(spark, data_dir, "campaign_responses")
    cutoff = (
        f"{timestamp_literal(latest_date(transactions))} - INTERVAL {days_back} DAYS"
    )
    customers = complete_rows(
        customer_features(transactions.filter(f"loaded_at <= {cutoff}"))
    )
    customers = with_segments(customers, read_table(spark, data_dir, "crm_customers"))
    customers = with_outcomes(customers, responses.filter(f"recorded_at <= {cutoff}"))
    test_labels = outcome_labels(
        responses.filter(f"sent_at > {cutoff} AND recorded_at > {cutoff}")
    )
    return validation.backtest(materialize(customers), test_labels, _SEGMENT_MODEL_SPEC)


def train_on_any_numeric_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "app_usage",
    target: str = "responded",
) -> DataFrame:
    """Join ``table`` to the training data and fit segment models on all columns except the ID, segment and labels."""
    extra_features = complete_rows(read_table(spark, data_dir, table))
    customers = materialize(
        filter_out_noise(training_table(spark, data_dir), "segment").join(
            extra_features, CUSTOMER_ID
        )
    )
    features = resolve_feature_columns(
        customers, exclude=["segment", "responded", target]
    )
    return coefficient_table(
        fit_models(customers, ModelSpec.of(customers, "segment", target, features)),
        "segment",
    )


def branch_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one response model per branch, without sampling.

    Branch sizes are skewed, ranging from a hundred customers to an eighth of the customer base.
    """
    branches = read_table(spark, data_dir, "crm_customers").select(
        CUSTOMER_ID, "branch_id"
    )
    labels = outcome_labels(read_table(spark, data_dir, "campaign_responses"))
    customers = materialize(
        load_complete_customers(spark, data_dir)
        .join(labels, CUSTOMER_ID)
        .join(branches, CUSTOMER_ID)
    )
    coefficients = named_exprs(
        **{
            f"coef_{name}": f"coefficients[{index}]"
            for index, name in enumerate(FEATURES)
        }
    )
    models = fit_models(customers, ModelSpec(("branch_id",), FEATURES))
    return models.select(
        "branch_id", "n_labelled", "n_responders", "intercept", *coefficients
    )


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit segment models and return calibrated response probabilities that are comparable across segments."""
    customers = filter_out_noise(
        _materialize_training_table(spark, data_dir), "segment"
    )
    return scoring.compute_calibrated_scores(
        customers, fit_models(customers, _SEGMENT_MODEL_SPEC), "segment", FEATURES
    )


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare calibrated probabilities with held-out outcomes by decile, to check they are reliable for budgeting."""
    return validation.evaluate_calibration(
        _materialize_training_table(spark, data_dir), _SEGMENT_MODEL_SPEC
    )


def next_best_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer each customer is most likely to accept, using one model per segment and offer."""
    responses = read_table(spark, data_dir, "campaign_responses")
    campaigns = read_table(spark, data_dir, "campaigns")
    return next_best_offers(
        materialize(load_segmented_customers(spark, data_dir)),
        responses,
        campaigns,
        "segment",
    )


def _materialize_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(training_table(spark, data_dir))
