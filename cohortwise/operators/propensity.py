"""Train per-segment propensity models and use them to select the next best offer."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortwise.functions.columns import named_exprs
from cohortwise.functions.frames import resolve_feature_columns
from cohortwise.operators.joins import join_lookup
from cohortwise.operators.labels import outcome_labels
from cohortwise.operators.logistic import MIN_LABELLED, ModelSpec, fit_models
from cohortwise.operators.newton import NO_FOLD, ModelVariant
from cohortwise.operators.scoring import (
    RESPONSE_PROBABILITY_SQL,
    with_scores,
    filter_out_noise,
)
from cohortwise.operators.validation import (
    check_training_eligibility,
    summarize_fold_auc,
    build_fold_variants,
    score_held_out_folds,
    stratified_folds,
)
from cohortwise.schemas import CUSTOMER_ID
from cohortwise.storage import materialize


@dataclass(frozen=True)
class Training:
    """Training output: ``models`` (one row per trained group), a ``report`` on all groups, and the CV ``folds``."""

    models: DataFrame
    report: DataFrame
    folds: DataFrame


def train_propensity_models(
    customers: DataFrame,
    target: str = "responded",
    group: str = "cluster",
    features: Sequence[str] | None = None,
    min_labelled: int = MIN_LABELLED,
) -> Training:
    """Cross-validate and fit a class-balanced logistic regression for each eligible group.

    Noise, groups with too few labelled customers and groups with a single class are skipped. The final
    model and the five fold models of all groups are fitted together.
    """
    return train_group_models(
        materialize(customers),
        ModelSpec.of(customers, group, target, features, min_labelled),
    )


def train_group_models(customers: DataFrame, spec: ModelSpec) -> Training:
    """Like ``train_propensity_models``, for materialized input and a composite key whose first column marks noise."""
    folds = stratified_folds(customers, spec)
    models = fit_models(folds, spec, [ModelVariant(), *build_fold_variants()])
    aucs = summarize_fold_auc(
        score_held_out_folds(folds, models, spec), spec.groups, spec.label
    )
    report = check_training_eligibility(customers, spec).join(
        aucs, list(spec.groups), "left"
    )
    return Training(
        models.filter(f"held_out = {NO_FOLD}").drop("held_out", "c"), report, folds
    )


def choose_models(
    training: Training, saved_models: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Return the ``chosen`` model, new or saved, for each group by comparing ``saved_auc`` with ``new_auc``.

    Both are evaluated on the same folds. The saved model is kept unless the new one is strictly better, so no group
    loses its model. If the saved model was trained on some of these customers, the comparison is biased towards it.
    """
    groups = list(spec.groups)
    model_sql = "struct(features, means, scales, coefficients, intercept)"
    saved_models = filter_out_noise(saved_models, groups[0])
    saved_aucs = summarize_fold_auc(
        with_scores(training.folds, saved_models, groups, spec.features),
        groups,
        spec.label,
    )
    return (
        training.models.select(*groups, *named_exprs(new=model_sql))
        .join(
            saved_models.select(*groups, *named_exprs(saved=model_sql)), groups, "full"
        )
        .join(
            saved_aucs.select(*groups, *named_exprs(saved_auc="auc_mean")),
            groups,
            "left",
        )
        .join(
            training.report.select(*groups, *named_exprs(new_auc="auc_mean")),
            groups,
            "left",
        )
        .select(
            "*",
            *named_exprs(
                chosen="if(saved IS NULL OR new_auc > saved_auc, 'new', 'saved')"
            ),
        )
        .select("*", *named_exprs(model="if(chosen = 'new', new, saved)"))
        .select(*groups, "saved_auc", "new_auc", "chosen", "model.*")
    )


def coefficient_table(models: DataFrame, group: str = "cluster") -> DataFrame:
    """Explode each model into one row per feature."""
    terms_sql = "inline(arrays_zip(features, means, scales, coefficients)) AS (feature, mean, scale, coefficient)"
    exploded = models.selectExpr(group, "n_labelled", "intercept", terms_sql)
    return exploded.select(
        group, "feature", "n_labelled", "mean", "scale", "coefficient", "intercept"
    )


def next_best_offers(
    customers: DataFrame,
    responses: DataFrame,
    campaigns: DataFrame,
    group: str = "cluster",
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``offer`` each customer is most likely to accept, using one model per group and offer.

    Offers are compared by response probability, since each model's raw scores are class-balanced separately.
    """
    spec = ModelSpec(
        (group, "offer"), resolve_feature_columns(customers, features, exclude=[group])
    )
    customers = filter_out_noise(customers, group)
    offers = campaigns.select("campaign_id", "offer").filter("offer IS NOT NULL")
    labels = outcome_labels(
        join_lookup(responses, offers, ["campaign_id"]), by=["offer"]
    )
    models = fit_models(materialize(customers.join(labels, CUSTOMER_ID)), spec)
    return (
        with_scores(
            customers,
            models,
            [group],
            spec.features,
            keep=["offer", "n_labelled", "n_responders"],
        )
        .groupBy(CUSTOMER_ID, group)
        .agg(
            *named_exprs(
                n_offers="int(count(*))",
                best=f"min(struct(-({RESPONSE_PROBABILITY_SQL}) AS negated, offer))",
            )
        )
        .selectExpr(
            CUSTOMER_ID,
            group,
            "n_offers",
            "best.offer",
            "-best.negated AS response_probability",
        )
    )
