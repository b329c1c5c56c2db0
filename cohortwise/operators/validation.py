"""Out-of-sample evaluation of response models: stratified folds, held-out scores and exact AUC."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from cohortwise.functions.columns import array, named_exprs, total
from cohortwise.functions.threads import run_concurrently
from cohortwise.operators.joins import join_lookup
from cohortwise.operators.logistic import ModelSpec, fit_models
from cohortwise.operators.newton import ModelVariant
from cohortwise.operators.ranking import quantile_bins, running_totals
from cohortwise.operators.scoring import (
    N_DECILES,
    RESPONSE_PROBABILITY_SQL,
    with_scores,
    filter_out_noise,
)
from cohortwise.schemas import CUSTOMER_ID, NOISE
from cohortwise.storage import materialize

N_FOLDS = 5


def check_training_eligibility(customers: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return each group's counts, ``status`` ('trained' or the skip reason) and balanced class weights."""
    status_sql = f"""CASE
        WHEN {spec.groups[0]} = {NOISE} THEN 'noise'
        WHEN n_labelled < {spec.min_labelled} THEN 'too_small'
        WHEN n_responders IN (0, n_labelled) THEN 'single_class'
        ELSE 'trained' END"""
    counts = named_exprs(
        n_customers="count(*)",
        n_labelled=f"count({spec.label})",
        n_responders=f"count_if({spec.label} = 1)",
    )
    class_weights = named_exprs(
        weight_positive="if(status = 'trained', n_labelled / (2 * n_responders), NULL)",
        weight_negative="if(status = 'trained', n_labelled / (2 * (n_labelled - n_responders)), NULL)",
    )
    return (
        customers.groupBy(*spec.groups)
        .agg(*counts)
        .select("*", *named_exprs(status=status_sql))
        .select("*", *class_weights)
    )


def stratified_folds(customers: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return the labelled customers in groups eligible for training, with a deterministic stratified ``fold``.

    Per-class fold sizes follow a round-robin allocation over each group sorted by class, starting with the
    class of its lowest customer id. Each class's customers are then assigned to folds in contiguous id
    ranges of those sizes.

    Only the ids are ranked to find the fold boundaries. The full customer rows are not shuffled, but they
    are scanned more than once.
    """
    labelled = spec.labelled(filter_out_noise(customers, spec.groups[0])).selectExpr(
        "*", f"{spec.label} AS label_"
    )
    boundaries = materialize(
        _compute_fold_boundaries(
            labelled.select(*spec.groups, "label_", CUSTOMER_ID), spec
        )
    )
    fold_sql = total(
        f"if(customer_id >= get(borders_, {index}), 1, 0)"
        for index in range(N_FOLDS - 1)
    )
    eligible = join_lookup(labelled, boundaries, [*spec.groups, "label_"])
    return eligible.selectExpr("* EXCEPT (label_, borders_)", f"{fold_sql} AS fold")


def build_fold_variants(c_values: Sequence[float] = (1.0,)) -> list[ModelVariant]:
    """Return one model variant per held-out fold and inverse regularization strength."""
    return [ModelVariant(fold, float(c)) for c in c_values for fold in range(N_FOLDS)]


def score_held_out_folds(
    folds: DataFrame, models: DataFrame, spec: ModelSpec, how: str = "inner"
) -> DataFrame:
    """Add ``propensity_score`` from each model that held out the row's fold, with its ``c`` and class counts.

    A fold has no model if the other folds contain a single class. Use a ``"left"`` join to keep its rows.
    """
    fold_models = models.withColumnRenamed("held_out", "fold")
    return with_scores(
        folds,
        fold_models,
        [*spec.groups, "fold"],
        spec.features,
        ["c", "n_labelled", "n_responders"],
        how,
    )


def compute_auc(
    scored: DataFrame, group_cols: Sequence[str], score_col: str, label: str
) -> DataFrame:
    """Compute ``n_responders``, ``n_others`` and the exact ``auc`` per group. The AUC is null if a class is missing.

    The AUC is the fraction of (responder, non-responder) pairs in which the responder scores higher, with ties
    counting as half. It is computed from a running count over the distinct scores to avoid generating the pairs.
    """
    counts_by_score = scored.groupBy(*group_cols, score_col).agg(
        *named_exprs(yes=f"count_if({label} = 1)", no=f"count_if({label} = 0)")
    )
    auc_sql = "try_divide(sum(yes * (no_so_far - no / 2)), double(sum(yes)) * sum(no))"
    return (
        running_totals(counts_by_score, group_cols, [score_col], no_so_far="no")
        .groupBy(*group_cols)
        .agg(*named_exprs(n_responders="sum(yes)", n_others="sum(no)", auc=auc_sql))
    )


def summarize_fold_auc(
    scored: DataFrame, group_cols: Sequence[str], label: str
) -> DataFrame:
    """Compute each group's ``auc_mean`` and ``auc_std`` across folds. Both are null if any fold is missing a class."""
    aggregates = named_exprs(
        auc_mean=f"if(count(auc) = {N_FOLDS}, avg(auc), NULL)",
        auc_std=f"if(count(auc) = {N_FOLDS}, stddev_pop(auc), NULL)",
    )
    return (
        compute_auc(scored, [*group_cols, "fold"], "propensity_score", label)
        .groupBy(*group_cols)
        .agg(*aggregates)
    )


def sweep_penalties(
    customers: DataFrame, spec: ModelSpec, c_values: Sequence[float]
) -> DataFrame:
    """Cross-validate each trained group at every ``c``. ``is_best`` marks its top mean AUC (lowest ``c`` on ties)."""
    folds = stratified_folds(customers, spec)
    scored = score_held_out_folds(
        folds, fit_models(folds, spec, build_fold_variants(c_values)), spec
    )
    window_sql = f"PARTITION BY {', '.join(spec.groups)} ORDER BY auc_mean DESC, c"
    return summarize_fold_auc(scored, [*spec.groups, "c"], spec.label).selectExpr(
        "*", f"auc_mean IS NOT NULL AND row_number() OVER ({window_sql}) = 1 AS is_best"
    )


def compare_with_global_model(customers: DataFrame, spec: ModelSpec) -> DataFrame:
    """Compare the AUC of segment and global models for each trained group, using the same folds."""
    folds = stratified_folds(customers, spec).selectExpr("*", "0 AS everyone_")

    def fit_and_score(model_spec: ModelSpec) -> DataFrame:
        scored = score_held_out_folds(
            folds, fit_models(folds, model_spec, build_fold_variants()), model_spec
        )
        return scored.selectExpr("*", f"{model_spec is spec} AS own_")

    global_spec = replace(spec, groups=("everyone_",))
    segment_scores, global_scores = run_concurrently(
        folds.sparkSession,
        lambda: fit_and_score(spec),
        lambda: fit_and_score(global_spec),
    )
    aggregates = named_exprs(
        segment_auc="max(auc_mean) FILTER (WHERE own_)",
        global_auc="max(auc_mean) FILTER (WHERE NOT own_)",
    )
    aucs = (
        summarize_fold_auc(
            segment_scores.unionByName(global_scores),
            [*spec.groups, "own_"],
            spec.label,
        )
        .groupBy(*spec.groups)
        .agg(*aggregates)
    )
    return (
        folds.groupBy(*spec.groups)
        .agg(*named_exprs(n_labelled="count(*)"))
        .join(aucs, list(spec.groups))
    )


def evaluate_calibration(customers: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return the mean prediction, observed response rate and Brier score per decile of held-out probability."""
    folds = stratified_folds(customers, spec)
    scored = score_held_out_folds(
        folds, fit_models(folds, spec, build_fold_variants()), spec
    )
    predictions = scored.select(
        *named_exprs(probability=RESPONSE_PROBABILITY_SQL, label=spec.label)
    )
    metrics = named_exprs(
        n_labelled="count(*)",
        mean_probability="avg(probability)",
        response_rate="avg(label)",
        brier_score="avg(pow(probability - label, 2))",
    )
    return (
        quantile_bins(predictions, N_DECILES, decile="probability")
        .groupBy("decile")
        .agg(*metrics)
    )


def backtest(
    customers: DataFrame, later_outcomes: DataFrame, spec: ModelSpec
) -> DataFrame:
    """Train on a historical customer snapshot and compute each group's AUC on later ``responded`` outcomes."""
    group_cols = list(spec.groups)
    models = fit_models(filter_out_noise(customers, group_cols[0]), spec)
    test_set = customers.join(
        later_outcomes.selectExpr(CUSTOMER_ID, "responded AS later_"), CUSTOMER_ID
    )
    aucs = compute_auc(
        with_scores(test_set, models, group_cols, spec.features),
        group_cols,
        "propensity_score",
        "later_",
    )
    counts = named_exprs(
        n_train="n_labelled",
        n_test="coalesce(n_responders + n_others, 0)",
        n_test_responders="coalesce(n_responders, 0)",
    )
    return (
        models.select(*group_cols, "n_labelled")
        .join(aucs, group_cols, "left")
        .select(*group_cols, *counts, "auc")
    )


def _compute_fold_boundaries(labels: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return the starting customer id of every fold after the first, for each class of each eligible group."""
    keys = [*spec.groups, "label_"]
    partition_sql = f"PARTITION BY {', '.join(spec.groups)}"
    class_stats = (
        labels.groupBy(*keys)
        .agg(*named_exprs(size="count(*)", first="min(customer_id)"))
        .select(
            "*",
            *named_exprs(
                stop=f"sum(size) OVER ({partition_sql} ORDER BY first)",
                group_size=f"sum(size) OVER ({partition_sql})",
            ),
        )
        .filter(f"group_size >= {spec.min_labelled} AND size < group_size")
    )
    start_positions_sql = array(
        f"{_dealt('stop', fold)} - {_dealt('(stop - size)', fold)} + 1"
        for fold in range(N_FOLDS)
    )
    fold_starts = class_stats.selectExpr(
        *keys, f"posexplode({start_positions_sql}) AS (fold, position)"
    )
    return (
        running_totals(labels, keys, [CUSTOMER_ID], position="1")
        .join(fold_starts, [*keys, "position"])
        .groupBy(*keys)
        .agg(*named_exprs(borders_="collect_list(customer_id) FILTER (WHERE fold > 0)"))
    )


def _dealt(n_rows: str, n_folds: int) -> str:
    """Build SQL counting how many of the first ``n_rows`` rows go to the first ``n_folds`` folds under round-robin."""
    return (
        f"({n_rows} DIV {N_FOLDS} * {n_folds} + least({n_rows} % {N_FOLDS}, {n_folds}))"
    )
