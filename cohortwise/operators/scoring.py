"""Score customers with their group's model and rank them, using only native column expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwise.functions.columns import (
    array,
    named_exprs,
    quoted,
    sigmoid,
    string,
    string_literals,
    total,
)
from cohortwise.functions.frames import resolve_feature_columns
from cohortwise.operators.joins import join_lookup
from cohortwise.operators.ranking import approximate_quantile_bins, quantile_bins
from cohortwise.schemas import CUSTOMER_ID, NOISE

N_DECILES = 10

# Balanced class weights remove a group's base rate from its scores. This prior correction restores it.
RESPONSE_PROBABILITY_SQL = (
    "propensity_score * n_responders"
    " / (propensity_score * n_responders + (1 - propensity_score) * (n_labelled - n_responders))"
)

# A model with extremely large slopes has them divided by the square of a damping factor, and its results scaled back
# up. This prevents two contributions from overflowing and summing to NaN. With slopes below 2**500 the factor is 1.
_MAX_LOG2_WEIGHT_SQL = "array_max(zip_with(coefficients, scales, (weight, scale) -> log2(abs(weight)) - log2(scale)))"
_DAMPING_FACTOR_SQL = f"pow(2, greatest(ceil({_MAX_LOG2_WEIGHT_SQL} / 2) - 250, 0))"


def score_customers(
    customers: DataFrame,
    models: DataFrame,
    group: str = "cluster",
    target: str = "responded",
    features: Sequence[str] | None = None,
    exact: bool = True,
) -> DataFrame:
    """Compute each customer's ``propensity_score`` with their group's model, and its ``decile`` (10 is highest).

    Noise and groups without a model are not scored. Deciles are computed across all groups; if ``exact`` is false,
    their edges come from a single quantile sketch. The ``target`` column, if present, is excluded from the features.
    """
    features = resolve_feature_columns(customers, features, exclude=[group, target])
    scored = with_scores(filter_out_noise(customers, group), models, [group], features)
    binning_fn = quantile_bins if exact else approximate_quantile_bins
    return binning_fn(
        scored.select(CUSTOMER_ID, group, "propensity_score"),
        N_DECILES,
        decile="propensity_score",
    )


def filter_out_noise(customers: DataFrame, group: str) -> DataFrame:
    """Return only the customers assigned to a group."""
    return customers.filter(f"{quoted(group)} != {NOISE}")


def with_scores(
    customers: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    keep: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join customers to models on ``keys``, adding ``propensity_score`` and the ``keep`` columns for each match."""
    joined, contributions = _join_models(customers, models, keys, features, keep, how)
    score_sql = sigmoid(f"intercept_ + {total(contributions)} * damping_ * damping_")
    fallback_sql = (
        "if(intercept_ IS NULL, NULL, raise_error('A feature has missing values'))"
    )
    validated_score_sql = f"coalesce(nanvl({score_sql}, NULL), {fallback_sql})"
    return joined.selectExpr(
        *map(quoted, customers.columns),
        *keep,
        f"{validated_score_sql} AS propensity_score",
    )


def get_top_contributions(
    customers: DataFrame,
    models: DataFrame,
    group: str = "cluster",
    features: Sequence[str] | None = None,
    n: int = 3,
) -> DataFrame:
    """Return the ``n`` features with the largest absolute log-odds contribution for each scored customer."""
    features = resolve_feature_columns(customers, features, exclude=[group])
    joined, contributions = _join_models(
        filter_out_noise(customers, group), models, [group], features
    )
    columns = named_exprs(
        weakness=array(
            f"if(unused_{index}_, 1D, -abs({term}))"
            for index, term in enumerate(contributions)
        ),
        feature=array(map(string, features)),
        feature_value=array(f"double({quoted(name)})" for name in features),
        contribution=array(f"{term} * damping_ * damping_" for term in contributions),
    )
    top_n_sql = f"slice(sort_array(arrays_zip(weakness, feature, feature_value, contribution)), 1, {n})"
    return (
        joined.select(CUSTOMER_ID, group, *columns)
        .selectExpr(CUSTOMER_ID, group, f"posexplode({top_n_sql}) AS (index, part)")
        .filter("part.weakness <= 0")
        .selectExpr(
            CUSTOMER_ID, "index + 1 AS position", group, "part.* EXCEPT (weakness)"
        )
    )


def compute_calibrated_scores(
    customers: DataFrame, models: DataFrame, group: str, features: Sequence[str]
) -> DataFrame:
    """Compute raw scores and calibrated response probabilities (comparable across groups), with deciles for each."""
    scored = with_scores(
        customers, models, [group], features, keep=["n_labelled", "n_responders"]
    ).selectExpr(
        CUSTOMER_ID,
        group,
        "propensity_score",
        f"{RESPONSE_PROBABILITY_SQL} AS response_probability",
    )
    return quantile_bins(
        scored,
        N_DECILES,
        decile="propensity_score",
        calibrated_decile="response_probability",
    )


def _join_models(
    customers: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    keep: Sequence[str] = (),
    how: str = "inner",
) -> tuple[DataFrame, list[str]]:
    """Join each customer to their model, and return SQL for each feature's damped log-odds contribution.

    A model may list any subset of the features in any order. Its parameters are flattened into one mean and one slope
    per feature before the join, which keeps the generated per-row code small enough for the JVM to compile.
    """
    missing_features_sql = f"array_except(features, array({string_literals(features)}))"
    error_sql = f"raise_error(concat('Missing required column(s): ', array_join({missing_features_sql}, ', ')))"
    model_exprs = [
        f"if(size({missing_features_sql}) = 0, intercept, {error_sql}) AS intercept_",
        "damping_",
    ]
    contributions = []
    for index, name in enumerate(features):
        position_sql = f"int(array_position(features, {string(name)})) - 1"
        slope_sql = f"coalesce(get(coefficients, {position_sql}) / damping_ / (get(scales, {position_sql}) * damping_), 0D)"
        model_exprs += [
            f"{position_sql} < 0 AS unused_{index}_",
            f"coalesce(get(means, {position_sql}), 0D) AS mean_{index}_",
            f"{slope_sql} AS slope_{index}_",
        ]
        contributions.append(
            f"slope_{index}_ * (double({quoted(name)}) - mean_{index}_)"
        )
    flat_models = models.select(
        "*", *named_exprs(damping_=_DAMPING_FACTOR_SQL)
    ).selectExpr(*keys, *keep, *model_exprs)
    return join_lookup(customers, flat_models, keys, how), contributions
