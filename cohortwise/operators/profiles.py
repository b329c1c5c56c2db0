"""Profile customer groups for marketing: feature means, segment names, quartiles and RFM scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwise.functions.columns import (
    array,
    finite_or_null,
    named_exprs,
    quoted,
    round_half_even,
    string,
)
from cohortwise.functions.frames import resolve_feature_columns
from cohortwise.operators.ranking import quantile_bins
from cohortwise.schemas import CUSTOMER_ID
from cohortwise.storage import materialize

QUARTILE_ACCURACY = 1_000

# Segment names and their thresholds, as quartiles of the group means. The first matching rule applies.
_NAMING_RULES = (
    ("High Value", "monetary", ">", 0.75),
    ("High Frequency", "frequency", ">", 0.75),
    ("Recently Active", "recency", "<", 0.25),
)
_DEFAULT_SEGMENT_NAME = "At Risk / Dormant"


def profile_clusters(
    customers: DataFrame, group: str = "cluster", features: Sequence[str] | None = None
) -> DataFrame:
    """Return each group's feature means rounded to two decimals, ``n_customers`` and ``segment_name``.

    Noise is profiled like any other group. Names are assigned relative to the other groups and may not be unique.
    """
    features = resolve_feature_columns(customers, features, exclude=[group])
    means = {
        name: round_half_even(f"avg({finite_or_null(quoted(name))})", 2)
        for name in features
    }
    return assign_segment_names(
        materialize(
            customers.groupBy(group).agg(*named_exprs(**means, n_customers="count(*)"))
        )
    )


def assign_segment_names(profiles: DataFrame) -> DataFrame:
    """Add ``segment_name`` based on ``monetary``, ``frequency`` and ``recency``; null if any column is missing."""
    if any(feature not in profiles.columns for _, feature, _, _ in _NAMING_RULES):
        return profiles.select("*", *named_exprs(segment_name="string(NULL)"))
    quartiles = ", ".join(
        f"percentile({feature}, {quantile}) AS {feature}"
        for _, feature, _, quantile in _NAMING_RULES
    )
    cases = (
        f"WHEN {feature} {op} limits_.{feature} THEN {string(name)}"
        for name, feature, op, _ in _NAMING_RULES
    )
    return profiles.withColumn(
        "limits_", profiles.selectExpr(f"struct({quartiles})").scalar()
    ).selectExpr(
        "* EXCEPT (limits_)",
        f"CASE {' '.join(cases)} ELSE {string(_DEFAULT_SEGMENT_NAME)} END AS segment_name",
    )


def quartile_profiles(
    customers: DataFrame, group: str = "cluster", features: Sequence[str] | None = None
) -> DataFrame:
    """Estimate quartiles per group and feature from mergeable sketches, with rank error up to ``1 / QUARTILE_ACCURACY``."""
    features = resolve_feature_columns(customers, features, exclude=[group])
    sketches = array(
        f"struct({string(name)} AS feature, "
        f"percentile_approx({finite_or_null(quoted(name))}, array(0.25, 0.5, 0.75), {QUARTILE_ACCURACY}) AS quartiles)"
        for name in features
    )
    return (
        customers.groupBy(group)
        .agg(*named_exprs(n_customers="count(*)", sketches=sketches))
        .selectExpr(group, "n_customers", "inline(sketches)")
        .select(
            group,
            "feature",
            "n_customers",
            *named_exprs(q25="quartiles[0]", q50="quartiles[1]", q75="quartiles[2]"),
        )
    )


def rfm_grades(customers: DataFrame) -> DataFrame:
    """Compute RFM quintile scores from 1 (worst) to 5 (best) for customers with a dated transaction."""
    rfm = customers.filter("recency IS NOT NULL").select(
        CUSTOMER_ID, "recency", "frequency", "monetary"
    )
    scored = quantile_bins(
        rfm,
        5,
        r_score="-recency",
        f_score="frequency",
        m_score=round_half_even("monetary", 2),
    )
    score_columns = "r_score", "f_score", "m_score"
    return scored.selectExpr(
        CUSTOMER_ID, *score_columns, f"concat({', '.join(score_columns)}) AS rfm_cell"
    )
