"""Measure feature distribution drift between two periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwise.functions.columns import (
    array,
    finite_or_null,
    named_exprs,
    quoted,
    round_half_even,
)
from cohortwise.functions.frames import resolve_feature_columns, create_small_df
from cohortwise.operators.ranking import running_totals

# Values that agree to this many decimals count as equal, regardless of floating-point summation order.
_DECIMALS = 8


def feature_drift(
    earlier: DataFrame, later: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Return, per feature, each period's count and mean, and the exact Kolmogorov-Smirnov distance between periods."""
    features = resolve_feature_columns(later, features)
    unpivot_sql = f"posexplode({array(finite_or_null(quoted(name)) for name in features)}) AS (index, value)"
    values = earlier.selectExpr(unpivot_sql, "false AS is_later").unionByName(
        later.selectExpr(unpivot_sql, "true AS is_later")
    )
    histogram = (
        values.filter("value IS NOT NULL")
        .groupBy("index", *named_exprs(threshold=round_half_even("value", _DECIMALS)))
        .agg(
            *named_exprs(
                n_earlier="count_if(NOT is_later)",
                n_later="count_if(is_later)",
                sum_earlier="sum(value) FILTER (WHERE NOT is_later)",
                sum_later="sum(value) FILTER (WHERE is_later)",
            )
        )
    )
    drift_exprs = named_exprs(
        n_earlier="sum(n_earlier)",
        n_later="sum(n_later)",
        mean_earlier="try_divide(sum(sum_earlier), sum(n_earlier))",
        mean_later="try_divide(sum(sum_later), sum(n_later))",
        ks_distance="max(abs(try_divide(earlier, earlier_total) - try_divide(later, later_total)))",
    )
    cumulative_counts = running_totals(
        histogram, ["index"], ["threshold"], earlier="n_earlier", later="n_later"
    )
    metrics = cumulative_counts.groupBy("index").agg(*drift_exprs)
    feature_names = create_small_df(
        later.sparkSession, enumerate(features), "index INT, feature STRING"
    )
    return (
        feature_names.join(metrics, "index", "left")
        .drop("index")
        .fillna(0, ["n_earlier", "n_later"])
    )
