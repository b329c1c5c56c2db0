"""Per-group correlations among features and between each feature and the label."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from cohortwise.functions.columns import (
    array,
    finite_or_null,
    named_exprs,
    quoted,
    string_literals,
)
from cohortwise.functions.frames import resolve_feature_columns
from cohortwise.operators.features import complete_rows
from cohortwise.operators.joins import join_lookup
from cohortwise.operators.ranking import running_totals
from cohortwise.schemas import CUSTOMER_ID
from cohortwise.storage import materialize


def correlations(
    customers: DataFrame,
    group: str = "cluster",
    target: str = "responded",
    features: Sequence[str] | None = None,
    decimals: int = 8,
) -> DataFrame:
    """Compute ``pearson`` and ``spearman`` per group for each pair of variables (the features, then the target).

    Customers with a missing feature are excluded, and pairs with the target use only labelled customers. Values are
    first rounded to ``decimals`` so that floating-point summation order cannot break ties. Ranks are exact, and ties
    get their average rank. Both coefficients are null if either variable is constant across the ``n_customers``.
    """
    features = resolve_feature_columns(customers, features, exclude=[group, target])
    variables = [*features, target]
    target_index = len(features)
    values = array(
        f"round({finite_or_null(quoted(name))}, {decimals}) + 0D" for name in variables
    )
    rows = complete_rows(customers, features).select(
        CUSTOMER_ID, *named_exprs(group_=quoted(group), values=values)
    )
    ranked = _rank_variables(materialize(rows), target_index)

    def cell_sql(index: str) -> str:
        return f"if(b < {target_index} OR size(cells) > {target_index}, cells[{index}], NULL)"

    def corr_sql(x: str, y: str) -> str:
        coefficient = (
            f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        )
        return f"if(min({x}) < max({x}) AND min({y}) < max({y}), nanvl({coefficient}, NULL), NULL)"

    pairs = array(
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(range(len(variables)), 2)
    )
    paired = (
        ranked.groupBy("group_", CUSTOMER_ID)
        .agg(
            *named_exprs(
                cells="sort_array(collect_list(struct(variable, value, rank, labelled_rank)))"
            )
        )
        .selectExpr("group_", "cells", f"inline({pairs})")
        .select("group_", "a", "b", *named_exprs(x=cell_sql("a"), y=cell_sql("b")))
    )
    ranks = (
        f"if(b < {target_index}, {cell}.rank, {cell}.labelled_rank)" for cell in "xy"
    )
    metrics = named_exprs(
        n_customers="count(x)",
        pearson=corr_sql("x.value", "y.value"),
        spearman=corr_sql(*ranks),
    )
    names = f"array({string_literals(variables)})"
    keys = named_exprs(
        **{group: "group_"}, variable_a=f"{names}[a]", variable_b=f"{names}[b]"
    )
    return (
        paired.groupBy("group_", "a", "b")
        .agg(*metrics)
        .select(*keys, "n_customers", "pearson", "spearman")
    )


def _rank_variables(df: DataFrame, target_index: int) -> DataFrame:
    """Return one row per customer and non-null variable, ranked within the group and among its labelled customers.

    Only distinct values are sorted, in equal-sized range partitions, to avoid skew from large groups or tied values.
    """
    keys = ["group_", "variable"]
    unpivoted = df.selectExpr(
        CUSTOMER_ID,
        "group_",
        f"values[{target_index}] IS NOT NULL AS labelled",
        "posexplode(values) AS (variable, value)",
    ).filter("value IS NOT NULL")
    value_counts = unpivoted.groupBy(*keys, "value").agg(
        *named_exprs(n="count(*)", n_labelled="count_if(labelled)")
    )
    ranks = running_totals(
        value_counts, keys, ["value"], so_far="n", labelled_so_far="n_labelled"
    ).select(
        *keys,
        "value",
        *named_exprs(
            rank="so_far - (n - 1) / 2",
            labelled_rank="labelled_so_far - (n_labelled - 1) / 2",
        ),
    )
    return join_lookup(unpivoted, materialize(ranks), [*keys, "value"])
