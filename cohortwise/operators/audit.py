"""Data quality checks for missing or unexpected values in transactions and features, run before modelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortwise.functions.columns import (
    array,
    is_finite,
    named_exprs,
    quoted,
    string,
    string_literals,
)
from cohortwise.functions.frames import resolve_feature_columns, require_columns
from cohortwise.operators.features import is_complete
from cohortwise.schemas import CHANNELS, CUSTOMER_ID, PRODUCTS, TRANSACTION_COLUMNS

_UNEXPECTED_CONDITIONS = {
    "amount": f"NOT {is_finite('amount')}",
    "balance": f"NOT {is_finite('balance')}",
    "channel": f"channel NOT IN ({string_literals(CHANNELS)})",
    "product_type": f"product_type NOT IN ({string_literals(PRODUCTS)})",
}


def audit_columns(transactions: DataFrame) -> DataFrame:
    """Count nulls, unexpected values and affected customers, returning one row per transaction column."""
    require_columns(transactions, [*TRANSACTION_COLUMNS, "txn_id"])
    count_exprs = {"n_rows": "count(*)"}
    summary_exprs = []
    for name in TRANSACTION_COLUMNS:
        count_exprs[f"null_{name}"] = f"count_if({name} IS NULL)"
        count_exprs[f"odd_{name}"] = (
            f"count_if({_UNEXPECTED_CONDITIONS.get(name, 'false')})"
        )
        summary_exprs.append(
            f"""struct(
                {string(name)} AS column_name,
                coalesce(sum(n_rows), 0) AS n_rows,
                coalesce(sum(null_{name}), 0) AS n_null,
                coalesce(sum(odd_{name}), 0) AS n_unexpected,
                count_if(customer_id IS NOT NULL AND null_{name} + odd_{name} > 0) AS n_customers)"""
        )
    n_distinct = transactions.selectExpr("count(DISTINCT txn_id)").scalar()
    return (
        transactions.groupBy(CUSTOMER_ID)
        .agg(*named_exprs(**count_exprs))
        .agg(*named_exprs(findings=array(summary_exprs)))
        .selectExpr("inline(findings)")
        .withColumn("n_repeats", col("n_rows") - n_distinct)
        .select(
            "column_name",
            "n_rows",
            "n_repeats",
            "n_null",
            "n_unexpected",
            "n_customers",
        )
    )


def find_missing_features(
    customers: DataFrame,
    features: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per customer and null or non-finite ``feature``, passing through the ``keep`` columns."""
    features = resolve_feature_columns(customers, features, exclude=keep)
    missing_names = array(
        f"if({is_finite(quoted(name))}, NULL, {string(name)})" for name in features
    )
    return (
        customers.filter(f"NOT {is_complete(features)}")
        .selectExpr(CUSTOMER_ID, f"explode({missing_names}) AS feature", *keep)
        .filter("feature IS NOT NULL")
    )


def require_complete(missing: DataFrame) -> None:
    """Raise a ValueError listing the affected features if ``find_missing_features`` returned any rows."""
    counts = missing.groupBy("feature").count().collect()
    if counts:
        details = ", ".join(
            f"{feature} ({count} customers)" for feature, count in sorted(counts)
        )
        raise ValueError(f"Features have missing values: {details}")
