"""Aggregate transactions into ten features per customer.

The features are built from *summaries*: fixed-size partial aggregates that can be merged in any order. The same
summaries serve the batch feature table, the backfill, point-in-time features, incremental loads and streams.

The distinct product count is the only aggregate without fixed-size state. Catalogue products are therefore stored
in a bitmask, and every other product gets its own row. Row size does not grow with a customer's activity, and
an account with a third of all transactions is reduced to a few rows before the shuffle.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from cohortwise.functions.columns import (
    finite_or_null,
    is_finite,
    named_exprs,
    quoted,
    string,
    string_literals,
    timestamp_literal,
    elapsed_days,
)
from cohortwise.functions.frames import resolve_feature_columns, require_columns
from cohortwise.schemas import CUSTOMER_ID, PRODUCTS, TRANSACTION_COLUMNS

OTHER_PRODUCT = f"if(product_type IN ({string_literals(PRODUCTS)}), NULL, product_type) AS other_product"

_PRODUCT_BITS = " ".join(
    f"WHEN {string(name)} THEN {1 << bit}" for bit, name in enumerate(PRODUCTS)
)
_DATE = "CAST(transaction_date AS TIMESTAMP_NTZ)"

# Merging summaries adds the between-group sum of squares to the within-group one. Expressed as covariances, that
# term takes one pass and is as numerically stable as Welford's method: equal amounts give exactly 0.
_PART_MEAN = "try_divide(amount_sum, n_amounts)"
_BETWEEN_PARTS_SUM_OF_SQUARES = f"""count_if(n_amounts > 0) * (
    covar_pop(amount_sum, {_PART_MEAN})
    - try_divide(sum(amount_sum), sum(n_amounts)) * covar_pop(n_amounts, {_PART_MEAN}))"""

_MERGE_TOTALS_EXPRS = {
    "last_date": "max(last_date)",
    "n_rows": "sum(n_rows)",
    "n_dated": "sum(n_dated)",
    "n_digital": "sum(n_digital)",
    "n_amounts": "sum(n_amounts)",
    "amount_sum": "sum(amount_sum)",
    "amount_spread": f"sum(amount_spread) + greatest({_BETWEEN_PARTS_SUM_OF_SQUARES}, 0D)",
    "n_balances": "sum(n_balances)",
    "balance_sum": "sum(balance_sum)",
    "product_mask": "bit_or(product_mask)",
    "age": "min_by(age, age_order)",
    "age_order": "min(age_order)",
    "tenure_months": "min_by(tenure_months, tenure_order)",
    "tenure_order": "min(tenure_order)",
}

_FEATURES_FROM_TOTALS = {
    "recency": elapsed_days("last_date", "snapshot"),
    "frequency": "n_dated",
    "monetary": "coalesce(amount_sum, 0D)",
    "avg_txn_amount": "try_divide(amount_sum, n_amounts)",
    "std_txn_amount": "if(n_amounts > 1, sqrt(amount_spread / (n_amounts - 1)), 0D)",
    "digital_ratio": "n_digital / n_rows",
    "unique_products": "bit_count(product_mask) + coalesce(n_other_products, 0)",
    "avg_balance": "try_divide(balance_sum, n_balances)",
    "age": "age",
    "tenure_months": "tenure_months",
}


def customer_features(
    transactions: DataFrame,
    order: str | None = None,
    snapshot: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per customer with their recency, frequency, spend, behaviour and demographics.

    Age and tenure are the first non-missing values by the column ``order``: a non-null key, or a date or timestamp,
    in which case nulls sort last and ties go to the lowest value. It defaults to ``txn_id``, or to
    ``transaction_date`` for a table without one. Recency is measured from ``snapshot``, by default the table's latest
    date. NaN and infinite values count as missing. ``keep`` lists additional totals to return, such as ``n_rows``.
    """
    order = order or (
        "txn_id" if "txn_id" in transactions.columns else "transaction_date"
    )
    require_columns(transactions, [*TRANSACTION_COLUMNS, order])
    as_of = timestamp_literal(snapshot or latest_date(transactions))
    customer_txns = transactions.filter("customer_id IS NOT NULL")
    # Counting the rare non-catalogue products separately, from two columns, avoids a second shuffle of the totals.
    other_products = (
        customer_txns.filter(f"product_type NOT IN ({string_literals(PRODUCTS)})")
        .groupBy(CUSTOMER_ID)
        .agg(*named_exprs(n_other_products="count(DISTINCT product_type)"))
    )
    order_by_time = isinstance(
        transactions.schema[order].dataType, DateType | TimestampType | TimestampNTZType
    )
    totals = customer_txns.groupBy(CUSTOMER_ID).agg(
        *transaction_totals(order, order_by_time)
    )
    return features_from_totals(
        totals.join(other_products, CUSTOMER_ID, "left"), as_of, keep=keep
    )


def latest_date(df: DataFrame, column: str = "transaction_date") -> datetime | None:
    """Return the latest timestamp in a column, including rows without a customer, or None if there is none."""
    require_columns(df, [column])
    return df.selectExpr(f"max(CAST({column} AS TIMESTAMP_NTZ))").first()[0]


def transaction_totals(
    order: str = "txn_id", order_by_time: bool = False
) -> list[Column]:
    """Return the aggregates that summarise transactions. Set ``order_by_time`` if ``order`` is a time, not a key."""
    amount, balance, order = (
        finite_or_null("amount"),
        finite_or_null("balance"),
        quoted(order),
    )
    age_order, tenure_order = (
        f"if({is_finite(name)}, {_time_value_sort_key(order, name) if order_by_time else order}, NULL)"
        for name in ("age", "tenure_months")
    )
    return named_exprs(
        last_date=f"max({_DATE})",
        n_rows="count(*)" if order_by_time else f"count({order})",
        n_dated="count(transaction_date)",
        n_digital="count_if(channel = 'digital')",
        n_amounts=f"count({amount})",
        amount_sum=f"sum({amount})",
        amount_spread=f"var_pop({amount}) * count({amount})",
        n_balances=f"count({balance})",
        balance_sum=f"sum({balance})",
        product_mask=f"bit_or(CASE product_type {_PRODUCT_BITS} ELSE 0 END)",
        age=f"bigint(min_by(age, {age_order}))",
        age_order=f"min({age_order})",
        tenure_months=f"bigint(min_by(tenure_months, {tenure_order}))",
        tenure_order=f"min({tenure_order})",
    )


def summarise(
    transactions: DataFrame,
    keys: Sequence[str] = (CUSTOMER_ID,),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return one summary per key and ``other_product`` (null for catalogue products). ``extra`` adds aggregates."""
    return transactions.groupBy(*keys, expr(OTHER_PRODUCT)).agg(
        *transaction_totals(), *extra
    )


def merge_summaries(
    summaries: DataFrame,
    keys: Sequence[str] = (CUSTOMER_ID,),
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge summaries with the same key and ``other_product``. ``extra`` adds aggregates as SQL."""
    return summaries.groupBy(*keys, "other_product").agg(
        *named_exprs(**_MERGE_TOTALS_EXPRS, **(extra or {}))
    )


def roll_up(
    summaries: DataFrame,
    keys: Sequence[str] = (CUSTOMER_ID,),
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row of totals per key. The summaries must be unique by key and ``other_product``."""
    agg_exprs = named_exprs(
        **_MERGE_TOTALS_EXPRS, n_other_products="count(other_product)", **(extra or {})
    )
    return summaries.groupBy(*keys).agg(*agg_exprs)


def features_from_totals(
    totals: DataFrame,
    snapshot: str,
    keys: Sequence[str] = (CUSTOMER_ID,),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the keys, the ten features as of the SQL ``snapshot`` and the ``keep`` columns; drop null customer ids."""
    feature_exprs = [f"{sql} AS {name}" for name, sql in _FEATURES_FROM_TOTALS.items()]
    return (
        totals.filter("customer_id IS NOT NULL")
        .selectExpr("*", f"{snapshot} AS snapshot")
        .selectExpr(*keys, *feature_exprs, *keep)
    )


def has_product(mask: str, product: str) -> str:
    """Return a SQL predicate that tests whether a ``product_mask`` includes the given catalogue product."""
    return f"(getbit({mask}, int(array_position(array({string_literals(PRODUCTS)}), {product})) - 1) = 1)"


def is_complete(features: Sequence[str]) -> str:
    """Return a SQL predicate that is true if all the features are finite numbers, and false otherwise."""
    return (
        f"coalesce({' AND '.join(is_finite(quoted(name)) for name in features)}, false)"
    )


def complete_rows(table: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite feature, which models cannot use."""
    return table.filter(is_complete(resolve_feature_columns(table, features)))


def _time_value_sort_key(time_col: str, value_col: str) -> str:
    """Return SQL for a numeric (time, value) sort key. A struct would turn the hash aggregate into a sort aggregate."""
    micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', CAST({time_col} AS TIMESTAMP_NTZ))"
    return f"CAST(coalesce({micros}, {10**18 - 1}) AS DECIMAL(18, 0)) * {2**64}BD + bigint({value_col})"
