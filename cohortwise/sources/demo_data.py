"""Generate synthetic transactions and campaign responses at any scale, for trying the library without real data.

Every value is derived from a hash of the seed and row id, so the output is deterministic on any cluster.
"""

from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.columns import (
    array,
    double,
    named_exprs,
    round_half_even,
    string,
    string_literals,
    timestamp_literal,
    uniform,
)
from cohortwise.schemas import PRODUCTS

# Distribution parameters. Log-normal amounts are given as (mu, sigma), and ranges exclude the upper bound.
TRANSACTIONS_PER_CUSTOMER = 12
DATE_RANGE = (datetime(2022, 1, 1), datetime(2023, 12, 31))
AMOUNT_BY_SPEND_TIER = ((5.5, 0.8), (4.0, 0.6), (3.0, 0.5))
CHANNEL_SHARES = {"digital": 0.6, "branch": 0.25, "atm": 0.15}
BALANCE_PARAMS = (8.0, 1.2)
AGE_RANGE = (22, 75)
TENURE_RANGE = (1, 120)
RESPONSE_RATE_BY_SPEND_TIER = (0.25, 0.08, 0.08)

_SPEND_TIER_SQL = f"int(customer_id % {len(AMOUNT_BY_SPEND_TIER)})"


def demo_transactions(
    spark: SparkSession, n_customers: int = 50_000, seed: int = 42
) -> DataFrame:
    """Generate an average of twelve transactions per customer, with the spend tier derived from the customer id."""
    n_rows = n_customers * TRANSACTIONS_PER_CUSTOMER

    def sample_uniform(salt: str) -> str:
        return uniform("txn_id", str(seed), string(salt))

    def sample_int(salt: str, low: int, high: int) -> str:
        return f"{low} + floor({sample_uniform(salt)} * {high - low})"

    def sample_lognormal(salt: str, mu: float, sigma: float) -> str:
        normal = f"sqrt(-2 * ln(1 - {sample_uniform(salt)})) * cos(2 * pi() * {sample_uniform(salt + ' angle')})"
        return round_half_even(f"exp({double(mu)} + {double(sigma)} * {normal})", 2)

    step_micros = (
        (DATE_RANGE[1] - DATE_RANGE[0]) / timedelta(microseconds=1) / max(n_rows - 1, 1)
    )
    offset_micros = f"(({sample_int('date', 0, n_rows)}) * {double(step_micros)})"
    tier_cases = " ".join(
        f"WHEN {tier} THEN {sample_lognormal('amount', *params)}"
        for tier, params in enumerate(AMOUNT_BY_SPEND_TIER)
    )
    channel_cases = " ".join(
        f"WHEN {sample_uniform('channel')} <= {double(threshold)} THEN {string(channel)}"
        for channel, threshold in zip(
            CHANNEL_SHARES, accumulate(CHANNEL_SHARES.values())
        )
    )
    columns = named_exprs(
        transaction_date=f"{timestamp_literal(DATE_RANGE[0])} + INTERVAL 1 MICROSECOND * {offset_micros}",
        amount=f"CASE {_SPEND_TIER_SQL} {tier_cases} END",
        channel=f"CASE {channel_cases} END",
        product_type=f"elt(int({sample_int('product', 1, len(PRODUCTS) + 1)}), {string_literals(PRODUCTS)})",
        balance=sample_lognormal("balance", *BALANCE_PARAMS),
        age=sample_int("age", *AGE_RANGE),
        tenure_months=sample_int("tenure", *TENURE_RANGE),
    )
    df = (
        spark.range(n_rows)
        .toDF("txn_id")
        .select(
            "*", *named_exprs(customer_id=sample_int("customer", 1, n_customers + 1))
        )
    )
    return df.select("*", *columns)


def demo_responses(
    spark: SparkSession, n_customers: int = 50_000, seed: int = 42
) -> DataFrame:
    """Generate one campaign outcome per demo customer, with a higher response rate for the top spend tier."""
    rate = f"{array(map(double, RESPONSE_RATE_BY_SPEND_TIER))}[{_SPEND_TIER_SQL}]"
    responded = (
        f"int({uniform('customer_id', str(seed), string('responded'))} < {rate})"
    )
    return (
        spark.range(1, n_customers + 1)
        .toDF("customer_id")
        .select("*", *named_exprs(responded=responded))
    )
