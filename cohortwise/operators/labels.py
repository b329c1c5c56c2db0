"""Enrich customers with their CRM segment and campaign outcome."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortwise.functions.columns import named_exprs, quoted
from cohortwise.functions.frames import require_columns
from cohortwise.schemas import CUSTOMER_ID, NOISE

# Any positive response (1) takes precedence over negative ones (0); other response codes are ignored.
BEST_OUTCOME = "int(max(responded) FILTER (WHERE responded IN (0, 1)))"


def with_segments(customers: DataFrame, crm: DataFrame) -> DataFrame:
    """Add the marketing ``segment``, defaulting to ``NOISE`` for customers without one.

    Aggregate transactions to a few rows per customer first, or high-volume accounts will skew the join.
    """
    return customers.join(
        crm.select(CUSTOMER_ID, "segment"), CUSTOMER_ID, "left"
    ).fillna(NOISE, ["segment"])


def outcome_labels(
    responses: DataFrame, by: Sequence[str] = (), target: str = "responded"
) -> DataFrame:
    """Aggregate valid (0 or 1) responses to one ``target`` label per customer and ``by`` columns."""
    require_columns(responses, [CUSTOMER_ID, target])
    return (
        responses.select(*by, CUSTOMER_ID, *named_exprs(responded=quoted(target)))
        .filter("customer_id IS NOT NULL AND responded IN (0, 1)")
        .groupBy(*by, CUSTOMER_ID)
        .agg(*named_exprs(**{target: BEST_OUTCOME}))
    )


def with_outcomes(
    customers: DataFrame, responses: DataFrame, target: str = "responded"
) -> DataFrame:
    """Add the ``target`` label. Customers with a null label are scored but excluded from training."""
    return customers.join(outcome_labels(responses, target=target), CUSTOMER_ID, "left")
