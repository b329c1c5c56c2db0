"""Cross-sell propensity models trained on organic product adoption, with no campaign history required."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from cohortwise.functions.columns import (
    named_exprs,
    string,
    string_literals,
    timestamp_literal,
)
from cohortwise.functions.frames import require_columns
from cohortwise.functions.threads import run_concurrently
from cohortwise.operators.features import (
    complete_rows,
    customer_features,
    has_product,
    latest_date,
)
from cohortwise.operators.labels import with_segments
from cohortwise.operators.logistic import ModelSpec
from cohortwise.operators.propensity import train_group_models
from cohortwise.operators.ranking import quantile_bins
from cohortwise.operators.scoring import N_DECILES, with_scores
from cohortwise.schemas import CUSTOMER_ID, FEATURES, PRODUCTS
from cohortwise.sources.outputs import write_csv, write_parquet, write_report
from cohortwise.storage import materialize

_MODEL_SPEC = ModelSpec(("segment", "product_type"), FEATURES, target="adopted")


def score_product_uptake(
    transactions: DataFrame, crm: DataFrame, output_dir: str, lookback_days: int = 182
) -> DataFrame:
    """For each product, rank the customers who have never used it by their propensity to adopt it.

    Trains one model per product and segment on the customers who lacked the product ``lookback_days`` days ago,
    using their point-in-time features and subsequent adoption as the label. Writes ``training_report``, ``models``
    and ``scores`` under ``output_dir``, and returns the scores read back from storage.
    """
    require_columns(transactions, ["loaded_at"])
    spark = transactions.sparkSession
    as_of = latest_date(transactions)
    past_transactions = transactions.filter(
        f"loaded_at <= {timestamp_literal(as_of)} - INTERVAL {lookback_days} DAYS"
    )
    past_features, current_features = run_concurrently(
        spark,
        *(
            partial(_build_customer_features, df, crm)
            for df in (past_transactions, transactions)
        ),
    )

    joined = past_features.join(
        current_features.select(CUSTOMER_ID, *named_exprs(later_mask="product_mask")),
        CUSTOMER_ID,
    )
    labelled = _find_prospects(joined).select(
        "*", *named_exprs(adopted=f"int({has_product('later_mask', 'product_type')})")
    )
    training = train_group_models(materialize(labelled), _MODEL_SPEC)
    write_report(
        training.report, f"{output_dir}/training_report", ["product_type", "segment"]
    )
    models = write_parquet(training.models, f"{output_dir}/models")

    scored = with_scores(
        _find_prospects(current_features),
        models,
        _MODEL_SPEC.groups,
        FEATURES,
        keep=["n_labelled", "n_responders"],
    )
    counts = named_exprs(n_train="n_labelled", n_adopters="n_responders")
    scored = materialize(
        scored.select(
            CUSTOMER_ID, "product_type", "segment", *counts, "propensity_score"
        )
    )

    def assign_deciles(product: str) -> DataFrame:
        return quantile_bins(
            scored.filter(f"product_type = {string(product)}"),
            N_DECILES,
            decile="propensity_score",
        )

    product_scores = run_concurrently(
        spark, *(partial(assign_deciles, product) for product in PRODUCTS)
    )
    return write_csv(
        reduce(DataFrame.unionByName, product_scores), f"{output_dir}/scores"
    )


def _build_customer_features(transactions: DataFrame, crm: DataFrame) -> DataFrame:
    features = customer_features(transactions, keep=["product_mask"])
    return materialize(with_segments(complete_rows(features, FEATURES), crm))


def _find_prospects(customers: DataFrame) -> DataFrame:
    """Return one row per customer and ``product_type`` that the customer has never used."""
    customer_products = customers.select(
        "*", *named_exprs(product_type=f"explode(array({string_literals(PRODUCTS)}))")
    )
    return customer_products.filter(
        f"NOT {has_product('product_mask', 'product_type')}"
    )
