"""Build campaign lists from scored customers, and report on score and campaign performance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc, row_number

from cohortwise.functions.columns import is_finite, named_exprs
from cohortwise.operators.labels import (
    BEST_OUTCOME,
    outcome_labels,
    with_outcomes,
    with_segments,
)
from cohortwise.operators.ranking import quantile_bins, running_totals
from cohortwise.operators.scoring import N_DECILES
from cohortwise.operators.validation import compute_auc
from cohortwise.schemas import CUSTOMER_ID

MAX_MERGED_TOP = 10_000


def top_customers(scores: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` customers by score with their ``position``, breaking ties by lowest customer id."""
    return _top_n_rows(scores, _score_sort_order(), size)


def top_decile(scores: DataFrame) -> DataFrame:
    """Return the customers in the highest decile."""
    return scores.filter(f"decile = {N_DECILES}")


def top_decile_preview(scores: DataFrame, group: str, size: int = 10) -> DataFrame:
    """Return the first ``size`` rows of the top decile, ordered by group and customer id rather than by score."""
    return _top_n_rows(top_decile(scores), [group, CUSTOMER_ID], size)


def ranked_audience(scores: DataFrame, group: str) -> DataFrame:
    """Return the whole top decile, with each customer's score rank within their group as ``position``."""
    return running_totals(
        top_decile(scores), [group], _score_sort_order(), position="1"
    ).drop("position_total")


def decile_lift(scores: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute each decile's response rate, lift over the overall rate, and cumulative capture from the top decile."""
    aggregates = named_exprs(
        n_customers="count(*)",
        mean_score="avg(propensity_score)",
        n_labelled="count(responded)",
        n_responders="count_if(responded = 1)",
    )
    # These unpartitioned windows only cover the ten aggregated rows.
    ratios = named_exprs(
        lift="try_divide(response_rate, try_divide(sum(n_responders) OVER (), sum(n_labelled) OVER ()))",
        cumulative_capture="try_divide(sum(n_responders) OVER (ORDER BY decile DESC), sum(n_responders) OVER ())",
    )
    return (
        with_outcomes(scores, responses)
        .groupBy("decile")
        .agg(*aggregates)
        .selectExpr("*", "try_divide(n_responders, n_labelled) AS response_rate")
        .select("*", *ratios)
    )


def decile_distribution(
    customers: DataFrame, scores: DataFrame, group: str
) -> DataFrame:
    """Compute the distribution of each group's customers across deciles, with unscored customers in decile 0.

    The unscored count is the group total minus the scored count, which avoids joining the two tables.
    """
    scored = scores.selectExpr(group, "stack(2, decile, 1, 0, -1) AS (decile, n)")
    return (
        scored.unionByName(customers.selectExpr(group, "0 AS decile", "1 AS n"))
        .groupBy(group, "decile")
        .agg(*named_exprs(n_customers="sum(n)"))
        .filter("n_customers > 0")
        .selectExpr(
            "*",
            f"n_customers / sum(n_customers) OVER (PARTITION BY {group}) AS share_of_{group}",
            "n_customers / sum(n_customers) OVER (PARTITION BY decile) AS share_of_decile",
        )
    )


def decile_changes(old: DataFrame, new: DataFrame, group: str) -> DataFrame:
    """Return the inserts, updates and deletes between the old and new decile assignments."""
    change_type = "CASE WHEN old.decile IS NULL THEN 'insert' WHEN new.decile IS NULL THEN 'delete' ELSE 'update' END"
    return (
        old.alias("old")
        .join(new.alias("new"), CUSTOMER_ID, "full")
        .filter("old.decile IS DISTINCT FROM new.decile")
        .selectExpr(
            CUSTOMER_ID,
            f"coalesce(new.{group}, old.{group}) AS {group}",
            f"{change_type} AS change_type",
            "old.decile AS old_decile",
            "new.decile AS new_decile",
        )
    )


def list_deciles(responses: DataFrame) -> DataFrame:
    """Assign an exact decile to each distinct response log entry with a finite mailing list score."""
    entries = (
        responses.filter(is_finite("list_score"))
        .select("response_id", "list_score")
        .distinct()
    )
    return quantile_bins(entries, N_DECILES, decile="list_score")


def list_score_auc(responses: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute the AUC of the mailing list score as a predictor of response for every campaign."""
    labelled_scores = (
        responses.dropna(subset=["campaign_id", CUSTOMER_ID])
        .filter(f"responded IN (0, 1) AND {is_finite('list_score')}")
        .groupBy("campaign_id", CUSTOMER_ID)
        .agg(*named_exprs(responded=BEST_OUTCOME, list_score="max(list_score)"))
    )
    aucs = compute_auc(labelled_scores, ["campaign_id"], "list_score", "responded")
    campaign_aucs = campaigns.select("campaign_id", "offer").join(
        aucs, "campaign_id", "left"
    )
    return campaign_aucs.fillna(0, ["n_responders", "n_others"])


def response_rates(
    responses: DataFrame, campaigns: DataFrame, crm: DataFrame
) -> DataFrame:
    """Compute the response rate per campaign and segment, and its lift over the campaign's overall rate."""
    base_rate = "sum(n_responders) OVER (PARTITION BY campaign_id) / sum(n_contacted) OVER (PARTITION BY campaign_id)"
    return (
        with_segments(outcome_labels(responses, by=["campaign_id"]), crm)
        .groupBy("campaign_id", "segment")
        .agg(
            *named_exprs(
                n_contacted="count(*)",
                n_responders="sum(responded)",
                response_rate="avg(responded)",
            )
        )
        .join(campaigns, "campaign_id")
        .select(
            "campaign_id",
            "segment",
            "campaign_name",
            "offer",
            "n_contacted",
            "n_responders",
            "response_rate",
        )
        .selectExpr("*", f"try_divide(response_rate, {base_rate}) AS lift")
    )


def _score_sort_order() -> list[Column]:
    return [desc("propensity_score"), asc(CUSTOMER_ID)]


def _top_n_rows(
    table: DataFrame, order: Sequence[str | Column], size: int
) -> DataFrame:
    """Return the top ``size`` rows. Small sizes merge each partition's top rows; large ones use distributed ranking."""
    if size <= MAX_MERGED_TOP:
        return (
            table.orderBy(*order)
            .limit(size)
            .withColumn("position", row_number().over(Window.orderBy(*order)))
        )
    ranked = running_totals(
        table.selectExpr("*", "0 AS everyone"), ["everyone"], order, position="1"
    )
    return ranked.filter(f"position <= {size}").select(
        *table.columns, *named_exprs(position="int(position)")
    )
