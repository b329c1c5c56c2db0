"""Retrain models and promote only those that outperform the saved ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cohortwise.functions.columns import named_exprs
from cohortwise.operators.logistic import ModelSpec
from cohortwise.operators.propensity import choose_models, train_group_models
from cohortwise.operators.scoring import score_customers
from cohortwise.plans import stages
from cohortwise.plans.stages import Run
from cohortwise.sources.outputs import replace_partitions
from cohortwise.storage import materialize


def promote_models(
    run: Run, customers: DataFrame, saved_models: DataFrame, saved_on: date, table: str
) -> DataFrame:
    """Retrain on labelled customers, select the better of each group's saved and new models, and publish the scores.

    The selected models are written to the ``saved_on`` partition of the run's ``model_store``; other partitions are
    unchanged. Returns each group's saved and new AUC, which model was ``chosen``, ``n_scored`` and ``mean_score``.
    """
    spec = ModelSpec.of(customers, run.group, run.target)
    customers = materialize(customers)
    selected_models = choose_models(
        train_group_models(customers, spec), saved_models, spec
    ).withColumn("saved_on", lit(saved_on))
    models = replace_partitions(
        selected_models, run.path("model_store"), "saved_on"
    ).filter(col("saved_on") == saved_on)
    stages.write_scores(run, score_customers(customers, models, run.group, run.target))
    stages.publish(run, table)
    score_stats = (
        run.scores()
        .groupBy(run.group)
        .agg(*named_exprs(n_scored="count(*)", mean_score="avg(propensity_score)"))
    )
    decisions = models.select(run.group, "saved_auc", "new_auc", "chosen")
    return decisions.join(score_stats, run.group, "left").fillna(0, ["n_scored"])
