"""Customer segmentation and campaign propensity scoring on Apache Spark."""

import sys

from pyspark import cloudpickle

from cohortwise.operators.clustering import Clustering, cluster_customers
from cohortwise.operators.features import complete_rows, customer_features
from cohortwise.operators.labels import with_outcomes
from cohortwise.operators.profiles import profile_clusters
from cohortwise.operators.projection import Projection
from cohortwise.operators.propensity import Training, train_propensity_models
from cohortwise.operators.scoring import score_customers
from cohortwise.plans.one_shot import (
    csv_features,
    segment_and_score,
    segment_and_score_csv,
)
from cohortwise.plans.stages import Run
from cohortwise.plans.weekly import weekly_run, weekly_task
from cohortwise.sources.demo_data import demo_responses, demo_transactions

__all__ = [
    "Clustering",
    "Projection",
    "Run",
    "Training",
    "cluster_customers",
    "complete_rows",
    "csv_features",
    "customer_features",
    "demo_responses",
    "demo_transactions",
    "profile_clusters",
    "score_customers",
    "segment_and_score",
    "segment_and_score_csv",
    "train_propensity_models",
    "weekly_run",
    "weekly_task",
    "with_outcomes",
]

# Pickle executor-side functions by value so that this package does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
