"""The stages of a segmentation and scoring run.

Each stage reads upstream outputs from the run directory, overwrites its own outputs there, and returns its
metrics. Any stage can therefore be retried independently or scheduled as a separate task.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.columns import named_exprs, quoted
from cohortwise.functions.frames import resolve_feature_columns
from cohortwise.functions.threads import run_concurrently
from cohortwise.operators.audit import find_missing_features
from cohortwise.operators.campaigns import top_decile_preview
from cohortwise.operators.clustering import cluster_customers
from cohortwise.operators.features import complete_rows
from cohortwise.operators.labels import with_outcomes
from cohortwise.operators.profiles import profile_clusters
from cohortwise.operators.projection import Projection
from cohortwise.operators.propensity import train_propensity_models
from cohortwise.operators.quality import cluster_quality
from cohortwise.operators.scaling import Scaler
from cohortwise.operators.scoring import N_DECILES, score_customers
from cohortwise.sources.model_store import save_kmeans
from cohortwise.sources.outputs import (
    read_csv,
    replace_table,
    write_csv,
    write_parquet,
    write_report,
)

log = logging.getLogger(__name__)

StageMetrics = dict[str, int | float | str | None]


@dataclass(frozen=True)
class Run:
    """The context of a pipeline run: its output directory and its group and label column names."""

    spark: SparkSession
    folder: str
    group: str = "cluster"
    target: str = "responded"

    def path(self, output_name: str) -> str:
        """Return the path of an output in the run directory."""
        return f"{self.folder}/{output_name}"

    def stored(self, output_name: str) -> DataFrame:
        """Read a Parquet output, such as ``features``, ``clustered``, ``coordinates`` or ``models``."""
        return self.spark.read.parquet(self.path(output_name))

    def profiles(self) -> DataFrame:
        """Read the cluster profiles CSV."""
        feature_cols = resolve_feature_columns(
            self.stored("clustered"), exclude=[self.group]
        )
        feature_fields = ", ".join(f"{quoted(name)} DOUBLE" for name in feature_cols)
        schema = f"{self.group} INT, {feature_fields}, n_customers BIGINT, segment_name STRING"
        return read_csv(self.spark, self.path("profiles"), schema)

    def training_report(self) -> DataFrame:
        """Read the report of each group's status, class weights and cross-validated AUC."""
        count_fields = (
            "n_customers BIGINT, n_labelled BIGINT, n_responders BIGINT, status STRING"
        )
        metric_fields = "weight_positive DOUBLE, weight_negative DOUBLE, auc_mean DOUBLE, auc_std DOUBLE"
        return read_csv(
            self.spark,
            self.path("training_report"),
            f"{self.group} INT, {count_fields}, {metric_fields}",
        )

    def scores(self) -> DataFrame:
        """Read the scores CSV."""
        schema = (
            f"customer_id BIGINT, {self.group} INT, propensity_score DOUBLE, decile INT"
        )
        return read_csv(self.spark, self.path("scores"), schema)


def write_features(run: Run, features: DataFrame) -> StageMetrics:
    """Write the ``features`` output as Parquet."""
    return _log_metrics(
        "features",
        {"n_customers": write_parquet(features, run.path("features")).count()},
    )


def cluster(run: Run, **options) -> StageMetrics:
    """Cluster the stored features, passing ``options`` to ``cluster_customers``.

    Quarantines customers with missing features in ``incomplete`` and writes the rest to ``clustered``.
    For K-Means, also saves the model to ``kmeans``.
    """
    features = run.stored("features")
    clustering, quarantine_metrics = run_concurrently(
        run.spark,
        lambda: cluster_customers(complete_rows(features), **options),
        lambda: _quarantine_incomplete(run, features),
    )
    write_parquet(
        clustering.customers.withColumnRenamed("cluster", run.group),
        run.path("clustered"),
    )
    if clustering.model:
        save_kmeans(run.spark, clustering.model, run.path("kmeans"))
    return _log_metrics("cluster", quarantine_metrics)


def describe(run: Run) -> StageMetrics:
    """Write the clusters' ``profiles`` and ``quality``, and the projection's ``coordinates`` and ``components``."""
    clustered = run.stored("clustered")
    scaler = Scaler.fit(clustered.drop(run.group))
    quality, *_ = run_concurrently(
        run.spark,
        lambda: write_csv(
            cluster_quality(clustered, scaler, run.group), run.path("quality")
        ),
        lambda: write_report(
            profile_clusters(clustered, run.group), run.path("profiles"), [run.group]
        ),
        lambda: _write_projection(run, clustered, scaler),
    )
    return _log_metrics("describe", quality.first().asDict())


def train(run: Run, responses: DataFrame) -> StageMetrics:
    """Fit the response ``models``, and write a ``training_report`` with each group's AUC or skip reason."""
    labelled = with_outcomes(run.stored("clustered"), responses, run.target)
    training = train_propensity_models(labelled, run.target, run.group)
    report, _ = run_concurrently(
        run.spark,
        lambda: write_report(training.report, run.path("training_report"), [run.group]),
        lambda: write_parquet(training.models, run.path("models")),
    )
    metrics = _collect_metrics(
        report,
        n_models="count_if(status = 'trained')",
        n_skipped="count_if(status != 'trained')",
        n_unscored="coalesce(sum(n_customers) FILTER (WHERE status != 'trained'), 0)",
    )
    return _log_metrics("train", metrics)


def score(run: Run) -> StageMetrics:
    """Score the clustered customers with the saved models."""
    return write_scores(
        run, score_customers(run.stored("clustered"), run.stored("models"), run.group)
    )


def write_scores(run: Run, scores: DataFrame) -> StageMetrics:
    """Write the ``scores`` output as CSV."""
    saved_scores = write_csv(scores, run.path("scores"))
    return _log_metrics(
        "score",
        _collect_metrics(
            saved_scores,
            n_scored="count(*)",
            n_top_decile=f"count_if(decile = {N_DECILES})",
        ),
    )


def write_preview(run: Run) -> StageMetrics:
    """Write a ``preview`` of the top decile."""
    preview = write_report(
        top_decile_preview(run.scores(), run.group), run.path("preview"), ["position"]
    )
    return _log_metrics("preview", {"n_previewed": preview.count()})


def publish(run: Run, table: str) -> StageMetrics:
    """Overwrite a catalog table with the scores CSV. The table is unchanged if the CSV is missing or malformed."""
    return _log_metrics("publish", {"n_published": replace_table(run.scores(), table)})


def _quarantine_incomplete(run: Run, features: DataFrame) -> StageMetrics:
    incomplete = write_parquet(find_missing_features(features), run.path("incomplete"))
    return _collect_metrics(incomplete, n_incomplete="count(DISTINCT customer_id)")


def _write_projection(run: Run, clustered: DataFrame, scaler: Scaler) -> None:
    projection = Projection.fit(clustered, scaler)
    write_parquet(
        projection.coordinates(clustered, [run.group]), run.path("coordinates")
    )
    write_report(
        projection.components(run.spark),
        run.path("components"),
        ["component", "feature"],
    )


def _collect_metrics(df: DataFrame, **aggregates: str) -> StageMetrics:
    return df.agg(*named_exprs(**aggregates)).first().asDict()


def _log_metrics(stage: str, metrics: StageMetrics) -> StageMetrics:
    log.info("Stage %s finished: %s", stage, metrics)
    return metrics
