"""One-shot pipelines that build cluster profiles and customer scores from a table or a directory of CSV files."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.frames import require_columns
from cohortwise.functions.threads import run_concurrently
from cohortwise.operators.features import customer_features
from cohortwise.plans import stages
from cohortwise.plans.stages import Run, StageMetrics
from cohortwise.schemas import CUSTOMER_ID
from cohortwise.sources.csv_files import STRICT, Delivery, Dialect
from cohortwise.sources.outputs import write_parquet
from cohortwise.storage import fresh_folder


def load_csv(
    spark: SparkSession, path: str, output_dir: str, dialect: Dialect = STRICT
) -> DataFrame:
    """Load CSV files into a typed ``transactions`` table under ``output_dir``, quarantining rejected lines beside it.

    Machine-generated files are written directly to the table, and only those with rejected lines are reparsed. When
    most files have rejected lines, it is cheaper to parse them all once and derive both outputs from a staged copy.
    """
    delivery = Delivery.read(spark, path, dialect)
    table_path = f"{output_dir}/transactions"
    if not dialect.tool_written:
        return write_parquet(delivery.quarantine(output_dir).accepted(), table_path)
    transactions, files_with_rejects = delivery.write_accepted(table_path)
    files_with_rejects.quarantine(output_dir)
    return transactions


def csv_features(
    spark: SparkSession,
    path: str,
    quarantine_dir: str | None = None,
    dialect: Dialect = STRICT,
) -> DataFrame:
    """Compute the ten features from a CSV file or directory, ordering records by file name and then line number."""
    delivery = Delivery.read(spark, path, dialect).quarantine(
        quarantine_dir or fresh_folder(spark, "quarantine")
    )
    return customer_features(delivery.accepted("line_order"), order="line_order")


def segment_and_score(
    run: Run,
    customers: DataFrame,
    responses: DataFrame | None = None,
    **clustering_options,
) -> StageMetrics:
    """Cluster, profile, train and score any numeric customer table, and return the stage metrics.

    Every column except the id and the run's target is a feature. Labels come from ``responses`` if provided, otherwise
    from the table's own target column. ``clustering_options`` are passed to ``cluster_customers``.
    """
    responses = customers if responses is None else responses
    require_columns(responses, [CUSTOMER_ID, run.target])
    cluster_metrics = stages.write_features(
        run, customers.drop(run.target)
    ) | stages.cluster(run, **clustering_options)
    quality_metrics, score_metrics = run_concurrently(
        run.spark,
        lambda: stages.describe(run),
        lambda: stages.train(run, responses)
        | stages.score(run)
        | stages.write_preview(run),
    )
    return cluster_metrics | quality_metrics | score_metrics


def segment_and_score_csv(
    run: Run,
    path: str,
    responses: DataFrame,
    dialect: Dialect = STRICT,
    **clustering_options,
) -> StageMetrics:
    """Run ``segment_and_score`` on transaction CSV files, sending unreadable input to the run's ``quarantine``."""
    customers = csv_features(run.spark, path, run.path("quarantine"), dialect)
    return segment_and_score(run, customers, responses, **clustering_options)
