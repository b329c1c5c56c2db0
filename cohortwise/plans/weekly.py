"""Weekly pipeline that builds and publishes a scores table from the last twelve months of transactions.

Each completed stage writes a checkpoint under ``progress`` in the run directory. It holds the stage's metrics
(``totals``) and an input fingerprint (``basis``) of its options and a few source table statistics. Running a
stage invalidates all downstream checkpoints before any output is modified.
"""

import json
import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from cohortwise.functions.columns import named_exprs, quoted
from cohortwise.functions.frames import require_columns, create_small_df
from cohortwise.functions.threads import run_concurrently
from cohortwise.operators.features import complete_rows, latest_date
from cohortwise.operators.history import in_window, window_features
from cohortwise.operators.scoring import score_customers
from cohortwise.plans import stages
from cohortwise.plans.stages import Run, StageMetrics
from cohortwise.schemas import CUSTOMER_ID, TRANSACTION_COLUMNS
from cohortwise.sources.model_store import load_kmeans
from cohortwise.sources.outputs import write_report
from cohortwise.storage import materialize, read_text_file, write_text_file

log = logging.getLogger(__name__)

# Stages in execution order. Stages within a phase are independent and run concurrently.
_PHASES = (
    ("extract",),
    ("cluster",),
    ("describe", "train"),
    ("score",),
    ("publish",),
    ("report",),
)
STAGES = tuple(chain(*_PHASES))
_STAGE_DEPENDENCIES = {
    "cluster": "extract",
    "describe": "cluster",
    "train": "cluster",
    "score": "train",
    "publish": "score",
    "report": "describe",
}

_SUMMARY_COUNTS = (
    "n_transactions",
    "n_customers",
    "n_incomplete",
    "n_clusters",
    "n_models",
    "n_scored",
    "n_unscored",
    "n_top_decile",
)


def weekly_run(
    run: Run,
    transactions: DataFrame,
    responses: DataFrame,
    table: str,
    redo_from: str | None = None,
    order: str | None = None,
    **clustering_options,
) -> StageMetrics:
    """Run any incomplete or stale stages, and return the metrics of all stages.

    Safe to retry after a failure: completed stages are skipped and partial outputs are overwritten. A stage is rerun
    if its options, source row count or latest source date have changed. In-place row corrections are not detected, so
    set ``redo_from`` to the first stage to rerun. ``order`` is passed to ``customer_features``, and
    ``clustering_options`` to ``cluster_customers``.
    """
    require_columns(responses, [CUSTOMER_ID, run.target])
    job = _Job(run, transactions, responses, table, order, clustering_options)
    if redo_from:
        _invalidate_checkpoints(run, _validate_stage(redo_from))
    metrics = {}
    for phase in _PHASES:
        for stage_metrics in run_concurrently(
            run.spark, *(partial(job.finish, stage, reuse=True) for stage in phase)
        ):
            metrics |= stage_metrics
    return metrics


def weekly_task(
    run: Run,
    stage: str,
    transactions: DataFrame | None = None,
    responses: DataFrame | None = None,
    table: str | None = None,
    order: str | None = None,
    **clustering_options,
) -> StageMetrics:
    """Run a single stage as a scheduler task, overwriting its output. Fails if its upstream stage has not completed.

    ``extract`` requires ``transactions``, ``train`` requires ``responses`` and ``publish`` requires ``table``.
    """
    return _Job(run, transactions, responses, table, order, clustering_options).finish(
        _validate_stage(stage), reuse=False
    )


def rescore(run: Run, transactions: DataFrame, order: str | None = None) -> DataFrame:
    """Score current customers, including new ones, with a completed K-Means run's scaler, centres and models."""
    customers = complete_rows(
        window_features(transactions, latest_date(transactions), order=order)
    )
    centres = load_kmeans(run.spark, run.path("kmeans")).centres
    return score_customers(materialize(centres.assign(customers)), run.stored("models"))


def summary(run: Run, metrics: StageMetrics) -> DataFrame:
    """Summarize the metrics from ``weekly_run`` as a single-row DataFrame."""
    row = [
        metrics["as_of"] and datetime.fromisoformat(metrics["as_of"]),
        *(metrics[name] for name in _SUMMARY_COUNTS),
    ]
    schema = ", ".join(
        ["as_of TIMESTAMP_NTZ", *(f"{name} BIGINT" for name in _SUMMARY_COUNTS)]
    )
    return create_small_df(run.spark, [row], schema)


def get_completed_stages(run: Run) -> dict[str, StageMetrics]:
    """Return the metrics of each completed stage, keyed by stage name."""
    return {
        stage: checkpoint["totals"]
        for stage in STAGES
        if (checkpoint := _read_checkpoint(run, stage))
    }


@dataclass(frozen=True)
class _Job:
    run: Run
    transactions: DataFrame | None
    responses: DataFrame | None
    table: str | None
    order: str | None
    clustering: dict

    def finish(self, stage: str, reuse: bool) -> StageMetrics:
        run = self.run
        if stage in _STAGE_DEPENDENCIES and not _read_checkpoint(
            run, _STAGE_DEPENDENCIES[stage]
        ):
            raise RuntimeError(
                f"Stage {stage} needs {_STAGE_DEPENDENCIES[stage]}, which has not finished in {run.folder}."
            )
        fingerprint = json.loads(json.dumps(self._basis(stage)))
        checkpoint = _read_checkpoint(run, stage)
        is_table_missing = stage == "publish" and not run.spark.catalog.tableExists(
            self.table
        )
        if (
            reuse
            and checkpoint
            and checkpoint["basis"] == fingerprint
            and not is_table_missing
        ):
            log.info("Stage %s has already finished", stage)
            return checkpoint["totals"]
        _invalidate_checkpoints(run, stage)
        metrics = {
            "extract": lambda: _extract_features(
                run, self.transactions, fingerprint["as_of"], self.order
            ),
            "cluster": lambda: stages.cluster(run, **self.clustering),
            "describe": lambda: stages.describe(run),
            "train": lambda: stages.train(run, self.responses),
            "score": lambda: stages.score(run),
            "publish": lambda: stages.publish(run, self.table),
            "report": lambda: _write_cluster_report(run),
        }[stage]()
        write_text_file(
            run.spark,
            _checkpoint_path(run, stage),
            json.dumps({"basis": fingerprint, "totals": metrics}, indent=2),
        )
        return metrics

    def _basis(self, stage: str) -> dict:
        match stage:
            case "extract":
                require_columns(self._given("transactions", stage), TRANSACTION_COLUMNS)
                aggregates = named_exprs(
                    as_of="max(CAST(transaction_date AS TIMESTAMP_NTZ))",
                    n_rows="count(*)",
                )
                as_of, n_rows = self.transactions.select(*aggregates).first()
                return {
                    "as_of": as_of and as_of.isoformat(),
                    "n_rows": n_rows,
                    "order": self.order,
                }
            case "cluster":
                options = {
                    name: value
                    for name, value in self.clustering.items()
                    if value is not None
                }
                if "start_centres" in options:
                    [options["start_centres"]] = (
                        options["start_centres"].select(bit_xor(xxhash64("*"))).first()
                    )
                return {"group": self.run.group, **options}
            case "train":
                require_columns(
                    self._given("responses", stage), [CUSTOMER_ID, self.run.target]
                )
                aggregates = named_exprs(
                    n_rows="count(*)",
                    n_responses=f"count_if({quoted(self.run.target)} = 1)",
                )
                return {
                    "target": self.run.target,
                    **self.responses.select(*aggregates).first().asDict(),
                }
            case "publish":
                return {"table": self._given("table", stage)}
        return {}

    def _given(self, name: str, stage: str):
        if (value := getattr(self, name)) is None:
            raise ValueError(f"Stage {stage} needs the {name}.")
        return value


def _extract_features(
    run: Run, transactions: DataFrame, as_of: str | None, order: str | None
) -> StageMetrics:
    """Write the features for the twelve-month window ending at the latest transaction."""
    window_end = as_of and datetime.fromisoformat(as_of)
    feature_metrics, n_transactions = run_concurrently(
        run.spark,
        lambda: stages.write_features(
            run, window_features(transactions, window_end, order=order)
        ),
        transactions.filter(in_window(window_end)).count,
    )
    return {"as_of": as_of, "n_transactions": n_transactions, **feature_metrics}


def _write_cluster_report(run: Run) -> StageMetrics:
    """Write the dated cluster summary for the marketing team."""
    as_of = _read_checkpoint(run, "extract")["totals"]["as_of"]
    report_dir = run.path(
        f"report/{datetime.fromisoformat(as_of).date() if as_of else 'undated'}"
    )
    columns = [
        run.group,
        "segment_name",
        "n_customers",
        "recency",
        "frequency",
        "monetary",
    ]
    write_report(run.profiles().select(*columns), report_dir, [run.group])
    return {"report": report_dir}


def _validate_stage(stage: str) -> str:
    if stage not in STAGES:
        raise ValueError(f"Unknown stage {stage!r}; choose one of {', '.join(STAGES)}.")
    return stage


def _checkpoint_path(run: Run, stage: str) -> str:
    return run.path(f"progress/{stage}.json")


def _read_checkpoint(run: Run, stage: str) -> dict | None:
    """Read a stage's checkpoint. One truncated by a crash is treated as missing, which only causes a rerun."""
    try:
        return json.loads(
            read_text_file(run.spark, _checkpoint_path(run, stage)) or "null"
        )
    except json.JSONDecodeError:
        return None


def _invalidate_checkpoints(run: Run, stage: str) -> None:
    """Invalidate a stage and its dependents, downstream first so that no checkpoint outlives its upstream one."""
    for downstream in (
        downstream
        for downstream, upstream in _STAGE_DEPENDENCIES.items()
        if upstream == stage
    ):
        _invalidate_checkpoints(run, downstream)
    if _read_checkpoint(run, stage):
        write_text_file(run.spark, _checkpoint_path(run, stage), "null")
