import json

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException, PySparkException

from cohortwise import cli
from cohortwise.functions.frames import create_small_df
from cohortwise.plans import stages
from cohortwise.plans.one_shot import segment_and_score
from cohortwise.plans.stages import Run
from cohortwise.plans.weekly import STAGES, get_completed_stages, weekly_run
from cohortwise.sources.outputs import replace_table
from cohortwise.sources.warehouse import read_table
from cohortwise.storage import generate_unique_name
from tests.query_checks import Bank, assert_scored
from tests.tables import make_blobs, customers, to_sorted_pandas, collect_sorted_rows

SCORE_SCHEMA = "customer_id BIGINT, cluster INT, propensity_score DOUBLE, decile INT"


def test_weekly_run_resumes_from_failed_stage(spark, odd_bank, tmp_path):
    run = Run(spark, str(tmp_path))
    table_name = generate_unique_name("scores")
    bank = Bank(odd_bank)
    source_tables = "bank_transactions", "campaign_responses", "start_centres"
    transactions_df, responses_df, centres_df = (
        read_table(spark, odd_bank, name) for name in source_tables
    )

    def snapshot_files() -> set:
        return {
            (file, file.stat().st_mtime_ns) for file in tmp_path.glob("*/**/part-*")
        }

    failing_df = responses_df.selectExpr(
        "customer_id", "int(raise_error('the log is down')) AS responded"
    )
    with pytest.raises(PySparkException, match="the log is down"):
        weekly_run(
            run, transactions_df, failing_df, table_name, start_centres=centres_df
        )
    assert list(get_completed_stages(run)) == [
        "extract",
        "cluster",
        "describe",
    ] and not spark.catalog.tableExists(table_name)
    partial_run_files = snapshot_files()
    (tmp_path / "models").mkdir()
    (tmp_path / "models/part-0.parquet").write_text("a torn file, made up for the test")

    metrics = weekly_run(
        run, transactions_df, responses_df, table_name, start_centres=centres_df
    )
    assert partial_run_files < snapshot_files() and list(
        get_completed_stages(run)
    ) == list(STAGES)
    assert_scored(
        to_sorted_pandas(spark.table(table_name)),
        bank.recent,
        bank.refined(bank.recent)[0],
        bank,
    )
    assert (
        metrics["n_customers"]
        == metrics["n_incomplete"] + metrics["n_published"] + metrics["n_unscored"]
    )
    [report_path] = tmp_path.glob("report/2024-02-29/*.csv")
    assert (
        pd.read_csv(report_path).n_customers.sum()
        == len(bank.recent)
        == run.stored("coordinates").count()
    )

    full_run_files = snapshot_files()
    assert (
        weekly_run(
            run, transactions_df, responses_df, table_name, start_centres=centres_df
        )
        == metrics
        and snapshot_files() == full_run_files
    )
    assert (
        weekly_run(
            run,
            transactions_df,
            responses_df,
            table_name,
            redo_from="score",
            start_centres=centres_df,
        )
        == metrics
    )
    assert partial_run_files < snapshot_files() != full_run_files

    single_cluster_metrics = weekly_run(
        run,
        transactions_df,
        responses_df,
        table_name,
        start_centres=centres_df.where("centre_id = 40"),
    )
    assert (
        single_cluster_metrics["n_clusters"],
        single_cluster_metrics["n_published"],
    ) == (1, len(bank.recent))
    assert {file.parent.name for file, _ in partial_run_files & snapshot_files()} == {
        "features"
    }


def test_cli_runs_individual_tasks_and_reports_missing_inputs(
    spark, odd_bank, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    run = Run(spark, str(tmp_path))
    view_name = generate_unique_name("plain")
    read_table(spark, odd_bank, "bank_transactions").drop(
        "txn_id", "loaded_at"
    ).createTempView(view_name)

    def run_task(*args: str) -> None:
        cli.main(["task", *args, "--output", str(tmp_path)])

    with pytest.raises(RuntimeError, match="cluster needs extract"):
        run_task("cluster")
    with pytest.raises(ValueError, match="needs the transactions"):
        run_task("extract")
    run_task("extract", "--transactions", view_name)
    run_task("cluster", "--n-clusters", "2")
    assert collect_sorted_rows(
        run.stored("clustered").select("cluster").distinct()
    ) == [(0,), (1,)]
    with pytest.raises(ValueError, match="took_card"):
        run_task(
            "train",
            "--responses",
            f"{odd_bank}/campaign_responses.parquet",
            "--target",
            "took_card",
        )
    run_task(
        "extract",
        "--transactions",
        f"{odd_bank}/bank_transactions.parquet",
        "--order",
        "loaded_at",
    )
    assert list(get_completed_stages(run)) == ["extract"]


def test_one_shot_run_supports_custom_features_and_target(spark, tmp_path):
    points, true_labels = make_blobs([200, 200], width=2)
    run = Run(spark, str(tmp_path), target="left us")
    metrics = segment_and_score(
        run, customers(spark, points, **{"left us": np.arange(400) % 2}), n_clusters=2
    )
    assert (metrics["n_models"], metrics["n_scored"]) == (2, 400)
    assert run.profiles().columns == [
        "cluster",
        "x0",
        "x1",
        "n_customers",
        "segment_name",
    ]
    assert list(to_sorted_pandas(run.scores()).cluster) == list(
        pd.factorize(true_labels)[0]
    )


@pytest.mark.parametrize(
    "kind",
    [
        "ORC",
        "PARQUET PARTITIONED BY (decile)",
        "PARQUET CLUSTERED BY (customer_id) INTO 2 BUCKETS",
    ],
)
def test_replace_table_rejects_unsupported_table_without_modifying_it(spark, kind):
    table_name = generate_unique_name("scores")
    spark.sql(f"CREATE TABLE {table_name} ({SCORE_SCHEMA}) USING {kind}")
    spark.sql(f"INSERT INTO {table_name} VALUES (1, 0, 0.5, 1)")
    with pytest.raises(ValueError, match="is not replaced"):
        replace_table(
            create_small_df(spark, [(2, 1, 0.25, 1)], SCORE_SCHEMA), table_name
        )
    assert collect_sorted_rows(spark.table(table_name)) == [(1, 0, 0.5, 1)]


def test_publish_replaces_table_on_success_and_preserves_it_on_failure(spark, tmp_path):
    run = Run(spark, str(tmp_path / "run"))
    table_name = generate_unique_name("scores")
    for rows in ([(1, 0, 0.5, 1), (2, 0, 0.75, 10)], [], [(2, 1, 0.25, 1)]):
        stages.write_scores(run, create_small_df(spark, rows, SCORE_SCHEMA))
        assert (
            stages.publish(run, table_name) == {"n_published": len(rows)}
            and collect_sorted_rows(spark.table(table_name)) == rows
        )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stages.publish(Run(spark, str(tmp_path / "no_run")), table_name)
    (tmp_path / "run/scores/extra.csv").write_text(
        "customer_id,cluster,propensity_score,decile\n3,0,high,1\n"
    )
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        stages.publish(run, table_name)
    assert collect_sorted_rows(spark.table(table_name)) == [(2, 1, 0.25, 1)]
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    assert all(warehouse_dir in file for file in spark.table(table_name).inputFiles())


def test_demo_command_writes_all_outputs(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        ["demo", "--customers", "900", "--n-clusters", "3", "--output", str(tmp_path)]
    )
    stdout = capsys.readouterr().out
    metrics = json.loads(stdout[stdout.index("{") :])
    assert (metrics["n_clusters"], metrics["n_models"], metrics["n_scored"]) == (
        3,
        3,
        900,
    ) and "High Value" in stdout
    segmentation_outputs = {
        "features",
        "incomplete",
        "clustered",
        "kmeans",
        "profiles",
        "quality",
        "coordinates",
        "components",
    }
    scoring_outputs = {"models", "training_report", "scores", "preview"}
    assert {
        path.name for path in tmp_path.iterdir()
    } == segmentation_outputs | scoring_outputs
