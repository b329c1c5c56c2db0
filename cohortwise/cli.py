"""Command-line interface: ``python -m cohortwise demo | segment | weekly | task | query``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortwise.operators.campaigns import top_decile_preview
from cohortwise.operators.clustering import METHODS
from cohortwise.operators.dbscan import MIN_POINTS, RADIUS
from cohortwise.operators.features import customer_features
from cohortwise.operators.kmeans import N_CLUSTERS, SEED
from cohortwise.plans.one_shot import csv_features, segment_and_score
from cohortwise.plans.stages import Run, StageMetrics
from cohortwise.plans.weekly import STAGES, weekly_run, weekly_task
from cohortwise.queries import (
    clusters,
    density,
    features,
    files,
    responses,
    runs,
    scores,
    segments,
    streams,
    training,
)
from cohortwise.session import build_session
from cohortwise.sources.csv_files import DIALECTS
from cohortwise.sources.demo_data import demo_responses, demo_transactions

_SOURCE_HELP = "a catalogue table, or a Parquet path if it holds a '/'"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortwise").setLevel(logging.INFO)
    args.command(build_session(args.master), args)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            runs,
            features,
            files,
            clusters,
            density,
            segments,
            training,
            scores,
            responses,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _demo(spark: SparkSession, args: argparse.Namespace) -> None:
    run = Run(spark, args.output)
    demo_args = (args.customers, args.seed)
    customers = customer_features(demo_transactions(spark, *demo_args))
    _print_summary(
        run,
        segment_and_score(
            run,
            customers,
            demo_responses(spark, *demo_args),
            **_load_clustering_options(spark, args),
        ),
    )


def _segment(spark: SparkSession, args: argparse.Namespace) -> None:
    run = Run(spark, args.output, target=args.target)
    if args.csv:
        customers = csv_features(
            spark, args.csv, run.path("quarantine"), DIALECTS[args.dialect]
        )
    elif args.transactions:
        customers = customer_features(
            _read_source(spark, args.transactions), args.order
        )
    else:
        customers = _read_source(spark, args.customers)
    _print_summary(
        run,
        segment_and_score(
            run,
            customers,
            _read_source(spark, args.responses),
            **_load_clustering_options(spark, args),
        ),
    )


def _weekly(spark: SparkSession, args: argparse.Namespace) -> None:
    run = Run(spark, args.output, target=args.target)
    _print_summary(
        run,
        weekly_run(run, redo_from=args.redo_from, **_load_weekly_inputs(spark, args)),
    )


def _task(spark: SparkSession, args: argparse.Namespace) -> None:
    run = Run(spark, args.output, target=args.target)
    print(
        json.dumps(
            weekly_task(run, args.stage, **_load_weekly_inputs(spark, args)), indent=2
        )
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _read_source(spark: SparkSession, source: str | None) -> DataFrame | None:
    if source is None:
        return None
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def _load_weekly_inputs(spark: SparkSession, args: argparse.Namespace) -> dict:
    sources = {
        name: _read_source(spark, getattr(args, name))
        for name in ("transactions", "responses")
    }
    return (
        sources
        | {"table": args.table, "order": args.order}
        | _load_clustering_options(spark, args)
    )


def _load_clustering_options(spark: SparkSession, args: argparse.Namespace) -> dict:
    options = {
        name: getattr(args, name)
        for name in ("method", "n_clusters", "seed", "radius", "min_points")
    }
    return options | {"start_centres": _read_source(spark, args.start_centres)}


def _print_summary(run: Run, totals: StageMetrics) -> None:
    run.profiles().show()
    run.training_report().select(
        run.group, "n_labelled", "status", "auc_mean", "auc_std"
    ).show()
    top_decile_preview(run.scores(), run.group).show()
    print(json.dumps(totals, indent=2))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohortwise", description="Customer segmentation and propensity scoring."
    )
    parser.add_argument(
        "--master", help="the Spark master, if the environment does not name one"
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = argparse.ArgumentParser(add_help=False)
    run_parser.add_argument("--output", required=True, help="the run's folder")
    run_parser.add_argument("--method", choices=METHODS, default="kmeans")
    run_parser.add_argument(
        "--n-clusters", type=int, default=N_CLUSTERS, help="for K-Means"
    )
    run_parser.add_argument("--start-centres", help=f"for K-Means: {_SOURCE_HELP}")
    run_parser.add_argument("--seed", type=int, default=SEED)
    run_parser.add_argument("--radius", type=float, default=RADIUS, help="for DBSCAN")
    run_parser.add_argument(
        "--min-points", type=int, default=MIN_POINTS, help="for DBSCAN"
    )

    demo_parser = subparsers.add_parser(
        "demo", parents=[run_parser], help="segment and score a made-up bank"
    )
    demo_parser.add_argument("--customers", type=int, default=50_000)
    demo_parser.set_defaults(command=_demo)

    columns_parser = argparse.ArgumentParser(add_help=False, parents=[run_parser])
    columns_parser.add_argument(
        "--order",
        help="the column that orders transactions; by default txn_id, or else their date",
    )
    columns_parser.add_argument(
        "--target", default="responded", help="the column with the 0/1 label"
    )

    segment_parser = subparsers.add_parser(
        "segment", parents=[columns_parser], help="segment and score once"
    )
    source_group = segment_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--csv", help="a transaction file, or a folder of them")
    source_group.add_argument("--transactions", help=_SOURCE_HELP)
    source_group.add_argument(
        "--customers", help=f"numeric features per customer: {_SOURCE_HELP}"
    )
    segment_parser.add_argument(
        "--dialect",
        choices=DIALECTS,
        default="strict",
        help="which CSV values are readable",
    )
    segment_parser.add_argument(
        "--responses", help=f"unless the customers have the target: {_SOURCE_HELP}"
    )
    segment_parser.set_defaults(command=_segment)

    weekly_parser = subparsers.add_parser(
        "weekly",
        parents=[columns_parser],
        help="retrain, score and publish; resumes a stopped run",
    )
    weekly_parser.add_argument(
        "--redo-from",
        choices=STAGES,
        help="run this stage again, with those that build on it",
    )
    weekly_parser.set_defaults(command=_weekly)

    task_parser = subparsers.add_parser(
        "task", parents=[columns_parser], help="run one stage of the weekly run alone"
    )
    task_parser.add_argument("stage", choices=STAGES)
    task_parser.set_defaults(command=_task)

    for subparser in (weekly_parser, task_parser):
        subparser.add_argument(
            "--transactions",
            required=subparser is weekly_parser,
            help=f"to extract from: {_SOURCE_HELP}",
        )
        subparser.add_argument(
            "--responses",
            required=subparser is weekly_parser,
            help=f"to train on: {_SOURCE_HELP}",
        )
        subparser.add_argument(
            "--table",
            required=subparser is weekly_parser,
            help="the catalogue table to publish as",
        )

    query_parser = subparsers.add_parser(
        "query", help="run one of the ready-made queries"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder with the bank's tables"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    query_parser.set_defaults(command=_query)
    return parser
