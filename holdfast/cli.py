"""Command-line interface for running the full pipeline, its early stages or a built-in job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast import workflow
from holdfast.ml.classifiers import LEARNERS
from holdfast.operators.metrics import class_breakdown, confusion_counts
from holdfast.plans import (
    customers,
    evaluation,
    explanations,
    features,
    models,
    preparation,
    updates,
)
from holdfast.session import create_session
from holdfast.settings import DEFAULT_SETTINGS, FeatureSettings
from holdfast.sources.exports import Dialect
from holdfast.sources.scratch import save_table
from holdfast.streaming.ingest import ExportLoader, read_export_stream

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        features,
        customers,
        preparation,
        models,
        evaluation,
        explanations,
        updates,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print a preview of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(f"{name:28} {inspect.getdoc(job)}" for name, job in JOBS.items())
        )
    else:
        args.action(create_session(), args).show(truncate=40)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = FeatureSettings(as_of=args.as_of)
    dialect = Dialect(args.date_format)
    predictions = workflow.run(
        spark, args.input, args.output, args.model, settings, dialect, args.explain
    )
    return class_breakdown(confusion_counts(predictions))


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    input_df = spark.read.load(
        args.input, args.format, header=True, inferSchema=True, escape='"'
    )
    predictions = workflow.train_on_table(
        input_df, args.output, args.model, args.explain
    )
    test_predictions = predictions.where("split = 'test'").withColumnRenamed(
        "churn", "label"
    )
    return class_breakdown(confusion_counts(test_predictions))


def _export_features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = FeatureSettings(as_of=args.as_of)
    dialect = Dialect(args.date_format)
    return workflow.export_features(spark, args.input, args.output, settings, dialect)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    stream = read_export_stream(spark, args.input, args.files_per_batch)
    return ExportLoader(spark, args.output, Dialect(args.date_format)).catch_up(stream)


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.name]
    has_output_dir = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, args.input, output_dir=args.output)
        if has_output_dir
        else job(spark, args.input)
    )
    return save_table(result, f"{args.output}/result")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "holdfast", description="Customer-churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made jobs")

    def add_command(
        name: str, action: Callable, help_text: str, input_help: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=help_text)
        command_parser.add_argument("--input", required=True, help=input_help)
        command_parser.add_argument(
            "--output", required=True, help="folder to write into"
        )
        command_parser.set_defaults(action=action)
        return command_parser

    csv_help = "a CSV export, or a folder of them"
    run_parser = add_command(
        "run",
        _run,
        "derive features, then train, evaluate and explain a model",
        csv_help,
    )
    table_help = "any table with a churn column"
    train_parser = add_command(
        "train", _train, "train, evaluate and explain a model of a table", table_help
    )
    train_parser.add_argument(
        "--format", default="parquet", help="parquet, csv, json or orc"
    )
    for subparser in (run_parser, train_parser):
        subparser.add_argument(
            "--model", type=str.lower, choices=list(LEARNERS), default="boosted"
        )
        subparser.add_argument(
            "--explain", type=int, default=1, help="held-out rows to explain"
        )
    features_parser = add_command(
        "features", _export_features, "write the feature dataset as CSV", csv_help
    )
    for subparser in (run_parser, features_parser):
        subparser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=DEFAULT_SETTINGS.as_of,
            help="the moment up to which recency is counted",
        )

    ingest_parser = add_command(
        "ingest", _ingest, "load the exports not yet loaded", "folder of CSV exports"
    )
    ingest_parser.add_argument(
        "--files-per-batch", type=int, help="by default, all new files at once"
    )
    for subparser in (run_parser, features_parser, ingest_parser):
        subparser.add_argument(
            "--date-format", help="such as M/d/yyyy; by default, ISO dates"
        )

    job_parser = add_command(
        "job",
        _job,
        "run a ready-made job and save its result",
        "folder of input tables",
    )
    job_parser.add_argument("name", choices=list(JOBS), metavar="NAME")
    return parser
