"""Run the end-to-end jobs from a shell or with spark-submit."""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from panelspark.ml.learners import LEARNERS
from panelspark.ml.models import load_model
from panelspark.operators.columns import MissingFieldsError
from panelspark.plans import (
    features,
    ingestion,
    profiling,
    selection,
    serving,
    training,
)
from panelspark.schema import FIELDS
from panelspark.session import build_session
from panelspark.sources.jdbc_table import JdbcTable
from panelspark.sources.keyed_table import KeyedTable, ParquetTable
from panelspark.sources.topics import FolderTopic, KafkaTopic, Topic
from panelspark.streaming.arrivals import load_arriving_csvs
from panelspark.streaming.runner import Trigger
from panelspark.streaming.scoring import PREDICTIONS, score_into_table


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show which report files are unusable and how many lines would be lost."""
    return ingestion.audit_report_files(spark, args.data).orderBy("file_name")


def _run_explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile and clean the yearly reports, and write the findings."""
    return profiling.explore_yearly_reports(spark, args.data, args.output)


def _run_select(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank all candidate features, and write the best as training sets."""
    return selection.select_features_from_reports(
        spark, args.data, args.output
    ).orderBy("place")


def _run_prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the primary and the alternative training set."""
    return features.build_training_feature_sets(spark, args.data, args.output)


def _run_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare regressors on a CSV training set, and save the best."""
    learners = {name: LEARNERS[name] for name in args.models}
    return training.compare_models_on_csv(
        spark, args.features, args.output, learners
    ).orderBy("place")


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish features of the yearly reports as JSON messages."""
    fields = load_model(spark, args.for_model).fields if args.for_model else FIELDS
    return serving.publish_reports(
        spark, args.data, args.output, _create_topic(spark, args), fields
    ).read()


def _run_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a topic into the result table, resuming from saved progress."""
    model = load_model(spark, args.model)
    table = _create_result_table(spark, args)
    score_into_table(
        _create_topic(spark, args).stream(),
        model,
        table,
        args.output,
        Trigger(args.interval),
    )
    return table.read()


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load report files into a panel table as they land in a folder."""
    return load_arriving_csvs(
        spark, args.landing, args.output, Trigger(args.interval)
    ).panel


def _print_expired_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders that a keyed table no longer needs, one per line, for deletion while no job writes to it."""
    for folder in ParquetTable(spark, args.table, PREDICTIONS).expired_folders():
        print(folder)


def _create_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    return (
        KafkaTopic(spark, args.kafka, args.topic)
        if args.kafka
        else FolderTopic(spark, args.topic)
    )


def _create_result_table(spark: SparkSession, args: argparse.Namespace) -> KeyedTable:
    if not args.database:
        return ParquetTable(spark, f"{args.output}/predictions", PREDICTIONS)
    properties = json.loads(Path(args.database).read_text())
    return JdbcTable(
        spark, properties.pop("url"), properties.pop("table"), PREDICTIONS, properties
    )


_OPTIONS = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {"required": True, "help": "folder for the job's tables and progress"},
    "--features": {
        "required": True,
        "help": "a CSV training set, as 'prepare' and 'select' write them",
    },
    "--models": {
        "nargs": "+",
        "choices": list(LEARNERS),
        "default": list(LEARNERS),
        "help": "default: all ten",
    },
    "--model": {
        "required": True,
        "help": "a model saved by 'train', or a table of symmetric trees",
    },
    "--for-model": {
        "metavar": "MODEL",
        "help": "publish the fields of this saved model; default: the standard 14",
    },
    "--table": {
        "required": True,
        "help": "folder of a keyed table, such as the 'predictions' of 'score'",
    },
    "--topic": {
        "required": True,
        "help": "a folder, or with --kafka the name of a topic",
    },
    "--kafka": {"metavar": "SERVERS", "help": "Kafka bootstrap servers"},
    "--database": {
        "metavar": "FILE",
        "help": "JSON with a JDBC 'url', a 'table' and any connection properties",
    },
    "--landing": {
        "required": True,
        "help": "folder into which finished CSV files are moved",
    },
    "--interval": {
        "help": "keep polling this often, such as '1 minute'; by default stop when caught up"
    },
}
_COMMANDS = {
    "audit": (_run_audit, ["--data"]),
    "explore": (_run_explore, ["--data", "--output"]),
    "select": (_run_select, ["--data", "--output"]),
    "prepare": (_run_prepare, ["--data", "--output"]),
    "train": (_run_train, ["--features", "--output", "--models"]),
    "publish": (
        _run_publish,
        ["--data", "--output", "--topic", "--kafka", "--for-model"],
    ),
    "score": (
        _run_score,
        ["--model", "--output", "--topic", "--kafka", "--database", "--interval"],
    ),
    "watch": (_run_watch, ["--landing", "--output", "--interval"]),
    "expired": (_print_expired_paths, ["--table"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    parser = argparse.ArgumentParser(prog="panelspark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        if (
            result := args.job(SparkSession.getActiveSession() or build_session(), args)
        ) is not None:
            result.show()
    except (FileExistsError, FileNotFoundError, MissingFieldsError) as error:
        parser.exit(1, f"panelspark: {error}\n")
