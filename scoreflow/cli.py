"""The command line. A TOPIC is kafka://HOST:PORT[,HOST:PORT]/NAME or the path of a folder."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scoreflow.batch import Batch
from scoreflow.functions.payloads import encode_payload
from scoreflow.models.catalog import WeightCatalog
from scoreflow.models.package import ModelDirectory
from scoreflow.operators.decode import record_column_names
from scoreflow.operators.score import Scorer, ScoringOptions
from scoreflow.operators.validate import NonFinite
from scoreflow.plans import find_jobs
from scoreflow.session import KAFKA_CONNECTOR, start_session
from scoreflow.sinks.files import AppendTable
from scoreflow.sinks.topics import MessageSink, PredictionSink, preview
from scoreflow.sources.folder import FolderTopic
from scoreflow.sources.kafka import KafkaTopic
from scoreflow.sources.topic import StartingOffsets, Topic, publish_records
from scoreflow.streaming.consumers import consume_labels
from scoreflow.streaming.quarantine import Quarantine
from scoreflow.streaming.service import Route, serve
from scoreflow.streaming.subscription import (
    DEFAULT_MAX_MESSAGES,
    Subscription,
    await_all,
)

_LOCAL_BROKER = "kafka://localhost:9092"


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("scoreflow").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    if any(isinstance(value, KafkaTopic) for value in vars(args).values()):
        settings.setdefault("spark.jars.packages", KAFKA_CONNECTOR)
    try:
        args.command(start_session(args.app_name, args.master, settings), args)
    except ValueError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def parse_topic(address: str) -> Topic:
    if not address.startswith("kafka://"):
        return FolderTopic(address)
    servers, name = address.removeprefix("kafka://").split("/")
    return KafkaTopic(name, servers)


def parse_start(text: str) -> StartingOffsets:
    if text in ("earliest", "latest"):
        return text
    if not text.startswith("{"):
        return int(text)
    return {
        int(partition): int(offset) for partition, offset in json.loads(text).items()
    }


def parse_setting(text: str) -> tuple[str, object]:
    """NAME=VALUE for a job's parameter. The value is JSON if it reads as such, and else text."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Score a topic continuously."""
    route = Route(
        args.package,
        _build_subscription(args),
        PredictionSink(args.predictions),
        MessageSink(args.errors),
        _build_scoring_options(args),
        quarantine=None if args.stop_on_failure else Quarantine(args.quarantine_block),
        drop_retries=args.drop_retries,
        take_over=args.take_over,
    )
    serve(spark, ModelDirectory(spark, args.models), route)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score all that a topic holds in one batch."""
    package = ModelDirectory(spark, args.models).load(args.package)
    outcome = Scorer(spark, package, _build_scoring_options(args)).route(
        args.input.read(spark)
    )
    batch = Batch.single()
    MessageSink(args.errors)(outcome.dead_letters, batch)
    (PredictionSink(args.predictions) if args.predictions else preview)(
        outcome.predictions, batch
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each row of a table as a JSON message."""
    records = spark.read.format(args.format).load(args.table)
    publish_records(
        records,
        _apply_file_message_limit(args.topic, args),
        args.fields,
        args.time_column,
    )


def _consume(spark: SparkSession, args: Namespace) -> None:
    """Print or store every record of a predictions topic, with its label in upper case."""

    def print_lines(records: DataFrame, batch: Batch) -> None:
        for (line,) in records.select(
            encode_payload(record_column_names(records))
        ).toLocalIterator():
            print(line.decode())

    fields = list(StructType.fromDDL(args.fields))
    sink = AppendTable(args.output) if args.output else print_lines
    await_all([consume_labels(spark, _build_subscription(args), fields, sink)])


def _record(spark: SparkSession, args: Namespace) -> None:
    """Copy all that a topic holds into a folder."""
    FolderTopic(args.folder, args.file_messages).append(
        args.topic.read(spark), Batch.single()
    )


def _install(spark: SparkSession, args: Namespace) -> None:
    """Turn a linear model that is given as table rows into a package folder."""
    package = WeightCatalog.read(spark, args.packages, args.weights).load(args.package)
    ModelDirectory(spark, args.models).save(package)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made jobs over a data folder."""
    job = find_jobs()[args.job]
    settings = dict(args.set)
    known = list(inspect.signature(job).parameters)[2:]
    if not settings.keys() <= set(known):
        raise ValueError(
            f"the settings of {args.job} are: {', '.join(known) or 'none'}"
        )
    result = job(spark, args.data, **settings)
    if args.output:
        result.write.parquet(args.output)
    else:
        preview(result)


def _apply_file_message_limit(topic: Topic, args: Namespace) -> Topic:
    is_folder = isinstance(topic, FolderTopic)
    return replace(topic, file_messages=args.file_messages) if is_folder else topic


def _build_subscription(args: Namespace) -> Subscription:
    topic = _apply_file_message_limit(args.input, args)
    limit = args.max_messages or None
    return Subscription(
        topic,
        args.checkpoint,
        args.start,
        limit,
        args.drain,
        ordered_runs=args.ordered_runs,
    )


def _build_scoring_options(args: Namespace) -> ScoringOptions:
    return ScoringOptions(
        args.wide_ids, NonFinite(args.non_finite), None, args.strict_labels
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="scoreflow", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("--app-name", default="scoreflow")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *groups: Callable[[Callable], None]) -> Callable:
        subparser = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=run)
        for group in groups:
            group(subparser.add_argument)
        return subparser.add_argument

    topic = {"type": parse_topic, "metavar": "TOPIC"}
    file_messages = {
        "type": int,
        "default": DEFAULT_MAX_MESSAGES,
        "help": "messages per file",
    }

    add = command(_serve, _package_arguments, _scoring_arguments, _stream_arguments)
    add(
        "--input",
        **topic,
        default=f"{_LOCAL_BROKER}/messages",
        help="the messages to score",
    )
    add(
        "--predictions",
        **topic,
        default=f"{_LOCAL_BROKER}/predictions",
        help="their predictions",
    )
    add(
        "--errors",
        **topic,
        default=f"{_LOCAL_BROKER}/errors",
        help="the rejected messages",
    )
    add("--drop-retries", action="store_true", help="score re-sent messages only once")
    add(
        "--take-over",
        action="store_true",
        help="finish a batch that another package began",
    )
    add(
        "--quarantine-block",
        type=int,
        help="offsets that fail together, instead of a whole batch",
    )
    add("--stop-on-failure", action="store_true", help="stop instead of quarantining")

    add = command(_score, _package_arguments, _scoring_arguments)
    add("--input", **topic, required=True, help="the messages to score")
    add(
        "--predictions",
        **topic,
        help="their predictions; without it, a preview is printed",
    )
    add("--errors", **topic, required=True, help="the rejected messages")

    add = command(_publish)
    add("table", help="the path of the records")
    add("topic", **topic)
    add("--format", default="parquet", help="the table's file format")
    add("--fields", nargs="+", help="the columns to send, if not all")
    add("--time-column", help="the column with each message's time")
    add("--file-messages", **file_messages)

    add = command(_consume, _stream_arguments)
    add(
        "--input",
        **topic,
        default=f"{_LOCAL_BROKER}/predictions",
        help="the predictions",
    )
    add(
        "--fields",
        default="clean_text string",
        help="the fields to print, with their types",
    )
    add(
        "--output",
        help="a Parquet table for the records; without it, they are printed as JSON",
    )

    add = command(_record)
    add("topic", **topic)
    add("folder")
    add("--file-messages", **file_messages)

    add = command(_install, _package_arguments)
    add("--packages", required=True, help="the table of configs")
    add("--weights", required=True, help="the table of coefficients")

    add = command(_run)
    add("job", choices=sorted(find_jobs()), metavar="JOB", help="one of %(choices)s")
    add("data", help="the folder with the input tables")
    add("--set", type=parse_setting, action="append", default=[], metavar="NAME=VALUE")
    add(
        "--output", help="a new folder for the result; without it, a preview is printed"
    )
    return parser


def _package_arguments(add: Callable) -> None:
    add("package", help="the package's name")
    add("--models", default="models", help="the folder of packages")


def _scoring_arguments(add: Callable) -> None:
    rules = [rule.value for rule in NonFinite]
    add("--wide-ids", action="store_true", help="accept 64-bit ids")
    add(
        "--non-finite",
        choices=rules,
        default=rules[0],
        help="the rule for NaN and infinities",
    )
    add(
        "--strict-labels",
        action="store_true",
        help="treat a missing label as a model failure",
    )


def _stream_arguments(add: Callable) -> None:
    starts = 'earliest, latest, an offset, or one per partition like {"0": 15}'
    add("--checkpoint", required=True, help="the folder that records progress")
    add(
        "--start",
        type=parse_start,
        default="latest",
        help=f"for the first run: {starts}",
    )
    add(
        "--max-messages",
        type=int,
        default=DEFAULT_MAX_MESSAGES,
        help="per batch; 0 for no limit",
    )
    add(
        "--file-messages",
        type=int,
        help="the most messages in a file of an input folder",
    )
    add(
        "--ordered-runs",
        type=int,
        help="read a folder by offset, keeping runs of so many whole",
    )
    add("--drain", action="store_true", help="stop after the messages that are waiting")
