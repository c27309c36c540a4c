"""Split, train, publish, score, consume and monitor from the command line.

A TOPIC is kafka://servers/name?option=value, a folder of Parquet messages, or text:FOLDER for
one JSON message per line.
"""

import logging
import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from riskloom import storage
from riskloom.jobs import retrain
from riskloom.jobs.load import export_labelled, load_labelled
from riskloom.jobs.prediction_tables import archive, backfill, score_table, scored_table
from riskloom.jobs.prepare import write_training_tables
from riskloom.jobs.publish import publish_csv
from riskloom.jobs.reports import write_calibrated, write_reports
from riskloom.jobs.serve import csv_to_predictions, serve_lines
from riskloom.jobs.split import ONLINE_SHARE, SplitFolders, count_split, split_csv
from riskloom.jobs.train import train_from_csv
from riskloom.layout import HEALTH, Layout
from riskloom.learners.forest import MAX_TRAINING_ROWS
from riskloom.learners.selection import TrainingSettings, default_candidates
from riskloom.models.linear import LOGISTIC_KIND
from riskloom.operators.explanations import explain
from riskloom.operators.lottery import SEED
from riskloom.operators.records import (
    validate_files,
    find_header_mismatches,
    parse_valid_records,
)
from riskloom.operators.responses import select_valid_rows, with_filled_features
from riskloom.operators.splits import NUM_FOLDS, TEST_FRACTION
from riskloom.session import session_builder
from riskloom.sources.bundles import get_current_version_path, load_bundle
from riskloom.sources.csv_files import infer_layout, read_lines
from riskloom.sources.score_log import ScoreLog, read_score_log
from riskloom.sources.tables import write_table
from riskloom.sources.topics import ENVELOPE_SCHEMA, Topic, topic_at
from riskloom.streaming import monitors
from riskloom.streaming.consumer import Consumer
from riskloom.streaming.control import CONSOLE, EARLIEST, LATEST, Run, await_all
from riskloom.streaming.publisher import start_publisher
from riskloom.streaming.scorer import Scorer

CommandHandler = Callable[[SparkSession, Namespace], None]

_MODEL_NAMES = list(default_candidates())

_MONITORS = {
    "sites": monitors.site_monitor,
    "scaler": monitors.scaler_monitor,
    "hourly": monitors.hourly_monitor,
}


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(pkgutil.resolve_name(f"riskloom.plans.{module}"), function)
    except (AttributeError, ImportError, ValueError) as error:
        raise ArgumentTypeError(f"No query {name} in riskloom.plans") from error


# Argument definitions shared by all subcommands.
_ARGUMENTS = {
    "csv": {"help": "labelled CSV file, folder or pattern; the label comes first"},
    "landing": {"help": "folder in which CSV files appear"},
    "table": {"help": "Parquet table with one column per answer"},
    "key": {"help": "the column that identifies a row"},
    "tables": {"help": "folder that holds the tables"},
    "name": {"help": "such as evaluation.best_threshold", "type": _resolve_query},
    "log": {"help": "score log"},
    "bundle": {"help": "bundle folder"},
    "output": {"help": "folder to write"},
    "rejects": {"help": "folder for the table of invalid lines"},
    "source": {"help": "TOPIC to read"},
    "sink": {"help": "TOPIC to write", "type": topic_at},
    "set_aside": {"help": "TOPIC for lines with too many cells", "type": topic_at},
    "checkpoint": {"help": "folder for the stream's progress"},
    "figures": {"help": "what to keep track of", "choices": list(_MONITORS)},
    "day": {
        "help": "learn before this date, compare from it on",
        "type": date.fromisoformat,
    },
    "--columns": {
        "help": "CSV whose header names label and features; default: the questionnaire"
    },
    "--online-share": {
        "help": "default: %(default)s",
        "type": float,
        "default": ONLINE_SHARE,
    },
    "--test-share": {
        "help": "default: %(default)s",
        "type": float,
        "default": TEST_FRACTION,
    },
    "--folds": {"help": "default: %(default)s", "type": int, "default": NUM_FOLDS},
    "--seed": {
        "help": "of splits and folds; default: %(default)s",
        "type": int,
        "default": SEED,
    },
    "--models": {
        "help": "default: all",
        "nargs": "+",
        "choices": _MODEL_NAMES,
        "default": _MODEL_NAMES,
    },
    "--model": {
        "help": "default: %(default)s",
        "choices": _MODEL_NAMES,
        "default": LOGISTIC_KIND,
    },
    "--forest-rows": {
        "help": "most rows in its fit",
        "type": int,
        "default": MAX_TRAINING_ROWS,
    },
    "--min-gain": {
        "help": "in positive F1",
        "type": float,
        "default": retrain.MIN_GAIN,
    },
    "--score-log": {"help": "table to which the run's held-out scores are added"},
    "--run-id": {
        "help": "in the score log; default: the time, as YYYYMMDDhhmmss",
        "type": int,
    },
    "--strict": {
        "help": "fail on invalid lines and on differing headers",
        "action": "store_true",
    },
    "--limit": {"help": "only the first rows; 0 means all", "type": int, "default": 0},
    "--start": {
        "help": "without saved progress",
        "choices": [EARLIEST, LATEST],
        "default": LATEST,
    },
    "--drain": {"help": "handle what is there, then stop", "action": "store_true"},
    "--interval": {
        "help": "seconds between batches; default: 10",
        "type": int,
        "default": 10,
    },
    "--envelope": {
        "help": "columns carried beside each message, as DDL",
        "default": ENVELOPE_SCHEMA,
    },
    "--state-partitions": {
        "help": "fixed at the first start",
        "type": int,
        "default": 16,
    },
    "--quarantine": {"help": "TOPIC for incomplete messages", "type": topic_at},
    "--display": {"help": f"'{CONSOLE}' or a folder for a short feed of predictions"},
    "--output": {"help": "folder to write"},
}
_SELECTION_ARGS = ("--test-share", "--folds", "--seed", "--models", "--forest-rows")
_TRAINING_ARGS = (*_SELECTION_ARGS, "--score-log", "--run-id")
_STREAMING_ARGS = ("checkpoint", "--start", "--drain", "--interval", "--envelope")
_MONITORING_ARGS = (
    "source",
    "output",
    *_STREAMING_ARGS,
    "--columns",
    "--state-partitions",
)

_COMMANDS: dict[str, tuple[CommandHandler, tuple[str, ...]]] = {}


def _register_command(
    name: str, *arg_names: str
) -> Callable[[CommandHandler], CommandHandler]:
    """Register a subcommand with the given ``_ARGUMENTS``, using its docstring as help text."""

    def register(handler: CommandHandler) -> CommandHandler:
        _COMMANDS[name] = (handler, arg_names)
        return handler

    return register


def _resolve_layout(spark: SparkSession, csv_path: str | None) -> Layout:
    return HEALTH if csv_path is None else infer_layout(spark, csv_path)


def _build_training_settings(args: Namespace) -> TrainingSettings:
    candidates = {
        name: default_candidates(args.forest_rows)[name] for name in args.models
    }
    now = int(datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S"))
    run_id = now if args.run_id is None else args.run_id
    score_log = ScoreLog(args.score_log, run_id) if args.score_log else None
    return TrainingSettings(
        args.test_share, args.folds, args.seed, candidates, score_log
    )


def _get_source_topic(args: Namespace) -> Topic:
    return topic_at(args.source, args.envelope)


def _build_stream_config(args: Namespace) -> Run:
    return Run(args.checkpoint, args.start, args.drain, args.interval)


def _run_monitor(
    spark: SparkSession, monitor: monitors.Monitor, args: Namespace
) -> None:
    # Every batch commits a state file per partition, and a cluster's default may be thousands.
    spark.conf.set("spark.sql.shuffle.partitions", args.state_partitions)
    await_all(
        [monitor.start(spark, _get_source_topic(args), _build_stream_config(args))]
    )


@_register_command("check", "csv")
def _check(spark: SparkSession, args: Namespace) -> None:
    """Count the CSV files that would pass or fail strict validation."""
    lines = read_lines(spark, args.csv)
    layout = _resolve_layout(spark, args.csv)
    validation_df = validate_files(lines, layout).join(
        find_header_mismatches(lines, layout), "file_id"
    )
    validation_df.groupBy("verdict", "header_ok").count().show()


@_register_command("load", "csv", "output", "rejects", "--strict")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load labelled CSV into a typed table and quarantine invalid lines."""
    lines = read_lines(spark, args.csv)
    layout = _resolve_layout(spark, args.csv)
    load_labelled(lines, args.output, args.rejects, args.strict, layout)


@_register_command("export", "table", "key", "output", "--columns")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a table's valid rows as labelled CSV."""
    layout = _resolve_layout(spark, args.columns)
    valid_df = select_valid_rows(spark.read.parquet(args.table), args.key, layout)
    export_labelled(valid_df, args.output, layout)


@_register_command(
    "prepare", "table", "key", "output", "--columns", "--test-share", "--seed"
)
def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Write a table's valid rows as standardized training and test tables."""
    layout = _resolve_layout(spark, args.columns)
    valid_df = select_valid_rows(spark.read.parquet(args.table), args.key, layout)
    write_training_tables(
        valid_df, args.key, args.output, args.test_share, args.seed, layout
    )


@_register_command("split", "csv", "output", "--online-share", "--seed")
def _split(spark: SparkSession, args: Namespace) -> None:
    """Split CSV into offline and online sets, stratified by label."""
    folders = SplitFolders.under(args.output)
    layout = _resolve_layout(spark, args.csv)
    split_csv(spark, args.csv, folders, args.online_share, args.seed, layout)
    count_split(spark, folders, layout).groupBy("side").sum("row_count").show()


@_register_command("train", "csv", "bundle", *_TRAINING_ARGS, "--strict")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Compare models on labelled CSV, and save the best with its threshold and report."""
    layout = _resolve_layout(spark, args.csv)
    train_from_csv(
        spark,
        args.csv,
        args.bundle,
        _build_training_settings(args),
        args.strict,
        layout,
    )
    print(
        storage.read_text(
            spark, f"{get_current_version_path(spark, args.bundle)}/report.json"
        )
    )


@_register_command("report", "log", "output")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Write a JSON report for each run in a score log."""
    write_reports(read_score_log(spark, args.log), args.output)


@_register_command("calibrate", "log", "output")
def _calibrate(spark: SparkSession, args: Namespace) -> None:
    """Save a calibration and calibrated test scores for each model in a score log."""
    write_calibrated(read_score_log(spark, args.log), args.output)


@_register_command("publish", "csv", "sink", "set_aside", "--limit")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV rows as JSON messages."""
    publish_csv(
        spark,
        args.csv,
        args.sink,
        args.set_aside,
        args.limit,
        _resolve_layout(spark, args.csv),
    )


@_register_command(
    "watch",
    "landing",
    "sink",
    "set_aside",
    "checkpoint",
    "--drain",
    "--interval",
    "--columns",
)
def _watch(spark: SparkSession, args: Namespace) -> None:
    """Publish CSV files as they arrive in a landing directory."""
    stream_config = Run(args.checkpoint, EARLIEST, args.drain, args.interval)
    layout = _resolve_layout(spark, args.columns)
    await_all(
        [
            start_publisher(
                spark, args.landing, args.sink, args.set_aside, stream_config, layout
            )
        ]
    )


@_register_command(
    "score", "bundle", "source", "sink", *_STREAMING_ARGS, "--quarantine", "--display"
)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of messages with a saved bundle."""
    bundle = load_bundle(spark, args.bundle)
    Scorer(
        bundle, _get_source_topic(args), args.sink, args.quarantine, args.display
    ).serve(spark, _build_stream_config(args))


@_register_command("score-once", "bundle", "source", "output", *_STREAMING_ARGS)
def _score_once(spark: SparkSession, args: Namespace) -> None:
    """Score a stream idempotently into a table with one row per message."""
    bundle = load_bundle(spark, args.bundle)
    table = scored_table(args.output)
    await_all(
        [
            monitors.start_idempotent_scoring(
                spark,
                bundle,
                _get_source_topic(args),
                table,
                _build_stream_config(args),
            )
        ]
    )


@_register_command("consume", "source", *_STREAMING_ARGS, "--output")
def _consume(spark: SparkSession, args: Namespace) -> None:
    """Write prediction messages as text; defaults to CHECKPOINT/lines with a preview."""
    output_path = args.output or f"{args.checkpoint}/lines"
    Consumer(_get_source_topic(args), output_path, preview=args.output is None).consume(
        spark, _build_stream_config(args)
    )


@_register_command("serve", "csv", "bundle", "output")
def _serve(spark: SparkSession, args: Namespace) -> None:
    """Publish, score and consume CSV rows with a saved bundle."""
    lines = read_lines(spark, args.csv)
    bundle = load_bundle(spark, args.bundle)
    serve_lines(lines, bundle, args.output, _resolve_layout(spark, args.csv)).show(
        truncate=False
    )


@_register_command("all", "csv", "output", "--online-share", *_TRAINING_ARGS)
def _run_end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Split raw CSV, train on the offline set and serve the online set."""
    settings = _build_training_settings(args)
    layout = _resolve_layout(spark, args.csv)
    result_df = csv_to_predictions(
        spark, args.csv, args.output, settings, layout, args.online_share
    )
    result_df.show(truncate=False)


@_register_command("monitor", "figures", *_MONITORING_ARGS)
def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of monitoring statistics for a topic."""
    _run_monitor(
        spark,
        _MONITORS[args.figures](args.output, _resolve_layout(spark, args.columns)),
        args,
    )


@_register_command("live-metrics", "bundle", *_MONITORING_ARGS)
def _live_metrics(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of a bundle's daily metrics on labelled messages."""
    bundle = load_bundle(spark, args.bundle)
    layout = _resolve_layout(spark, args.columns)
    _run_monitor(
        spark, monitors.create_metrics_monitor(args.output, bundle, layout), args
    )


@_register_command("score-table", "bundle", "table", "key", "output")
def _score_table(spark: SparkSession, args: Namespace) -> None:
    """Batch score a table with a saved bundle."""
    bundle = load_bundle(spark, args.bundle)
    score_table(spark.read.parquet(args.table), args.key, bundle, args.output)


@_register_command("explain", "bundle", "table", "key", "output")
def _explain(spark: SparkSession, args: Namespace) -> None:
    """Write per-row feature contributions to a saved forest's predicted probability."""
    bundle = load_bundle(spark, args.bundle)
    features_df = with_filled_features(spark.read.parquet(args.table), bundle.features)
    contributions_df = explain(
        features_df.select(args.key, "features"), bundle, bundle.features
    )
    write_table(contributions_df.drop("features"), args.output)


@_register_command("backfill", "bundle", "source", "output", "--envelope")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Score a topic's messages and upsert them into a predictions table."""
    backfill(
        _get_source_topic(args).read(spark),
        load_bundle(spark, args.bundle),
        args.output,
    )


@_register_command("archive", "source", "output", "--envelope")
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Merge a prediction topic into a date-partitioned archive."""
    archive(_get_source_topic(args).read(spark), args.output)


@_register_command("retune", "bundle", "source", "output", "--envelope", "--columns")
def _retune(spark: SparkSession, args: Namespace) -> None:
    """Save a copy of a bundle with the best threshold for a topic's labelled messages."""
    bundle = load_bundle(spark, args.bundle)
    layout = _resolve_layout(spark, args.columns)
    retrain.retune_threshold(
        _get_source_topic(args).read(spark), bundle, args.output, layout
    ).show()


@_register_command(
    "retrain",
    "bundle",
    "csv",
    "source",
    "day",
    "output",
    "--model",
    "--min-gain",
    "--envelope",
)
def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain on CSV and earlier messages; save the challenger if better, else the champion."""
    champion = load_bundle(spark, args.bundle)
    layout = _resolve_layout(spark, args.csv)
    examples = storage.checkpoint(
        retrain.labelled_examples(_get_source_topic(args).read(spark), layout)
    )
    records = parse_valid_records(read_lines(spark, args.csv), layout)
    train_df = retrain.build_training_history(records, "line_id", examples, args.day)
    challenger = retrain.train_challenger(
        train_df, default_candidates()[args.model], layout
    )
    holdout_df = examples.filter(examples.sent_date >= args.day)
    retrain.promote(
        champion, challenger, holdout_df, args.output, args.min_gain, layout
    ).show()


@_register_command("query", "name", "tables", "--output")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    result_df = args.name(spark, args.tables)
    if args.output is None:
        result_df.show(truncate=False)
    else:
        write_table(result_df, args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="riskloom", description=__doc__)
    parser.add_argument(
        "--web-ui", action="store_true", help="serve Spark's web UI meanwhile"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    args.action(session_builder(web_ui=args.web_ui).getOrCreate(), args)
