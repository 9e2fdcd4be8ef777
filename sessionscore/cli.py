"""Command-line interface with one subcommand per job and one for the predefined queries."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from sessionscore.errors import MissingInputError
from sessionscore.jobs.archive import run_archive
from sessionscore.jobs.audit import run_audit
from sessionscore.jobs.backfill import run_backfill
from sessionscore.jobs.calibrate import run_calibration
from sessionscore.jobs.erase import (
    get_unsubscribed_sessions,
    run_erasure,
    get_layer_tables,
)
from sessionscore.jobs.export import REPLAY_BATCHES, run_export, run_replay
from sessionscore.jobs.follow import SIDE_TABLES, read_side_table, run_side_tables
from sessionscore.jobs.live import Lakehouse, run_medallion
from sessionscore.jobs.publish import run_publish
from sessionscore.jobs.quarantine import run_quarantine
from sessionscore.jobs.repair import run_repair
from sessionscore.jobs.retrain import (
    run_refit,
    run_refresh,
    run_retraining,
    run_window_training,
)
from sessionscore.jobs.train import run_training
from sessionscore.jobs.upkeep import compact_gold
from sessionscore.operators.features import session_features
from sessionscore.plans.catalogue import QUERIES
from sessionscore.sources.history import read_event_csv
from sessionscore.sources.inbox import LINES_PER_FILE, read_inbox_lines
from sessionscore.sources.models import DEFAULT_VERSION, ModelStore
from sessionscore.sources.outcomes import read_outcome_stream, read_outcomes
from sessionscore.sources.scratch import materialize
from sessionscore.sources.tables import PARQUET, TABLE_FORMATS
from sessionscore.streaming.layers import read_bronze, read_gold
from sessionscore.streaming.online import (
    DailyModelStore,
    train_from_outcomes,
    read_daily_fits,
)
from sessionscore.streaming.runtime import Query

MAX_DISPLAY_ROWS = 50

# Maps each argument name to its add_argument() options.
_ARGUMENTS = {
    "history": {"help": "headered CSV file or folder of past events"},
    "models": {"help": "folder of saved model versions"},
    "new_version": {"help": "name of the model version to save"},
    "inbox": {"help": "folder of JSON-lines event files"},
    "lake": {"help": "folder that holds the bronze, silver and gold tables"},
    "gold": {"help": "path of the gold table"},
    "outcomes": {"help": "Parquet table of outcome reports"},
    "table": {"help": "path of the table to write"},
    "retired": {"help": "folder to which the files with erased rows are moved"},
    "vectors": {"help": "Parquet table with the columns word and vector"},
    "weights": {"help": "JSON file with energy_w, cart_price_w and intercept"},
    "side_table": {"choices": SIDE_TABLES},
    "side_tables": {"choices": SIDE_TABLES, "nargs": "+"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a name from the command 'list'",
    },
    "data_dir": {"help": "folder of recorded tables"},
    "--version": {
        "default": DEFAULT_VERSION,
        "help": "model version (default: %(default)s)",
    },
    "--format": {
        "choices": TABLE_FORMATS,
        "default": PARQUET,
        "help": "of the live tables",
    },
    "--archive-format": {
        "choices": TABLE_FORMATS,
        "default": PARQUET,
        "help": "of the archive",
    },
    "--batches": {
        "type": int,
        "default": REPLAY_BATCHES,
        "help": "(default: %(default)s)",
    },
    "--multiline": {
        "action": "store_true",
        "help": "allow line breaks inside CSV values",
    },
    "--per-minute": {
        "action": "store_true",
        "help": "learn from minutes, not whole sessions",
    },
    "--lines-per-file": {
        "type": int,
        "default": LINES_PER_FILE,
        "help": "(default: %(default)s)",
    },
    "--demo": {
        "action": "store_true",
        "help": "replace very flat weights by the preset",
    },
    "--interval": {"help": "keep running at this interval, such as '2 seconds'"},
    "--max-files-per-batch": {
        "type": int,
        "help": "take in at most so many files at a time",
    },
    "--max-ahead": {
        "type": int,
        "help": "do not score events dated over so many seconds ahead",
    },
    "--outcomes": {"help": "folder of outcome reports, which the attributions need"},
    "--final-only": {"action": "store_true", "help": "leave out superseded revisions"},
    "--dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "default": [],
        "help": "only these",
    },
    "--output": {
        "help": "write the whole result to this new Parquet table instead of showing it"
    },
}


def _spark() -> SparkSession:
    """Return the active SparkSession, or create one in UTC with the Spark UI disabled."""
    conf = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    builder = SparkSession.builder.appName("sessionscore").config(map=conf)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _store(args: argparse.Namespace) -> ModelStore:
    return ModelStore(_spark(), args.models)


def _get_lakehouse(args: argparse.Namespace) -> Lakehouse:
    return Lakehouse(args.lake, args.format)


def _load_bronze(args: argparse.Namespace) -> DataFrame:
    return read_bronze(_spark(), _get_lakehouse(args).bronze, args.format)


def _parse_max_ahead(args: argparse.Namespace) -> timedelta | None:
    return None if args.max_ahead is None else timedelta(seconds=args.max_ahead)


def _load_history(args: argparse.Namespace) -> DataFrame:
    return read_event_csv(_spark(), args.history, args.multiline)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _await_termination(queries: Sequence[Query]) -> None:
    """Block until any query terminates or the user interrupts, then stop all queries."""
    try:
        while queries and not any(query.awaitTermination(1) for query in queries):
            pass
    finally:
        for query in queries:
            query.stop()


def _train(args: argparse.Namespace) -> None:
    """Train product vectors and purchase-model weights on historical events."""
    summary = run_training(
        _spark(), args.history, args.models, args.version, args.multiline
    )
    _write_or_show(summary, args.output)


def _retrain(args: argparse.Namespace) -> None:
    """Fit new weights on historical events, reusing a model version's vectors."""
    store = _store(args)
    train_fn = run_window_training if args.per_minute else run_retraining
    vectors = store.load_vectors(args.version)
    _write_or_show(
        train_fn(_load_history(args), vectors, store, args.new_version), args.output
    )


def _refit(args: argparse.Namespace) -> None:
    """Fit new weights on live sessions with reported outcomes."""
    spark, store = _spark(), _store(args)
    model = store.load(args.version)
    raw_df = _load_bronze(args)
    outcomes = read_outcomes(spark, args.outcomes)
    summary = run_refit(
        raw_df, outcomes, model.vectors, model.weights, store, args.new_version
    )
    _write_or_show(summary, args.output)


def _refresh(args: argparse.Namespace) -> None:
    """Fine-tune a model version's vectors on live traffic, keeping its weights."""
    store, raw_df = _store(args), _load_bronze(args)
    model = store.load(args.version)
    run_refresh(raw_df, model.vectors, model.weights, store, args.new_version)


def _learn(args: argparse.Namespace) -> None:
    """Save a version <version>-<date> with new weights for each date with new outcome reports."""
    spark = _spark()
    models = DailyModelStore(_store(args), args.version)
    vectors = models.store.load_vectors(args.version)
    features = materialize(session_features(_load_bronze(args), vectors), "features")
    outcomes = read_outcome_stream(spark, args.outcomes)
    path = _get_lakehouse(args).table("learning")
    train_from_outcomes(outcomes, features, models, path).awaitTermination()
    _write_or_show(read_daily_fits(spark, path), args.output)


def _calibrate(args: argparse.Namespace) -> None:
    """Fit and save a calibration from a model version's scores to purchase probabilities."""
    gold_df = read_gold(_spark(), args.gold, args.format)
    outcomes = read_outcomes(_spark(), args.outcomes)
    version_df = gold_df.filter(gold_df.model_version == args.version)
    _write_or_show(
        run_calibration(version_df, outcomes, _store(args), args.version), args.output
    )


def _publish(args: argparse.Namespace) -> None:
    """Save externally trained vectors and weights as a model version."""
    run_publish(_spark(), args.vectors, args.weights, args.models, args.version)


def _export(args: argparse.Namespace) -> None:
    """Export historical events as input files for the live job."""
    run_export(_spark(), args.history, args.inbox, args.lines_per_file, args.multiline)


def _replay(args: argparse.Namespace) -> None:
    """Replay historical events through bronze, silver and gold in time-ordered batches."""
    spark, lake = _spark(), _get_lakehouse(args)
    run_replay(
        spark,
        args.history,
        lake,
        args.models,
        args.version,
        args.batches,
        args.multiline,
    )


def _quarantine(args: argparse.Namespace) -> None:
    """Split input lines into valid events and quarantined records with rejection reasons."""
    vectors = _store(args).load_vectors(args.version)
    run_quarantine(
        read_inbox_lines(_spark(), args.inbox), vectors, args.table
    ).awaitTermination()


def _score(args: argparse.Namespace) -> None:
    """Stream event files through the bronze, silver and gold layers."""
    queries = run_medallion(
        _spark(),
        args.inbox,
        _get_lakehouse(args),
        args.models,
        args.version,
        args.demo,
        args.interval,
        args.max_files_per_batch,
        _parse_max_ahead(args),
    )
    _await_termination(queries)


def _follow(args: argparse.Namespace) -> None:
    """Update side tables, such as alerts and monitors, from bronze and gold."""
    queries = run_side_tables(
        _spark(),
        _get_lakehouse(args),
        args.side_tables,
        args.models,
        args.version,
        args.demo,
        args.interval,
        args.outcomes,
        _parse_max_ahead(args),
    )
    _await_termination(queries)


def _show(args: argparse.Namespace) -> None:
    """Read a side table."""
    _write_or_show(
        read_side_table(_spark(), _get_lakehouse(args), args.side_table), args.output
    )


def _audit(args: argparse.Namespace) -> None:
    """Report the bucket distribution, top leads and mean score by depth."""
    report = run_audit(_spark(), args.gold, args.final_only, args.format)
    _write_or_show(
        report.orderBy(report.report == "depths", "report", "place"), args.output
    )


def _compact(args: argparse.Namespace) -> None:
    """Write the latest decision for each session and minute to a new table."""
    compact_gold(_spark(), args.gold, args.table, args.format)


def _repair(args: argparse.Namespace) -> None:
    """Correct the decisions side table to account for late-arriving events."""
    spark, lake = _spark(), _get_lakehouse(args)
    corrections = run_repair(
        spark, lake, args.models, args.version, args.demo, args.dates
    )
    _write_or_show(corrections, args.output)


def _archive(args: argparse.Namespace) -> None:
    """Append new bronze and gold batches to date-partitioned archives and report mismatches."""
    _write_or_show(
        run_archive(_spark(), _get_lakehouse(args), args.table, args.archive_format),
        args.output,
    )


def _erase(args: argparse.Namespace) -> None:
    """Remove unsubscribed sessions from bronze, silver and gold."""
    sessions = get_unsubscribed_sessions(read_outcomes(_spark(), args.outcomes))
    _write_or_show(
        run_erasure(
            get_layer_tables(_spark(), _get_lakehouse(args)), sessions, args.retired
        ),
        args.output,
    )


def _backfill(args: argparse.Namespace) -> None:
    """Score historical events into a date-partitioned table."""
    model = _store(args).load(args.version)
    run_backfill(
        _load_history(args), model.vectors, model.weights, args.table, args.dates
    )


def _list(args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name:<28}{inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of recorded tables."""
    _write_or_show(QUERIES[args.name](_spark(), args.data_dir), args.output)


_COMMANDS = {
    "train": (_train, "history models --version --multiline --output"),
    "retrain": (
        _retrain,
        "history models new_version --version --per-minute --multiline --output",
    ),
    "refit": (_refit, "lake outcomes models new_version --version --output"),
    "refresh": (_refresh, "lake models new_version --version"),
    "learn": (_learn, "lake outcomes models --version --output"),
    "calibrate": (_calibrate, "gold outcomes models --version --output"),
    "publish": (_publish, "vectors weights models --version"),
    "export": (_export, "history inbox --lines-per-file --multiline"),
    "replay": (_replay, "history lake models --version --batches --multiline"),
    "quarantine": (_quarantine, "inbox table models --version"),
    "score": (
        _score,
        "inbox lake models --version --demo --interval --max-files-per-batch --max-ahead",
    ),
    "follow": (
        _follow,
        "lake models side_tables --version --demo --interval --outcomes --max-ahead",
    ),
    "show": (_show, "lake side_table --output"),
    "audit": (_audit, "gold --final-only --output"),
    "compact": (_compact, "gold table"),
    "repair": (_repair, "lake models --version --demo --dates --output"),
    "archive": (_archive, "lake table --archive-format --output"),
    "erase": (_erase, "lake outcomes retired --output"),
    "backfill": (_backfill, "history table models --version --dates --multiline"),
    "list": (_list, ""),
    "query": (_query, "name data_dir --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "sessionscore", description="Score sessions' intent to buy."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_spec) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        arg_names = arg_spec.split()
        for arg in (
            [*arg_names, "--format"] if {"lake", "gold"} & set(arg_names) else arg_names
        ):
            subparser.add_argument(arg, **_ARGUMENTS[arg])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. Missing input is reported as a one-line error."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except MissingInputError as error:
        print(f"sessionscore: {error}", file=sys.stderr)
        return 1
    return 0
