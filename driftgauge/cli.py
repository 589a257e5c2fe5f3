"""Command-line interface with one subcommand per job, each taking its input and output paths."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import asdict, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from driftgauge.config import NON_FEATURES, BoostingConfig, Thresholds
from driftgauge.jobs import (
    any_table,
    fleet,
    lifecycle,
    monitor,
    payments,
    refresh,
    train,
)
from driftgauge.jobs.closed_loop import ClosedLoop
from driftgauge.jobs.labels import LabelledPayments
from driftgauge.jobs.outputs import DeploymentOutputs
from driftgauge.models.base import Classifier
from driftgauge.models.boosting import MissingClassError
from driftgauge.operators.columns import MissingColumnsError
from driftgauge.operators.profile import Profile
from driftgauge.plans.catalog import all_queries
from driftgauge.session import build_session
from driftgauge.sources.alert_log import AlertLog, read_archive
from driftgauge.sources.deliveries import DeliveryStore
from driftgauge.streaming.base import ChangedInputError, read_stream
from driftgauge.streaming.monitor import LiveMonitor

MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "payments": {"help": "raw labelled payments, CSV or Parquet"},
    "baseline": {
        "help": "the baseline rows, CSV or Parquet; by default those in service"
    },
    "batches": {"help": "a folder of weekly batches, or one table with a week column"},
    "production": {"help": "production payments with txn_id and event_ts, Parquet"},
    "verdicts": {"help": "label events, Parquet"},
    "seasons": {"help": "known seasonal periods, Parquet"},
    "deliveries": {"help": "delivered CSV files as a Parquet table"},
    "runs": {"help": "weekly readings of many deployments, Parquet"},
    "archive": {"help": "alert lines logged earlier, Parquet"},
    "model": {"help": "a saved model or a tree table; by default the one in service"},
    "exclude": {
        "help": "columns that are no features",
        "nargs": "*",
        "default": NON_FEATURES,
    },
    "output": {"help": "the folder to write to"},
    "state": {
        "help": "a folder for the stream, new for each baseline or model; else --output"
    },
    "run-date": {
        "help": "any day of the week to run, as YYYY-MM-DD",
        "type": date.fromisoformat,
    },
    "as-of": {"help": "the last day to use, as YYYY-MM-DD", "type": date.fromisoformat},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(all_queries()),
        "metavar": "NAME",
    },
    "data": {"help": "a folder of tables called <name>.parquet"},
}


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the initial model on raw payments and store its baseline."""
    return train.train_baseline(
        spark, args.payments, args.output, _settings(BoostingConfig, args)
    )


def _monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Monitor every weekly batch and publish results, reports and alerts."""
    limits = _settings(Thresholds, args)
    return monitor.monitor_all_batches(
        spark, args.batches, args.output, args.baseline, args.model, limits
    )


def _train_and_monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, then monitor. Without --payments, monitor with the active model."""
    limits = _settings(Thresholds, args)
    settings = _settings(BoostingConfig, args)
    if args.payments is None:
        return train.monitor_active_model(spark, args.batches, args.output, limits)
    return train.train_then_monitor(
        spark, args.payments, args.batches, args.output, settings, limits
    )


def _weekly(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run monitoring for one week; intended for scheduled runs."""
    limits = _settings(Thresholds, args)
    return monitor.run_weekly_monitoring(
        spark,
        args.run_date,
        args.batches,
        args.output,
        args.baseline,
        args.model,
        limits,
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the weeks that have a batch but no result."""
    limits = _settings(Thresholds, args)
    return monitor.backfill_missed_weeks(
        spark, args.batches, args.output, args.baseline, args.model, limits
    )


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Monitor the production files that have landed since the last run."""
    profile = _profile(spark, args)
    model = _model(spark, args)
    limits = _settings(Thresholds, args)
    schema = f"week int, {monitor.batch_schema(profile.features, model.features)}"
    job = LiveMonitor(spark, args.state or args.output, profile, model, limits)
    return job.run(read_stream(spark, args.production, schema))


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Transform raw payments into weekly feature batches."""
    batches_df = payments.publish_weekly_batches(spark, args.payments, args.output)
    return batches_df.groupBy("week").count()


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate and load delivered CSV files."""
    store = DeliveryStore(spark, args.output)
    store.load(spark.read.parquet(args.deliveries))
    return store.ledger()


def _merge_labels(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge late-arriving label events into the labelled payments table."""
    inputs = map(spark.read.parquet, (args.production, args.verdicts))
    return (
        LabelledPayments(spark, args.output)
        .merge(*inputs)
        .groupBy("label_change")
        .count()
    )


def _merge_results(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge reported runs into the results history and export it."""
    history = fleet.ResultsHistory(spark, args.output, _settings(Thresholds, args))
    history.merge(spark.read.parquet(args.runs))
    return history.export()


def _alert(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate reported runs and append any alerts that are not already logged."""
    archive = read_archive(spark, args.archive) if args.archive else None
    alert_log = AlertLog(spark, f"{args.output}/alert_log", archive)
    return fleet.append_alert_log(
        spark.read.parquet(args.runs), alert_log, _settings(Thresholds, args)
    )


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create a dated baseline from recent production data and recompute all weeks."""
    df = spark.read.parquet(args.production)
    return refresh.refresh_baseline(df, args.output, _profile(spark, args), args.as_of)


def _retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain on recent production data and promote the candidate if it performs better."""
    df = spark.read.parquet(args.production)
    model = _model(spark, args)
    profile = _profile(spark, args) if args.baseline else None
    settings = _settings(BoostingConfig, args)
    return train.retrain_and_promote(
        df, args.output, model, profile, args.as_of, settings
    )


def _review(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain without promoting, and compare both models across the drifted features."""
    df = spark.read.parquet(args.production)
    settings = _settings(BoostingConfig, args)
    model = _model(spark, args)
    profile = _profile(spark, args)
    return train.retrain_and_review(
        df, args.output, model, profile, args.as_of, settings
    )


def _release_cycle(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, monitor, retrain, refresh, then monitor the last week with the active versions."""
    settings = _settings(BoostingConfig, args), _settings(Thresholds, args)
    return lifecycle.run_release_cycle(
        spark, args.payments, args.production, args.output, *settings
    )


def _drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report PSI and a suitable drift test for every column and week of any table."""
    return any_table.monitor_any_table(
        spark,
        args.baseline,
        args.batches,
        args.output,
        args.exclude,
        _settings(Thresholds, args),
    )


def _closed_loop(spark: SparkSession, args: Namespace) -> DataFrame:
    """Monitor week by week, retraining, promoting and refreshing the baseline as needed."""
    return ClosedLoop(
        *map(spark.read.parquet, (args.production, args.verdicts, args.seasons)),
        _model(spark, args),
        _profile(spark, args),
        args.output,
        _settings(BoostingConfig, args),
        _settings(Thresholds, args),
    ).run()


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query. With --output, write the full result to that new directory."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.output is None:
        return result_df
    result_df.write.parquet(args.output)
    return spark.read.parquet(args.output)


_TREES, _LIMITS = BoostingConfig(), Thresholds()

# Maps each subcommand to its handler, options (optional ones in brackets) and default settings.
_COMMANDS = {
    "train": (_train, "payments output", [_TREES]),
    "monitor": (_monitor, "batches output [baseline] [model]", [_LIMITS]),
    "train-and-monitor": (
        _train_and_monitor,
        "[payments] batches output",
        [_TREES, _LIMITS],
    ),
    "weekly": (_weekly, "run-date batches output [baseline] [model]", [_LIMITS]),
    "backfill": (_backfill, "batches output [baseline] [model]", [_LIMITS]),
    "stream": (_stream, "production output [baseline] [model] [state]", [_LIMITS]),
    "publish": (_publish, "payments output", []),
    "ingest": (_ingest, "deliveries output", []),
    "label": (_merge_labels, "production verdicts output", []),
    "accumulate": (_merge_results, "runs output", [_LIMITS]),
    "alert": (_alert, "runs [archive] output", [_LIMITS]),
    "refresh": (_refresh, "production output [baseline] [as-of]", []),
    "retrain": (_retrain, "production output [baseline] [model] [as-of]", [_TREES]),
    "review": (_review, "production output [baseline] [model] [as-of]", [_TREES]),
    "release-cycle": (_release_cycle, "payments production output", [_TREES, _LIMITS]),
    "drift": (_drift, "baseline batches output [exclude]", [_LIMITS]),
    "closed-loop": (
        _closed_loop,
        "production verdicts seasons output [baseline] [model]",
        [_TREES, _LIMITS],
    ),
    "query": (_query, "name data [output]", []),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. ``args.run(spark, args)`` runs the selected subcommand."""
    parser = argparse.ArgumentParser(
        "driftgauge", description="Drift and model-quality monitoring"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options, settings) in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for spec in options.split():
            option = spec.strip("[]")
            subparser.add_argument(
                f"--{option}", required=option == spec, **_OPTIONS[option]
            )
        for setting, value in (
            item for config in settings for item in asdict(config).items()
        ):
            flag = f"--{setting.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(value), default=value, help=f"default: {value}"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show its first result rows. Exit with an error message on invalid input."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        result_df = args.run(build_session(), args)
    except (
        ChangedInputError,
        FileNotFoundError,
        MissingClassError,
        MissingColumnsError,
    ) as error:
        parser.exit(1, f"driftgauge: {error}\n")
    result_df.orderBy(result_df.columns[0]).show(MAX_DISPLAY_ROWS)


def _settings(config_cls: type, args: Namespace):
    return config_cls(
        **{field.name: getattr(args, field.name) for field in fields(config_cls)}
    )


def _profile(spark: SparkSession, args: Namespace) -> Profile:
    return DeploymentOutputs(spark, args.output).baseline(args.baseline).profile


def _model(spark: SparkSession, args: Namespace) -> Classifier:
    return DeploymentOutputs(spark, args.output).model(args.model)[1]
