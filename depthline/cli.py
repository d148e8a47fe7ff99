"""The command line: one subcommand for each job that a team runs by hand or on a schedule."""

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from depthline.config import (
    DEFAULT_FEATURES_PATH,
    DEFAULT_MODEL_PATH,
    DEFAULT_PURGE_MODELS_PATH,
    MINUTE_FEATURES,
    FeatureConfig,
    ModelConfig,
)
from depthline.jobs import analysis, etl, forecasting, purging, training
from depthline.jobs.daily import DEFAULT_SHARDS, DailyFeatureTable
from depthline.operators.backtest import backtest
from depthline.session import build_session
from depthline.sources import storage
from depthline.sources.snapshots import load_bars, load_snapshots
from depthline.sources.tables import read_parquet, write_table
from depthline.streaming.bar_feed import BATCH_BYTES, LiveForecasts, read_feed
from depthline.streaming.job import LiveJob
from depthline.streaming.landing import CaptureIngest
from depthline.streaming.ordering import FeedPolicy

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50
DEFAULT_PATHS = {
    "features": DEFAULT_FEATURES_PATH,
    "model": DEFAULT_MODEL_PATH,
    "models": DEFAULT_PURGE_MODELS_PATH,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("depthline").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (ValueError, LookupError, FileNotFoundError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    return 0


def _etl(spark: SparkSession, args: Namespace) -> None:
    """Turn raw CSV or Parquet snapshots into a feature table."""
    config = _build_config(FeatureConfig, args)
    etl.build_feature_table(spark, args.input, args.features, config, args.format)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Fit, save and judge the direction model."""
    training.train_model(
        spark, args.features, args.model, _build_config(ModelConfig, args)
    )


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Forecast from each instrument's latest bar."""
    bars = load_bars(spark, args.features)
    _write_or_show(
        forecasting.forecast_latest(bars, args.model, args.threshold, args.strict), args
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score every bar of a feature table."""
    storage.require_disjoint_paths(spark, [args.features, args.model], args.output)
    bars = load_bars(spark, args.features)
    forecasting.score_history(bars, args.model, args.output, args.threshold)


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Judge a saved model on a feature table."""
    evaluation = forecasting.evaluate_model(load_bars(spark, args.features), args.model)
    _write_or_show(evaluation.confusion, args)


def _forecast(spark: SparkSession, args: Namespace) -> None:
    """Run etl, train and predict in one go."""
    configs = _build_config(FeatureConfig, args), _build_config(ModelConfig, args)
    paths = args.input, args.features, args.model
    run = forecasting.forecast_from_snapshots(spark, *paths, *configs, args.format)
    _write_or_show(run.forecasts, args)


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Compare models fitted with and without a gap of one label horizon before the test bars."""
    config = _build_config(ModelConfig, args)
    _write_or_show(
        purging.compare_purging(spark, args.features, args.models, config).bars, args
    )


def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Trade the confident signals of a prediction log, one position at a time."""
    scores = read_parquet(spark, args.input)
    bars = load_bars(spark, args.features)
    _write_or_show(backtest(scores, bars, args.threshold, args.horizon), args)


def _study(spark: SparkSession, args: Namespace) -> None:
    """Relate imbalance to later returns."""
    _write_or_show(analysis.analyze_imbalance(spark, args.features), args)


def _panels(spark: SparkSession, args: Namespace) -> None:
    """Write the table behind the market-regime charts."""
    analysis.export_panels(spark, args.features, args.output)


def _extend(spark: SparkSession, args: Namespace) -> None:
    """Add the days that a daily feature table lacks."""
    _open_daily_table(spark, args).extend(
        _read_snapshots(spark, args.input, args), args.through
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild one day of a daily feature table."""
    _open_daily_table(spark, args).backfill(
        _read_snapshots(spark, args.input, args), args.day
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Apply a late delivery to a daily feature table."""
    history, delivery = (
        _read_snapshots(spark, path, args) for path in (args.history, args.delivery)
    )
    _open_daily_table(spark, args).merge(history, delivery)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Ingest CSV captures as they land in a folder."""
    _run_streaming_job(CaptureIngest(spark, args.landing, args.folder), args)


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Forecast each bar that lands, as Parquet, in a feed folder."""
    feed = read_feed(spark, args.feed, args.batch_bytes)
    policy = FeedPolicy(args.lateness, args.slack)
    _run_streaming_job(
        LiveForecasts(feed, args.folder, args.model, policy, args.threshold), args
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="depthline", description="Order-book analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, paths: str, *option_sets: Callable) -> ArgumentParser:
        own = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        own.set_defaults(run=run)
        for path in paths.split():
            if default := DEFAULT_PATHS.get(path):
                own.add_argument(
                    path, nargs="?", default=default, help=f"path of the {path}"
                )
            else:
                own.add_argument(path)
        for add_options in option_sets:
            add_options(own)
        return own

    command(_etl, "input features", _feature_options)
    command(_train, "features model", _model_options)
    command(_predict, "features model", _threshold_option, _output_option).add_argument(
        "--strict", action="store_true", help="fail if an instrument cannot be forecast"
    )
    command(_score, "features model output", _threshold_option)
    command(_evaluate, "features model", _output_option)
    command(
        _forecast,
        "input features model",
        _feature_options,
        _model_options,
        _output_option,
    )
    command(_purge, "features models", _model_options, _output_option)
    command(_backtest, "input features", _trade_options, _output_option)
    command(_study, "features", _output_option)
    command(_panels, "features output")
    command(_extend, "input table", _daily_options).add_argument(
        "--through",
        type=date.fromisoformat,
        help="last day whose snapshots are all there",
    )
    command(_backfill, "input table", _daily_options).add_argument(
        "day", type=date.fromisoformat
    )
    command(_merge, "history delivery table", _daily_options)
    command(_watch, "landing folder", _live_options)
    command(
        _follow, "feed model folder", _live_options, _feed_options, _threshold_option
    )
    return parser


def _feature_options(parser: ArgumentParser) -> None:
    flags = {
        "resample_interval": "--interval",
        "rolling_window": "--window",
        "output_compression": "--compression",
    }
    _add_config_options(parser, MINUTE_FEATURES, flags)
    parser.add_argument(
        "--format", choices=["csv", "parquet"], help="reader, whatever the suffix"
    )


def _model_options(parser: ArgumentParser) -> None:
    _add_config_options(parser, ModelConfig(), {"target_horizon_min": "--horizon"})


def _daily_options(parser: ArgumentParser) -> None:
    _feature_options(parser)
    parser.add_argument(
        "--shards", type=int, default=DEFAULT_SHARDS, help="shards per day"
    )


def _threshold_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--threshold", type=float, help="confidence gate, if not the model's own"
    )


def _trade_options(parser: ArgumentParser) -> None:
    gate = ModelConfig.confidence_threshold
    horizon = ModelConfig.target_horizon_min
    parser.add_argument("--threshold", type=float, default=gate, help="confidence gate")
    parser.add_argument(
        "--horizon", type=int, default=horizon, help="bars a position is held"
    )


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the result as Parquet instead of showing its top"
    )


def _live_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help="keep running with this trigger, such as '30 seconds'"
    )


def _feed_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lateness", default=FeedPolicy.lateness, help="how late a bar may come"
    )
    parser.add_argument(
        "--slack", default=FeedPolicy.slack, help="disorder among the feed's files"
    )
    parser.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="input per trigger"
    )


def _add_config_options(
    parser: ArgumentParser, defaults: object, flags: dict[str, str]
) -> None:
    """An option for each setting of a config, named after it unless `flags` has a shorter name."""
    for name, default in vars(defaults).items():
        is_list = isinstance(default, tuple)
        kind = {"type": int, "nargs": "*"} if is_list else {"type": type(default)}
        flag = flags.get(name, "--" + name.replace("_", "-"))
        parser.add_argument(
            flag, dest=name, default=default, help=name.replace("_", " "), **kind
        )


def _build_config(kind: type, args: Namespace) -> FeatureConfig | ModelConfig:
    return kind(**{field.name: getattr(args, field.name) for field in fields(kind)})


def _read_snapshots(spark: SparkSession, path: str, args: Namespace) -> DataFrame:
    columns = _build_config(FeatureConfig, args).input_columns
    return load_snapshots(spark, path, args.format, **columns).snapshots


def _open_daily_table(spark: SparkSession, args: Namespace) -> DailyFeatureTable:
    return DailyFeatureTable(
        spark, args.table, _build_config(FeatureConfig, args), args.shards
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        inputs = [
            vars(args)[name] for name in ("input", *DEFAULT_PATHS) if name in args
        ]
        storage.require_disjoint_paths(result.sparkSession, inputs, args.output)
        write_table(result, args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _run_streaming_job(job: LiveJob, args: Namespace) -> None:
    if args.every:
        with job.running(processingTime=args.every):
            job.source.sparkSession.streams.awaitAnyTermination()
    else:
        job.catch_up()
