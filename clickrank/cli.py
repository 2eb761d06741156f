"""Command-line interface for `spark-submit` and `python -m clickrank`.

Session configuration, such as master, memory and partitions, is left to the caller.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickrank.errors import NotConverged, NotEnoughData, SchemaError
from clickrank.models.click_model import ClickModel
from clickrank.plans import (
    experiment,
    loading,
    preparation,
    promotion,
    selection,
    serving,
    training,
)
from clickrank.plans.late_feedback import LabelledLog
from clickrank.plans.rolling_rates import RollingItemRates
from clickrank.queries.catalog import QUERIES
from clickrank.settings import DEFAULTS, PAGE_SIZE, Boosting, Settings
from clickrank.sources.readers import read_table, write_table
from clickrank.streaming.attribution import FeedbackAttribution
from clickrank.streaming.ingest import AppPageUpsert, LogIngest
from clickrank.streaming.job import StreamJob, read_stream
from clickrank.streaming.quality import NdcgMonitor
from clickrank.streaming.serving import ModelScoring, SlateServing
from clickrank.streaming.totals import (
    HourlyEngagement,
    LiveItemRates,
    LivePropensity,
    LiveUserHistory,
)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], object]

# Batch jobs with the signature job(log, output, settings).
LOG_JOBS = {
    "experiment": experiment.run_experiment,
    "baselines": experiment.run_baselines,
    "split": preparation.split_log,
    "debias": preparation.debias_log,
    "features": preparation.write_feature_table,
    "examples": preparation.write_training_examples,
    "train-plain": training.train_plain_model,
    "train-weighted": training.train_weighted_model,
    "train-booking": training.train_booking_model,
    "train-version": promotion.train_version,
    "affinity": training.learn_affinity,
    "tune": selection.tune_reranker,
    "backtest": selection.backtest_reranker,
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "stream-ingest": LogIngest,
    "stream-app-pages": AppPageUpsert,
    "stream-propensity": LivePropensity,
    "stream-item-rates": LiveItemRates,
    "stream-user-history": LiveUserHistory,
    "stream-hourly": HourlyEngagement,
    "stream-attribution": FeedbackAttribution,
    "stream-ndcg": NdcgMonitor,
    "stream-slates": SlateServing,
    "stream-scores": ModelScoring,
}


def _read_input(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_table(spark, args.input, dict(args.role))


def _read_tables(spark: SparkSession, args: Arguments, *names: str) -> list[DataFrame]:
    return [read_table(spark, getattr(args, name)) for name in names]


def _run_log_job(spark: SparkSession, args: Arguments) -> object:
    return LOG_JOBS[args.command](_read_input(spark, args), args.output, args.settings)


def _load_model(args: Arguments) -> ClickModel | None:
    return ClickModel.load(args.model) if args.model else None


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    models = {"score": _load_model(args)} if args.model else None
    return training.score_log(
        _read_input(spark, args), args.output, args.settings, models
    )


def _run_rerank(spark: SparkSession, args: Arguments) -> DataFrame:
    return training.rerank_log(
        _read_input(spark, args), args.output, args.settings, _load_model(args)
    )


def _run_promote(spark: SparkSession, args: Arguments) -> DataFrame:
    return promotion.promote(
        _read_input(spark, args), args.registry, args.current, args.candidate
    )


def _run_rollback(spark: SparkSession, args: Arguments) -> None:
    promotion.roll_back(spark, args.registry)


def _run_load(spark: SparkSession, args: Arguments) -> None:
    loading.load_impressions(_read_input(spark, args), args.output)


def _run_import_app(spark: SparkSession, args: Arguments) -> None:
    loading.import_app_log(_read_input(spark, args), args.output)


def _run_merge_feedback(spark: SparkSession, args: Arguments) -> None:
    store = LabelledLog(spark, args.output)
    if args.impressions:
        store.add_impressions(read_table(spark, args.impressions))
    store.merge(_read_input(spark, args))


def _run_rolling_rates(spark: SparkSession, args: Arguments) -> None:
    RollingItemRates(spark, args.output, args.window).upsert(
        _read_input(spark, args), args.delivery
    )


def _run_slates(spark: SparkSession, args: Arguments) -> DataFrame:
    tables = _read_tables(spark, args, "searches", "listings", "candidates")
    return serving.write_slates(*tables, args.output, args.page_size, args.seed)


def _run_model_slates(spark: SparkSession, args: Arguments) -> DataFrame:
    tables = _read_tables(spark, args, "candidates", "searches", "impressions")
    model = _load_model(args)
    return serving.write_model_slates(
        *tables, args.output, args.settings, args.page_size, model
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    job_cls = STREAM_JOBS[args.command]
    job = job_cls(spark, args.output, *_read_tables(spark, args, *job_cls.static))
    streams = [
        read_stream(spark, name, getattr(args, name), args.files_per_batch)
        for name in job_cls.sources
    ]
    job.start(*streams, every=args.every).awaitTermination()


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    result = QUERIES[args.name].run(spark, args.tables)
    return write_table(result, args.output) if args.output else result


def _parse_role(text: str) -> tuple[str, str]:
    role, _, column = text.partition("=")
    if not role or not column:
        raise argparse.ArgumentTypeError(f"expected ROLE=COLUMN, got {text!r}")
    return role, column


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).partition("\n")[0].replace("%", "%%")


def _add_settings_args(parser: argparse.ArgumentParser) -> None:
    options = {
        "days": (DEFAULTS.days, "days that the log covers"),
        "train-fraction": (DEFAULTS.train_fraction, "share of the days to train on"),
        "clip": (DEFAULTS.clip, "smallest propensity that a weight may use"),
        "trees": (DEFAULTS.boosting.trees, "trees per model"),
        "depth": (DEFAULTS.boosting.depth, "levels per tree"),
        "seed": (DEFAULTS.boosting.seed, "seed of the row subsampling"),
    }
    for name, (default, help_text) in options.items():
        parser.add_argument(
            f"--{name}",
            type=type(default),
            default=default,
            help=f"{help_text} (default {default})",
        )


def _add_model_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model", metavar="PATH", help="a stored model to use instead of training"
    )
    _add_settings_args(parser)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "clickrank", description="Ranking jobs for search logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, summary: str, *path_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(
                f"--{path_arg.replace('_', '-')}", required=True, metavar="PATH"
            )
        if "input" in path_args:
            help_text = "ROLE=COLUMN, for an input with column names of its own; can be repeated"
            command.add_argument(
                "--role", type=_parse_role, action="append", default=[], help=help_text
            )
        return command

    for name, job in LOG_JOBS.items():
        _add_settings_args(
            add_command(name, _run_log_job, _docstring_summary(job), "input", "output")
        )

    _add_model_args(
        add_command(
            "score", _score, _docstring_summary(training.score_log), "input", "output"
        )
    )
    _add_model_args(
        add_command(
            "rerank",
            _run_rerank,
            _docstring_summary(training.rerank_log),
            "input",
            "output",
        )
    )

    path_args = ("input", "registry", "current", "candidate")
    add_command(
        "promote", _run_promote, _docstring_summary(promotion.promote), *path_args
    )
    add_command(
        "roll-back", _run_rollback, _docstring_summary(promotion.roll_back), "registry"
    )

    add_command(
        "load",
        _run_load,
        _docstring_summary(loading.load_impressions),
        "input",
        "output",
    )
    add_command(
        "import-app",
        _run_import_app,
        _docstring_summary(loading.import_app_log),
        "input",
        "output",
    )

    command = add_command(
        "merge-feedback",
        _run_merge_feedback,
        _docstring_summary(LabelledLog.merge),
        "input",
        "output",
    )
    command.add_argument(
        "--impressions", metavar="PATH", help="new impressions to store first"
    )

    command = add_command(
        "roll-rates",
        _run_rolling_rates,
        _docstring_summary(RollingItemRates.upsert),
        "input",
        "output",
    )
    command.add_argument(
        "--delivery", required=True, help="a name that is unique to this delivery"
    )
    command.add_argument(
        "--window", type=int, default=DEFAULTS.cutoff, help="days to keep"
    )

    path_args = ("searches", "listings", "candidates", "output")
    command = add_command(
        "slates", _run_slates, _docstring_summary(serving.write_slates), *path_args
    )
    command.add_argument("--page-size", type=int, default=PAGE_SIZE)
    command.add_argument("--seed", type=int, default=DEFAULTS.boosting.seed)

    path_args = ("candidates", "searches", "impressions", "output")
    command = add_command(
        "model-slates",
        _run_model_slates,
        _docstring_summary(serving.write_model_slates),
        *path_args,
    )
    command.add_argument("--page-size", type=int, default=PAGE_SIZE)
    _add_model_args(command)

    for name, job_cls in STREAM_JOBS.items():
        command = add_command(
            name,
            _run_stream,
            _docstring_summary(job_cls),
            *job_cls.sources,
            *job_cls.static,
            "output",
        )
        command.add_argument(
            "--every", help="keep running, with a batch every e.g. '1 minute'"
        )
        command.add_argument("--files-per-batch", type=int)

    command = add_command(
        "query", _run_query, "Run a ready-made query on a folder of tables.", "tables"
    )
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    command.add_argument(
        "--output", metavar="PATH", help="where to write the result as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print a preview of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "clip" in args:
        try:
            boosting = Boosting(args.trees, args.depth, seed=args.seed)
            args.settings = Settings(
                args.days, args.train_fraction, args.clip, boosting
            )
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig()
    logging.getLogger("clickrank").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"clickrank {args.command}").getOrCreate()
    try:
        result = args.run(spark, args)
    except (
        SchemaError,
        NotEnoughData,
        NotConverged,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        parser.exit(1, f"clickrank {args.command}: {error}\n")
    if isinstance(result, experiment.ExperimentResult):
        print(json.dumps(result.to_dict(), indent=2))
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
