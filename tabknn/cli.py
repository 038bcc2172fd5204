"""Predict cab fares from trips and weather with exact nearest neighbors, on Spark."""

from __future__ import annotations

import inspect
import logging
import sys
import uuid
from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
)
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabknn.catalog import discover_reports
from tabknn.plans import deliveries, monitoring, probes, records, scoring
from tabknn.plans.evaluation import EvaluationSettings, evaluate_fares
from tabknn.session import create_session_builder
from tabknn.sources.delimited import (
    RIDE_LAYOUT,
    WEATHER_LAYOUT,
    read_numbered_lines,
    stream_files,
)
from tabknn.sources.store import StoredTable
from tabknn.sources.tables import (
    REQUEST_SCHEMA,
    RIDE_SCHEMA,
    WEATHER_SCHEMA,
    stream_parquet,
)
from tabknn.streaming import ingest, serving, upkeep

Command = Callable[[SparkSession, Namespace], DataFrame]


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Measure the fare error for each k, from ride and weather CSV files."""
    settings = EvaluationSettings(
        args.subset_share,
        args.train_share,
        args.seed,
        tuple(args.k),
        args.preview_rows,
        args.clock,
    )
    return evaluate_fares(spark, args.input, args.output, settings).orderBy("k")


def _prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the labeled records of ride and weather CSV files."""
    return deliveries.prepare_records(spark, args.input, args.output, args.clock)


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the rows of those ride and weather CSV files that have no bad line."""
    return deliveries.load_valid_files(spark, args.input, args.output).orderBy(
        "origin", "file_name"
    )


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the lines of ride and weather CSV files that cannot be parsed, with their line numbers."""
    inbox = deliveries.InputFolder(spark, args.input)
    numbered = (
        read_numbered_lines(spark, args.input, inbox.paths[layout])
        for layout in (RIDE_LAYOUT, WEATHER_LAYOUT)
    )
    return deliveries.quarantine_bad_lines(*numbered, args.output).orderBy(
        "origin", "file_name", "line_no"
    )


def _classify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find one trip's nearest records and their most common fare class."""
    weather = records.WeatherLookup.of(spark.read.parquet(args.readings))
    labeled = records.build_records(spark.read.parquet(args.rides), weather)
    return probes.classify_trip(labeled, dict(args.trip), args.k)


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer trip requests from rides and readings."""
    inputs = map(spark.read.parquet, (args.requests, args.rides, args.readings))
    return scoring.score_requests(*inputs, args.output, args.k)


def _fit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save a fare model made from rides and readings."""
    rides = spark.read.parquet(args.rides)
    readings = spark.read.parquet(args.readings)
    model = scoring.FareModel.fit(rides, readings, args.k, args.scaling)
    model.save(args.model)
    return model.records


def _serve(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer trip requests from a saved model."""
    model = scoring.FareModel.load(spark, args.model)
    answers = StoredTable(spark, args.output, scoring.RESPONSE_SCHEMA)
    scoring.append_responses(
        model, spark.read.parquet(args.requests), answers, uuid.uuid4().hex
    )
    return answers.read()


def _repair_weather(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the readings with their missing measures estimated from similar ones."""
    return monitoring.impute_readings(spark.read.parquet(args.readings), args.output)


def _append_rides(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append arriving ride CSV files to a table."""
    arrivals = stream_files(spark, args.inbox, args.files_per_batch)
    return ingest.RideFileIngest(spark, args.output).run(arrivals, args.every)


def _merge_rides(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge arriving ride CSV files into a table that starts from the given rides."""
    job = ingest.RideUpsert(spark, args.output)
    job.start_from(spark.read.parquet(args.rides))
    return job.run(stream_files(spark, args.inbox, args.files_per_batch), args.every)


def _merge_weather(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge arriving weather CSV files into a lookup that starts from the given readings."""
    job = ingest.WeatherUpsert(spark, args.output)
    job.start_from(records.deduplicate_readings(spark.read.parquet(args.readings)))
    return job.run(stream_files(spark, args.inbox, args.files_per_batch), args.every)


def _stream_lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the weather lookup current from arriving readings."""
    readings = stream_parquet(
        spark, args.readings, WEATHER_SCHEMA, args.files_per_batch
    )
    return upkeep.WeatherLookupStream(spark, args.output).run(readings, args.every)


def _stream_statistics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the scaler statistics current from arriving readings."""
    readings = stream_parquet(
        spark, args.readings, WEATHER_SCHEMA, args.files_per_batch
    )
    return upkeep.ScalerStatsStream(spark, args.output).run(readings, args.every)


def _stream_records(spark: SparkSession, args: Namespace) -> DataFrame:
    """Grow the record table from arriving rides and fixed readings."""
    job = upkeep.RecordStream(
        spark, args.output, records.WeatherLookup.of(spark.read.parquet(args.readings))
    )
    return job.run(
        stream_parquet(spark, args.rides, RIDE_SCHEMA, args.files_per_batch), args.every
    )


def _stream_join(spark: SparkSession, args: Namespace) -> DataFrame:
    """Join arriving rides with arriving readings on place and dated hour."""
    rides = stream_parquet(spark, args.rides, RIDE_SCHEMA, args.files_per_batch)
    readings = stream_parquet(
        spark, args.readings, WEATHER_SCHEMA, args.files_per_batch
    )
    job = upkeep.RideWeatherStream(spark, args.output)
    return job.run(job.both(rides, readings), args.every)


def _stream_answers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer arriving trip requests from a saved model."""
    job = serving.RequestScoringJob(
        spark, args.output, scoring.FareModel.load(spark, args.model)
    )
    return job.run(
        stream_parquet(spark, args.requests, REQUEST_SCHEMA, args.files_per_batch),
        args.every,
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on a folder of tables."""
    result = discover_reports()[args.name](spark, args.tables)
    if not args.save:
        return result
    result.write.parquet(args.save)
    return spark.read.parquet(args.save)


_PATH_ARG_HELP = {
    "input": "folder of CSV files, or of subfolders, with 'rides' or 'weather' in their names",
    "inbox": "folder in which CSV files arrive",
    "output": "folder for what the job writes; give the same one to resume",
    "rides": "Parquet path of rides",
    "readings": "Parquet path of weather readings",
    "requests": "Parquet path of trip requests",
    "model": "model folder",
    "tables": "folder of tables, each stored as <name>.parquet",
}


def _feature_value(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals or name not in records.FEATURES:
        raise ArgumentTypeError(
            f"expected FEATURE=VALUE with one of {', '.join(records.FEATURES)}"
        )
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tabknn", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the reports.").set_defaults(run=None)

    def command(run: Command, *paths: str) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for path in paths:
            added.add_argument(path, help=_PATH_ARG_HELP[path])
        added.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        added.set_defaults(run=run)
        return added

    defaults = EvaluationSettings()
    evaluate = command(_evaluate, "input", "output")
    evaluate.add_argument(
        "--subset-share",
        type=float,
        default=defaults.subset_share,
        help="share of records to use",
    )
    evaluate.add_argument(
        "--train-share",
        type=float,
        default=defaults.train_share,
        help="share of those to train on",
    )
    evaluate.add_argument(
        "--seed",
        type=int,
        default=defaults.seed,
        help="decides which records are held out",
    )
    evaluate.add_argument(
        "--k", type=int, nargs="+", default=defaults.ks, help="numbers of neighbors"
    )
    evaluate.add_argument(
        "--preview-rows",
        type=int,
        default=defaults.preview_rows,
        help="rows shown of each stage",
    )
    for timed in (evaluate, command(_prepare, "input", "output")):
        timed.add_argument(
            "--legacy-clock",
            dest="clock",
            action="store_const",
            const=records.LEGACY_RIDE_CLOCK,
            default=records.RIDE_CLOCK,
            help="read ride times as seconds and join on whole hours",
        )
    command(_load, "input", "output")
    command(_check, "input", "output")

    classify = command(_classify, "rides", "readings")
    fit = command(_fit, "rides", "readings", "model")
    classify.add_argument(
        "trip", type=_feature_value, nargs="+", metavar="FEATURE=VALUE"
    )
    fit.add_argument(
        "--scaling",
        choices=["zscore", "range"],
        help="how to scale the numeric features",
    )
    for searching in (
        classify,
        fit,
        command(_score, "requests", "rides", "readings", "output"),
    ):
        searching.add_argument(
            "--k", type=int, default=scoring.SCORING_K, help="number of neighbors"
        )
    command(_serve, "model", "requests", "output")
    command(_repair_weather, "readings", "output")

    for streaming in (
        command(_append_rides, "inbox", "output"),
        command(_merge_rides, "rides", "inbox", "output"),
        command(_merge_weather, "readings", "inbox", "output"),
        command(_stream_lookup, "readings", "output"),
        command(_stream_statistics, "readings", "output"),
        command(_stream_records, "rides", "readings", "output"),
        command(_stream_join, "rides", "readings", "output"),
        command(_stream_answers, "model", "requests", "output"),
    ):
        streaming.add_argument(
            "--files-per-batch", type=int, default=1000, help="most files in one load"
        )
        streaming.add_argument(
            "--every", help="keep running at an interval such as '1 minute'"
        )

    report = command(_report)
    report.add_argument(
        "name",
        choices=discover_reports(),
        metavar="name",
        help="one of those that 'list' prints",
    )
    report.add_argument("tables", help=_PATH_ARG_HELP["tables"])
    report.add_argument("--save", help="a new Parquet path for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, report in discover_reports().items():
            print(f"{name}: {inspect.getdoc(report).splitlines()[0]}")
        return
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    logging.getLogger("tabknn").setLevel(logging.INFO)
    result = args.run(create_session_builder().getOrCreate(), args)
    if args.show:
        result.show(args.show, truncate=40)
