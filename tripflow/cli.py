"""Load taxi trips, weather and zones into a warehouse, report on them and predict demand."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.file_names import DEFAULT_YEAR, year_glob
from tripflow.model.predictor import DemandPredictor
from tripflow.model.settings import DEFAULT_SETTINGS, ModelSettings
from tripflow.operators.star import dim_location
from tripflow.operators.weather import hourly_weather
from tripflow.plans import loading, modelling, quality, reports, stored, upkeep
from tripflow.plans.end_to_end import Inputs, output_sizes, run_stages
from tripflow.plans.warehouse import Warehouse
from tripflow.session import build_session
from tripflow.sources import weather as weather_source
from tripflow.sources import zones as zone_source
from tripflow.sources.requests import stream_request_files
from tripflow.sources.trips import stream_trip_files
from tripflow.storage.parquet import read_stage
from tripflow.streaming import predictions, trips, weather
from tripflow.streaming.sinks import StreamTarget, await_queries

# Maps each stream type to the lookup option it requires in addition to --landing, if any.
_STREAMS = {
    "ingest": None,
    "enrich": "weather",
    "demand": None,
    "boroughs": "zones",
    "weather": None,
    "predict": None,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs by name. A job is a function in ``tripflow.plans`` with a ``data_dir`` parameter."""
    return {
        name: function
        for module in (loading, quality, reports, upkeep, stored, modelling)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:<30}{inspect.getdoc(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(args.master), args)
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripflow", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run", help="bring a warehouse up to date with landed files"
    )
    run_parser.set_defaults(action=_handle_run)
    run_parser.add_argument("--trips", help="folder of monthly Parquet files")
    run_parser.add_argument(
        "--reissued",
        help="folder of corrected monthly files, which replace their months for good",
    )
    run_parser.add_argument("--weather", help="folder of JSON weather answers")
    run_parser.add_argument("--zones", help="zone lookup CSV file")
    run_parser.add_argument("--out", required=True, help="warehouse folder")
    run_parser.add_argument("--database", help="catalog database for the star tables")
    run_parser.add_argument(
        "--stage", action="append", help="run only this stage; may be repeated"
    )
    run_parser.add_argument(
        "--year", type=int, default=DEFAULT_YEAR, help="year of the trip files to load"
    )
    run_parser.add_argument(
        "--trees", type=int, default=DEFAULT_SETTINGS.trees, help="size of the model"
    )

    subparsers.add_parser("jobs", help="list the ready-made jobs")
    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job on a folder of tables"
    )
    job_parser.set_defaults(action=_handle_job)
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    job_parser.add_argument(
        "--data", required=True, help="folder of input tables, or a warehouse"
    )
    job_parser.add_argument("--out", help="folder for what the job stores")
    job_parser.add_argument(
        "--model", help="model to load, or where to save the trained one"
    )
    job_parser.add_argument(
        "--save", help="new folder for the job's result, as Parquet"
    )

    predict_parser = subparsers.add_parser(
        "predict", help="score a Parquet table of feature rows"
    )
    predict_parser.set_defaults(action=_handle_predict)
    predict_parser.add_argument(
        "rows", help="Parquet table with the six features, or a date for the weekday"
    )
    predict_parser.add_argument("--model", help="saved model")
    predict_parser.add_argument(
        "--save", help="new folder for the scored rows, as Parquet"
    )

    stream_parser = subparsers.add_parser(
        "stream", help="keep a table current from a landing folder"
    )
    stream_parser.set_defaults(action=_handle_stream)
    stream_parser.add_argument("kind", choices=_STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which the stream's files land"
    )
    stream_parser.add_argument(
        "--out", required=True, help="folder for the table and the stream's progress"
    )
    stream_parser.add_argument(
        "--every", help='keep running, with a batch every "5 minutes", say'
    )
    stream_parser.add_argument(
        "--weather", help="enrich: folder of JSON weather answers"
    )
    stream_parser.add_argument("--zones", help="boroughs: zone lookup CSV file")
    stream_parser.add_argument("--model", help="predict: saved model")
    stream_parser.add_argument(
        "--year", type=int, default=DEFAULT_YEAR, help="ingest: year of the trip files"
    )
    return parser


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.out, args.database)
    inputs = Inputs.of_landed_files(
        warehouse, args.trips, args.weather, args.zones, args.reissued, args.year
    )
    run_stages(
        inputs, warehouse, args.stage, args.year, ModelSettings(trees=args.trees)
    )
    if args.stage is None:
        _output_result(output_sizes(warehouse))


def _handle_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job, options = discover_jobs()[args.name], {}
    for flag, parameter in (("out", "out_dir"), ("model", "model_path")):
        if value := getattr(args, flag):
            if parameter not in inspect.signature(job).parameters:
                raise SystemExit(f"{args.name} does not take --{flag}")
            options[parameter] = value
    _output_result(job(spark, args.data, **options), args.save)


def _handle_predict(spark: SparkSession, args: argparse.Namespace) -> None:
    predictor = DemandPredictor.load(spark, args.model)
    _output_result(
        predictor.predict(spark.read.parquet(args.rows), whole=True), args.save
    )


def _handle_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    lookup_option = _STREAMS[args.kind]
    if lookup_option and not getattr(args, lookup_option):
        raise SystemExit(f"The {args.kind} stream needs --{lookup_option}")
    target = StreamTarget(args.out, args.every)
    match args.kind:
        case "ingest":
            trip_stream = stream_trip_files(spark, args.landing, year_glob(args.year))
            await_queries(trips.ingest_new_files(trip_stream, target, args.year))
        case "enrich":
            payloads = weather_source.parse_payloads(
                weather_source.read_weather_files(spark, args.weather)
            )
            weather_lookup = hourly_weather(weather_source.readings(payloads))
            await_queries(
                trips.enrich_new_trips(
                    stream_trip_files(spark, args.landing), weather_lookup, target
                )
            )
        case "demand":
            await_queries(
                trips.maintain_hourly_demand(
                    stream_trip_files(spark, args.landing), target
                )
            )
        case "boroughs":
            records = zone_source.parse_zone_records(
                zone_source.read_zone_file(spark, args.zones)
            )
            locations = dim_location(zone_source.valid_zones(records))
            await_queries(
                trips.maintain_borough_totals(
                    stream_trip_files(spark, args.landing), locations, target
                )
            )
        case "weather":
            await_queries(
                weather.maintain_weather(
                    weather_source.stream_weather_files(spark, args.landing), target
                )
            )
        case "predict":
            predictor = DemandPredictor.load(spark, args.model)
            await_queries(
                predictions.start_prediction_stream(
                    stream_request_files(spark, args.landing), predictor, target
                )
            )


def _output_result(result: DataFrame, save_path: str | None = None) -> None:
    if save_path:
        result.write.parquet(save_path, mode="errorifexists")
        result = read_stage(result.sparkSession, save_path, result.schema)
    result.show(truncate=False)
