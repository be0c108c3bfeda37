"""Command-line interface for running predefined queries and production jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from platetrace import schemas
from platetrace.intervals import SECOND, Interval, TimestampLike, to_utc
from platetrace.jobs.backfill import backfill
from platetrace.jobs.exports import CellStores
from platetrace.jobs.interval import ExportCallback, catch_up, process_interval
from platetrace.jobs.loading import extract_new_passages, extract_passages, load_devices
from platetrace.jobs.progress import Progress
from platetrace.jobs.retention import get_held_plates, purge
from platetrace.jobs.updates import Detector, seed_last_seen
from platetrace.operators.state import read_last_seen
from platetrace.plans import catalog
from platetrace.scale.scratch import scratch_scope
from platetrace.session import build_session
from platetrace.settings import DEFAULT_RULE, DetectionRule
from platetrace.sinks.stores import Stores, build_overview
from platetrace.sources.database import LOG_COLUMNS, PassageTable
from platetrace.sources.landing import Landing
from platetrace.streaming.companions import CompanionStream
from platetrace.streaming.flow import FlowStream, SlidingFlowStream
from platetrace.streaming.intake import PassageStream, ResendFilterStream
from platetrace.streaming.plates import (
    ClonedPlateStream,
    LastSeenStream,
    SuspectAlertStream,
)
from platetrace.streaming.trips import TripStream

_PLAIN_STREAMS = {
    "passages": PassageStream,
    "drop-resends": ResendFilterStream,
    "flow": FlowStream,
    "sliding-flow": SlidingFlowStream,
    "companions": CompanionStream,
    "last-seen": LastSeenStream,
    "trips": TripStream,
}
_DETECTION_STREAMS = {
    "cloned-plates": ClonedPlateStream,
    "suspect-alerts": SuspectAlertStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, then start Spark and run the command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("platetrace").setLevel(logging.INFO)
    with scratch_scope():
        args.command(build_session(), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        param.name: getattr(args, param.name) for param in _get_query_params(args.query)
    }
    result = args.query(spark, args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    source = PassageTable(
        args.url, args.table, args.columns, args.properties, args.connections
    )
    landing = Landing(spark, args.landing)
    if args.end is None:
        extract_new_passages(source, landing, args.begin)
    else:
        extract_passages(source, Interval.of(args.begin, args.end), landing)


def _interval(spark: SparkSession, args: argparse.Namespace) -> None:
    interval = Interval.of(args.begin, args.end)
    landing = Landing(spark, args.landing)
    if interval.end > (landing.complete_until() or interval.begin):
        raise SystemExit(
            f"not all passages up to {interval.end} have been extracted yet"
        )
    passages = landing.read(after=_get_watermark(spark, args))
    stores = _stores(spark, args)
    detector = _load_detector(spark, args)
    print(
        process_interval(
            stores, passages, interval, detector, _build_export(stores, args)
        )
    )


def _run_catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    landing = Landing(spark, args.landing)
    if until := landing.complete_until():
        passages = landing.read(after=_get_watermark(spark, args))
        stores = _stores(spark, args)
        length = args.seconds * SECOND
        catch_up(
            stores,
            passages,
            _load_detector(spark, args),
            length,
            until,
            _build_export(stores, args),
        )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    missed_intervals = [Interval.of(*bounds) for bounds in args.missed]
    landing = Landing(spark, args.landing)
    for interval in missed_intervals:
        if not any(
            c.begin <= interval.begin and interval.end <= c.end
            for c in landing.covered()
        ):
            raise SystemExit(
                f"not all passages of {interval.label} have been extracted yet"
            )
    changes = backfill(
        _stores(spark, args),
        landing.read(),
        missed_intervals,
        _load_detector(spark, args),
    )
    build_overview(changes, "outcome").groupBy("store", "outcome").count().show()


def _run_lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    Stores(spark, args.stores).whereabouts(args.plate).show(truncate=False)


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    stores = Stores(spark, args.stores)
    for folder in stores.superseded() + CellStores(stores).superseded():
        print(folder)


def _run_purge(spark: SparkSession, args: argparse.Namespace) -> None:
    reviews = spark.read.schema(schemas.PLATE_REVIEWS).parquet(args.reviews)
    for folder in purge(
        Stores(spark, args.stores), args.cutoff, get_held_plates(reviews)
    ):
        print(folder)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    folder = _stores(spark, args).folder
    if args.name in _PLAIN_STREAMS:
        job = _PLAIN_STREAMS[args.name](spark, folder)
    else:
        job = _DETECTION_STREAMS[args.name](
            spark, folder, _make_detector_loader(spark, args)
        )
    passages = Landing(spark, args.landing).read_stream()
    if args.every is None:
        job.drain(passages)
    else:
        job.start(passages, args.every)
        spark.streams.awaitAnyTermination()


def _run_load_devices(spark: SparkSession, args: argparse.Namespace) -> None:
    load_devices(spark, args.locations, args.names, args.save)


def _stores(spark: SparkSession, args: argparse.Namespace) -> Stores:
    stores = Stores(spark, args.stores)
    if args.state:
        seed_last_seen(
            stores, read_last_seen(spark.read.schema(schemas.CELLS).parquet(args.state))
        )
    return stores


def _build_export(stores: Stores, args: argparse.Namespace) -> ExportCallback | None:
    if not args.cells:
        return None
    cell_stores = CellStores(stores)
    if args.state:
        cell_stores.state.seed(
            stores.spark.read.schema(schemas.CELLS).parquet(args.state)
        )
    return cell_stores.export


def _get_watermark(spark: SparkSession, args: argparse.Namespace) -> datetime | None:
    completed = Progress(Stores(spark, args.stores)).finished()
    return completed.end if completed else None


def _load_detector(spark: SparkSession, args: argparse.Namespace) -> Detector:
    return _make_detector_loader(spark, args)()


def _make_detector_loader(
    spark: SparkSession, args: argparse.Namespace
) -> Callable[[], Detector]:
    if not (args.locations and args.names):
        raise SystemExit("detection needs --locations and --names")
    rule = DetectionRule(args.max_speed_mps, args.min_distance_km)
    return partial(Detector.from_files, spark, args.locations, args.names, rule)


def _read_connection_properties(path: str) -> dict[str, str]:
    """Read JDBC connection properties from a file to keep passwords off the command line."""
    lines = Path(path).read_text(encoding="utf-8").splitlines()
    return dict(
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="platetrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, func: Callable[..., None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=func)
        return subparser

    _add_query_subparsers(
        add_command("query", _run_query, "run a ready-made query on a folder of tables")
    )

    extract_cmd = add_command(
        "extract", _run_extract, "land passages from a database as files"
    )
    extract_cmd.add_argument("--url", required=True, help="JDBC URL")
    extract_cmd.add_argument("--table", required=True)
    extract_cmd.add_argument(
        "--columns", nargs=len(LOG_COLUMNS), default=LOG_COLUMNS, metavar=LOG_COLUMNS
    )
    extract_cmd.add_argument(
        "--properties",
        type=_read_connection_properties,
        default={},
        help="file of key=value lines, such as user",
    )
    extract_cmd.add_argument(
        "--connections", type=int, default=PassageTable.connections
    )
    extract_cmd.add_argument(
        "--landing", required=True, help="folder to land the passages in"
    )
    extract_cmd.add_argument(
        "--begin", type=to_utc, help="needed with --end, and for the first run"
    )
    extract_cmd.add_argument(
        "--end", type=to_utc, help="default: go on up to the last complete minute"
    )

    interval_cmd = _add_job_options(
        add_command("interval", _interval, "process one insert-time interval")
    )
    interval_cmd.add_argument("begin", type=to_utc)
    interval_cmd.add_argument("end", type=to_utc)

    catch_up_cmd = _add_job_options(
        add_command("catch-up", _run_catch_up, "process all unfinished intervals")
    )
    catch_up_cmd.add_argument(
        "--seconds", type=int, default=60, help="length of an interval"
    )
    for cmd in (interval_cmd, catch_up_cmd):
        cmd.add_argument(
            "--cells", action="store_true", help="keep key/value cells current too"
        )

    backfill_cmd = _add_job_options(
        add_command("backfill", _run_backfill, "add intervals that runs missed")
    )
    backfill_cmd.add_argument(
        "--missed",
        nargs=2,
        type=to_utc,
        action="append",
        required=True,
        metavar=("BEGIN", "END"),
    )

    lookup_cmd = add_command(
        "lookup", _run_lookup, "tell where and when a plate was last seen"
    )
    lookup_cmd.add_argument("plate")
    superseded_cmd = add_command(
        "superseded",
        _list_superseded,
        "list the folders that the stores no longer need",
    )
    purge_cmd = add_command(
        "purge", _run_purge, "erase old plate records and list the folders to delete"
    )
    purge_cmd.add_argument("cutoff", type=to_utc)
    purge_cmd.add_argument(
        "--reviews", required=True, help="Parquet table of officers' verdicts"
    )
    for cmd in (lookup_cmd, superseded_cmd, purge_cmd):
        cmd.add_argument("--stores", required=True, help="folder of the result tables")

    stream_cmd = _add_job_options(
        add_command("stream", _run_stream, "run a streaming job")
    )
    stream_cmd.add_argument("name", choices=[*_PLAIN_STREAMS, *_DETECTION_STREAMS])
    stream_cmd.add_argument(
        "--every", help="such as '1 minute'; default: stop when nothing is left"
    )

    devices_cmd = add_command(
        "devices", _run_load_devices, "load the two device files into one table"
    )
    for option in ("--locations", "--names", "--save"):
        devices_cmd.add_argument(option, required=True)
    return parser


def _add_query_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in catalog.queries().items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
        for param in _get_query_params(query):
            arg_type = {
                int: int,
                TimestampLike: to_utc,
                TimestampLike | None: to_utc,
            }.get(param.annotation, str)
            flag = "--" + param.name.replace("_", "-")
            subparser.add_argument(
                flag, type=arg_type, default=param.default, help="default: %(default)s"
            )


def _get_query_params(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the leading session and data directory."""
    return list(inspect.signature(query).parameters.values())[2:]


def _add_job_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("--landing", required=True, help="folder that extract fills")
    parser.add_argument("--stores", required=True, help="folder of the result tables")
    parser.add_argument(
        "--locations", help="tab-separated file of id, longitude and latitude"
    )
    parser.add_argument("--names", help="tab-separated file of id and display name")
    parser.add_argument(
        "--state", help="Parquet cells to start an unused plate state from"
    )
    parser.add_argument(
        "--max-speed-mps", type=float, default=DEFAULT_RULE.max_speed_mps
    )
    parser.add_argument(
        "--min-distance-km", type=float, default=DEFAULT_RULE.min_distance_km
    )
    return parser
