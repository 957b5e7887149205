"""Assign people to capacity-limited groups based on their ranked preferences."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rankseat.allocation.engine import AllocationMode
from rankseat.jobs.catalog import JOBS
from rankseat.jobs.files import FileSettings, allocate_from_files, load_course_files
from rankseat.jobs.inputs import InputTables
from rankseat.operators.integrity import KeyViolationError
from rankseat.session import build_session
from rankseat.sources.store import Store
from rankseat.sources.text_files import Layout
from rankseat.streaming.alerts import raise_overfull_alerts
from rankseat.streaming.feeds import read_feed, read_line_feed
from rankseat.streaming.first_come import seat_first_come
from rankseat.streaming.occupancy import track_occupancy
from rankseat.streaming.person_files import ingest_person_files
from rankseat.streaming.reallocation import reallocate_courses
from rankseat.streaming.signups import track_preferences, track_signup_rates

EXIT_BAD_INPUT = 1
EXIT_COURSES_REJECTED = 3

_FEED_STREAMS = {"preferences": track_preferences, "signup-rates": track_signup_rates}
_GROUP_STREAMS = {
    "alerts": raise_overfull_alerts,
    "first-come": seat_first_come,
    "reallocation": reallocate_courses,
}
_STREAMS_NEEDING_TABLES = ["occupancy", *_GROUP_STREAMS]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _parser()
    args = parser.parse_args(argv)
    if (
        args.command is _cmd_stream
        and args.name in _STREAMS_NEEDING_TABLES
        and not args.data
    ):
        parser.error(f"stream {args.name} needs --data")
    try:
        return args.command(args)
    except (FileNotFoundError, KeyViolationError) as error:
        input_error = error
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        input_error = error
    print(f"rankseat: {input_error}", file=sys.stderr)
    return EXIT_BAD_INPUT


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rankseat", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    defaults = FileSettings()

    def add_command(
        name: str, func: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(command=func)
        return subparser

    allocate = add_command("allocate", _cmd_allocate)
    load = add_command("load", _cmd_load)
    add_command("jobs", _cmd_list_jobs)
    add_command("superseded", _cmd_list_superseded).add_argument(
        "store", help="folder of the store"
    )
    run = add_command("run", _cmd_run)
    stream = add_command("stream", _cmd_stream)

    for subparser in (allocate, load, stream):
        subparser.add_argument(
            "--input", required=True, help="folder of the files to read"
        )
        subparser.add_argument(
            "--layout", type=Layout, choices=Layout, default=defaults.layout
        )
    for subparser in (allocate, load, run, stream):
        subparser.add_argument(
            "--output", required=True, help="folder of the store to write to"
        )
    for subparser in (allocate, load):
        subparser.add_argument(
            "--persons", default=defaults.persons_path, help="path within --input"
        )
        subparser.add_argument(
            "--groups", default=defaults.groups_path, help="path within --input"
        )
    for subparser in (allocate, run, stream):
        subparser.add_argument(
            "--data", required=subparser is run, help="folder of the input tables"
        )

    allocate.add_argument("--capacity", type=_positive_int, default=defaults.capacity)
    allocate.add_argument(
        "--show-rank", action="store_true", help="put ranks in the reports"
    )
    allocate.add_argument(
        "--mode", type=AllocationMode, choices=AllocationMode, default=defaults.mode
    )
    run.add_argument("name", choices=JOBS, metavar="job", help="see the command 'jobs'")
    stream.add_argument(
        "name", choices=["person-files", *_FEED_STREAMS, *_STREAMS_NEEDING_TABLES]
    )
    stream.add_argument(
        "--every", help="keep running, such as '1 minute'; else catch up and stop"
    )
    return parser


def _positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a positive whole number")
    return int(text)


def _cmd_allocate(args: argparse.Namespace) -> int:
    """Read person and group files, run the allocation and write the reports."""
    spark = build_session()
    settings = FileSettings(
        args.layout, args.persons, args.groups, args.capacity, args.show_rank, args.mode
    )
    courses = InputTables(spark, args.data).courses if args.data else None
    allocate_from_files(spark, args.input, args.output, settings, courses)
    store = Store(spark, args.output)
    print(*store.snapshot().paths("reports"))
    return _rejection_exit_code(store.read("rejected_courses"))


def _cmd_load(args: argparse.Namespace) -> int:
    """Load person and group files into tables."""
    spark = build_session()
    settings = FileSettings(args.layout, args.persons, args.groups)
    summary = load_course_files(spark, args.input, args.output, settings)
    summary.orderBy("loaded", "course_id").show()
    return _rejection_exit_code(summary.filter("NOT loaded"))


def _rejection_exit_code(rejected: DataFrame) -> int:
    if rejected.isEmpty():
        return 0
    print(
        "rankseat: some courses were rejected; see the table quarantine",
        file=sys.stderr,
    )
    return EXIT_COURSES_REJECTED


def _cmd_list_jobs(_: argparse.Namespace) -> int:
    """List the available batch jobs."""
    lines = (
        f"{name:30}{inspect.getdoc(job).splitlines()[0]}\n"
        for name, job in JOBS.items()
    )
    sys.stdout.write("".join(lines))
    return 0


def _cmd_list_superseded(args: argparse.Namespace) -> int:
    """List the store directories referenced only by earlier versions."""
    paths = Store(build_session(), args.store).superseded()
    sys.stdout.write("".join(f"{path}\n" for path in paths))
    return 0


def _cmd_run(args: argparse.Namespace) -> int:
    """Run a batch job and write its result to a table named after the job."""
    spark, job = build_session(), JOBS[args.name]
    writes_tables = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, args.data, args.output) if writes_tables else job(spark, args.data)
    )
    store = Store(spark, args.output)
    store.write(args.name, result)
    print(*store.snapshot().paths(args.name))
    return 0


def _cmd_stream(args: argparse.Namespace) -> int:
    """Incrementally update stored tables from new files, resuming from the last checkpoint."""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    _build_stream_writer(build_session(), args).trigger(
        **trigger
    ).start().awaitTermination()
    return 0


def _build_stream_writer(
    spark: SparkSession, args: argparse.Namespace
) -> DataStreamWriter:
    store = Store(spark, args.output)
    inputs = InputTables(spark, args.data)
    if args.name == "person-files":
        return ingest_person_files(
            read_line_feed(spark, args.input, args.layout), store
        )
    if args.name == "occupancy":
        orders = read_feed(spark, "move_orders", args.input)
        return track_occupancy(orders, store, inputs.placements, inputs.groups)
    events = read_feed(spark, "signup_events", args.input)
    if args.name in _GROUP_STREAMS:
        return _GROUP_STREAMS[args.name](events, store, inputs.groups)
    return _FEED_STREAMS[args.name](events, store)
