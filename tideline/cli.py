"""Command-line interface: `python -m tideline JOB --input DIR --output DIR`."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tideline.models import formats, polls
from tideline.operators.sync import has_failed
from tideline.plans import (
    branches,
    catalogs,
    contents,
    history,
    maintenance,
    reads,
    releases,
    sync,
    writes,
)
from tideline.session import build_session
from tideline.sources.output import OutputFolder, WriteConflict
from tideline.sources.staging import staging_scope
from tideline.streaming import portals, store
from tideline.streaming.inbox import Inbox

# Exit codes. Python already uses 1 for unhandled exceptions and 2 for invalid arguments.
EXIT_DATASETS_FAILED = 3
EXIT_WRITE_CONFLICT = 4

_JOB_MODULES = (
    sync,
    catalogs,
    releases,
    reads,
    contents,
    writes,
    branches,
    history,
    maintenance,
    store,
    portals,
    polls,
    formats,
)
_JOB_PARAMETERS = ["spark", "data_dir", "out_dir"]
_SYNC_JOBS = (
    sync.sync_datasets,
    sync.sync_backfill,
    sync.sync_live_sources,
    sync.sync_recorded_answers,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:3] == _JOB_PARAMETERS
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tideline",
        description="Dataset synchronisation and versioned file tables on Apache Spark.",
        epilog=f"Exit status: {EXIT_DATASETS_FAILED} if a sync had failures, {EXIT_WRITE_CONFLICT} on a write conflict.",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input",
            dest="data_dir",
            required=True,
            help="folder of input tables; never changed",
        )
        subparser.add_argument(
            "--output",
            dest="out_dir",
            required=True,
            help="folder for all that jobs save",
        )
        for parameter in list(inspect.signature(job).parameters.values())[
            len(_JOB_PARAMETERS) :
        ]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.name == "inbox":
        parser.add_argument(
            flag, help="folder in which files arrive; without it the input is replayed"
        )
        parser.add_argument(
            "--interval",
            help='keep looking into the inbox this often, such as "1 minute"',
        )
    elif default is False:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag, type=str if default is None else type(default), default=default
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, save its report as the table `<job>_report`, and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    interval = options.pop("interval", None)
    if options.get("inbox"):
        options["inbox"] = Inbox(options["inbox"], interval)

    spark = build_session()
    table_name = f"{job.__name__}_report"
    with staging_scope(spark):
        try:
            report_df = job(spark, **options)
        except WriteConflict as conflict:
            print(f"{conflict}; run the job again", file=sys.stderr)
            return EXIT_WRITE_CONFLICT
        output = OutputFolder(spark, options["out_dir"])
        report_df = output.save(table_name, report_df)

    print(f"{report_df.count()} rows in {output.paths(table_name)[-1]}")
    if job in _SYNC_JOBS and (failed_count := report_df.where(has_failed()).count()):
        print(
            f"{failed_count} failed; see {output.paths('sync_errors')[-1]}",
            file=sys.stderr,
        )
        return EXIT_DATASETS_FAILED
    return 0
