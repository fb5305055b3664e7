"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from tillhouse.registry import Job, get_all_jobs
from tillhouse.session import build_session

# argparse options for the job parameters that follow the Spark session and the location.
_OPTIONS = {
    "target": {
        "help": "folder that keeps the tables (default: a scratch folder, removed on exit)"
    },
    "inbox": {"help": "folder in which the export files arrive"},
    "exported_at": {
        "type": datetime.fromisoformat,
        "help": "time of the export; UTC without an offset",
    },
    "resume": {
        "action": "store_true",
        "help": "keep tables that were built from the same input",
    },
    "generic_skus": {
        "nargs": "*",
        "metavar": "WORD",
        "help": "SKUs that do not identify a product",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and print or save its result."""
    jobs = get_all_jobs()
    args = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    options = {name: args[name] for name in _OPTIONS if name in args}
    spark = build_session(args["master"])
    result_df = jobs[args["job"]](spark, args["location"], **options)
    if args["output"]:
        result_df.write.parquet(args["output"])
    else:
        result_df.show(args["show"], truncate=60)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail order warehouse on Spark."
    )
    subparsers = parser.add_subparsers(
        dest="job", required=True, metavar="JOB", title="jobs"
    )
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "location", help="folder of raw tables, or a built warehouse to read"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output", help="new Parquet folder for the whole result"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        for parameter in list(inspect.signature(job).parameters)[2:]:
            flag = "--" + parameter.replace("_", "-")
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **_OPTIONS[parameter]
            )
    return parser
