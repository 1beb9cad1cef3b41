"""Command-line interface: ``python -m moundwork <job> <folder> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from moundwork.catalog import JOBS
from moundwork.season import DEFAULT_SEASON, Season
from moundwork.session import build_session
from moundwork.storage.workspace import temporary_steps
from moundwork.streaming.arrivals import StreamSource


def _parse_cutoff(text: str) -> datetime | None:
    return None if text == "now" else datetime.fromisoformat(text)


# Options exposed only for jobs that have a parameter of the same name.
_OPTIONS = {
    "out_dir": {
        "help": "where the job keeps its files (default: a new working folder)"
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "the first day to score instead of train on",
    },
    "years": {
        "type": int,
        "nargs": "+",
        "help": "the seasons to rewrite (default: all)",
    },
    "cutoffs": {
        "type": _parse_cutoff,
        "nargs": "+",
        "help": "where each load ends: a time, or 'now'",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save or show the resulting DataFrame."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        options = job_options(args)
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("moundwork").setLevel(logging.INFO)

    spark = build_session()
    with temporary_steps(spark):
        result = JOBS[args.job](spark, args.folder, **options)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.show, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="moundwork", description="Opening-pitch analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        help_text = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=help_text, description=description)
        _add_arguments(subparser, list(inspect.signature(job).parameters))
    return parser


def job_options(args: argparse.Namespace) -> dict[str, object]:
    """Build the job's keyword arguments from the parsed command-line arguments."""
    arg_values = vars(args)
    options = {
        name: arg_values[name] for name in _OPTIONS if arg_values.get(name) is not None
    }
    if "start" in arg_values:
        options["season"] = Season(args.start, args.end, args.game_type)
    if "landing_dir" in arg_values:
        options["arrivals"] = StreamSource(args.landing_dir, args.interval)
    return options


def _add_arguments(parser: argparse.ArgumentParser, parameters: Sequence[str]) -> None:
    parser.add_argument("folder", metavar=parameters[1], help="the folder to read")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows to print if it is not saved"
    )
    for name, settings in _OPTIONS.items():
        if name in parameters:
            parser.add_argument("--" + name.replace("_", "-"), **settings)
    if "season" in parameters:
        season_group = parser.add_argument_group("season", "both dates are included")
        season_group.add_argument(
            "--start", type=date.fromisoformat, default=DEFAULT_SEASON.start
        )
        season_group.add_argument(
            "--end", type=date.fromisoformat, default=DEFAULT_SEASON.end
        )
        season_group.add_argument("--game-type", default=DEFAULT_SEASON.game_type)
    if "arrivals" in parameters:
        parser.add_argument(
            "--landing-dir", help="where files arrive (default: the input table)"
        )
        parser.add_argument(
            "--interval", help="keep polling this often, such as '5 minutes'"
        )
