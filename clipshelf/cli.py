"""Command-line interface: ``clipshelf <command> INPUTS [--store STORE] [options]``.

Each job, stream, model and report is exposed as a subcommand, with its keyword-only arguments as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame

from clipshelf import jobs, models, streaming
from clipshelf.plans import reports
from clipshelf.session import build_session
from clipshelf.settings import Settings


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the job, stream, model and report functions by name. Each takes a session and an input folder."""
    entry_points = {
        name: getattr(package, name)
        for package in (jobs, streaming, models)
        for name in package.__all__
    }
    for name, report in inspect.getmembers(reports, inspect.isfunction):
        if report.__module__ == reports.__name__ and not name.startswith("_"):
            entry_points[name] = report
    return entry_points


def _settings_file(path: str) -> Settings:
    try:
        return Settings.from_toml(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_options(
    subparser: argparse.ArgumentParser, entry_point: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(entry_point).parameters
    needs_store = (
        "store" in parameters and parameters["store"].default is inspect.Parameter.empty
    )
    subparser.add_argument("inputs", help="folder with the input tables")
    subparser.add_argument(
        "--store", required=needs_store, help="folder with the tables that jobs write"
    )
    subparser.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default it is previewed",
    )
    subparser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    if parameters.keys() & {"settings", "options"}:
        subparser.add_argument(
            "--settings",
            type=_settings_file,
            default=Settings(),
            help="TOML file with other rules",
        )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY and name != "settings":
            annotation = parameter.annotation
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=annotation if annotation in (int, float) else str,
                choices=(
                    get_args(annotation) if get_origin(annotation) is Literal else None
                ),
                required=is_required,
                default=parameter.default,
                help=None if is_required else "default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry point, using its docstring as the help text."""
    parser = argparse.ArgumentParser(
        prog="clipshelf", description="Catalogs, videos and posts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, entry_point in get_entry_points().items():
        description = inspect.getdoc(entry_point).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, entry_point)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then write or preview its result."""
    options = vars(build_parser().parse_args(argv))
    entry_point = get_entry_points()[options.pop("command")]
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clipshelf").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    result_df = entry_point(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
