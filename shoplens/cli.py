"""CLI with one subcommand per job and report, whose arguments come from the function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shoplens.catalog import (
    DataFrameFunction,
    get_available_jobs,
    get_available_reports,
)
from shoplens.plans.ingest import csv_control_totals, import_flat_export
from shoplens.plans.layers import validate_layer
from shoplens.plans.publishing import load_report
from shoplens.plans.warehouse import scorecard_from_marts
from shoplens.session import build_session
from shoplens.sources import filesystem
from shoplens.sources.files import MissingTableError, store_table, write_csv

EXIT_CHECKS_FAILED = 1
EXIT_BAD_INPUT = 2

# Commands whose input is not a raw layer.
OTHER_COMMANDS = (
    import_flat_export,
    csv_control_totals,
    validate_layer,
    scorecard_from_marts,
    load_report,
)


def main(
    argv: Sequence[str] | None = None, functions: Sequence[DataFrameFunction] = ()
) -> int:
    """Run a command and return its exit code. ``functions`` overrides the built-in commands."""
    args = vars(build_parser(functions).parse_args(argv))
    command, output_path, num_rows = (
        args.pop(name) for name in ("command", "save_to", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shoplens").setLevel(logging.INFO)
    spark = build_session()
    try:
        if output_path and filesystem.exists(spark, output_path):
            raise ValueError(f"{output_path} already exists")
        result_df = command(spark, **args)
    except (MissingTableError, ValueError) as error:
        print(f"shoplens: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT
    _output_result(result_df, output_path, num_rows)
    if command is validate_layer and not result_df.where("NOT passed").isEmpty():
        return EXIT_CHECKS_FAILED
    return 0


def build_parser(
    functions: Sequence[DataFrameFunction] = (),
) -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="shoplens", description="Shop analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    registry = get_available_jobs() | get_available_reports()
    for function in functions or (*OTHER_COMMANDS, *registry.values()):
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            function.__name__, help=summary, description=description
        )
        _add_arguments(subparser, function)
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, function: DataFrameFunction
) -> None:
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        default = parameter.default
        option = "--" + parameter.name.replace("_", "-")
        if default is parameter.empty:
            parser.add_argument(parameter.name)
        elif default is None:
            parser.add_argument(option)
        elif isinstance(default, bool):
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, tuple):
            parser.add_argument(
                option, nargs="+", default=default, help="default: %(default)s"
            )
        else:
            arg_type = (
                date.fromisoformat if isinstance(default, date) else type(default)
            )
            parser.add_argument(
                option, type=arg_type, default=default, help="default: %(default)s"
            )
    parser.add_argument(
        "--save-to", type=_table_file, help="a new .csv or .parquet path"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to print if it is not saved"
    )
    parser.set_defaults(command=function)


def _table_file(path: str) -> str:
    if not path.endswith((".csv", ".parquet")):
        raise argparse.ArgumentTypeError("the path must end in .csv or .parquet")
    return path


def _output_result(df: DataFrame, output_path: str | None, num_rows: int) -> None:
    if output_path is None:
        df.orderBy(*df.columns[:2]).show(num_rows, truncate=80)
    elif output_path.endswith(".csv"):
        write_csv(df, output_path)
    else:
        store_table(df, output_path)
