"""Parse CLI arguments, start Spark and map the command's outcome to an exit code."""

import argparse
import logging
import os
from collections.abc import Sequence
from contextlib import nullcontext
from typing import NoReturn

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from daytally.cli import jobs, reports, tables
from daytally.cli.commands import Command
from daytally.errors import DaytallyError, InvalidArgumentError
from daytally.operators.staging import staging_scope
from daytally.session import build_session, read_settings
from daytally.tables.warehouse import Warehouse

log = logging.getLogger(__name__)

COMMANDS = [
    item
    for module in (jobs, tables, reports)
    for item in vars(module).values()
    if isinstance(item, Command)
]


class _Parser(argparse.ArgumentParser):
    """Argument parser that raises on usage errors so they exit with code 1, like other failures."""

    def error(self, message: str) -> NoReturn:
        raise InvalidArgumentError(f"{message} (see {self.prog} --help)")


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run a subcommand and return 0 on success or 1 on failure. A supplied session is used as is and left running."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daytally").setLevel(logging.INFO)
    try:
        options = _build_parser().parse_args(arguments)
        spark_conf = read_settings(os.environ.get("SPARK_CONF"), options.conf)
        with (
            nullcontext(spark)
            if spark
            else build_session(f"daytally {options.command.name}", spark_conf)
        ) as session:
            _run_command(Warehouse(session, options.warehouse, options.inputs), options)
    except (DaytallyError, AnalysisException) as exc:
        log.error("%s", exc)
        return 1
    except Exception:
        log.exception("The job failed")
        return 1
    return 0


@staging_scope()
def _run_command(warehouse: Warehouse, options: argparse.Namespace) -> None:
    result_df = options.command.run(warehouse, options)
    if result_df is None:
        return
    if options.save_as:
        warehouse.table(options.save_as).replace(result_df)
    elif options.append_to:
        warehouse.table(options.append_to).append(result_df)
    else:
        result_df.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(
        prog="daytally",
        description="Load, analyse and maintain date-partitioned tables.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text, allow_abbrev=False
        )
        subparser.set_defaults(command=command)
        for option in command.options:
            subparser.add_argument(*option.flags, **option.settings)
        if command.gives_rows:
            _add_result_options(subparser)
        _add_session_options(subparser)
    return parser


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("result").add_mutually_exclusive_group()
    group.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="print up to this many rows (default: 50)",
    )
    group.add_argument(
        "--save-as", metavar="TABLE", help="replace this table with all rows"
    )
    group.add_argument(
        "--append-to", metavar="TABLE", help="append all rows to this table"
    )


def _add_session_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("session")
    location = os.environ.get("WAREHOUSE_PATH")
    group.add_argument(
        "--warehouse",
        default=location,
        required=not location,
        help="folder of the tables (default: $WAREHOUSE_PATH)",
    )
    group.add_argument(
        "--inputs",
        default=os.environ.get("INPUTS_PATH"),
        help="folder of NAME.parquet inputs (default: $INPUTS_PATH)",
    )
    group.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting, on top of $SPARK_CONF",
    )
