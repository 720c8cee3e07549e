"""Helpers for declaring subcommands, and shared CLI options."""

from argparse import Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from daytally.functions.dates import pad_date, parse_date
from daytally.tables.warehouse import Warehouse


class Option:
    """The arguments of one `add_argument` call."""

    def __init__(self, *flags: str, **settings):
        self.flags = flags
        self.settings = settings


class Command(NamedTuple):
    """A CLI subcommand. If `gives_rows` is set, it returns a DataFrame to print or save."""

    name: str
    options: tuple[Option, ...]
    run: Callable[[Warehouse, Namespace], DataFrame | None]
    gives_rows: bool


def command(
    *options: Option, gives_rows: bool = False
) -> Callable[[Callable], Command]:
    """Turn a function into a subcommand of the same name, using its docstring as the help text."""
    return lambda func: Command(
        func.__name__.replace("_", "-"), options, func, gives_rows
    )


def input_option(flag: str, default: str) -> Option:
    """Build an option that names a table or input to read."""
    return Option(
        flag,
        default=default,
        metavar="NAME",
        help="table or input to read (default: %(default)s)",
    )


def day(flag: str, help_text: str) -> Option:
    """Build a required date option that is validated and zero-padded before Spark starts."""
    return Option(flag, required=True, type=pad_date, metavar="DATE", help=help_text)


def assignment(text: str) -> tuple[str, str]:
    """Parse a NAME=VALUE argument."""
    name, value = text.split("=", 1)
    return name, value


def assignments(flag: str, help_text: str) -> Option:
    """Build a repeatable NAME=VALUE option."""
    return Option(
        flag,
        action="append",
        default=[],
        type=assignment,
        metavar="NAME=VALUE",
        help=help_text,
    )


def _date_as_typed(text: str) -> str:
    parse_date(text)
    return text


TABLE = Option("--table", required=True, help="name of the table")
DATA_TABLE = Option(
    "--table",
    default="product_values",
    help="name of the data table (default: %(default)s)",
)
FEED = input_option("--source", "product_feed")
PRODUCTS = input_option("--products", "product_names")
REQUESTS = input_option("--requests", "run_requests")
DATE = Option("--date", required=True, type=_date_as_typed, help="year-month-day")
FIRST = day("--first", "first date of the range")
LAST = day("--last", "last date of the range")
DATES = Option(
    "--dates", nargs="+", type=_date_as_typed, metavar="DATE", help="only these dates"
)
KEEP_DAYS = Option(
    "--keep-days",
    action="store_true",
    help="replace only this date instead of the whole table",
)
