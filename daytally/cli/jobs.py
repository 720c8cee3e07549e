"""Subcommands for loading and analysing data."""

from argparse import REMAINDER, Namespace

from pyspark.sql import DataFrame

from daytally.cli.commands import (
    DATA_TABLE,
    DATE,
    FEED,
    FIRST,
    KEEP_DAYS,
    LAST,
    REQUESTS,
    TABLE,
    Option,
    assignment,
    assignments,
    command,
    input_option,
)
from daytally.errors import RunFailedError
from daytally.functions.dates import pad_date, parse_time, utc_now
from daytally.plans import analyze as analysis
from daytally.plans import backfill as backfills
from daytally.plans import daily, intake
from daytally.plans.arrivals import load_new_arrivals
from daytally.plans.extract import extract_date, extract_or_append, reload_dates
from daytally.plans.refresh import refresh_results
from daytally.plans.runs import read_attempts
from daytally.plans.user_code import insert_sql, run_job, run_sql
from daytally.sources.inputs import INPUT_SCHEMAS
from daytally.sources.line_formats import CSV, JSON_LINES
from daytally.streaming import jobs as streams
from daytally.streaming.running import run_one_batch, run_stream
from daytally.streaming.sources import read_parquet_stream
from daytally.tables.warehouse import Warehouse

_LINE_FORMATS = {"csv": CSV, "jsonl": JSON_LINES}
_STREAMS = {
    "load": (streams.load_records, INPUT_SCHEMAS["product_feed"]),
    "dates": (streams.follow_dates, INPUT_SCHEMAS["product_feed"]),
    "hours": (streams.follow_hours, INPUT_SCHEMAS["timed_records"]),
    "distinct": (streams.load_distinct, INPUT_SCHEMAS["timed_records"]),
    "merge": (streams.merge_changes, INPUT_SCHEMAS["record_changes"]),
}
_OUTPUT = Option(
    "--output", metavar="TABLE", help="the result table (default: <table>_analysis)"
)


def _parse_column_mapping(text: str) -> tuple[str, analysis.ColumnMapping]:
    source, columns = assignment(text)
    return source, analysis.ColumnMapping(*columns.split(","))


_STATEMENT = Option(
    "statement", help="a Spark SQL query, in which :NAME stands for a parameter"
)
_PARAMETERS = assignments("--param", "the text that a parameter stands for")


@command(
    DATE,
    DATA_TABLE,
    FEED,
    KEEP_DAYS,
    Option(
        "--append-fallback",
        action="store_true",
        help="append if the whole table cannot be replaced",
    ),
)
def extract(warehouse: Warehouse, options: Namespace) -> None:
    """Create or replace the data table with the source rows for one date."""
    source_df = warehouse.read(options.source)
    if options.keep_days:
        reload_dates(warehouse, source_df, options.table, [pad_date(options.date)])
    elif options.append_fallback:
        extract_or_append(warehouse, source_df, options.table, options.date)
    else:
        extract_date(warehouse, source_df, options.table, options.date)


@command(TABLE, DATE, _OUTPUT, KEEP_DAYS)
def analyze(warehouse: Warehouse, options: Namespace) -> None:
    """Compute and save the count, sum and mean for one date in a table."""
    date = pad_date(options.date) if options.keep_days else options.date
    analysis.analyze_date(
        warehouse, options.table, date, options.output, keep_days=options.keep_days
    )


@command(TABLE, _OUTPUT)
def analyze_table(warehouse: Warehouse, options: Namespace) -> None:
    """Compute and save the count, sum and mean for every date in a table or input."""
    analysis.analyze_all_dates(warehouse, options.table, options.output)


@command(DATA_TABLE)
def refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Incrementally update results for the dates that changed since the last refresh."""
    refresh_results(warehouse, options.table)


@command(
    Option(
        "mappings",
        nargs="+",
        type=_parse_column_mapping,
        metavar="SOURCE=ID,VALUE,TIMESTAMP",
    )
)
def analyze_sources(warehouse: Warehouse, options: Namespace) -> None:
    """Compute daily statistics for sources with different schemas, writing each to <source>_analysis."""
    analysis.analyze_sources(warehouse, dict(options.mappings))


@command(
    DATE,
    DATA_TABLE,
    FEED,
    KEEP_DAYS,
    Option("--run-id", help="name of the run; giving that of a stopped run resumes it"),
    Option(
        "--retries",
        type=int,
        default=1,
        help="further attempts per task, counted across restarts (default: 1)",
    ),
    Option(
        "--retry-delay",
        type=float,
        default=0,
        metavar="SECONDS",
        help="pause before a retry (default: none)",
    ),
)
def run(warehouse: Warehouse, options: Namespace) -> None:
    """Extract, compact and analyse one date."""
    run_kwargs = {
        name: getattr(options, name)
        for name in ("keep_days", "run_id", "retries", "retry_delay")
    }
    daily.run_day(
        warehouse,
        warehouse.read(options.source),
        options.table,
        options.date,
        **run_kwargs,
    )


@command(FIRST, LAST, DATA_TABLE, FEED, KEEP_DAYS, gives_rows=True)
def run_days(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run the daily pipeline for each date in a range and report metrics. A failed date does not stop the others."""
    df = warehouse.read(options.source)
    runs_df = daily.run_days(
        warehouse, df, options.table, options.first, options.last, options.keep_days
    ).sort("date")
    if failed_dates := [
        row.date for row in runs_df.filter(~runs_df.succeeded).collect()
    ]:
        raise RunFailedError(f"The runs for {', '.join(failed_dates)} failed")
    return runs_df


@command(Option("run_ids", nargs="+", metavar="RUN_ID"), gives_rows=True)
def attempts(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List the logged attempts of daily runs."""
    return read_attempts(warehouse, options.run_ids, daily.METRICS_SCHEMA).sort(
        "started_at"
    )


@command(FIRST, LAST, DATA_TABLE, FEED)
def backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Reload and reanalyse a date range in one job."""
    backfills.backfill(
        warehouse,
        warehouse.read(options.source),
        options.table,
        options.first,
        options.last,
    )


@command(FIRST, LAST, DATA_TABLE, FEED, REQUESTS)
def backfill_missed(warehouse: Warehouse, options: Namespace) -> None:
    """Load and analyse the dates in a range that were never extracted."""
    source_df = warehouse.read(options.source)
    requests_df = warehouse.read(options.requests)
    backfills.backfill_missed(
        warehouse, source_df, requests_df, options.table, options.first, options.last
    )


@command(FIRST, LAST, DATA_TABLE, FEED)
def backfill_changed(warehouse: Warehouse, options: Namespace) -> None:
    """Reload and reanalyse the dates in a range whose stored rows differ from the source."""
    backfills.backfill_changed(
        warehouse,
        warehouse.read(options.source),
        options.table,
        options.first,
        options.last,
    )


@command(
    DATA_TABLE,
    FEED,
    Option(
        "--until",
        type=parse_time,
        help="the source is complete before this time (default: this minute)",
    ),
)
def load_arrivals(warehouse: Warehouse, options: Namespace) -> None:
    """Append rows received since the last incremental load and refresh results for the affected dates."""
    cutoff = options.until or utc_now().replace(second=0, microsecond=0)
    load_new_arrivals(warehouse, warehouse.read(options.source), options.table, cutoff)


@command(
    Option("folder", help="folder of delivered files"),
    Option("--format", required=True, choices=_LINE_FORMATS),
    DATA_TABLE,
    Option("--delivery", help="a name under which the folder is loaded only once"),
)
def load_files(warehouse: Warehouse, options: Namespace) -> None:
    """Append CSV or JSON Lines files, quarantining invalid lines in <table>_bad_lines."""
    intake.load_files(
        warehouse,
        options.folder,
        _LINE_FORMATS[options.format],
        options.table,
        options.delivery,
    )


@command(DATA_TABLE, FEED)
def load_validated(warehouse: Warehouse, options: Namespace) -> None:
    """Overwrite the table with the full source; rows without a parseable date go to <table>_quarantine."""
    intake.load_validated(warehouse, warehouse.read(options.source), options.table)


@command(TABLE, input_option("--source", "timed_records"))
def migrate(warehouse: Warehouse, options: Namespace) -> None:
    """Convert timestamped rows to a date-partitioned table and analyse it."""
    intake.migrate_to_dates(warehouse, warehouse.read(options.source), options.table)


@command(
    Option(
        "kind",
        choices=_STREAMS,
        help="load rows, follow dates or hours, load distinct rows, or merge changes",
    ),
    Option("folder", help="folder in which Parquet files arrive"),
    TABLE,
    Option(
        "--checkpoint",
        required=True,
        help="shared folder in which the stream keeps its progress",
    ),
    Option(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '5 minutes' (default: stop once caught up)",
    ),
    Option("--one-batch", action="store_true", help="stop after the next batch"),
    Option("--files-per-batch", type=int, default=1000),
)
def stream(warehouse: Warehouse, options: Namespace) -> None:
    """Update a table from a stream of incoming files."""
    build_job, schema = _STREAMS[options.kind]
    stream_df = read_parquet_stream(
        warehouse.spark, options.folder, schema, options.files_per_batch
    )
    stream_job = build_job(warehouse, stream_df, options.table)
    if options.one_batch:
        run_one_batch(stream_job, options.checkpoint)
    else:
        run_stream(stream_job, options.checkpoint, options.every)


@command(_STATEMENT, _PARAMETERS, gives_rows=True)
def sql(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run a SQL query over the tables and inputs."""
    return run_sql(warehouse, options.statement, dict(options.param))


@command(TABLE, _STATEMENT, _PARAMETERS)
def insert(warehouse: Warehouse, options: Namespace) -> None:
    """Append the rows of a VALUES or SELECT statement, matching columns by position."""
    insert_sql(warehouse, options.table, options.statement, dict(options.param))


@command(
    Option("script", help="script or module that defines main(warehouse, arguments)"),
    Option(
        "arguments", nargs=REMAINDER, help="everything after the script is passed to it"
    ),
    gives_rows=True,
)
def job(warehouse: Warehouse, options: Namespace) -> DataFrame | None:
    """Run a custom job against the warehouse."""
    result = run_job(warehouse, options.script, options.arguments)
    return result if isinstance(result, DataFrame) else None
