"""Read-only reporting subcommands. Results are printed, or saved with --save-as."""

from argparse import Namespace

from pyspark.sql import DataFrame

from daytally.cli.commands import (
    FEED,
    FIRST,
    LAST,
    PRODUCTS,
    REQUESTS,
    TABLE,
    Option,
    command,
    day,
    input_option,
)
from daytally.functions.dates import parse_time
from daytally.lineage.expiry import plan_expiry
from daytally.lineage.files import (
    audit_storage,
    find_compaction_candidates,
    find_live_files,
)
from daytally.lineage.snapshots import compute_snapshot_totals, build_snapshot_history
from daytally.models.expected_values import predict_values
from daytally.models.trends import fit_product_trends, forecast_daily_totals
from daytally.reports import estimates, products, quality, requests, totals
from daytally.tables.warehouse import Warehouse

_SNAPSHOTS = input_option("--snapshots", "table_snapshots")
_LOG = input_option("--log", "snapshot_log")
_ENTRIES = input_option("--entries", "file_entries")
_START = day("--start", "first date to predict; only earlier dates are learnt from")


@command(FEED, gives_rows=True)
def overall(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Compute the count, sum and mean across all dates."""
    return totals.overall_statistics(warehouse.read(options.source))


@command(FEED, gives_rows=True)
def periods(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Compute weekly, monthly and overall statistics."""
    return totals.roll_up_periods(warehouse.read(options.source)).sort(
        "period", "period_start"
    )


@command(FEED, gives_rows=True)
def trend(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Compare each daily total with the previous day and with weekly and monthly aggregates."""
    return totals.compute_daily_trend(warehouse.read(options.source)).sort("date")


@command(FEED, FIRST, LAST, gives_rows=True)
def volumes(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Flag dates with no rows or with unusually low or high row counts."""
    return quality.check_volumes(
        warehouse.read(options.source), options.first, options.last
    )


@command(FEED, gives_rows=True)
def profile(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Profile nulls, duplicates and the value range for each raw date string."""
    return quality.profile_dates(warehouse.read(options.source)).sort("date")


@command(FEED, gives_rows=True)
def delays(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Measure row arrival delays in days."""
    return quality.measure_delays(warehouse.read(options.source))


@command(FEED, REQUESTS, gives_rows=True)
def answer_requests(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Evaluate a backlog of analysis requests."""
    return requests.evaluate_analysis_requests(
        warehouse.read(options.requests), warehouse.read(options.source)
    )


@command(FEED, REQUESTS, gives_rows=True)
def reconcile(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Identify the dates that need a reload."""
    return requests.reconcile_loads(
        warehouse.read(options.source), warehouse.read(options.requests)
    ).sort("date")


@command(FEED, PRODUCTS, gives_rows=True)
def product_summary(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Compute statistics per product, with names from the product lookup table."""
    return products.summarize_products(
        warehouse.read(options.source), warehouse.read(options.products)
    )


@command(FEED, Option("--places", type=int, default=10), gives_rows=True)
def top_products(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Rank the top products by their contribution to each daily total."""
    return products.rank_products(warehouse.read(options.source), options.places).sort(
        "date", "place"
    )


@command(FEED, gives_rows=True)
def sketch_products(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Build a sketch of product ids per date, to save as input for distinct-products."""
    return estimates.sketch_daily_products(warehouse.read(options.source))


@command(TABLE, gives_rows=True)
def distinct_products(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Estimate daily, monthly and overall distinct product counts from a table of sketches."""
    return estimates.estimate_distinct_products(warehouse.read(options.table)).sort(
        "period"
    )


@command(FEED, gives_rows=True)
def quantiles(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Estimate each date's median and upper percentiles."""
    return estimates.estimate_quantiles(warehouse.read(options.source)).sort("date")


@command(FEED, Option("--share", type=float, default=0.01), gives_rows=True)
def frequent_products(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Find the products that account for a large share of the rows."""
    return estimates.find_frequent_products(
        warehouse.read(options.source), options.share
    )


@command(FEED, _START, Option("--days", type=int, default=14), gives_rows=True)
def forecast(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Forecast the daily totals."""
    return forecast_daily_totals(
        warehouse.read(options.source), options.start, options.days
    ).sort("date")


@command(FEED, _START, gives_rows=True)
def product_trends(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Fit and extrapolate each product's value trend."""
    return fit_product_trends(warehouse.read(options.source), options.start)


@command(FEED, _START, gives_rows=True)
def expected_values(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Predict each product's value for each date after the training period."""
    return predict_values(warehouse.read(options.source), options.start)


@command(_SNAPSHOTS, _LOG, gives_rows=True)
def snapshot_history(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Report each table's history and current lineage from exported metadata."""
    return build_snapshot_history(
        warehouse.read(options.snapshots), warehouse.read(options.log)
    )


@command(_SNAPSHOTS, _ENTRIES, gives_rows=True)
def snapshot_totals(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Report each snapshot's changes and table size from exported metadata."""
    return compute_snapshot_totals(
        warehouse.read(options.snapshots), warehouse.read(options.entries)
    )


@command(_SNAPSHOTS, _LOG, _ENTRIES, gives_rows=True)
def live_files(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """List the files in each table's current snapshot from exported metadata."""
    return find_live_files(*_metadata(warehouse, options))


@command(_SNAPSHOTS, _LOG, _ENTRIES, gives_rows=True)
def compaction_candidates(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Find partitions that would benefit from compaction, using exported metadata."""
    return find_compaction_candidates(find_live_files(*_metadata(warehouse, options)))


@command(
    _SNAPSHOTS,
    _LOG,
    _ENTRIES,
    Option("--keep-since", required=True, type=parse_time),
    gives_rows=True,
)
def expiry_plan(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Find files that can be deleted once old snapshots expire, using exported metadata."""
    return plan_expiry(*_metadata(warehouse, options), options.keep_since)


@command(
    input_option("--listing", "stored_files"),
    _ENTRIES,
    Option(
        "--settled-before",
        required=True,
        type=parse_time,
        help="younger unknown files are not reported",
    ),
    gives_rows=True,
)
def storage_audit(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Find orphan files, missing files and file size mismatches, using exported metadata."""
    return audit_storage(
        warehouse.read(options.listing),
        warehouse.read(options.entries),
        options.settled_before,
    )


def _metadata(warehouse: Warehouse, options: Namespace) -> list[DataFrame]:
    return [
        warehouse.read(name)
        for name in (options.snapshots, options.log, options.entries)
    ]
