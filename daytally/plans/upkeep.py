"""Maintenance jobs that correct, deduplicate or archive existing rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.errors import InvalidArgumentError
from daytally.functions.dates import parse_date, try_parse_date
from daytally.operators.copies import remove_repeats
from daytally.operators.row_changes import delete_unmatched, update_column
from daytally.plans.analyze import reanalyze_dates
from daytally.plans.refresh import refresh_results
from daytally.reports.products import get_listed_names
from daytally.tables.partitioning import BY_DATE
from daytally.tables.snapshot import Slice
from daytally.tables.table import Table
from daytally.tables.warehouse import Warehouse

_ARCHIVE_MODE = "archive"


def delete_unlisted(
    warehouse: Warehouse, table: str, product_names_df: DataFrame
) -> int:
    """Delete rows whose id is not in the product list, keeping null ids. Return the number of rows deleted."""
    return delete_unmatched(warehouse.table(table), product_names_df, "id")


def apply_listed_names(
    warehouse: Warehouse, table: str, product_names_df: DataFrame
) -> None:
    """Update each row's name from the product list, where the list has a name for its id."""
    update_column(
        warehouse.table(table), get_listed_names(product_names_df), "id", "name"
    )


def repair_duplicates(
    warehouse: Warehouse, table: str, dates: Collection[str] | None = None
) -> int:
    """Deduplicate the given dates (all by default) and update their results. Return the number of rows removed."""
    data_table = warehouse.table(table)
    if data_table.snapshot().partitioning != BY_DATE:
        raise InvalidArgumentError(f"Table {table} is not partitioned by date")
    removed_count = remove_repeats(data_table, dates)
    if dates is None:
        refresh_results(warehouse, table)
    else:
        reanalyze_dates(warehouse, table, dates)
    return removed_count


def archive_before(
    warehouse: Warehouse, table: str, archive_table: str, cutoff: str
) -> int:
    """Move the partitions before `cutoff` to the archive table. Return the number of rows removed from the source.

    Rows are copied first and deleted afterwards. The archive records which slices have been copied, so
    rerunning an interrupted job completes it. If copied slices were rewritten in the meantime, their stale
    rows are removed from the archive and the current ones are copied. Late-arriving rows for an archived date
    are appended to its partition. Rows without a parseable date stay in the source table.
    """
    cutoff_day = parse_date(cutoff)
    source = warehouse.table(table)
    target = warehouse.table(archive_table, BY_DATE)
    snapshot = source.snapshot()
    if snapshot.partitioning != BY_DATE or archive_table.lower() == table.lower():
        raise InvalidArgumentError(
            "Archiving needs a table partitioned by date and an archive of another name"
        )
    expired_slices = snapshot.slices_in(
        date
        for date in snapshot.partitions
        if (try_parse_date(date) or cutoff_day) < cutoff_day
    )
    checkpoint_key = f"copied_from:{table.lower()}"
    last_checkpoint = target.marks.get(
        checkpoint_key, {"version": snapshot.version, "slices": []}
    )
    copied_slices = {Slice(*fields) for fields in last_checkpoint["slices"]}
    pending_slices = set(expired_slices) - copied_slices
    stale_slices = copied_slices - set(expired_slices)
    checkpoint = {
        checkpoint_key: {"version": snapshot.version, "slices": expired_slices}
    }
    if stale_slices and not _archived_since(source, last_checkpoint["version"]):
        affected_slices = target.snapshot().slices_in(s.partition for s in stale_slices)
        retained_df = (
            target.snapshot()
            .read(affected_slices)
            .exceptAll(source.snapshot(last_checkpoint["version"]).read(stale_slices))
        )
        target.rewrite(
            affected_slices,
            retained_df.unionByName(snapshot.read(pending_slices)),
            "recopy",
            checkpoint,
        )
    elif pending_slices or not target.exists:
        target.append(snapshot.read(pending_slices), checkpoint, rebalance=False)
    return source.rewrite(expired_slices, None, _ARCHIVE_MODE) if expired_slices else 0


def _archived_since(source: Table, version: int) -> bool:
    return (
        not source.history()
        .filter((F.col("mode") == _ARCHIVE_MODE) & (F.col("version") > version))
        .isEmpty()
    )
