"""SCD Type 2 history: every version of every record, with its validity interval.

A history table has the record columns, the `change_id` and `valid_from` of the change that created each version (null
for initial records), and `valid_to`, the time of the id's next change. Deletes are stored as tombstones so that
late-arriving changes can be ordered before them; `read_versions` filters them out.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.functions.dates import time_literal, to_utc_time
from daytally.operators.joins import join_lookup, stage_lookup
from daytally.operators.row_changes import filter_valid_changes, replace_by_key
from daytally.operators.staging import stage, staging_scope
from daytally.tables.table import Table

_IS_DELETE = "is_delete"
_MIN_HOUR = -(2**63)


def initialize_history(history: Table, records: DataFrame) -> None:
    """Overwrite the history table with `records`, each with an unbounded validity interval."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    version_columns = {
        "change_id": F.lit(None).cast("long"),
        "valid_from": null_timestamp,
        "valid_to": null_timestamp,
    }
    history.replace(records.withColumns({**version_columns, _IS_DELETE: F.lit(False)}))


@staging_scope()
def add_changes(history: Table, changes: DataFrame) -> None:
    """Insert record versions from a change log and close the versions they supersede, in one commit.

    Changes may be out of order or duplicated. Only files containing a changed id are rewritten.
    """
    new_columns = {
        "valid_from": to_utc_time(changes, "changed_at"),
        _IS_DELETE: F.col("op") == "delete",
    }
    columns = history.read().drop("valid_to").columns
    incoming_df = filter_valid_changes(changes).withColumns(new_columns).select(columns)
    changed_ids = stage_lookup(incoming_df.select("id").distinct())
    existing_df = stage(
        join_lookup(history.read(), changed_ids, ["id"], "semi").select(columns)
    )

    is_change = F.col("change_id").isNotNull()
    all_changes_df = (
        existing_df.filter(is_change)
        .union(incoming_df)
        .dropDuplicates(["id", "change_id"])
    )
    versions_df = stage(all_changes_df.union(existing_df.filter(~is_change)))
    replace_by_key(history, changed_ids, _with_valid_to(versions_df), "versions")


def read_versions(history: Table, as_of: str | datetime | None = None) -> DataFrame:
    """Return all record versions, or only those valid at `as_of`."""
    versions_df = history.read().filter(~F.col(_IS_DELETE)).drop(_IS_DELETE)
    if as_of is None:
        return versions_df
    timestamp = time_literal(as_of)
    start = F.col("valid_from")
    end = F.col("valid_to")
    return versions_df.filter(
        (start.isNull() | (start <= timestamp)) & (end.isNull() | (end > timestamp))
    )


def _with_valid_to(versions: DataFrame) -> DataFrame:
    """Add `valid_to`, windowing by id and hour so that no single task sorts all versions of a hot key."""
    hour = F.timestamp_diff("HOUR", time_literal("0001-01-01"), "valid_from")
    hourly_df = versions.withColumn("_hour", F.coalesce(hour, F.lit(_MIN_HOUR)))
    next_valid_from = F.lead(F.min("valid_from")).over(
        Window.partitionBy("id").orderBy("_hour")
    )
    next_hour_lookup = stage_lookup(
        hourly_df.groupBy("id", "_hour").agg(next_valid_from.alias("_next_hours_first"))
    )

    window = Window.partitionBy("id", "_hour").orderBy("valid_from", "change_id")
    changes_df = hourly_df.filter(F.col("change_id").isNotNull()).withColumn(
        "valid_to", F.lead("valid_from").over(window)
    )
    combined_df = changes_df.unionByName(
        hourly_df.filter(F.col("change_id").isNull()), allowMissingColumns=True
    )
    joined_df = join_lookup(combined_df, next_hour_lookup, ["id", "_hour"])
    return joined_df.select(
        *versions.columns, F.coalesce("valid_to", "_next_hours_first").alias("valid_to")
    )
