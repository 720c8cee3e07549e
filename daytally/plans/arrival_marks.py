"""Watermarks for incremental loads by arrival time, stored in the target table's commit metadata."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.errors import WriteRejectedError
from daytally.functions.dates import time_literal, to_utc_time
from daytally.tables.schemas import require_columns
from daytally.tables.table import Table

_LOADED_BEFORE = "loaded_before"
_RELOADED_BEFORE = "reloaded_before"


def is_loaded_by_arrival(table: object) -> bool:
    return isinstance(table, Table) and _LOADED_BEFORE in table.marks


def filter_unloaded_arrivals(table: Table, source: DataFrame) -> DataFrame:
    """Return the rows of `source` not yet ingested by an incremental load or a reload of their date."""
    if not is_loaded_by_arrival(table):
        if table.exists and table.snapshot().row_count:
            raise WriteRejectedError(
                f"Table {table.name} was not loaded by arrival time, so its rows would come again"
            )
        return source
    received_at = F.col("received_at")
    data_type = source.schema["received_at"].dataType
    source = source.filter(
        received_at >= time_literal(table.marks[_LOADED_BEFORE], data_type)
    )
    if reload_watermarks := _reloads_after_watermark(table):
        watermark_by_date = F.map_from_arrays(
            F.lit(list(reload_watermarks)),
            F.array(
                *(time_literal(ts, data_type) for ts in reload_watermarks.values())
            ),
        )
        source = source.filter(
            received_at >= F.coalesce(watermark_by_date[F.col("date")], received_at)
        )
    return source


def prepare_arrival_load(df: DataFrame) -> tuple[DataFrame, dict | None]:
    """Return the currently available rows and the watermark metadata to commit with them (None if there are no rows)."""
    df, watermark = _bound_by_latest_arrival(df)
    return df, watermark and {_LOADED_BEFORE: watermark}


def prepare_reload(
    table: Table, df: DataFrame, dates: Collection[str]
) -> tuple[DataFrame, dict]:
    """Return the rows to reload for `dates` and the watermarks that stop incremental loads from duplicating them."""
    require_columns(df, ["received_at"])
    df, watermark = _bound_by_latest_arrival(df)
    return df, {
        _RELOADED_BEFORE: _reloads_after_watermark(table)
        | dict.fromkeys(dates, watermark or "")
    }


def _reloads_after_watermark(table: Table) -> dict[str, str]:
    marks = table.marks
    return {
        date: watermark
        for date, watermark in marks.get(_RELOADED_BEFORE, {}).items()
        if watermark > marks[_LOADED_BEFORE]
    }


def _bound_by_latest_arrival(df: DataFrame) -> tuple[DataFrame, str | None]:
    """Return the rows up to the latest arrival and an exclusive watermark just after it.

    The bound excludes any later rows that reach the source in the meantime.
    """
    received_at = F.col("received_at")
    data_type = df.schema["received_at"].dataType
    latest_arrival = df.agg(F.max(to_utc_time(df, "received_at"))).first()[0]
    if latest_arrival is None:
        return df.filter(received_at.isNull()), None
    watermark = (latest_arrival + timedelta.resolution).isoformat()
    return (
        df.filter(
            received_at.isNull() | (received_at < time_literal(watermark, data_type))
        ),
        watermark,
    )
