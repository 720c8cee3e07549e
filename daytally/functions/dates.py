"""Helpers for business dates and UTC timestamps, independent of the session time zone.

A business date is a string. It is *parseable* if it is a real calendar date in year-month-day format,
with or without zero-padding (`2025-5-1`), and *valid* if it also matches YYYY-MM-DD exactly.
"""

import re
from contextlib import suppress
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from daytally.errors import InvalidArgumentError

EPOCH = date(1970, 1, 1)
_LENIENT_DATE_PATTERN = r"(?!0000)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"


def try_parse_date(text: str | None) -> date | None:
    """Parse a date string, returning None if it is not parseable."""
    if match := re.fullmatch(_LENIENT_DATE_PATTERN, text or ""):
        with suppress(ValueError):
            return date(*map(int, match.groups()))
    return None


def parse_date(text: str) -> date:
    """Parse a date string. Raises InvalidArgumentError if it is not parseable."""
    if parsed := try_parse_date(text):
        return parsed
    raise InvalidArgumentError(
        f"{text!r} is not a calendar day written as year-month-day"
    )


def pad_date(text: str) -> str:
    """Normalise a date string to YYYY-MM-DD."""
    return parse_date(text).isoformat()


def date_range(start_date: str, end_date: str) -> list[str]:
    """Return every date from `start_date` to `end_date`, inclusive, as YYYY-MM-DD."""
    start = parse_date(start_date)
    end = parse_date(end_date)
    if end < start:
        raise InvalidArgumentError(
            f"The range ends on {end_date}, before it starts on {start_date}"
        )
    return [
        (start + timedelta(offset)).isoformat()
        for offset in range((end - start).days + 1)
    ]


def parse_time(moment: str | datetime) -> datetime:
    """Parse an ISO timestamp to a naive UTC datetime. The time zone defaults to UTC and the time to midnight."""
    try:
        parsed = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    except ValueError:
        raise InvalidArgumentError(f"{moment!r} is not an ISO timestamp") from None
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def utc_now() -> datetime:
    return parse_time(datetime.now(timezone.utc))


def time_literal(
    moment: str | datetime, data_type: DataType | str = "timestamp_ntz"
) -> Column:
    """Build a UTC literal of either timestamp type; `lit(datetime)` would apply the system time zone."""
    return F.lit(f"{parse_time(moment).isoformat()}Z").cast(data_type)


def is_valid_date(column: str = "date") -> Column:
    """Check whether a string column contains a valid date. The result is never null.

    Spark's cast validates the calendar date but also accepts unpadded fields, whitespace and a trailing time.
    Requiring ten bytes, both hyphens in position and a final digit rejects those much faster than a regex would.
    """
    date_str = F.col(column)
    sep1, sep2, last_byte = (
        date_str.cast("binary").substr(position, 1) for position in (5, 8, 10)
    )
    is_iso_format = (
        (F.octet_length(date_str) == 10)
        & (sep1 == b"-")
        & (sep2 == b"-")
        & last_byte.between(b"0", b"9")
    )
    return date_str.try_cast("date").isNotNull() & is_iso_format & (date_str >= "0001")


def parse_date_column(column: str) -> Column:
    """Parse a string column as a date, returning null for unparseable values."""
    date_str = F.col(column)
    return F.when(
        date_str.rlike(rf"\A{_LENIENT_DATE_PATTERN}\z"), date_str.try_cast("date")
    )


def normalize_date(column: str = "date") -> Column:
    """Normalise a string column to YYYY-MM-DD, returning null for unparseable values."""
    return F.when(is_valid_date(column), F.col(column)).otherwise(
        parse_date_column(column).cast("string")
    )


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Filter to rows with a valid date, the only ones eligible for a daily run."""
    return df.filter(is_valid_date())


def with_valid_day(df: DataFrame) -> DataFrame:
    """Filter to valid dates and add a DateType `day` column, which groups and sorts faster than a string."""
    return filter_valid_dates(df).withColumn("day", F.col("date").try_cast("date"))


def aggregate_by_valid_date(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by `date`, filter to valid dates and add a DateType `day` column.

    The validity check references the group's count so that Spark evaluates it once per date instead of once per row.
    """
    day = F.when((F.count("*") > 0) & is_valid_date(), F.col("date").try_cast("date"))
    return (
        df.groupBy("date")
        .agg(day.alias("day"), *aggregates)
        .filter(F.col("day").isNotNull())
    )


def to_utc_time(df: DataFrame, column: str) -> Column:
    """Convert a TimestampType column to `timestamp_ntz` in UTC. Other types are returned unchanged."""
    if isinstance(df.schema[column].dataType, TimestampType):
        return F.timestamp_add(
            "MICROSECOND", F.unix_micros(column), time_literal(EPOCH.isoformat())
        )
    return F.col(column)


def to_utc_date(df: DataFrame, column: str) -> Column:
    """Return the UTC date of a timestamp column, with or without a time zone."""
    return to_utc_time(df, column).cast("date")


def build_calendar(spark: SparkSession, start_date: str, end_date: str) -> DataFrame:
    """Return one row per day from `start_date` to `end_date`, inclusive, in the string column `date`."""
    df = spark.range(len(date_range(start_date, end_date)), numPartitions=1)
    return df.select(
        F.date_add(F.lit(pad_date(start_date)), F.col("id").cast("int"))
        .cast("string")
        .alias("date")
    )
