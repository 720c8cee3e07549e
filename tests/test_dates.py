"""Test that date arguments and date columns are parsed consistently, regardless of time zone."""

from datetime import date, datetime
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from daytally.errors import InvalidArgumentError
from daytally.functions import dates
from daytally.sources.literals import create_literal_df
from tests.support import assert_rows

VALID_DATES = [
    "2025-05-01",
    "2024-02-29",
    "2000-02-29",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
]
UNPADDED_DATES = {
    "2025-5-1": "2025-05-01",
    "2025-05-1": "2025-05-01",
    "2025-1-31": "2025-01-31",
}
UNPARSEABLE_DATES = [
    *(
        None,
        "",
        "2025/05/01",
        "20250501",
        "25-05-01",
        "12025-5-1",
        "2025-005-1",
        "2025-05",
        "２025-05-01",
    ),
    *(" 2025-05-01", "2025-05-1 ", "2025-05-01\n", "2025-05-01T00:00:00"),
    *("2025-02-29", "1900-02-29", "2025-13-01", "2025-04-31", "2025-0-1", "0000-01-01"),
]


@pytest.mark.parametrize("text", UNPARSEABLE_DATES)
def test_unparseable_argument_is_rejected(text):
    with pytest.raises(InvalidArgumentError):
        dates.parse_date(text)


def test_parseable_arguments_are_zero_padded():
    assert [dates.pad_date(text) for text in [*VALID_DATES, *UNPADDED_DATES]] == [
        *VALID_DATES,
        *UNPADDED_DATES.values(),
    ]


def test_column_validation_matches_argument_validation(spark):
    df = create_literal_df(
        spark,
        [(text,) for text in [*VALID_DATES, *UNPADDED_DATES, *UNPARSEABLE_DATES]],
        "date string",
    )
    assert_rows(
        df.select("date", dates.is_valid_date(), dates.normalize_date()),
        [(text, True, text) for text in VALID_DATES]
        + [(text, False, padded) for text, padded in UNPADDED_DATES.items()]
        + [(text, False, None) for text in UNPARSEABLE_DATES],
    )


def test_validation_rejects_malformed_variants_of_valid_date(spark):
    def try_pad_date(text):
        try:
            return dates.pad_date(text)
        except InvalidArgumentError:
            return None

    # Synthetic inputs: a leap day with up to three characters replaced by ones that a lenient cast may accept.
    mutated_dates = {
        "".join(
            dict(zip(positions, replacements, strict=True)).get(i, char)
            for i, char in enumerate("2004-02-29")
        )
        for positions in combinations(range(10), 3)
        for replacements in product("02-+ T\x7f\u00e9", repeat=3)
    }
    df = create_literal_df(spark, [(text,) for text in mutated_dates], "date string")
    assert_rows(
        df.select("date", dates.is_valid_date(), dates.normalize_date()),
        [
            (text, try_pad_date(text) == text, try_pad_date(text))
            for text in mutated_dates
        ],
    )


def test_date_range_is_inclusive_and_rejects_reversed_bounds(spark):
    days = ["2024-02-28", "2024-02-29", "2024-03-01"]
    assert dates.date_range("2024-2-28", "2024-03-01") == days
    assert_rows(
        dates.build_calendar(spark, "2024-2-28", "2024-03-01"), [(day,) for day in days]
    )
    with pytest.raises(InvalidArgumentError):
        dates.date_range("2025-05-02", "2025-05-01")


def test_timestamps_are_parsed_as_utc():
    assert (
        dates.parse_time("2025-05-01")
        == dates.parse_time("2025-05-01T02:00+02:00")
        == datetime(2025, 5, 1)
    )
    with pytest.raises(InvalidArgumentError):
        dates.parse_time("yesterday")


def test_timezone_aware_timestamp_converts_to_utc_date(spark):
    df = create_literal_df(spark, [(-1,), (0,), (86_399_999_999,)], "micros long")
    df = df.select(F.timestamp_micros("micros").alias("at"))
    assert_rows(
        df.select(dates.to_utc_date(df, "at")),
        [(date(1969, 12, 31),), (dates.EPOCH,), (dates.EPOCH,)],
    )
