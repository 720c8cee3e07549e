"""Tests for extract and analyze jobs that write to the in-process Spark session catalog."""

import pytest

from daytally.errors import WriteRejectedError
from daytally.plans.analyze import analyze_date
from daytally.plans.extract import extract_date, reload_dates
from tests.support import assert_rows

MUG_ROW = (1, "mug", 1.5, "2025-05-01")
LAMP_ROW = (None, "lamp", 4.0, "2025-05-02")


@pytest.fixture(autouse=True)
def shop(spark, tmp_path):
    spark.sql(
        "CREATE DATABASE shop LOCATION :location", {"location": str(tmp_path / "shop")}
    )
    yield
    spark.sql("DROP DATABASE shop CASCADE")


def totals(spark):
    return spark.sql("SELECT date, record_count, total_value FROM shop.totals")


def test_each_date_overwrites_both_tables_and_empty_date_preserves_previous_result(
    spark, warehouse, records
):
    for date, rows in (
        ("2025-05-02", [LAMP_ROW]),
        ("2025-05-01", [MUG_ROW, MUG_ROW]),
        ("2025-05-03", []),
    ):
        assert extract_date(
            warehouse, records(MUG_ROW, MUG_ROW, LAMP_ROW), "shop.sales", date
        ) == len(rows)
        assert bool(analyze_date(warehouse, "shop.sales", date, "shop.totals")) == bool(
            rows
        )
        assert_rows(spark.newSession().table("shop.sales"), rows)
    assert_rows(totals(spark), [("2025-05-01", 2, 3.0)])
    assert_rows(spark.sql("SHOW PARTITIONS shop.totals"), [("date=2025-05-01",)])
    assert (
        "analysis_time" in spark.table("shop.totals").columns
        and warehouse.table_names() == []
    )


def test_date_partitions_are_overwritten_individually_and_cleared_when_empty(
    spark, warehouse, records
):
    for date, source_rows in (
        ("2025-05-01", [MUG_ROW]),
        ("2025-05-02", [LAMP_ROW]),
        ("2025-05-01", [MUG_ROW, MUG_ROW]),
        ("2025-05-02", []),
    ):
        reload_dates(warehouse, records(*source_rows), "shop.sales", [date])
        analyze_date(warehouse, "shop.sales", date, "shop.totals", keep_days=True)
    assert_rows(spark.table("shop.sales"), [MUG_ROW, MUG_ROW])
    assert_rows(totals(spark), [("2025-05-01", 2, 3.0)])


def test_partition_overwrite_rejects_unpartitioned_table(spark, warehouse, records):
    records(LAMP_ROW).write.saveAsTable("shop.sales")
    with pytest.raises(WriteRejectedError):
        reload_dates(warehouse, records(MUG_ROW), "shop.sales", ["2025-05-01"])
    assert_rows(spark.table("shop.sales"), [LAMP_ROW])
