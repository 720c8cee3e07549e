"""Tests for loads that quarantine invalid rows."""

import pytest
from pyspark.sql import functions as F

from daytally.errors import WriteRejectedError
from daytally.plans.intake import load_validated
from tests.support import assert_rows

VALID_ROW = (1, "mug", 1.5, "2025-05-01")
INVALID_DATE_ROW = (2, "cup", None, "1 May")
NULL_DATE_ROW = (None, None, 3.0, None)


def test_source_is_read_once_for_table_and_quarantine(spark, warehouse, records):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    source_df = records(VALID_ROW, INVALID_DATE_ROW, NULL_DATE_ROW)
    load_validated(
        warehouse, source_df.mapInArrow(count_rows, source_df.schema), "sales"
    )
    assert rows_read.value == 3
    assert_rows(warehouse.read("sales"), [VALID_ROW])
    assert_rows(
        warehouse.read("sales_quarantine"),
        [(*INVALID_DATE_ROW, "bad_date"), (*NULL_DATE_ROW, "missing_date")],
    )


@pytest.mark.parametrize(
    "accepted", [[], [VALID_ROW]], ids=["none accepted", "one accepted"]
)
def test_rejected_rows_add_no_rows_or_files_to_target_table(
    warehouse, records, tmp_path, accepted
):
    load_validated(warehouse, records(*accepted, INVALID_DATE_ROW), "sales")
    assert warehouse.table("sales").snapshot().row_count == len(accepted)
    assert len(list(tmp_path.glob("warehouse/sales/**/*.parquet"))) == len(accepted)


def test_load_is_not_committed_when_quarantine_write_fails(warehouse, records):
    load_validated(warehouse, records(VALID_ROW), "sales")
    warehouse.table("sales_quarantine").set_append_only()
    with pytest.raises(WriteRejectedError):
        load_validated(
            warehouse,
            records(VALID_ROW, INVALID_DATE_ROW).withColumn("value", F.lit(0.0)),
            "sales",
        )
    assert_rows(warehouse.read("sales"), [VALID_ROW])
