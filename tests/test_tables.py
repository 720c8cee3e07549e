"""Tests for creating, loading, versioning and reopening tables."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from daytally import BY_CREATED_DAY, BY_DATE, Warehouse
from daytally.errors import (
    ConcurrentWriteError,
    CorruptTableError,
    InvalidArgumentError,
    NotFoundError,
    SchemaMismatchError,
    WriteRejectedError,
)
from daytally.queries.common import reopen
from daytally.sources.inputs import RECORD_SCHEMA, TIMED_SCHEMA
from tests.support import (
    assert_rows,
    with_task_failure,
    file_paths,
    local_path,
    corrupt_files,
)

MAY_1_ROW = (1, "mug", 1.5, "2025-05-01")
MAY_2_ROW = (2, "", None, "2025-05-02")
MAY_3_ROW = (None, None, 3.0, "2025-05-03")


@pytest.fixture
def table(warehouse, records):
    """Return a date-partitioned table with two partitions at version 1."""
    table = warehouse.table("sales", BY_DATE)
    table.replace(records(MAY_1_ROW, MAY_2_ROW))
    return table


def test_created_table_is_empty_and_persists_across_sessions(warehouse):
    warehouse.create_table("timed", TIMED_SCHEMA, BY_CREATED_DAY)
    warehouse.create_table("Plain", "id int, name string")
    reopened = Warehouse(warehouse.spark.newSession(), warehouse.folder.path)
    assert reopened.table_names() == ["plain", "timed"]
    assert reopened.read("PLAIN").dtypes == [("id", "int"), ("name", "string")]
    assert_rows(reopened.read("timed"), [])
    assert_rows(reopened.table("timed").snapshot().files(), [])
    assert_rows(
        reopened.describe("timed").filter("decides_partition OR column_name = 'id'"),
        [("id", "bigint", False), ("created_at", "timestamp_ntz", True)],
    )
    with pytest.raises(WriteRejectedError):
        reopened.create_table("plain", "id int")


def test_unknown_and_unsafe_table_names_are_rejected(warehouse):
    with pytest.raises(NotFoundError):
        warehouse.read("absent")
    with pytest.raises(InvalidArgumentError):
        warehouse.table("../elsewhere")


@pytest.mark.parametrize(
    ("schema", "partitioning"),
    [(TIMED_SCHEMA, BY_DATE), (RECORD_SCHEMA, BY_CREATED_DAY)],
)
def test_partitioning_requires_source_column_in_schema(warehouse, schema, partitioning):
    with pytest.raises(SchemaMismatchError):
        warehouse.create_table("sales", schema, partitioning)


def test_append_rejects_schema_mismatch(table, records):
    df = records(MAY_3_ROW)
    for mismatched_df in (
        df.drop("name"),
        df.withColumn("extra", F.lit(1)),
        df.withColumn("id", F.lit(1.5)),
    ):
        with pytest.raises(SchemaMismatchError):
            table.append(mismatched_df)
    assert table.snapshot().version == 1


def test_columns_match_by_name_and_narrower_types_are_widened(spark, table):
    table.append(
        spark.sql("SELECT '2025-05-03' AS date, 10.5 AS value, NULL AS name, 3 AS id")
    )
    assert_rows(table.read(), [MAY_1_ROW, MAY_2_ROW, (3, None, 10.5, "2025-05-03")])


def test_partition_values_round_trip_and_empty_string_is_rejected(table, records):
    rows = [
        (1, "mug", 1.0, date)
        for date in (None, "2025-5-1", "20250501", " a=b/c%20+*[x]{y} ")
    ]
    table.replace(records(*rows))
    assert table.snapshot().partitions == {row[3] for row in rows}
    with pytest.raises(SparkRuntimeException, match="empty date"):
        table.append(records((1, "mug", 1.0, "")))
    assert_rows(table.read(), rows)


def test_replace_days_clears_dates_without_new_rows_and_preserves_other_partitions(
    table, records
):
    original_files = file_paths(table, "date = '2025-05-02'")
    table.replace_days(records(MAY_3_ROW), ["2025-05-01", "2025-05-03"])
    assert_rows(table.read(), [MAY_2_ROW, MAY_3_ROW])
    assert file_paths(table, "date = '2025-05-02'") == original_files


def test_replace_days_rejects_unlisted_dates_and_mismatched_partitioning(
    warehouse, table, records
):
    with pytest.raises(WriteRejectedError, match="2025-05-03"):
        table.replace_days(records(MAY_1_ROW, MAY_3_ROW), ["2025-05-01"])
    assert_rows(warehouse.read("sales"), [MAY_1_ROW, MAY_2_ROW])
    warehouse.create_table("plain", RECORD_SCHEMA)
    with pytest.raises(WriteRejectedError):
        warehouse.table("plain", BY_DATE).replace_days(
            records(MAY_1_ROW), ["2025-05-01"]
        )


def test_failed_write_leaves_rows_and_history_unchanged(warehouse, table, records):
    for write in (
        table.replace,
        table.append,
        lambda df: table.replace_days(df, ["2025-05-01"]),
    ):
        with pytest.raises(SparkRuntimeException, match="lost"):
            write(with_task_failure(records(MAY_1_ROW)))
    assert_rows(warehouse.read("sales"), [MAY_1_ROW, MAY_2_ROW])
    assert warehouse.table("sales").history().count() == 1


def test_self_overwrite_preserves_snapshot_isolation(table):
    original_df = table.read()
    table.replace(original_df.filter("id = 1"))
    assert_rows(original_df, [MAY_1_ROW, MAY_2_ROW])
    assert_rows(table.read(), [MAY_1_ROW])


def test_second_concurrent_writer_fails(warehouse, table, records):
    warehouse.table("sales").append(records(MAY_3_ROW))
    with pytest.raises(ConcurrentWriteError):
        table.replace(records(MAY_1_ROW))
    assert_rows(warehouse.read("sales"), [MAY_1_ROW, MAY_2_ROW, MAY_3_ROW])


def test_append_once_is_idempotent_unless_rolled_back(warehouse, table, records):
    assert table.append_once(records(MAY_3_ROW), "tuesday")
    assert (
        not reopen(warehouse).table("sales").append_once(records(MAY_3_ROW), "tuesday")
    )
    table.rollback(1)
    assert table.append_once(records(MAY_3_ROW), "tuesday")
    assert_rows(table.read(), [MAY_1_ROW, MAY_2_ROW, MAY_3_ROW])


def test_history_tracks_rollbacks(warehouse, table, records):
    table.append(records(MAY_3_ROW))
    table.replace(records())
    table.rollback(1)
    table.replace_days(records(MAY_1_ROW, MAY_1_ROW), ["2025-05-01"])
    assert_rows(
        reopen(warehouse).table("sales").history().drop("committed_at"),
        [
            (1, 1, "replace_table", None, 2, 0, 2, True),
            (2, 2, "append", 1, 1, 0, 3, False),
            (3, 3, "replace_table", None, 0, 3, 0, False),
            (4, 1, "rollback", None, 0, 0, 2, True),
            (5, 4, "replace_days", 1, 2, 1, 3, True),
        ],
    )
    assert_rows(table.snapshot(2).read(), [MAY_1_ROW, MAY_2_ROW, MAY_3_ROW])
    assert_rows(
        table.snapshot(4).read_with_version(),
        [(*MAY_1_ROW, 4), (*MAY_1_ROW, 4), (*MAY_2_ROW, 1)],
    )
    for unknown_version in (0, 5):
        with pytest.raises(NotFoundError):
            table.rollback(unknown_version)


def test_add_column_does_not_rewrite_data_files(warehouse, table, records):
    original_files = file_paths(table)
    table.add_column("note", "string")
    assert file_paths(table) == original_files
    with pytest.raises(SchemaMismatchError):
        table.add_column("Note", "int")
    reopen(warehouse).table("sales").append(
        records(MAY_1_ROW).withColumn("note", F.lit("new"))
    )
    assert_rows(
        warehouse.read("sales"),
        [(*MAY_1_ROW, None), (*MAY_2_ROW, None), (*MAY_1_ROW, "new")],
    )
    assert "note" not in table.snapshot(1).read().columns


def test_append_only_table_rejects_destructive_writes(table, records):
    table.set_append_only()
    df = records(MAY_3_ROW)
    for write in (
        lambda: table.replace(df),
        lambda: table.replace_days(df, ["2025-05-03"]),
        lambda: table.rewrite(table.snapshot().slices_in(None), None, "delete"),
        lambda: table.rollback(1),
    ):
        with pytest.raises(WriteRejectedError):
            write()
    table.append(df)
    assert_rows(table.read(), [MAY_1_ROW, MAY_2_ROW, MAY_3_ROW])
    table.set_append_only(False)
    assert table.replace(df) == 1


def test_file_listing_reports_actual_sizes_of_current_files(table, records):
    table.replace_days(records(MAY_1_ROW, MAY_1_ROW), ["2025-05-01"])
    files_df = table.snapshot().files()
    assert_rows(
        files_df.select("date", "row_count"), [("2025-05-01", 2), ("2025-05-02", 1)]
    )
    for file in files_df.collect():
        assert local_path(file.file_path).stat().st_size == file.size_bytes


def test_partition_totals_aggregate_file_stats(warehouse, table, records):
    table.append(records(MAY_1_ROW))
    totals_df = table.snapshot().partition_totals()
    assert_rows(
        totals_df.drop("total_bytes"), [("2025-05-01", 2, 2), ("2025-05-02", 1, 1)]
    )
    assert_rows(
        warehouse.create_table("plain", "id int").snapshot().partition_totals(),
        [(0, 0, 0)],
    )


def test_verify_detects_missing_file(table):
    table.snapshot().verify()
    local_path(file_paths(table).pop()).unlink()
    with pytest.raises(CorruptTableError, match="2 rows but holds 1"):
        table.snapshot().verify()


def test_partition_with_missing_file_is_unreadable_until_reloaded(
    warehouse, table, records
):
    table.set_properties({"maxRecordsPerFile": "1"})
    table.append(records(MAY_3_ROW, MAY_3_ROW, MAY_3_ROW))
    table.replace_days(records(MAY_1_ROW), ["2025-05-01"])
    local_path(file_paths(table, "date = '2025-05-03'").pop()).unlink()
    corrupt_table = warehouse.table(table.name)
    for read in (
        corrupt_table.read,
        corrupt_table.snapshot().files,
        lambda: corrupt_table.snapshot().read_dates(["2025-05-03"]),
    ):
        with pytest.raises(
            CorruptTableError, match=r"lost files of \['[^']*/date=2025-05-03'\]"
        ):
            read()
    assert_rows(corrupt_table.snapshot().read_dates(["2025-05-01"]), [MAY_1_ROW])
    corrupt_table.replace_days(records(MAY_3_ROW), ["2025-05-03"])
    corrupt_table.snapshot().verify()
    assert_rows(corrupt_table.read(), [MAY_1_ROW, MAY_2_ROW, MAY_3_ROW])


def test_commit_without_file_counts_supports_read_and_append(
    warehouse, table, records, tmp_path
):
    for path in tmp_path.glob("warehouse/*/commits/*.json"):
        commit = json.loads(path.read_text())
        path.write_text(json.dumps(commit | {"slices": list(commit["slices"])}))
        path.with_name(f".{path.name}.crc").unlink()
    warehouse.table(table.name).append(records(MAY_3_ROW))
    assert_rows(warehouse.read(table.name), [MAY_1_ROW, MAY_2_ROW, MAY_3_ROW])


def test_reload_repairs_corrupt_partition(table, records):
    corrupt_files(file_paths(table, "date = '2025-05-01'"))
    table.replace_days(records(MAY_1_ROW, MAY_1_ROW), ["2025-05-01"])
    table.snapshot().verify()
    assert_rows(table.read(), [MAY_1_ROW, MAY_1_ROW, MAY_2_ROW])


def test_properties_persist_after_replace_and_apply_to_later_writes(warehouse, records):
    table = warehouse.create_table(
        "sales", RECORD_SCHEMA, BY_DATE, {"compression": "gzip", "path": "only a note"}
    )
    table.replace(records(MAY_1_ROW, MAY_1_ROW))
    table.set_properties({"compression": None, "maxRecordsPerFile": "1"})
    table = reopen(warehouse).table("sales")
    table.append(records(MAY_2_ROW, MAY_2_ROW))
    assert table.properties == {"path": "only a note", "maxRecordsPerFile": "1"}
    assert [path.split(".")[-2] for path in sorted(file_paths(table))] == [
        "gz",
        "snappy",
        "snappy",
    ]


def test_read_between_prunes_partitions(warehouse, timed):
    timestamps = [
        None,
        datetime(1969, 12, 31, 23, 59, 59),
        *(datetime(1970, 1, day) for day in (1, 2, 3)),
    ]
    rows = [
        (row_id, "mug", 1.0, timestamp) for row_id, timestamp in enumerate(timestamps)
    ]
    table = warehouse.table("timed", BY_CREATED_DAY)
    table.append(timed(*rows))
    assert table.snapshot().partitions == {None, -1, 0, 1, 2}
    in_range_df = table.snapshot().read_between("1969-12-31 23:59:59", "1970-01-02")
    assert_rows(in_range_df, rows[1:3])
    assert {Path(file).parent.name for file in in_range_df.inputFiles()} == {
        "created_day=-1",
        "created_day=0",
    }


def test_read_between_uses_utc_for_timezone_aware_timestamps(spark, warehouse):
    table = warehouse.table("timed", BY_CREATED_DAY)
    df = spark.sql(
        "VALUES (1, timestamp'2025-05-01 01:00:00Z'), (2, timestamp'2025-05-01 08:00:00Z')"
    )
    table.append(df.toDF("id", "created_at"))
    assert_rows(
        table.snapshot().read_between("2025-05-01", "2025-05-01 02:00").select("id"),
        [(1,)],
    )
