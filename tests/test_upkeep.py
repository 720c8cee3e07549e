"""Tests for table maintenance: merge, delete, update, deduplication, archiving, compaction and version diffs."""

import re
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from daytally import BY_CREATED_DAY, BY_DATE
from daytally.errors import SchemaMismatchError, WriteRejectedError
from daytally.operators import compaction, copies
from daytally.operators.compaction import compact
from daytally.operators.differences import compare_versions
from daytally.operators.joins import BROADCAST_LIMIT_SETTING
from daytally.operators.row_changes import (
    delete_where,
    merge_change_log,
    update_where,
    upsert,
)
from daytally.plans.upkeep import (
    apply_listed_names,
    archive_before,
    delete_unlisted,
    repair_duplicates,
)
from daytally.session import using_settings
from daytally.sources.inputs import INPUT_SCHEMAS
from daytally.sources.literals import create_literal_df
from daytally.tables.table import Table
from tests.support import (
    assert_rows,
    with_task_failure,
    file_paths,
    get_query_plan,
    corrupt_files,
)

MUG_ROW = (1, "mug", 1.0, "2025-05-01")
NULL_NAME_ROW = (2, None, 2.0, "2025-05-02")
NULL_ID_ROW = (None, "lamp", None, "2025-05-03")


@pytest.fixture
def table(warehouse, records):
    table = warehouse.table("sales", BY_DATE)
    table.replace(records(MUG_ROW, MUG_ROW, NULL_NAME_ROW, NULL_ID_ROW))
    return table


def make_product_names_df(spark, *rows):
    return create_literal_df(spark, rows, INPUT_SCHEMAS["product_names"])


def test_merge_moves_rows_and_rewrites_only_affected_partitions(
    spark, warehouse, timed
):
    may_1, may_2, may_3 = (datetime(2025, 5, day) for day in (1, 2, 3))
    table = warehouse.table("timed", BY_CREATED_DAY)
    table.append(
        timed(
            (1, "a", 1.0, may_1),
            (1, "b", 1.0, None),
            (2, "c", 1.0, may_1),
            (None, "d", 1.0, may_3),
        )
    )
    unaffected_files = file_paths(
        table, f"created_day = {BY_CREATED_DAY.partition_for('2025-05-03')}"
    )
    change_log = [
        (1, 1, "delete", None, None, None, may_3),
        (2, 1, "update", "moved", None, may_2, may_3),
        (3, 2, "delete", None, None, None, may_3),
        (4, 2, "insert", "older", 1.0, may_1, may_2),
    ]
    changes_df = create_literal_df(spark, change_log, INPUT_SCHEMAS["record_changes"])
    with pytest.raises(SparkRuntimeException):
        merge_change_log(table, with_task_failure(changes_df))
    assert warehouse.read("timed").count() == 4
    for _ in range(2):
        merge_change_log(table, changes_df)
        assert_rows(
            table.snapshot().read_between(may_2, may_3), [(1, "moved", None, may_2)]
        )
        assert table.snapshot().row_count == 2
    assert unaffected_files and unaffected_files < file_paths(table)


def test_upsert_by_date_preserves_other_partitions(table, records):
    unaffected_files = file_paths(table, "date > '2025-05-01'")
    upsert(table, records((5, "new", 5.0, "2025-05-01")), ["date"])
    assert_rows(
        table.read(), [(5, "new", 5.0, "2025-05-01"), NULL_NAME_ROW, NULL_ID_ROW]
    )
    assert unaffected_files < file_paths(table)


def test_delete_unlisted_rewrites_only_affected_partitions(spark, warehouse, table):
    product_names_df = make_product_names_df(
        spark, (1, None), (1, "mug"), (None, "lamp")
    )
    assert [
        delete_unlisted(warehouse, "sales", product_names_df) for _ in range(2)
    ] == [1, 0]
    reloaded_table = warehouse.table("sales")
    assert reloaded_table.snapshot().version == 2
    assert file_paths(reloaded_table) == file_paths(table, "date <> '2025-05-02'")


def test_update_rewrites_only_partitions_with_changed_names(spark, warehouse, table):
    product_names_df = make_product_names_df(
        spark, (1, "mug"), (2, ""), (2, "b"), (2, "a"), (None, "x")
    )
    for _ in range(2):
        apply_listed_names(warehouse, "sales", product_names_df)
    assert_rows(
        warehouse.table("sales").snapshot().read_with_version(),
        [
            (*MUG_ROW, 1),
            (*MUG_ROW, 1),
            (2, "a", 2.0, "2025-05-02", 2),
            (*NULL_ID_ROW, 1),
        ],
    )


def test_delete_where_keeps_rows_when_predicate_is_null(table, records):
    null_value_row = (3, "cup", None, "2025-05-01")
    table.replace_days(records(MUG_ROW, MUG_ROW, null_value_row), ["2025-05-01"])
    assert [delete_where(table, F.col("value") < 2) for _ in range(2)] == [2, 0]
    assert_rows(
        table.snapshot().read_with_version(),
        [(*null_value_row, 3), (*NULL_NAME_ROW, 1), (*NULL_ID_ROW, 1)],
    )


def test_update_where_and_delete_where_prune_partitions(table):
    corrupt_files(file_paths(table, "date = '2025-05-03'"))
    update_where(
        table, {"name": F.upper("name")}, F.expr("date = '2025-05-01' AND id = 1")
    )
    assert delete_where(table, F.expr("date <= '2025-05-02' AND name = 'MUG'")) == 2


def test_update_where_uses_old_values_and_moves_rows_across_partitions(table):
    assignments = {
        "id": F.lit(9),
        "value": F.col("id") * 10,
        "date": F.lit("2025-05-03"),
    }
    update_where(table, assignments, F.col("id") == 2)
    assert table.snapshot().partitions == {"2025-05-01", "2025-05-03"}
    assert_rows(
        table.snapshot().read_dates(["2025-05-03"]),
        [NULL_ID_ROW, (9, None, 20.0, "2025-05-03")],
    )
    for invalid_assignment in ({"price": F.lit(1)}, {"id": F.lit(1.5)}):
        with pytest.raises(SchemaMismatchError):
            update_where(table, invalid_assignment, F.lit(True))


def test_repair_duplicates_is_idempotent(warehouse, table):
    assert [
        repair_duplicates(warehouse, "sales", ["2025-05-01"]) for _ in range(2)
    ] == [1, 0]
    assert_rows(
        warehouse.read("sales_analysis").drop("analysis_time"),
        [("2025-05-01", 1, 1.0, 1.0)],
    )


def test_deduplication_commits_once_and_rescans_only_changed_partitions(table, records):
    assert copies.remove_repeats(table) == 1
    assert table.snapshot().version == 2
    assert_rows(table.read(), [MUG_ROW, NULL_NAME_ROW, NULL_ID_ROW])
    corrupt_files(file_paths(table, "date < '2025-05-03'"))
    table.append(records(NULL_ID_ROW, NULL_ID_ROW))
    assert [copies.remove_repeats(table) for _ in range(2)] == [2, 0]


@pytest.mark.parametrize(("hashes", "candidates"), [(4, 4), (1, 11), (0, 20)])
def test_duplicates_are_detected_regardless_of_broadcast_limit(
    spark, warehouse, timed, hashes, candidates
):
    hot_day = datetime(2025, 5, 1)
    other_day = datetime(2025, 5, 2)
    existing_rows = [
        (row_id, None, 0.0, timestamp)
        for row_id in range(10)
        for timestamp in (None, hot_day, other_day)
    ]
    table = warehouse.table("timed", BY_CREATED_DAY)
    table.append(timed(*existing_rows))
    duplicates_df = timed(
        (0, None, -0.0, None), *((row_id, None, 0.0, hot_day) for row_id in range(3))
    )
    new_rows = [(0, "", 0.0, None), (10, None, 0.0, hot_day)]
    with using_settings(spark, {BROADCAST_LIMIT_SETTING: str(16 * hashes)}):
        snapshot = table.snapshot()
        assert (
            copies.read_duplicate_candidates(
                snapshot, snapshot.slices_in(None), duplicates_df
            ).count()
            == candidates
        )
        assert (
            copies.append_new_rows(
                table, duplicates_df.union(timed(*new_rows, *new_rows))
            )
            == 2
        )
    assert_rows(table.read(), existing_rows + new_rows)


def test_duplicate_candidates_include_entire_hot_hour_but_not_entire_day(
    spark, warehouse, timed
):
    existing_rows = [
        (row_id, None, 0.0, datetime(2025, 5, 1, hour))
        for hour in range(24)
        for row_id in range(5)
    ]
    table = warehouse.table("timed", BY_CREATED_DAY)
    table.append(timed(*existing_rows))
    snapshot = table.snapshot()
    late_row = existing_rows[0]
    hot_rows = existing_rows[-3:]
    with using_settings(spark, {BROADCAST_LIMIT_SETTING: "16"}):
        candidates_df = copies.read_duplicate_candidates(
            snapshot, snapshot.slices_in(None), timed(late_row, *hot_rows)
        )
        assert_rows(candidates_df, [late_row, *existing_rows[-5:]])


def test_duplicate_lookup_pushes_down_time_filters_to_sorted_files(
    warehouse, timed, monkeypatch
):
    rows = [
        (minute, None, 0.0, datetime(2025, 5, 1, hour, minute))
        for minute in range(5)
        for hour in range(24)
    ]
    table = warehouse.table("timed", BY_CREATED_DAY)
    table.append(timed(*rows))
    assert [row.created_at for row in table.read().collect()] == sorted(
        row[3] for row in rows
    )
    monkeypatch.setattr(copies, "_MOST_TIME_RANGES", 2)
    snapshot = table.snapshot()
    duplicate_rows = [rows[hour] for hour in (1, 2, 20)]
    candidates_df = copies.read_duplicate_candidates(
        snapshot, snapshot.slices_in(None), timed(*duplicate_rows)
    )
    assert_rows(candidates_df, duplicate_rows)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_at,2025-05-01T20:00\)",
        get_query_plan(candidates_df),
    )


@pytest.mark.parametrize("archive_is_compacted", [False, True])
def test_archive_retry_after_compaction_does_not_duplicate_rows(
    warehouse, table, records, archive_is_compacted
):
    archive_before(warehouse, "sales", "old_sales", "2025-05-02")
    table = warehouse.table("sales")
    late_row = (7, "late", 7.0, "2025-05-01")
    table.append(records(MUG_ROW))
    table.append(records(late_row))
    table.set_append_only()
    with pytest.raises(WriteRejectedError):
        archive_before(warehouse, "sales", "old_sales", "2025-05-02")
    table.set_append_only(False)
    assert compact(table) == 2
    if archive_is_compacted:
        compact(warehouse.table("old_sales"))
    assert [
        archive_before(warehouse, "sales", "old_sales", "2025-05-02") for _ in range(2)
    ] == [2, 0]
    assert_rows(warehouse.read("old_sales"), [MUG_ROW, MUG_ROW, MUG_ROW, late_row])


def test_archive_retry_completes_and_includes_late_arriving_rows(
    warehouse, table, records
):
    unaffected_files = file_paths(table, "date > '2025-05-01'")
    late_row = (7, "late", 7.0, "2025-05-01")
    table.set_append_only()
    with pytest.raises(WriteRejectedError):
        archive_before(warehouse, "sales", "old_sales", "2025-05-02")
    table.set_append_only(False)
    table.append(records(late_row))
    assert [
        archive_before(warehouse, "sales", "old_sales", "2025-05-02") for _ in range(2)
    ] == [3, 0]
    assert_rows(warehouse.read("old_sales"), [MUG_ROW, MUG_ROW, late_row])
    assert file_paths(warehouse.table("sales")) == unaffected_files


def test_archive_accepts_unpadded_dates_and_skips_unparseable_dates(
    warehouse, table, records
):
    unpadded_date_row, *invalid_date_rows = (
        (1, "mug", 1.0, date) for date in ("2025-4-9", "1 April", None)
    )
    table.replace(records(unpadded_date_row, *invalid_date_rows))
    assert archive_before(warehouse, "sales", "old_sales", "2025-04-10") == 1
    assert_rows(warehouse.read("sales"), invalid_date_rows)


def test_compare_versions_reads_only_changed_partitions(table, records):
    table.append(records(MUG_ROW))
    diff_df = compare_versions(table, 2, 1)
    assert_rows(diff_df, [(*MUG_ROW, 3, 2)])
    assert all("date=2025-05-01" in file for file in diff_df.inputFiles())
    assert_rows(compare_versions(table, 1, 1), [])


def test_compare_versions_handles_added_column(table, records):
    table.add_column("note", "string")
    table.append(
        records(MUG_ROW, NULL_NAME_ROW).withColumn(
            "note", F.when(F.col("id") == 2, "late")
        )
    )
    assert_rows(
        compare_versions(table, 1, 3),
        [(*MUG_ROW, None, 2, 3), (*NULL_NAME_ROW, "late", 0, 1)],
    )
    assert_rows(
        compare_versions(table, 3, 1),
        [(*MUG_ROW, None, 3, 2), (*NULL_NAME_ROW, "late", 1, 0)],
    )


def test_compaction_skips_compacted_and_unselected_partitions(table, records):
    table.append(records(MUG_ROW, NULL_NAME_ROW))
    expected_rows = table.read().collect()
    unaffected_files = file_paths(table, "date > '2025-05-01'")
    assert compact(table, ["2025-05-01", "2025-05-03"]) == 2
    assert len(file_paths(table) - unaffected_files) == 1
    assert [compact(table) for _ in range(2)] == [2, 0]
    assert len(file_paths(table)) == 3
    assert_rows(table.read(), expected_rows)


@pytest.mark.parametrize(
    "partitioning", [BY_CREATED_DAY, None], ids=["null day", "unpartitioned"]
)
def test_compaction_writes_evenly_sized_files(spark, warehouse, partitioning):
    df = spark.range(200_000).select(
        F.xxhash64("id").alias("id"), F.expr("NULL::timestamp_ntz AS created_at")
    )
    table = warehouse.table("large", partitioning)
    target_bytes = 450_000
    table.append_separately(
        df.withColumn("delivery", F.pmod("id", F.lit(20))), "delivery"
    )
    assert [compact(table, target_bytes=target_bytes) for _ in range(2)] == [20, 0]
    file_sizes = [file.size_bytes for file in table.snapshot().files().collect()]
    assert len(file_sizes) == 4 and all(
        target_bytes / 2 < size <= target_bytes for size in file_sizes
    )
    assert (
        table.read().exceptAll(df).isEmpty() and table.snapshot().row_count == 200_000
    )


def test_large_partitions_are_compacted_in_one_commit_without_shuffle(
    spark, warehouse, monkeypatch
):
    df = spark.range(180_000).selectExpr(
        "xxhash64(id) AS id", "concat('2025-05-0', id % 3 + 1) AS date"
    )
    table = warehouse.table("large", BY_DATE)
    query_plans = []
    original_repack = Table.repack
    table.append_separately(
        df.withColumn("delivery", F.pmod("id", F.lit(6))), "delivery"
    )

    def repack_spy(self, slices, jobs):
        query_plans.extend(get_query_plan(compacted_df) for compacted_df, _ in jobs)
        original_repack(self, slices, jobs)

    monkeypatch.setattr(Table, "repack", repack_spy)
    monkeypatch.setattr(compaction, "_SCANS_PER_JOB", 2)
    assert compact(table, target_bytes=280_000) == 18
    assert len(query_plans) == 2 and not any("Exchange" in plan for plan in query_plans)
    assert table.snapshot().version == 2
    assert_rows(
        table.snapshot().partition_totals().select("row_count", "file_count"),
        [(60_000, 2)] * 3,
    )
    assert table.read().exceptAll(df).isEmpty()


def test_compaction_merges_small_files_and_skips_full_size_files(spark, warehouse):
    ids_df = spark.range(120_000, numPartitions=4).union(
        spark.range(-10, 0, numPartitions=10)
    )
    df = ids_df.selectExpr("xxhash64(id) AS id", "'2025-05-01' AS date")
    table = warehouse.table("mixed", BY_DATE)
    table.append(df, rebalance=False)
    large_files = file_paths(table, "row_count > 1")
    assert [compact(table, target_bytes=250_000) for _ in range(2)] == [10, 0]
    assert (
        len(large_files) == 4
        and len(file_paths(table) - large_files) == 1
        and large_files < file_paths(table)
    )
    assert (
        table.read().exceptAll(df).isEmpty()
        and table.read().count() == table.snapshot().row_count == 120_010
    )


def test_repack_that_drops_rows_is_rejected(warehouse, table):
    with pytest.raises(WriteRejectedError):
        table.repack(table.snapshot().slices_in(None), [(table.read().distinct(), {})])
    assert_rows(warehouse.read("sales"), [MUG_ROW, MUG_ROW, NULL_NAME_ROW, NULL_ID_ROW])
