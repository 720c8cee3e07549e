"""Tests that row-level changes rewrite only affected files and give the same results on large-table code paths."""

from datetime import datetime, timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from daytally import BY_DATE
from daytally.operators import row_changes
from daytally.operators.record_versions import (
    add_changes,
    read_versions,
    initialize_history,
)
from daytally.operators.row_changes import (
    apply_changes,
    delete_unmatched,
    delete_where,
    update_column,
    update_where,
)
from daytally.plans.refresh import refresh_results
from daytally.session import using_settings
from daytally.sources.inputs import INPUT_SCHEMAS, RECORD_SCHEMA
from daytally.sources.literals import create_literal_df
from tests.support import NO_BROADCAST, assert_rows, file_paths

DAY = "2025-05-01"
EIGHT_FILE_ROWS = [(row_id, "mug", 1.0, DAY) for row_id in range(80)]
# One third of the rows have id 1, and another third have a null id.
SKEWED_ROWS = [
    ([1, None, i][i % 3], "mug", 1.0, f"2025-05-0{i % 2 + 1}") for i in range(600)
]
EXECUTION_STRATEGIES = {
    "broadcast": ({}, 10**9),
    "in place": ({}, 0),
    "shuffled": (NO_BROADCAST, 0),
}


def names(spark, *rows):
    return create_literal_df(spark, rows, "id bigint, name string")


def changes(spark, *rows):
    return create_literal_df(spark, rows, f"op string, {RECORD_SCHEMA}")


ONE_ROW_CHANGES = {
    "delete": (lambda table: delete_where(table, F.col("id") == 5), []),
    "update": (
        lambda table: update_where(table, {"name": F.lit("cup")}, F.col("id") == 5),
        ["cup"],
    ),
    "merge": (
        lambda table: apply_changes(
            table, changes(table.spark, ("update", 5, "cup", 1.0, DAY))
        ),
        ["cup"],
    ),
    "lookup": (
        lambda table: update_column(
            table, names(table.spark, (5, "cup"), (50, "mug")), "id", "name"
        ),
        ["cup"],
    ),
    "unmatched": (
        lambda table: delete_unmatched(
            table, table.spark.range(80).filter("id <> 5"), "id"
        ),
        [],
    ),
}


@pytest.fixture(params=[BY_DATE, None], ids=["by date", "unpartitioned"])
def eight_files(request, warehouse, records):
    table = warehouse.create_table(
        "sales", RECORD_SCHEMA, request.param, {"maxRecordsPerFile": "10"}
    )
    table.append(records(*EIGHT_FILE_ROWS).coalesce(1), rebalance=False)
    return table


@pytest.fixture(params=EXECUTION_STRATEGIES)
def lopsided(request, spark, warehouse, records, monkeypatch):
    settings, min_rows_per_file = EXECUTION_STRATEGIES[request.param]
    table = warehouse.table("sales", BY_DATE)
    table.append(records(*SKEWED_ROWS), rebalance=False)
    monkeypatch.setattr(row_changes, "_ROWS_WORTH_A_FILE", min_rows_per_file)
    with using_settings(spark, settings):
        yield table


@pytest.mark.parametrize("kind", ONE_ROW_CHANGES)
def test_single_row_change_rewrites_only_affected_file(warehouse, eight_files, kind):
    apply_change, new_names = ONE_ROW_CHANGES[kind]
    original_files = file_paths(eight_files)
    apply_change(eight_files)
    reopened = warehouse.table("sales")
    assert len(original_files) == 8 and len(original_files & file_paths(reopened)) == 7
    assert_rows(
        reopened.read(),
        [
            *EIGHT_FILE_ROWS[:5],
            *((5, name, 1.0, DAY) for name in new_names),
            *EIGHT_FILE_ROWS[6:],
        ],
    )
    reopened.snapshot().verify()
    assert_rows(reopened.snapshot(1).read(), EIGHT_FILE_ROWS)


@pytest.mark.parametrize("eight_files", [BY_DATE], indirect=True)
def test_partially_rewritten_partition_supports_delete_refresh_and_replace(
    warehouse, eight_files, records
):
    refresh_results(warehouse, "sales")
    assert [
        delete_where(eight_files, F.col("id") == row_id) for row_id in (5, 25, 6)
    ] == [1, 1, 1]
    refresh_results(warehouse, "sales")
    assert_rows(
        warehouse.read("sales_analysis").select("record_count", "new_rows"), [(77, 0)]
    )
    eight_files.replace_days(records(EIGHT_FILE_ROWS[0]), [DAY])
    assert_rows(eight_files.read(), EIGHT_FILE_ROWS[:1])
    eight_files.snapshot().verify()


def test_file_search_collects_one_row_per_affected_directory(
    eight_files, records, monkeypatch
):
    eight_files.append(records((100, "mug", 1.0, DAY)))
    snapshot, collected = eight_files.snapshot(), []
    located_df = snapshot.read_located()
    original_collect = type(located_df).collect
    monkeypatch.setattr(
        type(located_df),
        "collect",
        lambda df: collected.append(original_collect(df)) or collected[-1],
    )
    matches = [
        snapshot.files_with(located_df, F.when(F.col("id") < end, True), F.lit(1))
        for end in (0, 15, 80)
    ]
    assert [len(rows) for rows in collected] == [0, 1, 1]
    assert [
        [data_slice.file is None for data_slice in slices] for slices in matches
    ] == [[], [False, False], [True]]
    assert [snapshot.count_rows(slices) for slices in matches] == [0, 20, 80]


def test_delete_can_rewrite_all_remaining_files_of_partially_rewritten_directory(
    spark, eight_files
):
    assert delete_unmatched(eight_files, spark.range(1, 80), "id") == 1
    assert delete_unmatched(eight_files, spark.range(0, 80, 2), "id") == 40
    assert_rows(eight_files.read(), EIGHT_FILE_ROWS[2::2])
    eight_files.snapshot().verify()


def test_merge_handles_skewed_and_null_keys(spark, lopsided):
    upserts = [(1, "cup", 2.0, "2025-05-03"), (9999, "new", None, DAY)]
    apply_changes(
        lopsided,
        changes(
            spark,
            ("delete", 2, None, None, None),
            *(("update", *row) for row in upserts),
        ),
    )
    assert_rows(
        lopsided.read(), [row for row in SKEWED_ROWS if row[0] not in (1, 2)] + upserts
    )
    lopsided.snapshot().verify()


def test_update_handles_skewed_and_null_keys(spark, lopsided):
    update_column(
        lopsided,
        names(spark, (1, "cup"), (2, None), (5, "lamp"), (None, "none")),
        "id",
        "name",
    )
    assert_rows(
        lopsided.read(),
        [
            (key, {1: "cup", 5: "lamp"}.get(key, name), *rest)
            for key, name, *rest in SKEWED_ROWS
        ],
    )
    lopsided.snapshot().verify()


def test_delete_handles_skewed_and_null_keys(spark, lopsided):
    assert (
        delete_unmatched(lopsided, names(spark, (2, None), (2, "a"), (None, "b")), "id")
        == 399
    )
    assert_rows(lopsided.read(), [row for row in SKEWED_ROWS if row[0] in (None, 2)])
    lopsided.snapshot().verify()


@pytest.mark.parametrize("order", list(permutations(range(3)))[1::2])
def test_record_versions_are_independent_of_arrival_order(
    spark, warehouse, timed, order
):
    noon = datetime(2025, 5, 1, 12)
    next_minute = noon + timedelta(minutes=1)
    next_day = noon + timedelta(days=1)
    batches = [
        [
            (1, 1, "update", "b", 2.0, None, noon),
            (9, None, "insert", "lost", 0.0, None, noon),
        ],
        [
            (2, 1, "update", "c", 3.0, None, noon),
            (4, 1, "insert", "d", 4.0, None, next_day),
        ],
        [
            (3, 1, "delete", None, None, None, next_minute),
            (1, 1, "update", "b", 2.0, None, noon),
        ],
    ]
    history = warehouse.table("versions")
    initialize_history(
        history, timed((1, "a", 1.0, None), (1, "a", 1.0, None), (None, "z", 0.0, None))
    )
    for batch_index in order:
        add_changes(
            history,
            create_literal_df(
                spark, batches[batch_index], INPUT_SCHEMAS["record_changes"]
            ),
        )
    expected = [("a", None, noon)] * 2 + [
        ("b", noon, noon),
        ("c", noon, next_minute),
        ("d", next_day, None),
        ("z", None, None),
    ]
    assert_rows(
        read_versions(history).select("name", "valid_from", "valid_to"), expected
    )
    assert_rows(read_versions(history, as_of=noon).select("name"), [("c",), ("z",)])
    assert_rows(read_versions(history, as_of=next_minute).select("name"), [("z",)])
