"""Tests for the extract, analyze and daily jobs, including failure handling."""

import logging
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from daytally import BY_DATE
from daytally.errors import (
    InvalidArgumentError,
    NotFoundError,
    RunFailedError,
    SchemaMismatchError,
)
from daytally.plans import runs
from daytally.plans.analyze import (
    ColumnMapping,
    analyze_all_dates,
    analyze_date,
    analyze_sources,
)
from daytally.plans.daily import METRICS_SCHEMA, run_day, run_days
from daytally.plans.extract import extract_date, extract_or_append
from daytally.plans.refresh import refresh_results
from daytally.plans.runs import read_attempts, run_tasks
from daytally.queries.common import reopen
from tests.support import assert_rows, with_task_failure

FIVE_PRODUCTS = [
    (number, f"Product {number}", number * 100.0, "2025-05-01")
    for number in range(1, 6)
]
FIVE_PRODUCTS_RESULT = ("2025-05-01", 5, 1500.0, 300.0)
NEXT_DAY_ROW = (None, "mug", None, "2025-05-02")


@pytest.fixture
def source(records):
    return records(*FIVE_PRODUCTS, NEXT_DAY_ROW)


def read_sales_analysis(warehouse):
    return warehouse.read("sales_analysis").drop("analysis_time")


def test_analysis_writes_returns_and_logs_metrics(warehouse, source, caplog):
    caplog.set_level(logging.INFO, "daytally")
    assert extract_date(warehouse, source, "sales", "2025-05-01") == 5
    metrics = analyze_date(warehouse, "sales", "2025-05-01")
    assert metrics == {"record_count": 5, "total_value": 1500.0, "avg_value": 300.0}
    assert "count=5 sum=1500.0 mean=300.0" in caplog.text
    assert_rows(read_sales_analysis(warehouse), [FIVE_PRODUCTS_RESULT])
    assert warehouse.table("sales_analysis").snapshot().partitioning == BY_DATE


def test_date_without_rows_warns_and_writes_nothing(
    warehouse, source, caplog, tmp_path
):
    run_day(warehouse, source, "sales", "2025-05-01")
    paths_before = set(tmp_path.rglob("*"))
    assert analyze_date(warehouse, "sales", "2025-05-04") is None
    assert "no rows for 2025-05-04" in caplog.text
    assert set(tmp_path.rglob("*")) == paths_before


def test_unpadded_date_is_matched_without_normalization(warehouse, records):
    unpadded_row = (9, "mug", 2.0, "2025-5-1")
    run_day(warehouse, records(*FIVE_PRODUCTS, unpadded_row), "sales", "2025-5-1")
    assert_rows(warehouse.read("sales"), [unpadded_row])
    assert_rows(read_sales_analysis(warehouse), [("2025-5-1", 1, 2.0, 2.0)])


@pytest.mark.parametrize("job", [extract_date, extract_or_append, run_day])
def test_invalid_date_fails_before_any_io(warehouse, job):
    with pytest.raises(InvalidArgumentError):
        job(warehouse, None, "sales", "2025/05/01")
    assert not warehouse.folder.exists()


def test_analysis_writes_nothing_on_missing_table_or_schema_mismatch(warehouse):
    warehouse.create_table("names", "id bigint, name string, at timestamp_ntz")
    with pytest.raises(NotFoundError):
        analyze_date(warehouse, "sales", "2025-05-01")
    with pytest.raises(SchemaMismatchError):
        analyze_all_dates(warehouse, "names", "output")
    with pytest.raises(SchemaMismatchError):
        analyze_sources(warehouse, {"names": ColumnMapping("id", "price", "at")})
    assert warehouse.folder.names() == ["names"]


def test_append_fallback_logs_rejected_overwrite_and_propagates_append_failure(
    warehouse, source, caplog
):
    extract_or_append(warehouse, source, "sales", "2025-05-02")
    warehouse.table("sales").set_append_only()
    extract_or_append(warehouse, source, "sales", "2025-05-01")
    assert "Could not replace sales" in caplog.text
    with pytest.raises(SparkRuntimeException):
        extract_or_append(warehouse, with_task_failure(source), "sales", "2025-05-01")
    assert_rows(warehouse.read("sales"), [*FIVE_PRODUCTS, NEXT_DAY_ROW])


def test_keep_days_rerun_clears_rows_and_result_for_empty_date(warehouse, source):
    for date in ("2025-5-1", "2025-05-02"):
        run_day(warehouse, source, "sales", date, keep_days=True)
    assert_rows(
        read_sales_analysis(warehouse),
        [FIVE_PRODUCTS_RESULT, ("2025-05-02", 0, None, None)],
    )
    run_day(
        warehouse,
        source.filter("id IS NOT NULL"),
        "sales",
        "2025-05-02",
        keep_days=True,
    )
    assert_rows(warehouse.read("sales"), FIVE_PRODUCTS)
    assert_rows(read_sales_analysis(warehouse), [FIVE_PRODUCTS_RESULT])


def test_failed_day_does_not_block_next_day(warehouse, records):
    source_df = with_task_failure(records(*FIVE_PRODUCTS)).union(records(NEXT_DAY_ROW))
    assert_rows(
        run_days(warehouse, source_df, "sales", "2025-05-01", "2025-05-02"),
        [
            ("2025-05-01", False, None, None, None, None, None),
            ("2025-05-02", True, 1, 0, None, None, "2025-05-02"),
        ],
    )


class FlakyTask:
    """A task that raises the given exceptions, one per call, and then succeeds."""

    def __init__(self, *failures: BaseException):
        self.failures = list(failures)
        self.calls = 0

    def __call__(self, _) -> dict:
        self.calls += 1
        if self.failures:
            raise self.failures.pop(0)
        return {"calls": self.calls}


def attempts(warehouse, run_id):
    attempts_df = read_attempts(reopen(warehouse), [run_id], "calls int")
    return attempts_df.select("task", "attempt", "succeeded", "error", "metrics.calls")


def test_task_is_retried_once_before_failing_the_run(warehouse):
    tasks = {
        "first": FlakyTask(OSError("a")),
        "second": FlakyTask(OSError("b"), OSError("c")),
        "third": FlakyTask(),
    }
    for _ in range(2):
        with pytest.raises(RunFailedError, match="second"):
            run_tasks(warehouse, "nightly", tasks)
    assert [task.calls for task in tasks.values()] == [2, 2, 0]
    assert_rows(
        attempts(warehouse, "nightly"),
        [
            ("first", 1, False, "a", None),
            ("first", 2, True, None, 2),
            ("second", 1, False, "b", None),
            ("second", 2, False, "c", None),
        ],
    )


def test_delay_applies_only_to_retries(warehouse, monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(runs, "time", SimpleNamespace(sleep=sleep_calls.append))
    with pytest.raises(RunFailedError):
        run_tasks(
            warehouse,
            "nightly",
            {"first": FlakyTask(), "second": FlakyTask(OSError(), OSError())},
            1,
            300,
        )
    assert sleep_calls == [300]


def test_interrupted_run_resumes_at_unfinished_task(warehouse):
    run_id = "scheduled/2025-05-01T00:00+00:00"
    tasks = {"load.all": FlakyTask(), "sum": FlakyTask(KeyboardInterrupt())}
    with pytest.raises(KeyboardInterrupt):
        run_tasks(warehouse, run_id, tasks)
    run_tasks(reopen(warehouse), run_id, tasks)
    assert_rows(
        attempts(warehouse, run_id),
        [
            ("load.all", 1, True, None, 1),
            ("sum", 1, False, None, None),
            ("sum", 2, True, None, 2),
        ],
    )


@pytest.mark.parametrize("kind", ["int", "decimal(12, 2)"])
def test_sum_and_mean_are_doubles_regardless_of_input_type(warehouse, records, kind):
    source_df = records(*((1, "mug", value, "2025-05-01") for value in (1.0, 1.0, 2.0)))
    jobs = [
        lambda: run_day(
            warehouse,
            source_df.withColumn("value", source_df.value.cast(kind)),
            "sales",
            "2025-05-01",
        ),
        lambda: analyze_all_dates(warehouse, "sales"),
        lambda: refresh_results(warehouse, "sales"),
    ]
    for job in jobs:
        job()
        metrics_df = read_sales_analysis(warehouse).select("total_value", "avg_value")
        assert {dtype for _, dtype in metrics_df.dtypes} == {
            "double"
        } and metrics_df.collect() == [(4.0, 4 / 3)]


def test_run_compacts_multi_megabyte_partition_into_one_file(spark, warehouse):
    columns = (
        "xxhash64(id) AS id",
        "md5(string(id)) AS name",
        "rand(1) AS value",
        "'2025-05-01' AS date",
    )
    source_df = spark.range(600_000, numPartitions=8).selectExpr(*columns)
    run_id = run_day(warehouse, source_df, "sales", "2025-05-01", keep_days=True)
    (process_attempt,) = (
        read_attempts(warehouse, [run_id], METRICS_SCHEMA)
        .filter("task = 'process'")
        .collect()
    )
    assert process_attempt.metrics.compacted_files > 1
    assert_rows(
        warehouse.table("sales").snapshot().files().select("row_count"), [(600_000,)]
    )
