"""Tests for loads whose tasks fail midway and are retried by Spark, as after an executor loss.

The shared session does not retry tasks, so the test runs a job in a session with retries enabled.
"""

from tests.dying_job import ROWS_PER_DATE
from tests.support import assert_rows, run_command_line


def test_task_retries_do_not_duplicate_or_miscount_rows(warehouse, tmp_path):
    options = [
        "--warehouse",
        warehouse.folder.path,
        "--conf",
        "spark.master=local[2,2]",
    ]
    result = run_command_line(["job", *options, "tests.dying_job"], tmp_path)
    assert result.returncode == 0 and "task lost" in result.stderr, result.stderr
    for table_name, num_dates in {
        "unshuffled": 3,
        "validated": 2,
        "validated_quarantine": 1,
        "daily": 1,
    }.items():
        snapshot = warehouse.table(table_name).snapshot()
        snapshot.verify()
        assert (
            snapshot.row_count
            == snapshot.read().distinct().count()
            == num_dates * ROWS_PER_DATE
        )
    assert_rows(
        warehouse.read("daily_analysis").select("record_count", "avg_value"),
        [(ROWS_PER_DATE, 0.5)],
    )
