"""Parquet inputs from upstream systems and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

RECORD_COLUMNS = ("id", "name", "value", "date")
RECORD_SCHEMA = "id bigint, name string, value double, date string"
TIMED_SCHEMA = "id bigint, name string, value double, created_at timestamp_ntz"

INPUT_SCHEMAS = {
    "product_feed": f"{RECORD_SCHEMA}, received_at timestamp_ntz",
    "product_names": "id bigint, name string",
    "timed_records": TIMED_SCHEMA,
    "record_changes": (
        "change_id bigint, id bigint, op string, name string, value double,"
        " created_at timestamp_ntz, changed_at timestamp_ntz"
    ),
    "feed_lines": "file_name string, line_no bigint, raw_line string",
    "run_requests": (
        "request_id bigint, job string, date_arg string, origin string, attempt int, requested_at timestamp_ntz"
    ),
    "table_snapshots": (
        "snapshot_id bigint, table_name string, parent_id bigint, committed_at timestamp_ntz, operation string"
    ),
    "snapshot_log": "entry_id bigint, table_name string, snapshot_id bigint, made_current_at timestamp_ntz",
    "file_entries": (
        "file_path string, snapshot_id bigint, status string, partition_date string,"
        " record_count bigint, file_size_in_bytes bigint"
    ),
    "stored_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
}


def input_path(folder: str, name: str) -> str:
    """Return the path of an input, which may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input, with its declared schema if it has one."""
    reader = (
        spark.read.schema(INPUT_SCHEMAS[name]) if name in INPUT_SCHEMAS else spark.read
    )
    return reader.parquet(input_path(folder, name))
