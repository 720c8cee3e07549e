"""Read and write task sizing for loads."""

from pyspark.sql import DataFrame

from daytally.session import source_bytes

MIB = 1024 * 1024
TARGET_FILE_BYTES = 128 * MIB

# Approximate ratio of shuffle size to Parquet size for the same rows.
_COMPRESSION_RATIO = 3
# Shuffle bytes per write task. Large loads produce files of the target size. Smaller loads size their tasks
# as a fraction of the source, so that a skewed date partition still uses all cores.
_MIN_TASK_BYTES = 8 * MIB
_MAX_TASK_BYTES = TARGET_FILE_BYTES * _COMPRESSION_RATIO
_SOURCE_SHARES = 32
# Sets the file open cost: each file, however small, counts as at least 1/N of a task's input.
_FILES_PER_TASK = 32
# Spark sorts a task's rows by partition before writing them. If the rows are already clustered, or the sort
# would spill, concurrent output file writers are cheaper.
_MAX_SORT_BYTES = 64 * MIB
_MAX_OPEN_FILES = 16


def write_settings(
    rows: DataFrame, partitioned: bool, rebalanced: bool
) -> dict[str, str]:
    """Return the Spark settings for writing `rows`. Sizes set explicitly on the session take precedence."""
    task_bytes = min(
        max(source_bytes(rows) // _SOURCE_SHARES, _MIN_TASK_BYTES), _MAX_TASK_BYTES
    )
    should_sort = rebalanced and task_bytes <= _MAX_SORT_BYTES
    defaults = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes
        // _COMPRESSION_RATIO
        // _FILES_PER_TASK,
        "spark.sql.maxConcurrentOutputFileWriters": (
            0 if should_sort else _MAX_OPEN_FILES
        ),
    }
    if rebalanced:
        # A map task's output for one date cannot be split later, so cap input splits at the size of a write task.
        defaults["spark.sql.files.maxPartitionBytes"] = task_bytes // _COMPRESSION_RATIO
    settings = {
        key: rows.sparkSession.conf.get(key, str(default))
        for key, default in defaults.items()
    }
    # Rebalancing requires adaptive query execution, and predicate pushdown requires timestamps stored as INT64.
    settings |= {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    if partitioned:
        # Even a tiny partition has the overhead of writing a file, so keep small loads spread across the cores.
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "1b"
    return settings
