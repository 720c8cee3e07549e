"""Read incoming text files with line numbers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.errors import InvalidArgumentError
from daytally.folders import Folder
from daytally.functions.paths import decode_path
from daytally.operators.joins import join_lookup, stage_lookup
from daytally.operators.staging import staging_scope
from daytally.session import using_settings

_SPLIT_KEY_COLUMNS = ["file_name", "split_start"]


@contextmanager
def numbered_lines(
    spark: SparkSession, folder: str, suffix: str
) -> Iterator[DataFrame]:
    """Yield a DataFrame of `file_name`, `line_no` (1-based) and `raw_line` for the folder's files ending in `suffix`.

    Spark divides a large file into splits that different tasks read. A line's number is its position in its split
    plus the line count of earlier splits, so no file has to pass through a single task. An initial scan computes
    those counts. Consume the DataFrame inside the `with` block, where the split boundaries stay the same.

    Spark skips files whose names start with `_` or `.`, so any such match raises `InvalidArgumentError`.
    """
    if hidden := Folder(spark, folder).names_like(f"[_.]*{suffix}"):
        raise InvalidArgumentError(
            f"Rename the files {hidden} in {folder}: Spark would skip them as hidden"
        )
    with using_settings(spark, _current_split_settings(spark)), staging_scope():
        lines = spark.read.text(folder, pathGlobFilter=f"*{suffix}").select(
            decode_path("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("raw_line"),
        )
        split_stats = lines.groupBy(_SPLIT_KEY_COLUMNS).agg(
            F.count("*").alias("lines"), F.max("position").alias("last_position")
        )
        last_line_no = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("split_start")
        )
        offsets = stage_lookup(
            split_stats.select(
                *_SPLIT_KEY_COLUMNS,
                (last_line_no - F.col("last_position")).alias("offset"),
            )
        )
        line_no = F.col("position") + F.col("offset")
        yield join_lookup(lines, offsets, _SPLIT_KEY_COLUMNS).select(
            "file_name", line_no.alias("line_no"), "raw_line"
        )


def _current_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return the file split settings to pin, since a write or executor scaling could change them between scans."""
    size_keys = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    min_partitions_key = "spark.sql.files.minPartitionNum"
    parallelism = str(spark.sparkContext.defaultParallelism)
    return {key: spark.conf.get(key) for key in size_keys} | {
        min_partitions_key: spark.conf.get(min_partitions_key, parallelism)
    }
