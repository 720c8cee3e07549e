"""Streaming sources backed by Parquet files."""

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally.folders import new_scratch_dir
from daytally.sources.inputs import input_path, read_input


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using a declared schema."""
    options = {"maxFilesPerTrigger": files_per_batch, "recursiveFileLookup": True}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def replay_input(
    spark: SparkSession,
    folder: str,
    name: str,
    min_batches: int = 3,
    batch_bytes: int = 8 * 1024**3,
) -> DataFrame:
    """Replay an input as a stream of roughly `min_batches` or more batches, each up to about `batch_bytes`.

    A batch consists of whole files. If the input files are too large for that, they are first rewritten as
    smaller files in a scratch directory. Otherwise they are read in place.
    """
    df = read_input(spark, folder, name)
    path = input_path(folder, name)
    file_stats = _get_file_stats(spark, path)
    if file_stats.number < min_batches or file_stats.largest > batch_bytes:
        num_files = max(min_batches, math.ceil(file_stats.total / batch_bytes))
        scratch_dir = new_scratch_dir(spark, "replay")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_files)).parquet(
            scratch_dir.path
        )
        scratch_dir.discard_at_exit()
        path = scratch_dir.path
        file_stats = _get_file_stats(spark, scratch_dir.path)
    files_per_batch = max(
        min(round(file_stats.number / min_batches), batch_bytes // file_stats.largest),
        1,
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _get_file_stats(spark: SparkSession, path: str) -> Row:
    size_aggregates = F.zeroifnull(F.sum("length")).alias("total"), F.max(
        "length"
    ).alias("largest")
    return (
        spark.read.format("binaryFile")
        .load(path)
        .agg(F.count("*").alias("number"), *size_aggregates)
        .first()
    )
