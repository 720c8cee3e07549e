"""Column expressions that operate on file paths reported by Spark."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from daytally.session import add_package_to_worker_path


def decode_path(column: str) -> Column:
    """URL-decode a path or file name from the `_metadata` column, preserving literal plus signs."""
    return F.url_decode(F.replace(column, F.lit("+"), F.lit("%2B")))


def footer_row_count(spark: SparkSession, url_column: str) -> Column:
    """Return the row count from each Parquet file's footer, read on the executors through Arrow's file systems."""
    add_package_to_worker_path(spark)
    return F.arrow_udf(_read_row_counts, "long")(url_column)


def _read_row_counts(urls: pa.Array) -> pa.Array:
    footers = (
        pq.read_metadata(re.sub("^s3[an]:", "s3:", url)) for url in urls.to_pylist()
    )
    return pa.array([footer.num_rows for footer in footers], pa.int64())
