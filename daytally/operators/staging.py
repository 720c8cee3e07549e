"""Staging of intermediate results in shared storage."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation

from daytally.folders import new_scratch_dir
from daytally.session import using_settings

_WRITE_SETTINGS = {
    # Upstream shuffle files are no longer needed once the rows are written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def stage(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and read them back from a new folder under `spark.checkpoint.dir`.

    The result survives the loss of executors and has no lineage. As Parquet, it can also be read by
    column. It is kept until the enclosing `staging_scope` ends, or else until the application does.
    """
    return _stage_until(rows, _cleanup.get())


def stage_and_observe(rows: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Stage `rows` and compute `aggregates` over them in the same pass."""
    observation = Observation()
    staged_df = stage(
        rows.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
    )
    return staged_df, observation.get


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the data staged inside the block or decorated function on exit."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def staged_result(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Stage the decorated function's result and clean up any intermediate data it staged."""

    @wraps(function)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_cleanup = _cleanup.get()
        with staging_scope():
            return _stage_until(function(*args, **kwargs), outer_cleanup)

    return wrapper


def _stage_until(rows: DataFrame, cleanup: ExitStack | None) -> DataFrame:
    spark = rows.sparkSession
    staging_dir = new_scratch_dir(spark, "stage")
    try:
        with using_settings(spark, _WRITE_SETTINGS):
            # Staged columns are mostly ids and hashes, which do not benefit from dictionary encoding.
            rows.write.option("parquet.enable.dictionary", False).parquet(
                staging_dir.path
            )
    finally:
        if cleanup:
            cleanup.callback(staging_dir.discard)
        else:
            staging_dir.discard_at_exit()
    return spark.read.schema(rows.schema).parquet(staging_dir.path)
