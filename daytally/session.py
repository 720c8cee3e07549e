"""Spark session creation and configuration."""

import ast
import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Above 2,000 shuffle partitions Spark averages block sizes, which hides a skewed date from
    # adaptive query execution unless skewed blocks are reported individually.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Let a local session's Python workers import this package even if it is not installed.

    On a cluster the package is installed on the executors or submitted with `--py-files`.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if (
        is_local(spark)
        and package_dir.is_dir()
        and package_dir.name not in (Path(file).name for file in sc.listFiles)
    ):
        sc.addFile(str(package_dir), recursive=True)


def source_bytes(df: DataFrame) -> int:
    """Return the unfiltered size in bytes of the files or other sources of `df`, without running a job."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def source_file_count(df: DataFrame) -> int:
    """Return the number of input files of `df`, without running a job or fetching their paths from the JVM."""
    return len(df._jdf.inputFiles())


def read_settings(
    dict_literal: str | None = None, pairs: Iterable[str] = ()
) -> dict[str, str]:
    """Parse session settings from a dictionary literal and `key=value` pairs. The pairs take precedence.

    Settings only tune a job and never define its logic, so malformed ones are skipped with a warning.
    """
    settings = {}
    if dict_literal:
        try:
            settings = {
                str(key): str(value)
                for key, value in ast.literal_eval(dict_literal).items()
            }
        except (ValueError, SyntaxError, TypeError, AttributeError):
            log.warning("Ignoring session settings that are not a dictionary literal")
    for pair in pairs:
        key, separator, value = pair.partition("=")
        if key and separator:
            settings[key] = value
        else:
            log.warning("Ignoring the session setting %r: expected key=value", key)
    return settings


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {}
    try:
        for key, value in settings.items():
            previous_value = spark.conf.get(key, None)
            spark.conf.set(key, value)
            previous_settings[key] = previous_value
        yield
    finally:
        for key, previous_value in previous_settings.items():
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)
