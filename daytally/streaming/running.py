"""Start and stop streaming jobs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daytally.session import using_settings

# Spark runs the first batch immediately, then sleeps for this interval, during which it can be stopped cleanly.
_LONG_INTERVAL = "36500 days"
_POLL_SECONDS = 0.05


class StreamJob(NamedTuple):
    """A streaming DataFrame, the `foreachBatch` callback for its new or updated rows, and its required settings."""

    rows: DataFrame
    store: Callable[[DataFrame, int], object]
    settings: Mapping[str, str] | None = None


def run_stream(job: StreamJob, checkpoint: str, interval: str | None = None) -> None:
    """Run a job from `checkpoint` until it has caught up, or indefinitely if a trigger `interval` is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _managed_query(job, checkpoint, trigger) as query:
        query.awaitTermination()


def run_one_batch(job: StreamJob, checkpoint: str) -> None:
    """Run the next micro-batch of a job and stop, regardless of the remaining backlog."""
    with _managed_query(job, checkpoint, {"processingTime": _LONG_INTERVAL}) as query:
        while query.isActive and not query.lastProgress:
            query.awaitTermination(_POLL_SECONDS)
        if error := query.exception():
            raise error


@contextmanager
def _managed_query(
    job: StreamJob, checkpoint: str, trigger: Mapping[str, object]
) -> Iterator[StreamingQuery]:
    writer = (
        job.rows.writeStream.outputMode("update")
        .foreachBatch(job.store)
        .trigger(**trigger)
    )
    with using_settings(job.rows.sparkSession, job.settings or {}):
        query = writer.start(checkpointLocation=checkpoint)
    try:
        yield query
    finally:
        query.stop()
