"""Tests for streaming jobs with restarts, replays and out-of-order data."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from daytally import BY_CREATED_DAY
from daytally.streaming import jobs
from daytally.streaming.running import StreamJob, run_one_batch, run_stream
from daytally.streaming.sources import replay_input
from tests.odd_inputs import write_inputs
from tests.support import assert_rows

EARLY = datetime(2025, 5, 1, 10, 30)
LATE = datetime(2025, 5, 9)


def test_batches_are_not_deduplicated_across_streams(warehouse, tmp_path):
    row = (1, "mug", 1.0, "2025-05-01")
    stream = replay_input(
        warehouse.spark,
        write_inputs(tmp_path, {"product_feed": [(*row, EARLY)]}),
        "product_feed",
    )
    for checkpoint in ("first", "second"):
        run_stream(
            jobs.load_records(warehouse, stream, "target"), str(tmp_path / checkpoint)
        )
    assert_rows(warehouse.read("target"), [row, row])


@pytest.mark.parametrize("files", [1, 6])
def test_replay_stops_after_one_batch_and_resumes_from_checkpoint(
    spark, tmp_path, files
):
    spark.range(600, numPartitions=files).write.parquet(
        str(tmp_path / "numbers.parquet")
    )
    batches = []
    checkpoint = str(tmp_path / "checkpoint")
    stream = replay_input(spark, str(tmp_path), "numbers").select(
        "id", "_metadata.file_path"
    )
    job = StreamJob(stream, lambda batch_df, _: batches.append(batch_df.collect()))
    run_one_batch(job, checkpoint)
    assert list(map(len, batches)) == [200]
    run_stream(job, checkpoint)
    assert list(map(len, batches)) == [200, 200, 200]
    assert sorted(row.id for batch in batches for row in batch) == list(range(600))
    assert {
        "numbers.parquet" in row.file_path for batch in batches for row in batch
    } == {files == 6}


@pytest.mark.parametrize("files", [1, 12])
def test_replay_batch_size_is_bounded_for_large_input(spark, tmp_path, files):
    df = spark.range(12_000, numPartitions=files).selectExpr("xxhash64(id) AS id")
    df.write.parquet(str(tmp_path / "numbers.parquet"))
    batch_sizes = []
    stream = replay_input(spark, str(tmp_path), "numbers", batch_bytes=18_000)
    run_stream(
        StreamJob(stream, lambda batch_df, _: batch_sizes.append(batch_df.count())),
        str(tmp_path / "checkpoint"),
    )
    assert batch_sizes == [2000] * 6


def test_state_partition_count_is_set_by_caller_not_table(
    warehouse, timed, sample_inputs
):
    warehouse.table("target", BY_CREATED_DAY).append(timed())
    changes = replay_input(warehouse.spark, sample_inputs, "record_changes")
    assert (
        jobs.merge_changes(warehouse, changes, "target", 500).settings[
            "spark.sql.shuffle.partitions"
        ]
        == "500"
    )


def test_run_one_batch_propagates_exception(spark, tmp_path):
    stream = replay_input(
        spark, write_inputs(tmp_path, {"product_names": [(1, "mug")]}), "product_names"
    )
    with pytest.raises(StreamingQueryException, match="division by zero"):
        run_one_batch(StreamJob(stream, lambda *_: 1 / 0), str(tmp_path / "checkpoint"))
