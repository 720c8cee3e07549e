"""Apply vectorized functions to DataFrame rows in slices of bounded size.

A slice holds about half a megabyte of text, so a task's memory usage depends only on its longest single text.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daytally.llm.arrays import lengths_to_bounds, run_bounds
from daytally.session import add_package_to_worker_path

Columns = Mapping[str, np.ndarray | pa.Array | list]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_BYTES = 512 * 1024
_ROW_BYTES = 256

# After freeing a block of this size, glibc reuses scratch memory across slices, avoiding repeated page faults.
np.empty(30 * 2**20, np.uint8)


def make_text_udf(
    function: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the fields of `schema`.

    `function` takes an array of texts and any further arguments as arrays. It returns one value per text and field.
    """
    _configure_arrow_batch_size(SparkSession.active())
    output_schema = StructType.fromDDL(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _release_memory_after(batches):
            results = (
                function(*batch[row_slice].flatten())
                for row_slice in _plan_slices(batch.field(0))
            )
            yield pa.concat_batches(
                [_to_record_batch(result, output_schema) for result in results]
            ).to_struct_array()

    struct_udf = F.arrow_udf(process_batches, output_schema)
    return lambda *cols: struct_udf(F.struct(*cols))


def flat_map_texts(
    rows: DataFrame,
    function: Callable[..., Columns],
    schema: str,
    input_cols: Sequence[str] = ("text",),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Map each text to zero or more output rows.

    `function` takes `input_cols` as arrays, with the text column first, and returns the columns of `schema`.
    If `carry` lists passthrough columns, it must also return `row`: the input index of each output row.
    """
    _configure_arrow_batch_size(rows.sparkSession)
    output_schema = StructType(
        [*rows.select(*carry).schema, *StructType.fromDDL(schema)]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _release_memory_after(batches):
            for row_slice in _plan_slices(batch[input_cols[0]]):
                result = function(*(batch[name][row_slice] for name in input_cols))
                passthrough = {
                    name: batch[name][row_slice].take(result["row"]) for name in carry
                }
                yield _to_record_batch({**result, **passthrough}, output_schema)

    return rows.select(*dict.fromkeys([*input_cols, *carry])).mapInArrow(
        process_batches, output_schema
    )


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[..., Columns],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Like `applyInArrow`, but for many small groups: each call processes a batch of complete groups.

    `function` takes the batch and its group boundaries. `key` must be a non-null integer column, and the
    caller must ensure that no group is large. `tasks` sets the partition count; by default Spark chooses it.
    """
    _configure_arrow_batch_size(rows.sparkSession)
    output_schema = StructType.fromDDL(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _release_memory_after(rebatch_by_key(batches, key)):
            yield _to_record_batch(
                function(batch, run_bounds(batch[key].to_numpy())), output_schema
            )

    # Hash the key: after a join on it, Spark would otherwise skip this shuffle and might split the join's partitions.
    partitioned = (
        rows.repartition(tasks, F.xxhash64(key))
        if tasks
        else rows.repartition(F.xxhash64(key))
    )
    return partitioned.sortWithinPartitions(key).mapInArrow(
        process_batches, output_schema
    )


def map_batches(
    rows: DataFrame, function: Callable[[Iterator], Iterator[Columns]], schema: str
) -> DataFrame:
    """Like `mapInArrow`, with small batches. `function` takes a task's batches and yields the columns of `schema`."""
    _configure_arrow_batch_size(rows.sparkSession)
    output_schema = StructType.fromDDL(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, output_schema)
            for columns in _release_memory_after(function(batches))
        )

    return rows.mapInArrow(process_batches, output_schema)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over `texts` in slices of bounded size."""
    return (texts[row_slice] for row_slice in _plan_slices(texts))


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured. It stays set because results are evaluated lazily.

    The executor and each of its workers retain buffers several times the size of the largest batch processed.
    """
    add_package_to_worker_path(spark)
    spark.conf.set(
        _BATCH_BYTES_SETTING,
        spark.conf.get(_BATCH_BYTES_SETTING, str(8 * _SLICE_BYTES)),
    )


def _release_memory_after(batches: Iterator) -> Iterator:
    """Yield the batches, then release unused Arrow memory so other workers can use it while this one is idle."""
    yield from batches
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by `key` so that no group is split across batches."""
    pending = []
    for batch in batches:
        if pending and batch[key][-1:].equals(pending[0][key][:1]):
            pending.append(batch)
            continue
        rows = pa.concat_batches([*pending, batch])
        last_group_start = run_bounds(rows[key].to_numpy())[-2]
        if last_group_start:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    if pending:
        yield pa.concat_batches(pending)


def _plan_slices(texts: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    return (
        slice(*pair)
        for pair in pairwise(run_bounds(lengths_to_bounds(sizes)[:-1] // _SLICE_BYTES))
    )


def _to_record_batch(columns: Columns, schema: StructType) -> pa.RecordBatch:
    return pa.record_batch(
        [columns[name] for name in schema.names], schema=to_arrow_schema(schema)
    )
