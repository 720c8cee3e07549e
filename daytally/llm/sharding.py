"""Deterministic shuffling of documents into shards whose row counts differ by at most one."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.errors import InvalidArgumentError
from daytally.llm.arrays import mix64, random_keys
from daytally.llm.rows import number_rows, unnest_columns
from daytally.session import add_package_to_worker_path

_ROUNDS = 6


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded, invertible permutation of `range(size)` that supports random access.

    A Feistel network permutes all integers of a given even bit width. Out-of-range outputs are fed back through
    the network until they are below `size` (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._forward)

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their row numbers."""
        return self._walk(positions, self._backward)

    @property
    def _half_bits(self) -> int:
        return ((self.size - 1).bit_length() + 1) // 2

    def _walk(self, values: np.ndarray, network: Callable) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise InvalidArgumentError(
                f"The permutation covers only the {self.size} integers from 0"
            )
        mask = (1 << self._half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left, right = network(
                values[pending] >> self._half_bits, values[pending] & mask, mask
            )
            values[pending] = left << self._half_bits | right
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _forward(
        self, left: np.ndarray, right: np.ndarray, mask: int
    ) -> tuple[np.ndarray, np.ndarray]:
        for key in random_keys(_ROUNDS, self.seed):
            left, right = right, left ^ (mix64(right + key) & mask)
        return left, right

    def _backward(
        self, left: np.ndarray, right: np.ndarray, mask: int
    ) -> tuple[np.ndarray, np.ndarray]:
        for key in random_keys(_ROUNDS, self.seed)[::-1]:
            left, right = right ^ (mix64(left + key) & mask), left
        return left, right


def assign_shards(documents: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add `row_number`, `shard` and `slot` (consecutive within a shard), replacing any columns with these names.

    Rows are numbered in `doc_id` order. Given `position = FeistelPermutation(total_rows, seed).positions(row_number)`,
    the shard is `position % num_shards` and the slot is `position // num_shards`, so a data loader can compute the
    mapping in either direction. The assignment is independent of the input partitioning.

    Every row gets a unique slot, even if its text is null, empty or very long. Null ids sort first, duplicate ids
    are ordered by text hash, and any remaining ties are ordered arbitrarily. Empty input returns no rows.
    """
    if num_shards < 1:
        raise InvalidArgumentError("There must be at least one shard")
    add_package_to_worker_path(documents.sparkSession)
    numbered_df, total_rows = number_rows(
        documents, [F.col("doc_id"), F.xxhash64("text")]
    )
    permutation = FeistelPermutation(total_rows, seed)

    @F.arrow_udf("long")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    position = permute_row_numbers("number")
    slot = F.call_function("div", position, F.lit(num_shards))
    return unnest_columns(
        numbered_df,
        row_number=F.col("number"),
        shard=(position % num_shards).cast("int"),
        slot=slot,
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, with a `shard=N` partition per non-empty shard.

    A large shard is written by multiple tasks. Reading its files in filename order yields its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
