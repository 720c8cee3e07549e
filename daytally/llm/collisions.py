"""Find the few rows that share a hash with another row, at a fraction of the cost of grouping by every hash.

Each row has a 64-bit key and a binary column with a fixed number of uniformly distributed 64-bit hashes. These are
shuffled as arrays, in shards of bounded size (the `parcel` column), and compared by sorting. If a hash repeats within
a chunk of batches, only two of its entries are routed to its shard, so very common hashes do not cause skew.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from daytally.llm.arrays import (
    to_binary_array,
    binaries_to_matrix,
    binaries_to_values,
    mix64,
    run_bounds,
    sorted_distinct,
)
from daytally.llm.batches import Columns, map_groups
from daytally.session import add_package_to_worker_path

NO_HASH = 0

_HASHES_PER_SHARD = 500_000
_BATCHES_PER_CHUNK = 4


def find_colliding_entries(df: DataFrame, key: str, hashes: Column | str) -> DataFrame:
    """Return a `(hash, key)` row for each occurrence of a repeated hash, with rare false positives."""
    return map_groups(
        _shard_entries(df.select(key, hashes)),
        "parcel",
        _find_shard_collisions,
        "hash long, key long",
    )


def find_colliding_keys(df: DataFrame, key: str, hashes: Column | str) -> DataFrame:
    """Return the distinct keys of the entries that `find_colliding_entries` reports."""

    def find_shard_keys(batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        return {key: sorted_distinct(_find_shard_collisions(batch, bounds)["key"])}

    return map_groups(
        _shard_entries(df.select(key, hashes)), "parcel", find_shard_keys, f"{key} long"
    ).distinct()


def _shard_entries(entries: DataFrame) -> DataFrame:
    add_package_to_worker_path(entries.sparkSession)
    total_hashes = entries.count() * sum(
        len(hashes) // 8 for _, hashes in entries.take(1)
    )
    pack = partial(_pack_shards, total_hashes // _HASHES_PER_SHARD + 1)
    return entries.mapInArrow(
        pack, "parcel long, settled boolean, hashes binary, keys binary"
    )


def _pack_shards(
    n_parcels: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_shard_batch(
        routing_hashes: np.ndarray,
        hashes: np.ndarray,
        keys: np.ndarray,
        known_collision: bool,
    ) -> pa.RecordBatch:
        shard_ids = ((routing_hashes >> 32) * n_parcels >> 32).view(np.int64)
        bounds = run_bounds(shard_ids)
        sizes = np.diff(bounds)
        payload = {
            "hashes": to_binary_array(hashes, sizes),
            "keys": to_binary_array(keys, sizes),
        }
        return pa.record_batch(
            {
                "parcel": shard_ids[bounds[:-1]],
                "settled": np.full(len(sizes), known_collision),
                **payload,
            }
        )

    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        row_keys, binaries = pa.concat_batches(chunk).columns
        matrix = binaries_to_matrix(binaries)
        order, _ = _sort_by_prefix(matrix.ravel())
        hashes, keys = (
            matrix.ravel()[order],
            row_keys.to_numpy()[order // matrix.shape[1]],
        )
        is_third_or_later = np.zeros(len(hashes), bool)
        is_third_or_later[2:] = (hashes[2:] == hashes[1:-1]) & (
            hashes[2:] == hashes[:-2]
        )
        candidates, confirmed = (
            np.flatnonzero(mask & (hashes != NO_HASH))
            for mask in (~is_third_or_later, is_third_or_later)
        )
        yield build_shard_batch(
            hashes[candidates],
            hashes[candidates],
            keys[candidates],
            known_collision=False,
        )
        # Confirmed collisions need no further comparison, so salt them to spread them across shards.
        salted_hashes = np.sort(mix64(hashes[confirmed] + confirmed.view(np.uint64)))
        yield build_shard_batch(
            salted_hashes, hashes[confirmed], keys[confirmed], known_collision=True
        )


def _find_shard_collisions(batch: pa.RecordBatch, _: np.ndarray) -> Columns:
    (hashes, lengths), (keys, _) = binaries_to_values(
        batch["hashes"]
    ), binaries_to_values(batch["keys"])
    is_collision = np.repeat(batch["settled"].to_numpy(zero_copy_only=False), lengths)
    # Hashes in a shard have similar high bits, so remix them to make the prefix depend on all bits.
    order, prefixes = _sort_by_prefix(mix64(hashes))
    duplicate_indices = np.flatnonzero(prefixes[1:] == prefixes[:-1])
    is_collision[order[duplicate_indices]] = is_collision[
        order[duplicate_indices + 1]
    ] = True
    return {
        "hash": hashes[is_collision].view(np.int64),
        "key": keys[is_collision].view(np.int64),
    }


def _sort_by_prefix(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by high bits and return (indices, prefixes). Packing the index into the low bits avoids an argsort."""
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    return (packed & (1 << index_bits) - 1).view(np.int64), packed >> index_bits
