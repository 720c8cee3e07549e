"""Find near-duplicate line candidates by blocking, using scratch space about the size of the input text.

A line's blocks (its blocking keys) usually take more space than the line itself, so they are processed a few at a time,
in *block passes*. Each block is first shuffled as a six-byte *posting*, which is dropped unless a line of compatible
length has the same block. In a large corpus, many remaining matches are accidental. The postings are stored with their
lines' fingerprints in *segments*, then shuffled again with those fingerprints in smaller *comparison passes* (sweeps),
so false positives can be filtered out locally. Comparison passes are partitioned by length *band*. This keeps a line's
postings together, and those in the same *shard* need only one copy of its fingerprint. Each bucket is reduced to
*clusters*: connected components of lines with similar fingerprints. Every block of every line is searched, regardless
of how many passes that takes.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.arrays import (
    to_binary_array,
    to_list_array,
    binaries_to_values,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    run_bounds,
    run_sums,
    sorted_distinct,
)
from daytally.llm.batches import (
    Columns,
    flat_map_texts,
    map_batches,
    map_groups,
    rebatch_by_key,
)
from daytally.llm.components import label_components
from daytally.llm.line_prints import (
    BLOCKS,
    FINGERPRINT_WORDS,
    blocks_of,
    hamming_distances,
    length_levels,
    fingerprint_tolerance,
    outlines_of,
)
from daytally.operators.staging import stage, stage_and_observe, staged_result

# Scratch budgets for a block pass and a comparison pass, as multiples of the text size or the minimum size if larger.
_PASS_SHARE = 1.2
_SWEEP_SHARE = 0.6
_LEAST_SCRATCH_BYTES = 320 * 2**20
# A posting's `key` packs a truncated block hash (high bits) and a length class (low bits). `place` holds the low bits
# of the node ID, and nodes with the same high bits form a bundle. Postings are compared within hash partitions
# (`pile`), each covering a range of one block's values.
_POSTING_DTYPE = np.dtype([("key", np.uint32), ("place", np.uint16)])
_POSTINGS_SCHEMA = "bundle long, pile long, crowded boolean, marks binary"
# Lines sharing a block already have lengths within a factor of two, so length classes only subdivide that range.
_PLACE_BITS = 16
_CLASS_BITS = 6
_CLASSES_PER_DOUBLING = 63
_PILE_MARKS = 2**19
# Building segments takes three copies of each shared posting, plus space for the entries joined to it.
_SHARED_POSTING_SIZE_FACTOR = 4
# An entry holds a line's length, node ID and fingerprint. Shards store the length in the postings instead.
_ENTRY_WORDS = 2 + FINGERPRINT_WORDS
_PARCEL_ENTRY_WORDS = 1 + FINGERPRINT_WORDS
# In segments and shards, `key` is the truncated block hash and `place` is the line's index in the row's entries.
_SEGMENT_POSTING_DTYPE = np.dtype([("key", "<u4"), ("band", "<u2"), ("place", "<u2")])
_SHARD_POSTING_DTYPE = np.dtype([("key", "<u4"), ("length", "<u2"), ("place", "<u2")])
_SEGMENTS_SCHEMA = "entries binary, marks binary, bands array<struct<band: long, marks: long, lines: long>>"
_SHEET_LINES, _SHEETS_PER_TASK = 2048, 64
_BANDS_PER_DOUBLING = 4
_BANDS = 32 * _BANDS_PER_DOUBLING
# Memory budget for a decoded shard, and the size of each posting in it, including its sort key and rank.
_PARCEL_BYTES, _OPEN_MARK_BYTES = 64 * 2**20, 24
_MARKS_PER_TASK, _MARKS_AT_ONCE = 2**19, 2**15
_BATCHES_PER_CHUNK = 8
_PAIRS_PER_CHUNK = 8192
_LINKS_PER_CHUNK = 500_000
_PIVOTS = 3
# A block with about _CROWD_LINES lines or more is dense, and is spread across tasks to avoid skew.
# It is detected when at least _CROWD_SAMPLE of its lines appear in a sample.
_CROWD_LINES = 50_000
_CROWD_SAMPLE = 50
_MOST_CROWDS = 100_000


@staged_result
def find_circles(lines: DataFrame, threshold: float) -> DataFrame:
    """Return clusters of near-duplicate candidates as `(bucket, node)` rows.

    Any two lines with a common block, compatible lengths and similar fingerprints share a bucket.

    Each input row has a unique `node`, its normalized text in `content`, and that text's size in `content_bytes`.
    The search is fastest when adjacent lines have consecutive node IDs.
    """
    n_lines, text_bytes = lines.agg(
        F.count("*"), F.zeroifnull(F.sum("content_bytes"))
    ).first()
    scratch_bytes = max(text_bytes, _LEAST_SCRATCH_BYTES)
    dense_blocks = _find_dense_blocks(lines, n_lines, threshold)
    bundles = stage(
        flat_map_texts(
            lines, _bundle_entries, "bundle long, entries binary", ["content", "node"]
        )
    )
    block_bytes = _POSTING_DTYPE.itemsize * max(n_lines, 1)
    observed_shared_bytes = []
    postings_per_pass = (
        int(
            _SWEEP_SHARE
            * scratch_bytes
            / (_SHARD_POSTING_DTYPE.itemsize + 8 * _PARCEL_ENTRY_WORDS)
        )
        + 1
    )

    @staged_result
    def prepare_block_pass(blocks: range) -> DataFrame:
        """Return the segments, unioned with a `(bucket, node)` row for each member of a dense block."""
        shared_postings = _find_shared_postings(
            lines, n_lines, threshold, blocks, dense_blocks
        )
        postings, metrics = stage_and_observe(
            shared_postings, size=F.zeroifnull(F.sum(F.octet_length("marks")))
        )
        observed_shared_bytes.append(metrics["size"] // len(blocks) + 1)
        segments = _build_segments(bundles, postings.filter(~F.col("crowded")), n_lines)
        if not len(dense_blocks):
            return segments
        members = map_batches(
            postings.filter("crowded"), _iter_bucket_members, "bucket long, node long"
        )
        return segments.unionByName(members, allowMissingColumns=True)

    @staged_result
    def run_block_pass(blocks: range) -> DataFrame:
        segments = prepare_block_pass(blocks)
        results = (
            [segments.select("bucket", "node").dropna()] if len(dense_blocks) else []
        )
        band_bounds, passes = _plan_passes(segments, postings_per_pass)
        results += [
            _run_pass(segments, band_bounds, shards, n_postings, threshold)
            for shards, n_postings in passes
        ]
        return reduce(DataFrame.union, results).distinct()

    # The fraction of shared postings grows with the corpus. Assume all are shared until a pass has measured it.
    clusters, remaining_blocks = [], range(BLOCKS)
    while remaining_blocks:
        shared_bytes = max(observed_shared_bytes, default=block_bytes)
        blocks = _split_evenly(
            remaining_blocks,
            _PASS_SHARE
            * scratch_bytes
            / max(
                block_bytes + shared_bytes, _SHARED_POSTING_SIZE_FACTOR * shared_bytes
            ),
        )[0]
        clusters.append(run_block_pass(blocks))
        remaining_blocks = remaining_blocks[len(blocks) :]
    return reduce(DataFrame.union, clusters).distinct()


def _split_evenly(values: range, max_size: float) -> list[range]:
    """Split a range into nearly equal chunks of at most `max_size` values, but always at least one."""
    n_chunks = math.ceil(len(values) / max(int(max_size), 1))
    return [
        values[len(values) * i // n_chunks : len(values) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    ]


def _find_dense_blocks(lines: DataFrame, n_lines: int, threshold: float) -> np.ndarray:
    """Sample the lines to find dense blocks, whose members all bypass candidate filtering.

    Sampling only affects where pairs are compared, not whether they are.
    """
    min_block_size = max(_CROWD_LINES, n_lines * BLOCKS // _MOST_CROWDS)
    if n_lines < min_block_size:
        return np.zeros(0, np.uint64)

    def list_blocks(contents: pa.Array) -> Columns:
        return {
            "block": blocks_of(contents.to_pylist(), threshold).ravel().view(np.int64)
        }

    sample = lines.filter(
        F.pmod(F.xxhash64("node"), F.lit(min_block_size)) < _CROWD_SAMPLE
    ).repartition("node")
    counts = (
        flat_map_texts(sample, list_blocks, "block long", ["content"])
        .groupBy("block")
        .count()
    )
    dense_rows = counts.filter(F.col("count") >= _CROWD_SAMPLE).collect()
    return np.array([row.block for row in dense_rows], np.int64).view(np.uint64)


def _bundle_entries(contents: pa.Array, nodes: pa.Array) -> Columns:
    """Pack each line's length, node ID and fingerprint, with one row per run of lines from the same bundle."""
    header_columns = [
        column.to_numpy().astype(np.uint64)
        for column in (pc.utf8_length(contents), nodes)
    ]
    entries = np.column_stack([*header_columns, outlines_of(contents.to_pylist())])
    bounds = run_bounds(bundles := nodes.to_numpy() >> _PLACE_BITS)
    return {
        "bundle": bundles[bounds[:-1]],
        "entries": to_binary_array(entries.ravel(), np.diff(bounds) * _ENTRY_WORDS),
    }


def _find_shared_postings(
    lines: DataFrame, n_lines: int, threshold: float, blocks: range, crowds: np.ndarray
) -> DataFrame:
    """Return postings for blocks that are dense or shared by lines of compatible length, plus rare false positives."""
    emit_postings = partial(
        _emit_block_postings, threshold, blocks, n_lines // _PILE_MARKS + 1, crowds
    )
    postings = map_batches(
        lines.select("content", "node"), emit_postings, _POSTINGS_SCHEMA
    )
    shuffle_key = F.when(F.col("crowded"), F.xxhash64("bundle", "pile")).otherwise(
        F.col("pile")
    )
    return map_groups(
        postings.withColumn("route", shuffle_key),
        "route",
        partial(_drop_singleton_postings, threshold),
        _POSTINGS_SCHEMA,
    )


def _emit_block_postings(
    threshold: float,
    blocks: range,
    piles_per_block: int,
    crowds: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield hash-partitioned postings, combining several batches so each partition gets fewer, larger rows."""

    def extract_columns(batch: pa.RecordBatch) -> list[np.ndarray]:
        block_hashes = blocks_of(batch["content"].to_pylist(), threshold, blocks)
        return [
            batch["node"].to_numpy().copy(),
            pc.utf8_length(batch["content"]).to_numpy(),
            *block_hashes.T.copy(),
        ]

    while chunk := [
        extract_columns(batch) for batch in islice(batches, _BATCHES_PER_CHUNK)
    ]:
        columns = map(np.concatenate, zip(*chunk, strict=True))
        nodes, lengths = next(columns), next(columns)
        _, bundles = np.unique(nodes >> _PLACE_BITS, return_inverse=True)
        for block, hashes in zip(blocks, columns, strict=True):
            levels = length_levels(lengths, block)
            classes = (_CLASSES_PER_DOUBLING * (levels - np.floor(levels))).astype(
                np.uint32
            )
            partitions = ((hashes >> 32) * piles_per_block >> 32).view(np.int64)
            is_dense = np.isin(hashes, crowds)
            group_keys = 2 * (bundles * piles_per_block + partitions) + is_dense
            order = np.argsort(
                group_keys.astype(np.min_scalar_type(group_keys.max())), kind="stable"
            )
            postings = np.empty(len(order), _POSTING_DTYPE)
            bounds = run_bounds(group_keys[order])
            postings["key"], postings["place"] = (
                hashes.astype(np.uint32) << _CLASS_BITS | classes
            )[order], nodes[order]
            first_indices = order[bounds[:-1]]
            yield {
                "bundle": nodes[first_indices] >> _PLACE_BITS,
                "pile": partitions[first_indices] * BLOCKS + block,
                "crowded": is_dense[first_indices],
                "marks": to_binary_array(
                    postings.view(np.uint8), np.diff(bounds) * _POSTING_DTYPE.itemsize
                ),
            }


def _drop_singleton_postings(
    threshold: float, batch: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    """Drop non-dense postings unless a nearby key in their partition suggests a line of compatible length.

    All postings in a chain of nearby keys take the length class of the first, so they fall in the same band.
    """
    max_key_gap = int(_CLASSES_PER_DOUBLING * -math.log2(threshold) + 1e-3) + 1
    postings, counts = binaries_to_values(batch["marks"], _POSTING_DTYPE)
    keep_mask = np.repeat(batch["crowded"].to_numpy(zero_copy_only=False), counts)
    row_bounds = lengths_to_bounds(counts)
    classes = np.zeros(len(postings), np.uint8)
    for start, end in pairwise(row_bounds[bounds]):
        indexed_keys = np.sort(
            postings["key"][start:end].astype(np.uint64) << 32
            | np.arange(start, end, dtype=np.uint64)
        )
        matches = np.flatnonzero(np.diff(keys := indexed_keys >> 32) <= max_key_gap)
        chain_bounds = run_bounds(matches - np.arange(len(matches)))
        first_classes = np.repeat(
            keys[matches[chain_bounds[:-1]]] & (1 << _CLASS_BITS) - 1,
            np.diff(chain_bounds),
        )
        for indices in indexed_keys[matches].astype(np.uint32), indexed_keys[
            matches + 1
        ].astype(np.uint32):
            keep_mask[indices], classes[indices] = True, first_classes
    shared = postings.take(keep_indices := np.flatnonzero(keep_mask))
    shared["key"] = shared["key"] >> _CLASS_BITS << _CLASS_BITS | classes[keep_indices]
    payloads = to_binary_array(
        shared.view(np.uint8),
        np.diff(keep_indices.searchsorted(row_bounds)) * _POSTING_DTYPE.itemsize,
    )
    return {
        "bundle": batch["bundle"],
        "pile": batch["pile"],
        "crowded": batch["crowded"],
        "marks": payloads,
    }


def _decode_postings(batch: pa.RecordBatch) -> Columns:
    """Decode each posting into its `bucket`, `node`, `block` index and length `class`."""
    postings, counts = binaries_to_values(batch["marks"], _POSTING_DTYPE)
    partitions, bundles = (
        np.repeat(batch[name].to_numpy(), counts) for name in ("pile", "bundle")
    )
    return {
        "bucket": mix64(
            partitions.view(np.uint64) << 32 | postings["key"] >> _CLASS_BITS
        ).view(np.int64),
        "node": bundles << _PLACE_BITS | postings["place"],
        "block": np.repeat(batch["pile"].to_numpy() % BLOCKS, counts),
        "class": postings["key"] & (1 << _CLASS_BITS) - 1,
    }


def _iter_bucket_members(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    return map(_decode_postings, batches)


def _build_segments(bundles: DataFrame, marks: DataFrame, n_lines: int) -> DataFrame:
    """Join postings to their line entries and pack them into segments of similar-length lines.

    Each row holds the `entries`, their postings (`marks`), and counts of both per band. The join runs once and is
    reused by all comparison passes, since their number grows with the corpus.
    """
    parallelism = bundles.sparkSession.sparkContext.defaultParallelism
    n_partitions = parallelism * (
        n_lines // (parallelism * _SHEETS_PER_TASK * _SHEET_LINES) + 1
    )
    entry_rows = bundles.withColumns({"pile": F.lit(0), "marks": F.lit(b"")})
    combined = (
        marks.drop("crowded").withColumn("entries", F.lit(b"")).unionByName(entry_rows)
    )
    by_bundle = combined.repartition(n_partitions, "bundle").sortWithinPartitions(
        "bundle"
    )
    return map_batches(by_bundle, _pack_segments, _SEGMENTS_SCHEMA)


def _pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "bundle"):
        for start, end in pairwise(run_bounds(batch["bundle"].to_numpy())):
            yield _bundle_to_segments(batch[start:end])


def _bundle_to_segments(bundle: pa.RecordBatch) -> Columns:
    shared_postings, counts = binaries_to_values(bundle["marks"], _POSTING_DTYPE)
    has_posting = np.zeros(2**_PLACE_BITS, bool)
    row_by_position = np.zeros(2**_PLACE_BITS, np.int64)
    has_posting[shared_postings["place"]] = True
    entries = binaries_to_values(bundle["entries"])[0].reshape(-1, _ENTRY_WORDS)
    length_order = np.argsort(entries[:, 0])
    entries = entries.take(
        length_order[has_posting[entries[length_order, 1].astype(np.uint16)]], axis=0
    )
    row_by_position[entries[:, 1].astype(np.uint16)] = np.arange(len(entries))

    postings = np.empty(len(shared_postings), _SEGMENT_POSTING_DTYPE)
    lengths = entries[:, 0].astype(np.int64)
    bounds = lengths_to_bounds(counts)
    for start, end in pairwise(run_bounds(bounds[:-1] // _MARKS_AT_ONCE)):
        decoded = _decode_postings(bundle[start:end])
        chunk = postings[bounds[start] : bounds[end]]
        rows = row_by_position[decoded["node"].astype(np.uint16)]
        chunk["key"], chunk["band"], chunk["place"] = (
            decoded["bucket"],
            _length_bands(decoded, lengths[rows]),
            rows,
        )
    postings.view("<u8").sort()

    group_keys = (postings["place"] // _SHEET_LINES).astype(
        np.int64
    ) * _BANDS + postings["band"]
    n_postings = np.bincount(group_keys)
    n_lines = np.bincount(group_keys[run_bounds(postings.view("<u8") >> 32)[:-1]])
    segments, bands = np.divmod(nonempty := np.flatnonzero(n_postings), _BANDS)
    band_counts = pa.StructArray.from_arrays(
        [bands, n_postings[nonempty], n_lines[nonempty]], ["band", "marks", "lines"]
    )
    postings["place"] %= _SHEET_LINES
    return {
        "entries": to_binary_array(
            entries.ravel(),
            np.bincount(np.arange(len(entries)) // _SHEET_LINES) * _ENTRY_WORDS,
        ),
        "marks": to_binary_array(
            postings.view("<u8"), run_sums(n_postings[nonempty], run_bounds(segments))
        ),
        "bands": to_list_array(band_counts, np.bincount(segments)),
    }


def _length_bands(marks: Columns, lengths: np.ndarray) -> np.ndarray:
    """Map each posting's length class to a band. The line's actual length only selects the factor-of-two range."""
    levels = (
        np.floor(length_levels(lengths, marks["block"]))
        + marks["class"] / _CLASSES_PER_DOUBLING
    )
    return (_BANDS_PER_DOUBLING * (levels + 1 - marks["block"] / BLOCKS)).astype(
        np.uint16
    )


def _plan_passes(
    segments: DataFrame, postings_per_pass: int
) -> tuple[np.ndarray, list[tuple[range, int]]]:
    """Return each band's shard bounds, and the shard range and estimated posting count of each comparison pass.

    A band too large for one shard is split by block hash. A shard has at most one entry per posting or per line.
    """
    n_postings, n_lines = np.zeros((2, _BANDS), np.int64)
    for band, posting_count, line_count in (
        segments.select(F.inline("bands"))
        .groupBy("band")
        .sum("marks", "lines")
        .collect()
    ):
        n_postings[band], n_lines[band] = posting_count, line_count
    entry_bytes = 8 * _PARCEL_ENTRY_WORDS
    posting_bytes = _OPEN_MARK_BYTES * n_postings
    splits_by_postings = (posting_bytes + entry_bytes * n_postings) // _PARCEL_BYTES
    splits_by_lines = posting_bytes // np.maximum(
        _PARCEL_BYTES - entry_bytes * n_lines, 1
    )
    n_shards = (
        np.maximum(
            np.minimum(splits_by_postings, splits_by_lines),
            n_postings // postings_per_pass,
        )
        + 1
    )
    sizes = np.repeat(n_postings // n_shards, n_shards)
    bounds = run_bounds(np.cumsum(sizes) // postings_per_pass).tolist()
    return lengths_to_bounds(n_shards), [
        (range(start, end), int(sizes[start:end].sum()))
        for start, end in pairwise(bounds)
    ]


def _run_pass(
    segments: DataFrame,
    band_bounds: np.ndarray,
    wanted: range,
    n_postings: int,
    threshold: float,
) -> DataFrame:
    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    n_partitions = parallelism * (n_postings // (parallelism * _MARKS_PER_TASK) + 1)
    first_band, last_band = (
        band_bounds.searchsorted([wanted[0], wanted[-1]], "right") - 1
    ).tolist()
    selected = segments.filter(
        F.exists("bands.band", lambda band: band.between(first_band, last_band))
    ).select("entries", "marks")
    shards = map_batches(
        selected,
        partial(_pack_shards, band_bounds, wanted),
        "parcel long, entries binary, marks binary",
    )
    return stage(
        map_groups(
            shards,
            "parcel",
            partial(_cluster_shards, threshold),
            "bucket long, node long",
            n_partitions,
        )
    )


def _decode_entries(
    batch: pa.RecordBatch, entry_words: int, posting_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode segments or shards into entries, postings, and the entry index of each posting."""
    words, sizes = binaries_to_values(batch["entries"])
    postings, counts = binaries_to_values(batch["marks"], posting_dtype)
    entry_indices = (
        np.repeat(
            (lengths_to_bounds(sizes)[:-1] // entry_words).astype(np.int32), counts
        )
        + postings["place"]
    )
    return words.reshape(-1, entry_words), postings, entry_indices


def _pack_shards(
    band_bounds: np.ndarray, wanted: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pack the postings and one entry per line for each shard in `wanted`.

    Several batches are combined so each shard gets fewer, larger rows.
    """
    while batch_group := list(islice(batches, _BATCHES_PER_CHUNK)):
        entries, postings, entry_indices = _decode_entries(
            pa.concat_batches(batch_group), _ENTRY_WORDS, _SEGMENT_POSTING_DTYPE
        )
        # Clamp lengths to fit the posting field. All lines above the limit are treated as compatible in length.
        lengths = np.minimum(
            entries[:, 0], np.iinfo(_SHARD_POSTING_DTYPE["length"]).max
        )
        shard_ids = band_bounds[postings["band"]] + (
            postings["key"] * np.diff(band_bounds)[postings["band"]] >> 32
        )
        selected = np.flatnonzero(
            (shard_ids >= wanted.start) & (shard_ids < wanted.stop)
        )
        selected = selected[
            np.argsort(
                shard_ids[selected].astype(np.min_scalar_type(wanted.stop)),
                kind="stable",
            )
        ]
        for start in range(0, len(selected), _MARKS_AT_ONCE):
            chunk = selected[start : start + _MARKS_AT_ONCE]
            packed = postings.take(chunk).view(_SHARD_POSTING_DTYPE)
            chunk_shards = shard_ids[chunk]
            chunk_rows = entry_indices[chunk]
            bounds = run_bounds(chunk_shards)
            line_bounds = run_bounds(chunk_shards << 32 | chunk_rows)
            n_lines = np.diff(line_bounds.searchsorted(bounds))
            packed["length"], packed["place"] = lengths[chunk_rows], np.repeat(
                concat_ranges(0, n_lines), np.diff(line_bounds)
            )
            chunk_entries = entries.take(chunk_rows[line_bounds[:-1]], axis=0)[:, 1:]
            yield {
                "parcel": chunk_shards[bounds[:-1]],
                "entries": to_binary_array(
                    chunk_entries.ravel(), n_lines * _PARCEL_ENTRY_WORDS
                ),
                "marks": to_binary_array(packed.view("<u8"), np.diff(bounds)),
            }


def _cluster_shards(threshold: float, batch: pa.RecordBatch, _: np.ndarray) -> Columns:
    """Return the members of each cluster, labeled by its smallest node ID so clusters of the same group merge."""
    entries, postings, entry_indices = _decode_entries(
        batch, _PARCEL_ENTRY_WORDS, _SHARD_POSTING_DTYPE
    )
    nodes, ranks = np.unique(entries[:, 0].view(np.int64), return_inverse=True)
    order = np.argsort(
        keys := postings["key"].astype(np.uint64) << 32 | postings["length"]
    )
    bucket_bounds = run_bounds(postings["key"][order])
    memberships = []
    for start, end in pairwise(
        bucket_bounds[run_bounds(bucket_bounds[:-1] // _MARKS_AT_ONCE)]
    ):
        chunk_rows = entry_indices[chunk := order[start:end]]
        clusters = _cluster_by_fingerprint(
            keys[chunk], entries.take(chunk_rows, axis=0)[:, 1:].copy(), threshold
        )
        chunk_ranks = ranks[chunk_rows]
        labels = ranks[chunk_rows]
        np.minimum.at(labels, clusters, chunk_ranks)
        members = np.flatnonzero(np.bincount(clusters)[clusters] > 1)
        memberships.append(labels[clusters[members]] << 32 | chunk_ranks[members])
    distinct = sorted_distinct(np.concatenate(memberships))
    return {"bucket": nodes[distinct >> 32], "node": nodes[distinct.astype(np.uint32)]}


def _cluster_by_fingerprint(
    keys: np.ndarray, fingerprints: np.ndarray, threshold: float
) -> np.ndarray:
    """Label each row with the index of the first row in its cluster.

    `keys` must be sorted, with the bucket in the high 32 bits and the line length in the low 32 bits.
    """
    rows = np.arange(len(keys))
    lengths = keys.astype(np.uint32)
    bounds = run_bounds(keys >> 32)
    tolerances = fingerprint_tolerance(lengths, threshold)
    sizes = np.diff(bounds)

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            hamming_distances(
                fingerprints.take(left, axis=0), fingerprints.take(right, axis=0)
            )
            <= tolerances[left] + tolerances[right]
        )

    # Rows matching a bucket's best pivot form its core. They need no pairwise comparison, which keeps duplicates cheap.
    clusters = rows.copy()
    in_core = np.zeros(len(rows), bool)
    for attempt in range(_PIVOTS):
        pivots = np.repeat(bounds[:-1] + sizes * (attempt + 1) // (_PIVOTS + 1), sizes)
        matches = are_similar(rows, pivots)
        is_better = np.repeat(
            run_sums(matches, bounds) > run_sums(in_core, bounds), sizes
        )
        clusters[is_better], in_core[is_better] = (
            np.where(matches, pivots, rows)[is_better],
            matches[is_better],
        )

    non_core, core = rows[~in_core], rows[in_core]
    min_keys = keys[non_core] >> 32 << 32 | (lengths[non_core] * threshold).astype(
        np.uint64
    )
    max_keys = keys[non_core] >> 32 << 32 | np.minimum(
        lengths[non_core] / threshold + 1, 2**32 - 1
    ).astype(np.uint64)
    edges, n_edges = [np.stack([rows, clusters])], 0
    for candidates, offsets in (non_core, np.arange(len(non_core)) + 1), (
        core,
        keys[core].searchsorted(min_keys),
    ):
        counts = keys[candidates].searchsorted(max_keys, "right") - offsets
        for start, end in pairwise(
            run_bounds(lengths_to_bounds(counts)[:-1] // _PAIRS_PER_CHUNK)
        ):
            chunk = slice(start, end)
            left, right = (
                np.repeat(non_core[chunk], counts[chunk]),
                candidates[concat_ranges(offsets[chunk], counts[chunk])],
            )
            matches = np.flatnonzero(are_similar(left, right))
            if len(matches):
                edges.append(np.stack([left[matches], right[matches]]))
                n_edges += len(matches)
            if n_edges > _LINKS_PER_CHUNK:
                edges = [
                    np.stack([rows, label_components(len(rows), np.hstack(edges))])
                ]
                n_edges = 0
    return label_components(len(rows), np.hstack(edges))
