"""Detect near-duplicate documents with b-bit MinHash (Li and König, 2010).

LSH banding of the signatures generates candidate pairs. The low bits of each signature value are packed into a
sketch of a few machine words, so a popcount estimates each pair's similarity. Exact Jaccard similarity is computed
only for pairs that may reach the threshold.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from daytally.errors import InvalidArgumentError
from daytally.llm.arrays import (
    to_list_array,
    binaries_to_matrix,
    lengths_to_bounds,
    matrix_to_binaries,
    mix64,
    random_keys,
    run_sums,
    sorted_distinct,
)
from daytally.llm.batches import Columns, flat_map_texts
from daytally.llm.components import with_component
from daytally.llm.linking import COMPARISON_GROUP_SIZE, link_similar
from daytally.llm.rows import (
    DOCUMENT_KEY,
    nest_columns,
    document_key,
    fetch_texts,
    join_aggregate,
    unnest_columns,
)
from daytally.llm.words import NOT_SPACE, Words
from daytally.operators.staging import stage, staged_result

# For a pair exactly at the threshold: the allowed LSH false-negative rate, and the estimate's margin in standard errors.
_BAND_MISS_RATE = 1e-5
_ESTIMATE_MARGIN = 5
_SHINGLES_PER_CHUNK = 512


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and the sketching and comparison steps for near-duplicate detection.

    A document is represented as its set of shingles of `shingle_words` words, after lowercasing A-Z and splitting on
    ASCII whitespace. A shorter document forms a single shingle. Shingles are compared by 64-bit hash. Two documents
    match if the Jaccard similarity of their sets is at least `threshold`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 256
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise InvalidArgumentError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        if self.permutations < 64 or self.permutations % 64 or not 1 <= self.bits <= 8:
            raise InvalidArgumentError(
                "Take a multiple of 64 permutations, and 1 to 8 bits of each"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that meets `_BAND_MISS_RATE` at the threshold, or 1 if none does."""
        rows = np.arange(1, self.permutations + 1)
        miss_rates = (1 - self.threshold**rows) ** (self.permutations // rows)
        return int(rows[miss_rates <= _BAND_MISS_RATE].max(initial=1))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words(pc.ascii_lower(texts), NOT_SPACE)
        first_words, shingles = words.shingles(self.shingle_words)
        sets = [
            sorted_distinct(shingles[start:end])
            for start, end in pairwise(first_words.searchsorted(words.bounds))
        ]
        for row in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            word_hashes = words.hashes[words.bounds[row] : words.bounds[row + 1]]
            sets[row] = np.array([xxh3_64_intdigest(word_hashes)], np.uint64)
        return sets

    def sign(self, texts: pa.Array) -> Columns:
        """Compute each text's shingle count, shingle set digest, LSH buckets and packed b-bit sketch."""
        sets = self.shingle_sets(texts)
        keys = random_keys(self.permutations, self.seed)
        signatures = mix64(_compute_signatures(sets, keys.astype(np.uint32) | 1) + keys)
        banded = signatures[:, : self.permutations - self.permutations % self.band_rows]
        bit_planes = [
            np.packbits(signatures.astype(np.uint8) >> bit & 1, axis=1)
            for bit in range(self.bits)
        ]
        return {
            "row": np.arange(len(sets)),
            "n_shingles": [len(shingles) for shingles in sets],
            "set_digest": [xxh3_128_digest(shingles) for shingles in sets],
            "buckets": matrix_to_binaries(
                banded.reshape(len(sets), -1, self.band_rows).sum(axis=2)
            ),
            "sketch": matrix_to_binaries(np.hstack(bit_planes)),
        }

    def full_sets(self, texts: pa.Array) -> Columns:
        """Return each text's full shingle set as `content`, for exact comparison by `confirm`."""
        sets = self.shingle_sets(texts)
        content = to_list_array(
            np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
        )
        return {"row": np.arange(len(sets)), "content": content}

    def estimate(self, sketches: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from packed sketches, correcting for random collisions in the low bits."""
        diff_planes = (sketches ^ other_sketches).reshape(
            -1, self.bits, self.permutations // 64
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(diff_planes, axis=1)).sum(
            axis=1
        )
        return 1 - mismatches / self.permutations / (1 - 2.0**-self.bits)

    def buckets_of(self, items: pa.RecordBatch) -> np.ndarray:
        return binaries_to_matrix(items["buckets"])

    def are_close(self, sketches: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        no_collision_prob = 1 - 2.0**-self.bits
        mismatch_prob = (1 - self.threshold) * no_collision_prob
        standard_error = (
            math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.permutations)
            / no_collision_prob
        )
        return (
            self.estimate(sketches, other_sketches)
            >= self.threshold - _ESTIMATE_MARGIN * standard_error
        )

    def confirm(self, shingles: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        bounds = lengths_to_bounds([len(candidate) for candidate in candidates])
        is_shared = pc.is_in(np.concatenate(candidates), pa.array(shingles)).to_numpy(
            zero_copy_only=False
        )
        intersection_sizes = run_sums(is_shared, bounds)
        union_sizes = len(shingles) + np.diff(bounds) - intersection_sizes
        return (
            intersection_sizes * self._exact_threshold.denominator
            >= union_sizes * self._exact_threshold.numerator
        )

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()


@staged_result
def group_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    meeting_size: int = COMPARISON_GROUP_SIZE,
) -> DataFrame:
    """Assign each row of `documents` to a connected component of near duplicates.

    The output columns are `doc_id`, the document key, `n_shingles`, `component_id` (the component's smallest id) and
    `is_first`, which marks that document. Matches are verified, so there are no false positives. With the default
    sketch, about one in 100,000 pairs exactly at the threshold is missed, and far fewer above it.

    Identical shingle sets are deduplicated before the search, so exact copies add no comparisons. Long texts are not
    truncated. A null or blank text has no shingles and forms its own component. Rows that share an id are each
    matched on their own text, and duplicate rows get the same result. Null ids sort last, so `component_id` is null
    only if every id in the component is null. Other columns are ignored. Empty input returns no rows.
    """
    keyed = documents.select("doc_id", *document_key(), "text")
    schema = "n_shingles long, set_digest binary, buckets binary, sketch binary"
    signatures = stage(
        flat_map_texts(keyed, minhash.sign, schema, carry=["doc_id", *DOCUMENT_KEY])
    )
    doc_ref = F.struct(*DOCUMENT_KEY, "doc_id")
    distinct_sets = stage(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("set_digest")
        .agg(
            F.min(doc_ref).alias("first"),
            *(
                F.first(name).alias(name)
                for name in ("n_shingles", "buckets", "sketch")
            ),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    def fetch_shingle_sets(candidates: DataFrame) -> DataFrame:
        candidate_keys = candidates.select("node", "first.doc_rank", "first.doc_hash")
        texts = fetch_texts(keyed, candidate_keys).join(candidate_keys, DOCUMENT_KEY)
        return flat_map_texts(
            texts, minhash.full_sets, "content array<long>", carry=["node"]
        )

    items = distinct_sets.withColumn("content_bytes", 8 * F.col("n_shingles"))
    components = link_similar(items, fetch_shingle_sets, minhash, meeting_size)
    grouped = stage(
        with_component(distinct_sets.select("set_digest", "first", "node"), components)
    )
    canonical_docs = grouped.groupBy("component").agg(F.min("first").alias("leader"))
    canonical_ref = F.coalesce("leader", doc_ref)
    return signatures.join(
        join_aggregate(grouped, canonical_docs, "component"), "set_digest", "left"
    ).select(
        "doc_id",
        *DOCUMENT_KEY,
        "n_shingles",
        canonical_ref["doc_id"].alias("component_id"),
        (canonical_ref == doc_ref).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row per component found by `group_near_duplicates`, preserving all columns."""
    duplicates = group_near_duplicates(documents, minhash).filter(~F.col("is_first"))
    distinct_docs = nest_columns(documents, *document_key()).dropDuplicates(
        DOCUMENT_KEY
    )
    return unnest_columns(distinct_docs.join(duplicates, DOCUMENT_KEY, "anti"))


def _compute_signatures(sets: list[np.ndarray], multipliers: np.ndarray) -> np.ndarray:
    """Return each set's minimum hash per permutation. Multiplying by an odd number permutes the 32-bit integers."""
    signatures = np.full(
        (len(sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, sets, strict=True):
        for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
            permuted = (
                shingles[start : start + _SHINGLES_PER_CHUNK, None].astype(np.uint32)
                * multipliers
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)
    return signatures
