"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A text that
contains the window must contain one of its first few shingles, so only this prefix is joined. Length and position
filters then determine the window's only possible alignment, which is verified word by word.

Neither side is collected to the driver. Only a fixed-size Bloom filter is broadcast, to avoid shuffling shingles
that cannot match. A benchmark that saturates the filter increases shuffle volume but does not change the result.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.errors import InvalidArgumentError
from daytally.llm.arrays import to_list_array, concat_ranges, run_ids
from daytally.llm.batches import Columns, flat_map_texts
from daytally.llm.rows import DOCUMENT_KEY, nest_columns, document_key, unnest_columns
from daytally.llm.words import ALPHANUMERIC, Words
from daytally.operators.staging import stage, staged_result


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is any
    `window_words` consecutive words of an item, or the whole item if it is shorter. A match may contain up to
    `max_changed_words` word substitutions, or fewer if that many could alter every shingle in the window.
    `sieve_bytes` is the Bloom filter size and affects only performance; two bytes per benchmark word are plenty.
    """

    window_words: int = 10
    max_changed_words: int = 0
    shingle_words: int = 3
    sieve_bytes: int = 4 * 2**20

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words, self.sieve_bytes) < 1
            or self.max_changed_words < 0
        ):
            raise InvalidArgumentError(
                "Windows, shingles and the sieve need a size, and changes cannot be negative"
            )


@staged_result
def find_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per row of `documents`, summarising its matches with the `benchmark` items `(item_id, text)`.

    The columns are `doc_id`, the document key, `n_words`, `n_hit` (the number of words covered by matched windows),
    `hit_spans` (their half-open word ranges) and the sorted `item_ids` of those windows.

    Null and empty texts in either table have no words, and long texts are not truncated. Rows with duplicate or
    null IDs are evaluated on their own text, and duplicate rows get the same result. Duplicate items count once.
    An item with a null ID produces hits but is omitted from `item_ids`. Other columns are ignored. An empty corpus
    returns no rows, and an empty benchmark produces no hits.
    """
    keyed = documents.select("doc_id", *document_key(), "text")
    prefixes = stage(_build_window_prefixes(benchmark, keyed, matching))
    schema = "n_words long, shingle long, position int, context_start int, context array<string>"
    probe = partial(
        _probe_texts,
        _broadcast_shingle_filter(prefixes, matching),
        matching.window_words,
    )
    scanned = stage(
        flat_map_texts(keyed, probe, schema, carry=["doc_id", *DOCUMENT_KEY])
    )

    is_probe = F.col("shingle").isNotNull()
    hits = _merge_occurrences(
        stage(_find_occurrences(scanned.filter(is_probe), prefixes))
    )
    return (
        scanned.filter(~is_probe)
        .join(hits, DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            *DOCUMENT_KEY,
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("hit_spans", F.array()).alias("hit_spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a hit, leaving the rest unchanged."""
    contaminated = find_contamination(documents, benchmark, matching).filter(
        F.col("n_hit") > 0
    )
    return unnest_columns(
        nest_columns(documents, *document_key()).join(
            contaminated, DOCUMENT_KEY, "anti"
        )
    )


def _build_window_prefixes(
    benchmark: DataFrame, documents: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Select each benchmark window's rarest shingles, keeping one more than the allowed substitutions can alter."""
    schema = "window array<string>, width int, offset int, shingle long"
    shingle_items = partial(_shingle_benchmark_items, matching)
    shingles = stage(
        flat_map_texts(benchmark, shingle_items, schema, carry=["item_id"]).distinct()
    )
    partial_counts = flat_map_texts(
        documents,
        partial(_count_shingles, _broadcast_shingle_filter(shingles, matching)),
        "shingle long, uses long",
    )
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))

    by_rarity = Window.partitionBy("item_id", "window").orderBy(
        F.asc_nulls_first("uses"), "shingle", "offset"
    )
    allowed_changes = F.least(
        F.lit(matching.max_changed_words),
        F.floor(F.size("window") / F.col("width")) - 1,
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumns(
            {
                "rarity": F.row_number().over(by_rarity),
                "allowed_changes": allowed_changes,
            }
        )
        .filter(F.col("rarity") <= F.col("allowed_changes") * F.col("width") + 1)
        .drop("uses", "rarity")
    )


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    candidate_words = F.slice("context", start - F.col("context_start") + 1, length)
    n_changes = F.size(
        F.array_remove(
            F.zip_with(
                candidate_words, "window", lambda actual, expected: actual == expected
            ),
            True,
        )
    )
    return (
        probes.join(prefixes, "shingle")
        .filter(F.when(in_bounds, n_changes <= F.col("allowed_changes")))
        .select(
            *DOCUMENT_KEY,
            start.alias("start"),
            (start + length).alias("end"),
            "item_id",
        )
        .distinct()
    )


def _merge_occurrences(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent occurrences into spans."""
    by_start = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        occurrences.withColumn("opens_span", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("opens_span").over(by_start))
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    return spans.groupBy(*DOCUMENT_KEY).agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("hit_spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )


@dataclass(frozen=True, eq=False)
class _ShingleFilter:
    """A single-hash Bloom filter over shingles. It may return false positives, but never false negatives."""

    widths: list[int]
    bits: np.ndarray

    def passing(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word indexes and hashes of the shingles that pass the filter."""
        candidates = [np.zeros((2, 0), np.int64)]
        for width in self.widths:
            shingle_starts, hashes = words.shingles(width)
            hashes = hashes.view(np.int64)
            hit_indexes = np.flatnonzero(
                self.bits[(hashes >> 3) % len(self.bits)] >> (hashes & 7) & 1
            )
            candidates.append(
                np.stack([shingle_starts[hit_indexes], hashes[hit_indexes]])
            )
        return tuple(np.hstack(candidates))


def _broadcast_shingle_filter(shingles: DataFrame, matching: MatchConfig) -> Broadcast:
    byte_index = F.pmod(F.shiftright("shingle", 3), F.lit(matching.sieve_bytes)).cast(
        "int"
    )
    bit_mask = F.expr("shiftleft(1, int(shingle & 7))")
    nonzero_bytes = (
        shingles.groupBy(byte_index.alias("byte"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(matching.sieve_bytes, np.uint8)
    bits[nonzero_bytes["byte"].to_numpy()] = nonzero_bytes["bits"].to_numpy()
    widths = [row.width for row in shingles.select("width").distinct().collect()]
    return shingles.sparkSession.sparkContext.broadcast(_ShingleFilter(widths, bits))


def _tokenize_words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), ALPHANUMERIC)


def _shingle_benchmark_items(matching: MatchConfig, texts: pa.Array) -> Columns:
    """Return one row for each shingle of each window."""
    words = _tokenize_words(texts)
    lengths = np.minimum(words.counts, matching.window_words)
    widths = np.minimum(lengths, matching.shingle_words)
    hash_by_start = np.zeros(len(words.starts), np.uint64)
    for width in np.unique(widths[widths > 0]):
        shingle_starts, hashes = words.shingles(width)
        matches_width = widths[words.rows[shingle_starts]] == width
        hash_by_start[shingle_starts[matches_width]] = hashes[matches_width]

    window_starts = concat_ranges(
        words.bounds[:-1], np.where(lengths > 0, words.counts - lengths + 1, 0)
    )
    shingle_counts = (lengths - widths + 1)[words.rows[window_starts]]
    starts = window_starts[run_ids(shingle_counts)]
    offsets = concat_ranges(0, shingle_counts)
    rows = words.rows[starts]
    return {
        "row": rows,
        "window": to_list_array(
            words.strings(concat_ranges(starts, lengths[rows])), lengths[rows]
        ),
        "width": widths[rows],
        "offset": offsets,
        "shingle": hash_by_start[starts + offsets].view(np.int64),
    }


def _count_shingles(sieve: Broadcast, texts: pa.Array) -> Columns:
    shingles, counts = np.unique(
        sieve.value.passing(_tokenize_words(texts))[1], return_counts=True
    )
    return {"shingle": shingles, "uses": counts}


def _probe_texts(sieve: Broadcast, window_words: int, texts: pa.Array) -> Columns:
    """Return one row per Bloom filter hit with its context words, followed by one null-shingle row per text."""
    words = _tokenize_words(texts)
    shingle_starts, shingles = sieve.value.passing(words)
    rows = words.rows[shingle_starts]
    text_starts = words.bounds[rows]
    context_starts = np.maximum(shingle_starts - window_words + 1, text_starts)
    context_lengths = (
        np.minimum(shingle_starts + window_words, words.bounds[rows + 1])
        - context_starts
    )
    probes = {
        "shingle": pa.array(shingles),
        "position": pa.array(shingle_starts - text_starts),
        "context_start": pa.array(context_starts - text_starts),
        "context": to_list_array(
            words.strings(concat_ranges(context_starts, context_lengths)),
            context_lengths,
        ),
    }
    all_rows = np.concatenate([rows, np.arange(len(texts))])
    padded = {
        name: pa.concat_arrays([values, pa.nulls(len(texts), values.type)])
        for name, values in probes.items()
    }
    return {"row": all_rows, "n_words": words.counts[all_rows], **padded}
