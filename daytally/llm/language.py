"""Identify languages with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters are stored transposed, so that a slot holds one bit
per language and three lookups return all languages that contain an n-gram. A text's hits are counted per language
and corrected for that filter's false positive rate. The language with the highest hit rate is predicted.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.errors import InvalidArgumentError
from daytally.llm.arrays import GOLDEN_GAMMA, mix64, run_ids
from daytally.llm.batches import Columns, flat_map_texts, make_text_udf
from daytally.operators.staging import stage, staging_scope
from daytally.sources.literals import create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 5
_NUM_HASHES = 3
_MAX_SLOT_BITS = 64 // _NUM_HASHES
_SLOTS_PER_NGRAM = 4
_TIERS_PER_DOUBLING = 2
# Foreign-language quotations make nearly every n-gram appear in every language. A language keeps an n-gram only if
# its frequency there is at least this fraction of its maximum frequency across languages.
_MIN_RELATIVE_FREQUENCY = 0.25
_SAMPLING_RESOLUTION = 2**40
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True, eq=False)
class LanguageFilters:
    """Trained Bloom filters, most frequent language first. Language `i` uses bit `i % 8` of `slices[i // 8]`."""

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's predicted language and its n-gram hit rate, corrected for false positives."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        totals = np.zeros(len(texts))
        hits = np.zeros((len(texts), len(self.languages)))
        for rows, ngrams in _iter_ngram_hashes(texts):
            totals += np.bincount(rows, minlength=len(texts))
            hits += self._count_hits(rows, ngrams, len(texts))
        fp_rates = self.false_positive_rates
        scores = (hits / np.maximum(totals, 1)[:, None] - fp_rates) / (1 - fp_rates)
        predictions = np.array(self.languages, object)[scores.argmax(axis=1)]
        return {
            "lang_pred": np.where(totals > 0, predictions, UNDETERMINED),
            "score": scores.max(axis=1).clip(0, 1),
        }

    def _count_hits(
        self, rows: np.ndarray, ngrams: np.ndarray, n_texts: int
    ) -> np.ndarray:
        n_slots = self.slices.shape[1]
        slots = [
            (ngrams >> probe * _MAX_SLOT_BITS) & (n_slots - 1)
            for probe in range(_NUM_HASHES)
        ]
        counts = []
        for filter_slice in self.slices:
            masks = np.bitwise_and.reduce([filter_slice[slot] for slot in slots])
            mask_counts = np.bincount(
                rows * 256 + masks, minlength=n_texts * 256
            ).reshape(n_texts, 256)
            counts.append(mask_counts @ _BITS_OF_BYTE)
        return np.hstack(counts)[:, : len(self.languages)]


@staging_scope()
def train_language_filters(
    labelled: DataFrame, sample_bytes: int = 8 * 2**20, slot_bits: int = 21
) -> LanguageFilters:
    """Train on the `text` and `lang` columns, sampling about `sample_bytes` of whole texts per language.

    Sampling uses a hash of the text, so it is deterministic, and duplicate texts count once. Rows with a null
    `lang` or no letters are ignored, as are other columns. The model uses `2 ** slot_bits` bits per language and
    supports up to `MAX_LANGUAGES` languages. If there are no usable rows, the model is empty.
    """
    if not 6 <= slot_bits <= _MAX_SLOT_BITS:
        raise InvalidArgumentError(f"slot_bits must be from 6 to {_MAX_SLOT_BITS}")
    languages, sample = _sample_training_texts(labelled, sample_bytes)
    partial_counts = flat_map_texts(
        sample,
        _count_ngrams,
        "language int, gram long, uses long",
        ["text", "language"],
    )
    counts = stage(
        partial_counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))
    )

    probes = [
        F.shiftright("gram", probe * _MAX_SLOT_BITS).bitwiseAND(2**slot_bits - 1)
        for probe in range(_NUM_HASHES)
    ]
    set_bits = (
        _select_top_ngrams(counts, capacity=2**slot_bits // _SLOTS_PER_NGRAM)
        .select("language", F.explode(F.array(*probes)).alias("slot"))
        .groupBy("language", F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits"))
        .toArrow()
    )
    filters = np.zeros((len(languages), 2**slot_bits // 64), np.int64)
    filters[set_bits["language"].to_numpy(), set_bits["word"].to_numpy()] = set_bits[
        "bits"
    ].to_numpy()
    return _build_bit_sliced_filters(languages, filters.view(np.uint8))


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add or replace the `lang_pred` and `score` (0 to 1) columns, without a shuffle.

    Only `text` is read, and it is not truncated. The result is `und` with score 0 if the text is null or has no
    letters, or if the model is empty. Ties go to the language with more labelled text. Duplicate rows get the same
    result, and an empty input returns no rows.
    """
    broadcast_filters = documents.sparkSession.sparkContext.broadcast(filters)
    prediction = make_text_udf(
        lambda texts: broadcast_filters.value.predict(texts),
        "lang_pred string, score double",
    )("text")
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _sample_training_texts(
    labelled: DataFrame, sample_bytes: int
) -> tuple[list[str], DataFrame]:
    """Return the languages by descending text size, and the sampled texts with their `language` index."""
    sample_hash = F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_RESOLUTION))
    valid_texts = labelled.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sizes = valid_texts.groupBy("lang").agg(
        F.sum(F.octet_length("text")).alias("size"), F.min(sample_hash).alias("lowest")
    )
    language_stats = sizes.orderBy(F.desc("size"), "lang").take(MAX_LANGUAGES + 1)
    if len(language_stats) > MAX_LANGUAGES:
        raise InvalidArgumentError(
            f"There are more than {MAX_LANGUAGES} different values of lang"
        )
    thresholds = [
        (
            row.lang,
            index,
            max(
                row.lowest,
                _SAMPLING_RESOLUTION * min(sample_bytes, row.size) // row.size,
            ),
        )
        for index, row in enumerate(language_stats)
    ]
    threshold_lookup = F.broadcast(
        create_literal_df(
            labelled.sparkSession, thresholds, "lang string, language int, highest long"
        )
    )
    sample = (
        valid_texts.join(threshold_lookup, "lang")
        .filter(sample_hash <= F.col("highest"))
        .select("language", "text")
        .distinct()
    )
    return [row.lang for row in language_stats], sample


def _select_top_ngrams(counts: DataFrame, capacity: int) -> DataFrame:
    """Select roughly the `capacity` most frequent n-grams per language, dropping those far more frequent in another."""
    tiered = counts.withColumn("tier", F.floor(F.log2("uses") * _TIERS_PER_DOUBLING))
    by_language = Window.partitionBy("language")
    higher_tier_count = F.sum(F.count("*")).over(
        by_language.orderBy(F.desc("tier"))
    ) - F.count("*")
    tiers = tiered.groupBy("language", "tier").agg(
        F.sum(F.sum("uses")).over(by_language).alias("all_uses"),
        ((capacity - higher_tier_count) / F.count("*")).alias("admitted_share"),
    )
    frequency = F.col("uses") / F.col("all_uses")
    max_frequency = F.max(frequency).over(Window.partitionBy("gram"))
    return (
        tiered.join(stage(tiers), ["language", "tier"])
        .withColumn("is_typical", frequency >= _MIN_RELATIVE_FREQUENCY * max_frequency)
        .filter(
            F.col("is_typical")
            & (
                F.pmod(F.xxhash64("gram"), F.lit(_SAMPLING_RESOLUTION))
                < F.col("admitted_share") * _SAMPLING_RESOLUTION
            )
        )
    )


def _build_bit_sliced_filters(
    languages: list[str], filters: np.ndarray
) -> LanguageFilters:
    n_slots = 8 * filters.shape[1]
    slices = np.zeros(((len(languages) + 7) // 8, n_slots), np.uint8)
    for index, packed in enumerate(filters):
        slices[index // 8] |= np.unpackbits(packed, bitorder="little") << index % 8
    fill_ratios = np.bitwise_count(filters).sum(axis=1) / n_slots
    return LanguageFilters(tuple(languages), slices, fill_ratios**_NUM_HASHES)


def _count_ngrams(texts: pa.Array, languages: pa.Array) -> Columns:
    rows, ngrams = map(np.concatenate, zip(*_iter_ngram_hashes(texts), strict=True))
    grouped = pa.table({"language": languages.take(rows), "gram": ngrams}).group_by(
        ["language", "gram"], use_threads=False
    )
    counts = grouped.aggregate([([], "count_all")]).rename_columns(
        {"count_all": "uses"}
    )
    return {name: counts[name].combine_chunks() for name in counts.column_names}


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indexes and hashes for each n-gram length, computed over lowercased, space-padded words."""
    padded = [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    rows = run_ids([len(text) for text in padded])
    is_letter = _letter_table()[code_points]
    chars = (code_points * is_letter).astype(np.uint64) + 1

    hashes, is_valid = chars, is_letter
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        starts = np.flatnonzero(is_valid)
        yield rows[starts], mix64(hashes[starts]).view(np.int64)
        hashes = hashes[:-1] * GOLDEN_GAMMA + chars[length:]
        # Extend an n-gram only if it ends in a letter or is the single space that precedes a word.
        is_valid = (
            is_valid[:-1] | is_letter[1:]
            if length == 1
            else is_valid[:-1] & is_letter[length - 1 : -1]
        )


@cache
def _letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
