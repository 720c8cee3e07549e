"""Filter out low-quality text by compression ratio.

Prose of a given length has a narrow band of compression ratios. Repeated phrases, symbol runs and tables fall below
the band, and encoded or random data falls above it. Both the full text and its fixed-size chunks are compressed with
Zstandard, because a text that is half repetitive and half random has a normal overall ratio.

The floor is in compressed bytes per character and the ceiling in compressed bytes per UTF-8 byte, so neither
penalises scripts with multi-byte characters. Floors fitted to a corpus are computed separately for such scripts.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally.llm.arrays import run_sums
from daytally.llm.batches import Columns, flat_map_texts, make_text_udf
from daytally.llm.words import NOT_SPACE, Words, byte_class

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
    " kept boolean, compression_ratio double, n_chunks long, n_odd_chunks long, reason string"
)
_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_FRAME_BYTES = 9
_REPEAT_WORDS = 5
_MIN_WORDS = 10
_MAX_REPEATED_PERCENT = 20

# A text's (length bin, bytes-per-character bin), both on a log scale.
TextClass = tuple[int, int]

_CLASSES_PER_DOUBLING = 4
_RATIO_STEP = 0.002
_IQR_PER_STDDEV = 1.349
_MIN_RELATIVE_STDDEV = 0.02


@dataclass(frozen=True)
class CompressionBands:
    """Acceptable compression ratio ranges by text length.

    `limits` holds (length, floor, ceiling) rows, interpolated on log length. The defaults are wide enough for any
    prose; `fit_bands` adds tighter `fitted_floors` for full texts. A text also fails if the fraction of its chunks
    outside the limits for their length exceeds `most_odd_chunks`.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (128, 0.40, 1.05),
        (512, 0.32, 0.88),
        (2048, 0.24, 0.73),
        (8192, 0.18, 0.70),
        (131072, 0.12, 0.70),
    )
    fitted_floors: Mapping[TextClass, float] = field(default_factory=dict)
    chunk_bytes: int = 2048
    most_odd_chunks: float = 0.3
    level: int = 3

    def floors(self, char_counts: np.ndarray) -> np.ndarray:
        return self._interpolate(char_counts, column=1)

    def ceilings(self, byte_counts: np.ndarray) -> np.ndarray:
        return self._interpolate(byte_counts, column=2)

    def _interpolate(self, lengths: np.ndarray, column: int) -> np.ndarray:
        table = np.array(self.limits)
        return np.interp(np.log(lengths), np.log(table[:, 0]), table[:, column])


def fit_bands(
    documents: DataFrame,
    bands: CompressionBands = CompressionBands(),
    n_stddevs: float = 3.5,
) -> CompressionBands:
    """Fit tighter compression ratio floors to the corpus in a single pass.

    Texts within `bands` are counted by `TextClass` and per-byte ratio, and only that histogram is collected. Each
    text is therefore compared with others of similar length and script. A class's floor is `n_stddevs` robust
    standard deviations below its median, or lower if the class is small or its texts are short. It is capped at the
    lower fence of the next longer class, so copies of one text that dominate a class cannot set its floor. Null and
    empty texts are ignored, and empty input adds no floors.
    """
    bins = flat_map_texts(
        documents,
        partial(_bin_compression_ratios, bands),
        "length long, width long, step long",
    )
    histograms = defaultdict(dict)
    for row in bins.groupBy("length", "width", "step").count().collect():
        histograms[row.length, row.width][row.step * _RATIO_STEP] = row["count"]
    fences = {
        text_class: _lower_fence(text_class, counts, n_stddevs)
        for text_class, counts in histograms.items()
    }
    floors = {
        (length, width): min(fence, fences.get((length + 1, width), fence))
        for (length, width), fence in fences.items()
    }
    return replace(bands, fitted_floors=floors)


def assess_quality(
    documents: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Add quality metrics and a pass/fail flag to each row, replacing columns of the same name. Requires no shuffle.

    Words are split on ASCII whitespace. The base metrics are `n_words`, `word_chars`, `n_symbols` (any of `#*$%&|<>`),
    `n_dup_lines` (non-blank lines equal to an earlier line) and `n_repeat_words` (words in repeated 5-grams).
    `base_failed` means fewer than ten words or more than 20% repeated words. The compression metrics are
    `compression_ratio`, `n_chunks` and `n_odd_chunks` (outlier chunks). `kept` is true if there is no rejection `reason`.

    Each row is evaluated independently on its full text, so duplicate rows get the same result and ids are ignored.
    Limits are inclusive. Null text is treated as empty: its metrics are zero and it fails. Empty input returns no rows.
    """
    metrics = _quality_metrics_column(bands)
    return documents.withColumns(
        {name: metrics[name] for name in StructType.fromDDL(_METRICS_SCHEMA).names}
    )


def drop_low_quality(
    documents: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, without adding metric columns."""
    return documents.filter(_quality_metrics_column(bands)["kept"])


def _quality_metrics_column(bands: CompressionBands) -> Column:
    return make_text_udf(partial(_assess_batch, bands), _METRICS_SCHEMA)(F.col("text"))


class _CompressionStats:
    """Text classes, compression ratios and outlier flags for a batch of texts. Lengths are clamped to at least 1."""

    def __init__(self, texts: list[bytes], bands: CompressionBands):
        compress = zstandard.ZstdCompressor(
            level=bands.level, write_content_size=False
        ).compress
        compressed_sizes = np.array(
            [len(compress(text)) - _FRAME_BYTES for text in texts]
        )
        byte_counts = np.maximum([len(text) for text in texts], 1)
        char_counts = np.maximum(
            [len(text.translate(None, _CONTINUATION_BYTES)) for text in texts], 1
        )
        lengths, widths = _CLASSES_PER_DOUBLING * np.log2(
            [char_counts, byte_counts / char_counts]
        )
        self.classes = np.column_stack([lengths, np.rint(widths)]).astype(np.int64)
        self.per_byte = compressed_sizes / byte_counts
        self.repetitive = compressed_sizes / char_counts < bands.floors(char_counts)
        self.incompressible = self.per_byte > bands.ceilings(byte_counts)
        self.odd = self.repetitive | self.incompressible


def _bin_compression_ratios(bands: CompressionBands, texts: pa.Array) -> Columns:
    stats = _CompressionStats(texts.drop_null().cast(pa.binary()).to_pylist(), bands)
    (lengths, widths), ratios = stats.classes[~stats.odd].T, stats.per_byte[~stats.odd]
    return {
        "length": lengths,
        "width": widths,
        "step": np.rint(ratios / _RATIO_STEP).astype(np.int64),
    }


def _lower_fence(
    text_class: TextClass, counts: dict[float, int], n_stddevs: float
) -> float:
    weights = list(counts.values())
    q1, median, q3 = np.quantile(
        list(counts), [0.25, 0.5, 0.75], weights=weights, method="inverted_cdf"
    )
    # The ratio for n characters has sampling noise of about 1/sqrt(n). The IQR can underestimate this because
    # Zstandard stores most very short texts uncompressed.
    sampling_noise = 1 / math.sqrt(2 ** (text_class[0] / _CLASSES_PER_DOUBLING))
    stddev = max(
        (q3 - q1) / _IQR_PER_STDDEV, max(sampling_noise, _MIN_RELATIVE_STDDEV) * median
    )
    return float(median - n_stddevs * stddev * (1 + 2 / math.sqrt(sum(weights))))


def _assess_batch(bands: CompressionBands, texts: pa.Array) -> Columns:
    words = Words(texts, NOT_SPACE)
    base_metrics = _compute_base_metrics(texts, words)
    stats = _CompressionStats(words.texts, bands)
    fitted_floors = [
        bands.fitted_floors.get(tuple(text_class), 0.0)
        for text_class in stats.classes.tolist()
    ]
    doc_chunks = [_split_into_chunks(text, bands.chunk_bytes) for text in words.texts]
    chunk_bounds = np.cumsum([0, *map(len, doc_chunks)])
    n_outliers = run_sums(
        _CompressionStats(
            [chunk for chunks in doc_chunks for chunk in chunks], bands
        ).odd,
        chunk_bounds,
    )

    failures = {
        "too_short": words.counts < _MIN_WORDS,
        "repeated_words": 100 * base_metrics["n_repeat_words"]
        > _MAX_REPEATED_PERCENT * words.counts,
        "repetitive": stats.repetitive | (stats.per_byte < fitted_floors),
        "incompressible": stats.incompressible,
        "odd_chunks": n_outliers > bands.most_odd_chunks * np.diff(chunk_bounds),
    }
    reasons = np.select(list(failures.values()), list(failures), "")
    return {
        **base_metrics,
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": reasons == "",
        "compression_ratio": stats.per_byte,
        "n_chunks": np.diff(chunk_bounds),
        "n_odd_chunks": n_outliers,
        "reason": [reason or None for reason in reasons.tolist()],
    }


def _compute_base_metrics(texts: pa.Array, words: Words) -> Columns:
    # Word separators are all ASCII, so every UTF-8 continuation byte is part of a word.
    continuation_counts = (
        pc.subtract(pc.binary_length(texts), pc.utf8_length(texts))
        .fill_null(0)
        .to_numpy()
    )
    doc_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in words.texts
    )
    return {
        "n_words": words.counts,
        "word_chars": run_sums(words.ends - words.starts, words.bounds)
        - continuation_counts,
        "n_symbols": words.count_bytes(_SYMBOLS),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in doc_lines],
        "n_repeat_words": run_sums(_in_repeated_window(words), words.bounds),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    first_words, hashes = words.shingles(_REPEAT_WORDS)
    shingle_ids = pc.dictionary_encode(
        hashes + words.rows[first_words].view(np.uint64)
    ).indices.to_numpy()
    repeated_starts = first_words[np.bincount(shingle_ids)[shingle_ids] > 1]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_WORDS)] = True
    return is_repeated


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    """Split a text longer than `size` bytes into chunks of exactly that size. The last two chunks may overlap."""
    if len(text) <= size:
        return []
    return [
        *(text[start : start + size] for start in range(0, len(text) - size, size)),
        text[-size:],
    ]
