"""Deduplicate exactly repeated lines, paragraphs and passages across the corpus.

Each unit of text is normalised and hashed, then grouped by digest over the whole corpus. The occurrence in the
earliest-ranked document is kept and the others are removed.

Quoted passages rarely align with line boundaries, so matching whole lines alone would miss them. Word windows are
therefore also used as units. They are selected by content (winnowing; Schleimer, Wilkerson and Aiken, 2003), so
every copy of a passage yields the same windows. A second, much smaller pass hashes every window near the boundaries
of the detected duplicates, so that removal is accurate to the word.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.errors import InvalidArgumentError
from daytally.llm.arrays import concat_ranges, run_ids, sorted_distinct
from daytally.llm.batches import Columns, flat_map_texts
from daytally.llm.rows import DOCUMENT_KEY, document_key, fetch_texts, join_aggregate
from daytally.llm.spans import (
    DIGEST,
    OCCURRENCE_SCHEMA,
    SPAN_KEY,
    remove_spans,
    build_occurrence_columns,
    place,
)
from daytally.llm.words import Stretches, Words
from daytally.operators.staging import stage, staged_result

_UNIT_SCHEMA = f"{OCCURRENCE_SCHEMA}, is_short boolean"


@dataclass(frozen=True)
class PassageConfig:
    """Configuration of the text units to deduplicate. Matching ignores case, ASCII punctuation and whitespace.

    The units are lines or paragraphs (consecutive lines containing words) of at least `min_block_words` words, plus
    enough windows of `min_words` words to detect every duplicate of `passage_words` words at any position. Each match
    is extended past its outermost units for as long as the text agrees with their earliest occurrences.
    Setting `passage_words=None` disables windows, so only whole lines or paragraphs are removed.
    `min_block_words` defaults to `min_words`. Set it to 1 to remove every duplicate line or paragraph.
    """

    block: Literal["line", "paragraph"] = "line"
    min_words: int = 32
    passage_words: int | None = 50
    min_block_words: int | None = None

    def __post_init__(self):
        if self.block not in ("line", "paragraph"):
            raise InvalidArgumentError(
                f"A block is a line or a paragraph, not {self.block!r}"
            )
        if self.min_words < 1 or (
            self.passage_words is not None and self.passage_words < self.min_words
        ):
            raise InvalidArgumentError(
                "min_words must be at least 1 and at most passage_words"
            )
        if self.min_block_words is not None and self.min_block_words < 1:
            raise InvalidArgumentError("min_block_words must be at least 1")

    def occurrences(self, texts: pa.Array) -> Columns:
        """Return each unit's position and digest, with `is_short` marking units of fewer than `min_words` words."""
        words = Words.normalised(texts)
        lines = words.lines()
        blocks = lines if self.block == "line" else _split_paragraphs(words, lines)
        units = [
            blocks.where(blocks.word_counts >= (self.min_block_words or self.min_words))
        ]
        if self.passage_words is not None:
            units.append(self._windows(words, lines, self._winnow(words, lines)))
        spans = Stretches(*np.hstack(units))
        return {
            **build_occurrence_columns(words, spans),
            "is_short": spans.word_counts < self.min_words,
        }

    def occurrences_beyond(self, texts: pa.Array, edges: pa.ListArray) -> Columns:
        """Return occurrences for all windows that extend past a span boundary by no more words than winnowing can skip.

        Each boundary in `edges` has an `offset` in code points: a duplicate's start if `opens` is true, otherwise its end.
        """
        words = Words.normalised(texts)
        max_extension = self.passage_words - self.min_words
        offsets, is_start = (
            field.to_numpy(zero_copy_only=False) for field in edges.flatten().flatten()
        )
        rows = run_ids(edges.value_lengths())
        unclipped_starts = words.next_words(rows, offsets) - np.where(
            is_start, max_extension, self.min_words - 1
        )
        starts = np.maximum(unclipped_starts, words.bounds[rows])
        ends = np.minimum(
            unclipped_starts + max_extension,
            words.bounds[rows + 1] - self.min_words + 1,
        )
        first_words = sorted_distinct(
            concat_ranges(starts, np.maximum(ends - starts, 0))
        )
        return build_occurrence_columns(
            words, self._windows(words, words.lines(), first_words)
        )

    def _winnow(self, words: Words, lines: Stretches) -> np.ndarray:
        """Return the first-word indices of windows that start or end a line, or have the minimum hash in a passage."""
        first_words, hashes = words.shingles(self.min_words)
        is_line_boundary = np.zeros(len(words.starts) + 1, bool)
        is_line_boundary[lines.first_words] = is_line_boundary[lines.end_words] = True
        is_selected = (
            is_line_boundary[first_words]
            | is_line_boundary[first_words + self.min_words]
        )

        windows_per_passage = self.passage_words - self.min_words + 1
        if len(hashes) >= windows_per_passage:
            rows = sliding_window_view(words.rows[first_words], windows_per_passage)
            min_indices = sliding_window_view(hashes, windows_per_passage).argmin(
                axis=1
            ) + np.arange(len(rows))
            is_selected[min_indices[rows[:, 0] == rows[:, -1]]] = True
        return first_words[is_selected]

    def _windows(
        self, words: Words, lines: Stretches, first_words: np.ndarray
    ) -> Stretches:
        """Build window spans, including punctuation up to the next word or the line boundary."""
        starts = words.starts.copy()
        ends = np.roll(words.starts, -1)
        starts[lines.first_words], ends[lines.end_words - 1] = lines.starts, lines.ends
        end_words = first_words + self.min_words
        return Stretches(
            first_words, end_words, starts[first_words], ends[end_words - 1]
        )


def remove_repeated_passages(
    documents: DataFrame, units: PassageConfig = PassageConfig(), rank: str = "doc_id"
) -> DataFrame:
    """Remove all but the first occurrence of each unit, and add `n_removed_chars` and the `removed` spans.

    Spans are code point offsets into the original text. The retained occurrence is the first one in the
    document with the lowest value in the integer column `rank`. Null ranks sort last, and ties are broken by a hash
    of the id and text.

    Null and empty texts are unchanged, long texts are not truncated, and a fully duplicated text becomes empty.
    Rows are deduplicated on id, rank and text. Other columns are preserved unless an output column has the same
    name. Empty input returns no rows.
    """
    return remove_spans(
        documents,
        _find_duplicate_occurrences(
            documents.select(*document_key(rank), "text"), units
        ),
        rank,
    )


@staged_result
def _find_duplicate_occurrences(keyed: DataFrame, units: PassageConfig) -> DataFrame:
    duplicates = _drop_first_occurrences(
        flat_map_texts(keyed, units.occurrences, _UNIT_SCHEMA, carry=DOCUMENT_KEY)
    )
    if units.passage_words is None:
        return duplicates.select(*SPAN_KEY)
    # Exclude short lines: one may duplicate a different source than an adjacent passage and mask that passage's boundary.
    edges = stage(_edges_by_document(duplicates.filter(~F.col("is_short"))))
    texts = fetch_texts(keyed, edges).join(edges, DOCUMENT_KEY)
    edge_windows = flat_map_texts(
        texts,
        units.occurrences_beyond,
        OCCURRENCE_SCHEMA,
        ["text", "edges"],
        DOCUMENT_KEY,
    )
    return duplicates.select(*SPAN_KEY).union(
        _drop_first_occurrences(edge_windows).select(*SPAN_KEY)
    )


@staged_result
def _drop_first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each digest, with the position of the first as `earliest`."""
    occurrences = stage(occurrences)
    # Most units are unique. Filtering them out with a count on half of the digest is cheaper than ranking them.
    duplicate_keys = occurrences.groupBy(DIGEST[0]).count().filter(F.col("count") > 1)
    candidates = stage(join_aggregate(occurrences, duplicate_keys, DIGEST[0], "semi"))
    earliest = candidates.groupBy(*DIGEST).agg(F.min(place()).alias("earliest"))
    return (
        join_aggregate(candidates, earliest, DIGEST)
        .filter(place() != F.col("earliest"))
        .drop(*DIGEST)
    )


def _edges_by_document(duplicates: DataFrame) -> DataFrame:
    """Collect `edges` per document: the boundaries of merged duplicate spans and the matching offsets in their sources."""
    start, end = F.col("start"), F.col("end")
    is_start = (start > 0) & _starts_new_span(start, end)
    is_end = _starts_new_span(-end, -start)
    flagged = duplicates.withColumn(
        "sides", F.array_compact(F.array(F.when(is_start, True), F.when(is_end, False)))
    )
    exploded = flagged.withColumn("opens", F.explode("sides")).select(
        "opens", F.inline(F.array(place(), "earliest"))
    )
    edge = F.struct(
        F.when(F.col("opens"), start).otherwise(end).alias("offset"), "opens"
    )
    distinct_edges = exploded.select(*DOCUMENT_KEY, edge.alias("edge")).distinct()
    return distinct_edges.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list("edge").alias("edges")
    )


def _starts_new_span(start: Column, end: Column) -> Column:
    """Return true if no earlier-starting span in the same document overlaps or is adjacent to this one."""
    preceding = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy(start)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.max(end).over(preceding) < start, F.lit(True))


def _split_paragraphs(words: Words, lines: Stretches) -> Stretches:
    is_boundary = np.ones(len(lines.starts) + 1, bool)
    is_boundary[1:-1] = (lines.starts[1:] > lines.ends[:-1] + 1) | (
        np.diff(words.rows[lines.first_words]) > 0
    )
    first_lines = lines.where(is_boundary[:-1])
    last_lines = lines.where(is_boundary[1:])
    return Stretches(
        first_lines.first_words,
        last_lines.end_words,
        first_lines.starts,
        last_lines.ends,
    )
