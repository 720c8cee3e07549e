"""Remove exact and near-duplicate lines from a corpus.

Each distinct normalised line gets 64-bit blocking keys from a vote over its character n-grams (see `line_prints`).
Candidates are joined on these keys (see `line_search`) and then verified by edit similarity. One occurrence is kept
per connected component.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.errors import InvalidArgumentError
from daytally.llm.arrays import to_list_array, matrix_to_binaries
from daytally.llm.batches import Columns, flat_map_texts, iter_text_slices
from daytally.llm.edit_distance import within_distances
from daytally.llm.line_prints import (
    blocks_of,
    max_edit_distances,
    may_be_similar,
    sketches_of,
)
from daytally.llm.line_search import find_circles
from daytally.llm.linking import COMPARISON_GROUP_SIZE, link_similar
from daytally.llm.rows import DOCUMENT_KEY, document_key, join_aggregate
from daytally.llm.spans import (
    DIGEST,
    OCCURRENCE_SCHEMA,
    remove_spans,
    build_occurrence_columns,
    place,
)
from daytally.llm.words import Words
from daytally.operators.staging import stage, staged_result
from daytally.session import using_settings

_LINE_SCHEMA = f"{OCCURRENCE_SCHEMA}, content string"
_ZSTD_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class LineSimilarity:
    """Two lines are near-duplicates if `1 - edit distance / longer length` is at least `threshold`.

    Lines are compared after lowercasing, removing ASCII punctuation and collapsing whitespace.
    """

    threshold: float = 0.85

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise InvalidArgumentError("The threshold must be above 0 and at most 1")

    def fingerprint(self, normal_forms: pa.Array) -> Columns:
        """Compute the `buckets` and `sketch` of each normalised line."""
        buckets = self.buckets_of(pa.record_batch({"content": normal_forms}))
        return {
            **_compute_sketches(normal_forms),
            "buckets": matrix_to_binaries(buckets),
        }

    def buckets_of(self, items: pa.RecordBatch) -> np.ndarray:
        return np.vstack(
            [
                blocks_of(lines.to_pylist(), self.threshold)
                for lines in iter_text_slices(items["content"])
            ]
        )

    def are_close(self, sketches: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        return may_be_similar(sketches, other_sketches, self.threshold)

    def confirm(self, line: str, candidates: np.ndarray) -> np.ndarray:
        return within_distances(
            line,
            candidates,
            [self._edit_limit(line, candidate) for candidate in candidates],
        )

    def _edit_limit(self, line: str, candidate: str) -> int:
        return int(max_edit_distances(self.threshold, max(len(line), len(candidate))))


def remove_similar_lines(
    documents: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    rank_col: str = "doc_id",
    meeting_size: int = COMPARISON_GROUP_SIZE,
) -> DataFrame:
    """Deduplicate similar lines across the documents, adding `n_removed_chars` and the `removed` spans.

    Spans are code point offsets into the original text. Each cluster keeps its first line in the document with the
    lowest value in the integer column `rank_col`. Null ranks sort last, and ties are broken by a hash of ID and text.
    Lines that are identical after normalisation are always detected. Near-duplicates of any length must share a
    blocking key. Recall is about 99% at the threshold, and lower if the edits are evenly spaced.

    Lines without words, null texts and empty texts are unchanged. Long lines are compared in full, and a text
    containing only duplicates loses all its words. Rows with the same ID, rank and text are deduplicated. Other
    columns are preserved unless an output column has the same name. An empty input returns no rows.
    """
    keyed = documents.select(*document_key(rank_col), "text")
    return remove_spans(
        documents, _find_duplicate_lines(keyed, similarity, meeting_size), rank_col
    )


@staged_result
def _find_duplicate_lines(
    keyed: DataFrame, similarity: LineSimilarity, meeting_size: int
) -> DataFrame:
    lines = _group_exact_duplicates(keyed)
    distinct_lines = lines.filter(F.col("node").isNotNull())
    exact_duplicates = lines.filter(F.col("node").isNull())
    candidate_groups = find_circles(distinct_lines, similarity.threshold)
    candidates = stage(
        distinct_lines.join(candidate_groups.select("node").distinct(), "node", "semi")
    )

    def fetch_lines(nodes: DataFrame) -> DataFrame:
        return candidates.select("node", "content").join(
            nodes.select("node"), "node", "semi"
        )

    sketches = stage(
        flat_map_texts(
            candidates,
            _compute_sketches,
            "sketch binary",
            ["content"],
            ["node", "content_bytes"],
        )
    )
    components = link_similar(
        sketches, fetch_lines, similarity, meeting_size, candidate_groups
    )
    clustered = stage(components.join(candidates.select("node", "place"), "node"))
    earliest = clustered.groupBy("component").agg(F.min("place").alias("earliest"))
    near_duplicates = join_aggregate(clustered, earliest, "component").filter(
        F.col("place") != F.col("earliest")
    )
    return exact_duplicates.select("place.*").unionByName(
        near_duplicates.select("place.*")
    )


def _group_exact_duplicates(keyed: DataFrame) -> DataFrame:
    """Return the location (`place`) of every line.

    Only the first occurrence of each normalised line has a non-null `node`, `content` and `content_bytes`.
    """

    @staged_result
    def mark_first_occurrences() -> DataFrame:
        occurrences = stage(
            flat_map_texts(
                keyed, _extract_normalized_lines, _LINE_SCHEMA, carry=DOCUMENT_KEY
            )
        )
        by_digest = occurrences.groupBy(*DIGEST)
        first_location = F.min(place()).alias("place")
        duplicate_groups = stage(
            by_digest.agg(first_location, F.count("*").alias("copies")).filter(
                F.col("copies") > 1
            )
        )
        duplicates = occurrences.join(duplicate_groups, DIGEST).filter(
            place() != F.col("place")
        )
        first_occurrences = by_digest.agg(
            first_location, F.first("content").alias("content")
        ).drop(*DIGEST)
        with_ids = first_occurrences.withColumn("node", F.monotonically_increasing_id())
        with_sizes = with_ids.withColumn("content_bytes", F.octet_length("content"))
        return with_sizes.unionByName(
            stage(duplicates.select(place().alias("place"))), allowMissingColumns=True
        )

    with using_settings(keyed.sparkSession, _ZSTD_CONF):
        return mark_first_occurrences()


def _compute_sketches(normal_forms: pa.Array) -> Columns:
    return {
        "row": np.arange(len(normal_forms)),
        "sketch": matrix_to_binaries(sketches_of(normal_forms.to_pylist())),
    }


def _extract_normalized_lines(texts: pa.Array) -> Columns:
    """Return the location, digest and normalised text of every line that contains a word."""
    words = Words.normalised(texts)
    lines = words.lines()
    words_by_line = to_list_array(
        words.strings(np.arange(len(words.starts))), lines.word_counts
    )
    return {
        **build_occurrence_columns(words, lines),
        "content": pc.binary_join(words_by_line, " "),
    }
