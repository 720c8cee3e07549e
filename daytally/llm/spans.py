"""Helpers for locating text spans in the corpus and removing them from their documents."""

from collections.abc import Iterable
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.batches import Columns, make_text_udf
from daytally.llm.rows import DOCUMENT_KEY, nest_columns, document_key, unnest_columns
from daytally.llm.words import Stretches, Words

DIGEST = ["digest_high", "digest_low"]
SPAN_KEY = [*DOCUMENT_KEY, "start", "end"]
OCCURRENCE_SCHEMA = "start int, end int, digest_high long, digest_low long"


def place() -> Column:
    """Return an occurrence's location as a struct that sorts by document rank, then by offset."""
    return F.struct(*SPAN_KEY)


def build_occurrence_columns(words: Words, spans: Stretches) -> Columns:
    """Build the `OCCURRENCE_SCHEMA` columns, with one row per span."""
    row_indices, starts, ends = words.locate(spans)
    high, low = words.digests(spans).T
    return {
        "row": row_indices,
        "start": starts,
        "end": ends,
        "digest_high": high,
        "digest_low": low,
    }


def remove_spans(df: DataFrame, occurrences: DataFrame, rank_col: str) -> DataFrame:
    """Remove the occurrences from `text`, and add `n_removed_chars` and the `removed` spans.

    The spans are disjoint, half-open ranges of code points in the original text. Removing whole lines also removes
    one adjacent line break. Rows are deduplicated by document key.
    """
    spans = occurrences.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.array("start", "end")).alias("spans")
    )
    joined_df = (
        nest_columns(df, *document_key(rank_col))
        .dropDuplicates(DOCUMENT_KEY)
        .join(spans, DOCUMENT_KEY, "left")
    )
    remove_spans_udf = make_text_udf(
        _remove_spans_batch,
        "text string, n_removed_chars long, removed array<struct<start: int, end: int>>",
    )
    # Pass null for texts with no spans to remove, so they are not serialized from the JVM to Python.
    udf_result = remove_spans_udf(
        F.when(F.col("spans").isNotNull(), F.col("row.text")), "spans"
    )
    # Use `inline` to block predicate pushdown: with a plain projection, a downstream filter would run the UDF twice.
    cleaned_df = joined_df.select("row", F.inline(F.array(udf_result)))
    text = F.coalesce("text", "row.text")
    return unnest_columns(
        cleaned_df,
        text=text,
        n_removed_chars=F.col("n_removed_chars"),
        removed=F.col("removed"),
    )


def _remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> Columns:
    result = {"text": [], "n_removed_chars": [], "removed": []}
    all_spans = iter(span_lists.flatten().flatten().to_numpy().reshape(-1, 2).tolist())
    for text, n_spans in zip(
        texts.to_pylist(),
        span_lists.value_lengths().fill_null(0).to_numpy(),
        strict=True,
    ):
        removed = [
            _extend_to_line_break(text, start, end)
            for start, end in _merge_spans(islice(all_spans, n_spans))
        ]
        retained_spans = zip(
            [0, *(end for _, end in removed)],
            [*(start for start, _ in removed), None],
            strict=True,
        )
        result["text"].append(
            text and "".join(text[start:end] for start, end in retained_spans)
        )
        result["n_removed_chars"].append(sum(end - start for start, end in removed))
        result["removed"].append(removed)
    return result


def _merge_spans(spans: Iterable[list[int]]) -> list[list[int]]:
    """Merge spans that overlap or are separated by at most one character."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _extend_to_line_break(text: str, start: int, end: int) -> tuple[int, int]:
    starts_line = start == 0 or text[start - 1] == "\n"
    if starts_line and text[end : end + 1] == "\n":
        return start, end + 1
    if starts_line and end == len(text):
        return max(start - 1, 0), end
    return start, end
