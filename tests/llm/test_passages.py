"""Tests for exact deduplication of lines, paragraphs and passages."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daytally.errors import InvalidArgumentError
from daytally.llm.passages import PassageConfig, remove_repeated_passages
from daytally.llm.queries import texts_without_repeated_passages
from tests.llm.prose import with_conflicting_columns, remove_spans, write_tables
from tests.support import assert_rows, connect_duckdb, get_query_plan


def word_ngrams(text: str, width: int) -> list[tuple]:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def test_line_deduplication_matches_brute_force(documents, prose):
    pool = [
        "Héllo, world",
        "hÉllo   WORLD!",
        "",
        "---",
        "one",
        "One.",
        *(prose.text(4) for _ in range(40)),
    ]
    rows = [
        (doc_id, "\n".join(prose.choices(pool, k=prose.randint(1, 5))))
        for doc_id in range(40)
    ]
    seen, expected = set(), []
    for doc_id, text in rows:
        retained_lines = []
        for line in text.split("\n"):
            normalized = tuple(word_ngrams(line, 1))
            retained_lines += [] if normalized and normalized in seen else [line]
            seen.add(normalized)
        expected.append((doc_id, "\n".join(retained_lines)))
    result = remove_repeated_passages(
        documents(reversed(rows)), PassageConfig(min_words=1, passage_words=None)
    )
    assert_rows(result.select("doc_id", "text"), expected)


def test_deduplicates_only_whole_paragraphs_and_keeps_lowest_rank(documents):
    df = documents(
        [(1, "a b\nc d\n\nown one"), (2, "a b\nown two"), (3, "own three\n\nA, b c\nd")]
    )
    config = PassageConfig("paragraph", min_words=2, passage_words=None)
    result = remove_repeated_passages(
        df.withColumn("age", -F.col("doc_id")), config, rank="age"
    )
    assert_rows(
        result.filter("n_removed_chars > 0").select("doc_id", "text"),
        [(1, "\nown one")],
    )


def test_removes_inline_passage_from_all_but_first_document(documents, prose):
    passages = [prose.text(words) for words in range(50, 80)]
    rows = [
        (
            3 * i + copy,
            f"é{copy} {prose.text(20)} a{copy} {passage} z{copy} {prose.text(20)}",
        )
        for i, passage in enumerate(passages)
        for copy in range(3)
    ]
    originals = dict(rows)
    for row in remove_repeated_passages(documents(rows)).collect():
        original, passage = originals[row.doc_id], passages[row.doc_id // 3]
        removed_texts = [original[start:end] for start, end in row.removed]
        assert len(removed_texts) == (row.doc_id % 3 > 0) and row.text == remove_spans(
            original, row.removed
        )
        assert all(text == f"{passage} " for text in removed_texts)


def test_removes_exact_passages_across_lines_within_documents_and_at_text_boundaries(
    documents, prose
):
    def join_with_random_separators(words: list[str]) -> str:
        return "".join(
            word + prose.choice([" ", " ", " ", ", ", ".\n"]) for word in words
        )

    def make_unique_words(prefix: str) -> list[str]:
        return [f"{prefix}é\U0001f33f{i}" for i in range(prose.choice([0, 1, 30]))]

    passages, rows, expected, seen = (
        [prose.words(prose.randint(50, 150)) for _ in range(20)],
        [],
        [],
        [],
    )
    for doc_id in range(60):
        first, second = prose.choices(passages, k=2)
        parts = [
            make_unique_words(f"a{doc_id}"),
            first,
            [f"between{doc_id}"],
            second,
            make_unique_words(f"z{doc_id}"),
        ]
        rows.append(
            (
                doc_id,
                join_with_random_separators([word for part in parts for word in part]),
            )
        )
        expected.append(
            [
                (word,)
                for i, part in enumerate(parts)
                if part not in seen + parts[:i]
                for word in part
            ]
        )
        seen += parts
    result = remove_repeated_passages(documents(reversed(rows))).sort("doc_id")
    assert [word_ngrams(row.text, 1) for row in result.collect()] == expected


def test_removes_duplicate_block_of_short_lines_but_keeps_isolated_short_line(
    documents, prose
):
    block = "\n".join(f"{prose.text(6)}." for _ in range(12))
    rows = [
        (1, f"Read more\n{block}"),
        (2, f"before\n{block}\nafter"),
        (3, block),
        (4, "Read more\nown"),
    ]
    expected = [rows[0], (2, "before\nafter"), (3, ""), rows[3]]
    assert_rows(
        remove_repeated_passages(documents(rows)).select("doc_id", "text"), expected
    )


def test_query_removes_duplicate_lines_and_documents_of_any_length(
    spark, prose, tmp_path
):
    lines = [prose.text(words) for words in (1, 2, 7, 8, 20, 31)]
    rows = [
        *enumerate(lines),
        *enumerate(lines, 10),
        *((20 + i, f"a{i}\n{lines[i]}\nz{i}") for i in range(6)),
    ]
    expected = [
        *enumerate(lines),
        *enumerate([""] * 6, 10),
        *((20 + i, f"a{i}\nz{i}") for i in range(6)),
    ]
    result = texts_without_repeated_passages(
        spark, write_tables(tmp_path, documents=rows)
    )
    assert_rows(result.select("doc_id", "text"), expected)


def test_detects_passage_start_when_inner_line_duplicates_another_document(
    documents, prose
):
    rows, expected = [], []
    for i in range(0, 60, 3):
        head = prose.text(3)
        line = prose.text(20)
        tail = prose.text(60)
        rows += [
            (i, line),
            (i + 1, f"a{i} {head} {line} {tail}"),
            (i + 2, f"b{i} {head}\n{line}\n{tail}"),
        ]
        expected += [*rows[-3:-1], (i + 2, f"b{i} ")]
    assert_rows(
        remove_repeated_passages(
            documents(rows), PassageConfig(min_block_words=1)
        ).select("doc_id", "text"),
        expected,
    )


def test_query_removes_all_long_duplicates_and_only_previously_seen_text(
    spark, sample_inputs
):
    originals = dict(
        connect_duckdb(sample_inputs)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    input_counts = Counter()
    output_counts = Counter()
    seen_lines = set()
    for row in (
        texts_without_repeated_passages(spark, sample_inputs).sort("doc_id").collect()
    ):
        original = originals.pop(row.doc_id)
        input_counts.update(word_ngrams(original, 32))
        output_counts.update(word_ngrams(row.text, 50))
        assert row.text == remove_spans(original, row.removed)
        assert row.n_removed_chars == len(original) - len(row.text)
        in_duplicate_line = []
        for line in original.split("\n"):
            normalized = tuple(word_ngrams(line, 1))
            in_duplicate_line += [normalized in seen_lines] * len(normalized)
            seen_lines.add(normalized)
        dup_line_positions = {
            i for i, is_duplicate in enumerate(in_duplicate_line) if is_duplicate
        }
        dup_ngram_positions = {
            i + j
            for i, ngram in enumerate(word_ngrams(original, 32))
            if input_counts[ngram] > 1
            for j in range(32)
        }
        removed_positions = {
            i
            for span in row.removed
            for i in range(*(len(word_ngrams(original[:offset], 1)) for offset in span))
        }
        assert (
            dup_line_positions
            <= removed_positions
            <= dup_line_positions | dup_ngram_positions
        )
    assert (
        not originals
        and max(input_counts.values()) > 1
        and max(output_counts.values()) == 1
    )


def test_preserves_edge_case_rows_and_drops_duplicate_rows(documents, prose):
    rows = prose.odd_rows()
    result = remove_repeated_passages(
        with_conflicting_columns(documents(rows), "removed")
    )
    assert_rows(
        result.drop("removed", "n_removed_chars"),
        with_conflicting_columns(documents(set(rows))).collect(),
    )
    assert_rows(result.select("removed", "n_removed_chars").distinct(), [([], 0)])


def test_null_id_ranks_last_and_tied_ids_keep_exactly_one_copy(documents, prose):
    line = prose.text(60)
    result = remove_repeated_passages(
        documents([(None, line), (7, f"{line}\none"), (7, f"{line}\ntwo")])
    )
    assert_rows(
        result.select("doc_id", F.length("text")),
        [(None, 0), (7, 3), (7, len(line) + 4)],
    )


def test_filtering_result_does_not_evaluate_udf_twice(documents, prose):
    result = remove_repeated_passages(documents([(1, prose.text(60))])).filter(
        "text <> ''"
    )
    assert get_query_plan(result).count(") ArrowEvalPython") == 1


def test_empty_input_returns_no_rows_and_invalid_config_raises(documents):
    assert remove_repeated_passages(documents([])).collect() == []
    for settings in (
        {"block": "page"},
        {"min_words": 0},
        {"passage_words": 5},
        {"min_block_words": 0},
    ):
        with pytest.raises(InvalidArgumentError):
            PassageConfig(**settings)
