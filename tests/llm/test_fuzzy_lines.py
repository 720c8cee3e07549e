"""Tests for removing duplicate and near-duplicate lines."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from daytally.llm.arrays import binaries_to_matrix
from daytally.llm.edit_distance import edit_distance
from daytally.llm.fuzzy_lines import LineSimilarity, remove_similar_lines
from daytally.llm.queries import texts_without_similar_lines
from tests.llm.graphs import expected_components
from tests.llm.prose import with_conflicting_columns, remove_spans
from tests.support import assert_rows, connect_duckdb


def compute_fingerprints(lines, similarity=LineSimilarity()):
    columns = similarity.fingerprint(pa.array(lines))
    arrays = {name: binaries_to_matrix(columns[name]) for name in ("buckets", "sketch")}
    return np.rec.fromarrays(
        arrays.values(),
        [(name, array.dtype, array.shape[1:]) for name, array in arrays.items()],
    )


def are_candidates(left, right, similarity=LineSimilarity()):
    shares_bucket = ((left.buckets == right.buckets) & (left.buckets != 0)).any(axis=1)
    return shares_bucket & similarity.are_close(left.sketch, right.sketch)


def with_typos(prose, line, count):
    # Synthetic typos: substitute, delete or insert characters at random positions.
    chars = list(line)
    for pos in prose.sample(range(len(line)), count):
        letter = prose.choice("abcdefghijklmnopqrstuvwxyz")
        chars[pos] = prose.choice([letter, "", chars[pos] + letter])
    return " ".join("".join(chars).split())


def with_other_words(prose, line, most_edits):
    edited = line
    while edit_distance(line, candidate := prose.edited(edited, 1)) <= most_edits:
        edited = candidate
    return edited


@pytest.mark.parametrize(
    ("words", "changes", "recall"),
    [(10, 1, 0.7), (20, 1, 0.87), (60, 2, 0.97), (300, 9, 0.97)],
)
def test_candidates_meet_recall_target_and_exclude_unrelated_lines(
    prose, words, changes, recall
):
    lines = [prose.text(words) for _ in range(1000)]
    left = compute_fingerprints(lines)
    right = compute_fingerprints([prose.edited(line, changes) for line in lines])
    assert are_candidates(left, right).mean() >= recall
    assert not are_candidates(left[1:], left[:-1]).any()


@pytest.mark.parametrize("edit", [with_other_words, with_typos])
@pytest.mark.parametrize("words", [10, 20, 30, 60, 100])
@pytest.mark.parametrize(
    ("threshold", "percent"), [(0.85, 5), (0.85, 10), (0.85, 15), (0.95, 5), (0.7, 30)]
)
def test_candidate_recall_is_high_within_edit_distance_limit(
    prose, edit, words, threshold, percent
):
    similarity = LineSimilarity(threshold)
    lines = [prose.text(words) for _ in range(200)]
    copies = [edit(prose, line, percent * len(line) // 100) for line in lines]
    assert (
        are_candidates(
            compute_fingerprints(lines, similarity),
            compute_fingerprints(copies, similarity),
            similarity,
        ).mean()
        >= 0.97
    )


def test_fingerprint_is_independent_of_other_lines_in_batch(prose):
    lines = [
        "a",
        "é \U0001f33f",
        "la " * 200 + "la",
        *(prose.text(words) for words in (2, 5, 11, 23, 47, 300)),
    ]
    assert compute_fingerprints(lines).tobytes() == b"".join(
        compute_fingerprints([line]).tobytes() for line in lines
    )


def test_removes_near_duplicates_only_within_threshold(documents, prose):
    lines = [prose.text(prose.randint(20, 100)) for _ in range(400)]
    edits = [
        (with_other_words, 15),
        (with_typos, 15),
        (with_other_words, 25),
        (with_typos, 25),
    ] * 100
    pairs = [
        (line, edit(prose, line, percent * len(line) // 100))
        for line, (edit, percent) in zip(lines, edits)
    ]
    expected_ids = {
        i
        for i, pair in enumerate(pairs)
        if edit_distance(*pair) <= 15 * max(map(len, pair)) // 100
    }
    result = remove_similar_lines(documents(enumerate(map("\n".join, pairs))))
    modified = dict(
        result.filter("n_removed_chars > 0").select("doc_id", "text").collect()
    )
    assert (
        modified.items() <= {(i, lines[i]) for i in expected_ids}
        and len(modified) >= 0.98 * len(expected_ids) >= 196
    )


@pytest.mark.parametrize("words", range(1, 9))
def test_candidate_recall_is_high_for_short_lines_with_one_typo(prose, words):
    lines = [
        line for line in (prose.text(words) for _ in range(1000)) if len(line) >= 7
    ]
    copies = [with_typos(prose, line, 1) for line in lines]
    assert (
        are_candidates(compute_fingerprints(lines), compute_fingerprints(copies)).mean()
        >= 0.97
    )


def test_keeps_one_short_template_variant_when_comparison_group_overflows(documents):
    # Synthetic boilerplate lines.
    templates = ["Copyright {} Acme all rights reserved", "Page {}"]
    rows = [
        (year, "\n".join(template.format(year) for template in templates))
        for year in range(1000, 2200)
    ]
    result = remove_similar_lines(documents(rows), meeting_size=256)
    assert_rows(result.filter("text <> ''").select("doc_id", "text"), rows[:1])


@pytest.mark.parametrize(
    "meeting_size", [1024, 4], ids=["one meeting", "many meetings"]
)
def test_deduplication_matches_all_pairs_brute_force(documents, prose, meeting_size):
    originals = [prose.text(prose.randint(15, 40)) for _ in range(12)]
    lines = [
        prose.edited(prose.choice(originals), prose.randint(0, 4)) for _ in range(240)
    ]
    fingerprints = compute_fingerprints(lines)

    def are_near_duplicates(i: int, j: int) -> bool:
        limit = 15 * max(len(lines[i]), len(lines[j])) // 100
        return (
            are_candidates(fingerprints[[i]], fingerprints[[j]])[0]
            and edit_distance(lines[i], lines[j]) <= limit
        )

    components = expected_components(
        pair for pair in combinations(range(240), 2) if are_near_duplicates(*pair)
    )
    rows = [(start, "\n".join(lines[start : start + 4])) for start in range(0, 240, 4)]
    expected = [
        [lines[i] for i in range(start, start + 4) if components.get(i, i) == i]
        for start, _ in rows
    ]
    result = remove_similar_lines(documents(reversed(rows)), meeting_size=meeting_size)
    assert 12 < sum(map(len, expected)) < 120
    assert [row.text for row in result.sort("doc_id").collect()] == [
        "\n".join(doc_lines) for doc_lines in expected
    ]


def test_keeps_lines_with_reordered_words_or_no_words(documents, prose):
    words = prose.words(40)
    line = " ".join(words)
    reversed_line = " ".join(reversed(words))
    rows = [
        (1, f"{line}\n\n---\nÉnd"),
        (2, f"{reversed_line}\n\n---\n{line.upper()}!\n énd."),
        (None, line),
    ]
    expected = [rows[0], (2, f"{reversed_line}\n\n---"), (None, "")]
    assert_rows(
        remove_similar_lines(documents(rows)).select("doc_id", "text"), expected
    )


def test_query_deduplicates_lines_and_reports_removed_spans(spark, sample_inputs):
    originals = dict(
        connect_duckdb(sample_inputs)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    rows = texts_without_similar_lines(spark, sample_inputs).collect()
    lines = [line for row in rows for line in row.text.split("\n") if line]
    assert len(rows) == len(originals) and len(lines) == len(set(lines))
    assert all(
        row.text == remove_spans(originals[row.doc_id], row.removed) for row in rows
    )


def test_preserves_edge_case_rows_and_drops_duplicate_rows(documents, prose):
    rows = prose.odd_rows()
    result = remove_similar_lines(with_conflicting_columns(documents(rows), "removed"))
    assert_rows(
        result.drop("removed", "n_removed_chars"),
        with_conflicting_columns(documents(set(rows))).collect(),
    )


def test_empty_input_returns_no_rows(documents):
    assert remove_similar_lines(documents([])).collect() == []
