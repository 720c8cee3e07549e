"""Tests for benchmark decontamination, using synthetic benchmark items."""

import pytest

from daytally.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from daytally.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from daytally.session import using_settings
from tests.llm.prose import with_conflicting_columns, write_tables
from tests.support import NO_BROADCAST, assert_matches_sql, assert_rows


@pytest.fixture
def items(documents):
    return lambda rows: documents(rows).withColumnRenamed("doc_id", "item_id")


def test_query_matches_sql_on_sample_data(spark, sample_inputs):
    result_df = benchmark_overlap(spark, sample_inputs)
    assert_matches_sql(result_df, BENCHMARK_OVERLAP_SQL, sample_inputs)
    assert result_df.filter("contaminated").count()


def test_query_matches_sql_on_edge_case_documents_and_items(spark, prose, tmp_path):
    words = [f"w{i}" for i in range(14)]
    passage = " ".join(words)
    benchmark = [
        (10, passage),
        (10, passage),
        (9, " ".join(words[2:])),
        (2, "Solo!"),
        (3, "two_words"),
        (4, "É é ü ö"),
    ]
    benchmark += [
        (5, None),
        (6, ""),
        (7, "?!"),
        (None, "nameless item here"),
        (8, "la " * 12),
    ]
    texts = [
        passage.upper(),
        "-".join(words[:10]),
        " ".join(words[:9]),
        " ".join(words[9:]),
        f"x {passage} y {passage}",
    ]
    texts += [
        "solo, SOLO solos",
        "Two\nwords two",
        "é é ü ö",
        "É é ü ö",
        "a nameless item here",
        "la " * 30,
        "la " * 9,
    ]
    rows = [
        *enumerate(texts),
        (0, passage.upper()),
        (1, "solo"),
        (None, "solo"),
        *prose.odd_rows(),
    ]
    inputs = write_tables(tmp_path, documents=rows, benchmark=benchmark)
    assert_matches_sql(benchmark_overlap(spark, inputs), BENCHMARK_OVERLAP_SQL, inputs)


@pytest.mark.parametrize("changes", [0, 2])
def test_hits_match_brute_force_with_saturated_prefilter_and_no_broadcast(
    spark, documents, items, prose, changes
):
    benchmark = [prose.text(15) for _ in range(5)]
    texts = [
        f"{prose.text(i % 3)} {prose.edited(prose.choice(benchmark), i % 6)}"
        for i in range(60)
    ]
    ngrams = [
        item.split()[start : start + 10] for item in benchmark for start in range(6)
    ]

    def find_hit_positions(words: list[str]) -> set[int]:
        starts = range(len(words) - 9)
        hit_starts = [
            pos
            for pos in starts
            for ngram in ngrams
            if sum(map(str.__ne__, words[pos:], ngram)) <= changes
        ]
        return {start + offset for start in hit_starts for offset in range(10)}

    with using_settings(spark, NO_BROADCAST):
        config = MatchConfig(max_changed_words=changes, sieve_bytes=1)
        results = find_contamination(
            documents(enumerate(texts)), items(enumerate(benchmark)), config
        ).collect()
    assert len(results) == 60
    for row in results:
        positions = [pos for start, end in row.hit_spans for pos in range(start, end)]
        assert positions == sorted(
            find_hit_positions(texts[row.doc_id].split())
        ) and row.n_hit == len(positions)


def test_keeps_clean_rows_with_all_columns(documents, items):
    df = with_conflicting_columns(
        documents([(1, "a leaked answer"), (1, "clean"), (None, None)]),
        "n_hit",
        "item_id",
    )
    clean_df = drop_contaminated(
        df, with_conflicting_columns(items([(1, "Leaked answer.")]), "doc_id")
    )
    assert_rows(clean_df, df.collect()[1:])


def test_handles_empty_documents_or_benchmark(documents, items):
    assert find_contamination(documents([]), items([(1, "item")])).collect() == []
    result_df = find_contamination(documents([(1, "two words")]), items([]))
    assert_rows(
        result_df.select("n_words", "n_hit", "hit_spans", "item_ids"), [(2, 0, [], [])]
    )
