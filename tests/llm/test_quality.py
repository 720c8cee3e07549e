"""Tests for base quality metrics and compression bands. Low-quality documents are synthetic."""

import base64

from daytally.llm.quality import (
    CompressionBands,
    assess_quality,
    drop_low_quality,
    fit_bands,
)
from daytally.llm.queries import BASE_QUALITY_MEASURES_SQL, compression_quality
from tests.llm.prose import TextGenerator, with_conflicting_columns, write_tables
from tests.support import assert_matches_sql, assert_rows, connect_duckdb

QUALITY_RESULT_COLUMNS = [
    "kept",
    "compression_ratio",
    "n_chunks",
    "n_odd_chunks",
    "reason",
]


def test_query_matches_sql_and_keeps_high_quality_sample_documents(
    spark, sample_inputs
):
    result = compression_quality(spark, sample_inputs)
    assert_matches_sql(
        result,
        BASE_QUALITY_MEASURES_SQL,
        sample_inputs,
        unstated=QUALITY_RESULT_COLUMNS,
    )
    quality_labels = dict(
        connect_duckdb(sample_inputs)
        .sql("SELECT doc_id, quality FROM labels")
        .fetchall()
    )
    assert all(
        row.kept != row.base_failed
        for row in result.collect()
        if quality_labels.get(row.doc_id) or row.base_failed
    )


def test_query_matches_sql_on_edge_cases(spark, prose, tmp_path):
    repeated_ngram = "a b c d e x a b c d e"
    filler = [f"w{i}" for i in range(39)]
    texts = [
        "a a a a a a",
        "x\nx\r\nx\n \n \n<#|> $%&*",
        " ".join([repeated_ngram, *filler]),
        " ".join([repeated_ngram, *filler[1:]]),
    ]
    inputs = write_tables(tmp_path, documents=[*enumerate(texts), *prose.odd_rows()])
    result = compression_quality(spark, inputs)
    assert_matches_sql(
        result, BASE_QUALITY_MEASURES_SQL, inputs, unstated=QUALITY_RESULT_COLUMNS
    )
    assert_rows(
        result.filter("doc_id IN (2, 3)").select("doc_id", "base_failed"),
        [(2, False), (3, True)],
    )


def test_bands_reject_low_quality_documents_that_pass_base_rules(documents, prose):
    def make_random_text(word_count: int) -> str:
        return " ".join(
            base64.b64encode(prose.randbytes(45)).decode() for _ in range(word_count)
        )

    def make_padded_text(word_count: int) -> str:
        return " ".join(f"{i}{'=' * 60}" for i in range(word_count))

    text_by_reason = {
        "incompressible": make_random_text(50),
        "repetitive": make_padded_text(50),
        "odd_chunks": f"{make_random_text(200)} {make_padded_text(200)}",
    }
    result = assess_quality(documents(enumerate(text_by_reason.values())))
    assert_rows(
        result.filter("NOT base_failed AND NOT kept").select("doc_id", "reason"),
        enumerate(text_by_reason),
    )


def test_prose_of_any_length_and_script_is_kept(documents, prose):
    cyrillic = TextGenerator(
        syllables="по на ст ра ко но ен ли то ва ни ре ол пр ер ка не ть го де ми за".split()
    )
    texts = [
        generator.text(word_count)
        for generator in (prose, cyrillic)
        for word_count in (10, 30, 100, 400, 3000, 40_000)
    ]
    df = documents(enumerate(texts))
    assert drop_low_quality(df, fit_bands(df)).count() == len(texts)


def test_fitted_lower_bounds_reject_borderline_documents_and_are_robust_to_duplicates(
    documents, prose
):
    clean_texts = [prose.text(prose.randint(300, 900)) for _ in range(400)]
    tabular_texts = [" ||| ".join(prose.words(330)) for _ in range(5)]
    hex_text = " ".join(prose.randbytes(3).hex() for _ in range(450))
    df = documents(enumerate(tabular_texts + clean_texts + [hex_text] * 400))
    assert drop_low_quality(df).count() == 805
    assert_rows(
        assess_quality(df, fit_bands(df)).filter("NOT kept").select("doc_id"),
        [(doc_id,) for doc_id in range(5)],
    )


def test_lower_bounds_are_fitted_per_script(documents, prose):
    cjk = TextGenerator(syllables=[chr(ord("一") + i) for i in range(2000)])
    clean_texts = [
        generator.text(800)[:2200]
        for generator, count in ((cjk, 300), (prose, 100))
        for _ in range(count)
    ]
    df = documents(enumerate([" ||| ".join(prose.words(400))[:2200], *clean_texts]))
    assert_rows(
        assess_quality(df, fit_bands(df)).filter("NOT kept").select("doc_id"), [(0,)]
    )


def test_slightly_compressible_short_sentence_is_kept_in_incompressible_corpus(
    documents, prose
):
    sentence = "it was the best of times, it was the worst of times"
    df = documents(
        enumerate([sentence, *(prose.text(20)[: len(sentence)] for _ in range(500))])
    )
    assert_rows(
        assess_quality(df, fit_bands(df)).filter("doc_id = 0").select("reason"),
        [(None,)],
    )


def test_preserves_extra_columns_and_handles_empty_input(documents, prose):
    df = with_conflicting_columns(documents([(1, prose.text(50)), (2, None)]), "kept")
    assert_rows(drop_low_quality(df), df.filter("doc_id = 1").collect())
    assert_rows(
        assess_quality(df).select("doc_id", "row", "kept"),
        [(1, "own", True), (2, "own", False)],
    )
    assert (
        fit_bands(documents([]))
        == fit_bands(documents([(1, None), (2, "")]))
        == CompressionBands()
    )
    assert assess_quality(documents([])).collect() == []
