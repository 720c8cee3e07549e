"""Queries that apply each corpus operator to a full input table, with equivalent reference SQL where possible."""

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.errors import InvalidArgumentError
from daytally.llm.decontamination import MatchConfig, find_contamination
from daytally.llm.fuzzy_lines import remove_similar_lines
from daytally.llm.language import identify_languages, train_language_filters
from daytally.llm.main_text import extract_main_text
from daytally.llm.minhash import MinHash, group_near_duplicates
from daytally.llm.packing import pack_pieces
from daytally.llm.passages import PassageConfig, remove_repeated_passages
from daytally.llm.quality import assess_quality, fit_bands
from daytally.llm.sharding import assign_shards
from daytally.llm.tokenizing import Encoder, tokenize_into_chunks
from daytally.sources.inputs import read_input

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SEQUENCE_TOKENS = 2048


def load_bpe_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the word-level BPE tokenizer from `tokenizer_dir` (default `$TOKENIZER_DIR`). Token id 0 ends a document."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InvalidArgumentError(
            "Set TOKENIZER_DIR to the folder that holds word_bpe_49k.json"
        )
    return Encoder.from_file(
        Path(tokenizer_dir, "word_bpe_49k.json"), end_id=0, by_word=True
    )


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "documents").select("doc_id", "text")


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal row count and return each one's position, stored size and checksum."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(_texts(spark, sf_dir), SHARDS).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_main_text(read_input(spark, sf_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def texts_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and passages, returning each text with its removed spans."""
    return remove_repeated_passages(
        _texts(spark, sf_dir), PassageConfig(min_block_words=1)
    )


def texts_without_similar_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, returning each text with its removed spans."""
    return remove_similar_lines(_texts(spark, sf_dir))


_LOWER_TEXT_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_NOT_SPACE_SQL = r"[^\x20\x09-\x0D]"
_ALPHANUMERIC_SQL = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"


def _shingles_sql(table: str, text: str, word_char: str, width: int) -> str:
    """Build a subquery with each word's `row`, 1-based `start`, and the shingle (`run`) of up to `width` words there."""
    words = f"regexp_extract_all({text}, '{word_char}+')"
    return f"""(
        SELECT row, start,
            list(word) OVER (PARTITION BY row ORDER BY start ROWS BETWEEN 0 PRECEDING AND {width - 1} FOLLOWING) AS run
        FROM (SELECT row, unnest({words}) AS word, generate_subscripts({words}, 1) AS start FROM {table}))"""


_TEXTS_SQL = "texts AS MATERIALIZED (SELECT row_number() OVER () AS row, doc_id, concat(text) AS text FROM documents)"

BASE_QUALITY_MEASURES_SQL = f"""
    WITH {_TEXTS_SQL},
    repeated AS (
        SELECT row, start FROM {_shingles_sql("texts", "text", _NOT_SPACE_SQL, 5)}
        QUALIFY count(*) OVER (PARTITION BY row, run) > 1),
    covered AS (SELECT row, count(DISTINCT start + step) AS words FROM repeated, range(5) steps(step) GROUP BY row),
    doubled AS (
        SELECT row, count(*) - count(DISTINCT line) AS lines
        FROM (SELECT row, unnest(string_split(text, chr(10))) AS line FROM texts)
        WHERE regexp_matches(line, '{_NOT_SPACE_SQL}') GROUP BY row)
    SELECT doc_id, len(regexp_extract_all(text, '{_NOT_SPACE_SQL}+')) AS n_words,
        len(regexp_extract_all(text, '{_NOT_SPACE_SQL}')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(lines, 0) AS n_dup_lines, coalesce(words, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (row) LEFT JOIN doubled USING (row)"""


def compression_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each text's quality metrics and pass/fail flag, using compression bands fitted to the corpus."""
    texts = _texts(spark, sf_dir)
    return assess_quality(texts, fit_bands(texts)).drop("text")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each text's language, excluding the `held_out` quarter of the documents from filter training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_input(spark, sf_dir, "documents")
    filters = train_language_filters(documents.filter(~held_out))
    predicted = identify_languages(documents.select("doc_id", "text"), filters)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


BENCHMARK_OVERLAP_SQL = f"""
    WITH {_TEXTS_SQL},
    items AS MATERIALIZED (SELECT row_number() OVER () AS row, item_id, text FROM benchmark),
    windows AS (
        SELECT item_id, run FROM {_shingles_sql("items", _LOWER_TEXT_SQL, _ALPHANUMERIC_SQL, 10)} JOIN items USING (row)
        WHERE len(run) = 10 OR start = 1),
    runs AS {_shingles_sql("texts", _LOWER_TEXT_SQL, _ALPHANUMERIC_SQL, 10)},
    lengths AS (SELECT row, count(*) AS words FROM runs GROUP BY row),
    hits AS (
        SELECT row, item_id, unnest(range(start, start + len(windows.run))) AS word
        FROM runs JOIN windows ON runs.run[1] = windows.run[1] AND runs.run[:len(windows.run)] = windows.run)
    SELECT doc_id, coalesce(words, 0) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
        count(word) > 0 AS contaminated
    FROM texts LEFT JOIN lengths USING (row) LEFT JOIN hits USING (row) GROUP BY row, doc_id, words"""


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    benchmark = read_input(spark, sf_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(
        _texts(spark, sf_dir), benchmark, MatchConfig(window_words=10)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE {_TEXTS_SQL},
    shingles AS (
        SELECT row, run, count(*) OVER (PARTITION BY row) AS size
        FROM {_shingles_sql("texts", _LOWER_TEXT_SQL, _NOT_SPACE_SQL, 3)}
        WHERE len(run) = 3 OR start = 1 GROUP BY row, run),
    links AS (
        SELECT one.row, other.row AS other_row FROM shingles one JOIN shingles other USING (run)
        GROUP BY one.row, other.row, one.size, other.size
        HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
    reached(row, id) AS (SELECT row, doc_id FROM texts UNION SELECT other_row, id FROM reached JOIN links USING (row))
    SELECT doc_id, coalesce(size, 0) AS n_shingles, min(id) AS component_id, doc_id IS NOT DISTINCT FROM min(id) AS kept
    FROM texts JOIN reached USING (row) LEFT JOIN (SELECT DISTINCT row, size FROM shingles) USING (row)
    GROUP BY row, doc_id, size"""


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    groups = group_near_duplicates(
        _texts(spark, sf_dir), MinHash(shingle_words=3, threshold=0.85)
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_chunks(
        _texts(spark, sf_dir), load_bpe_encoder(), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
