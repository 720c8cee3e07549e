"""Tests for ingesting directories of CSV and JSON Lines files. Malformed lines are synthetic."""

import random
from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest

from daytally import BY_DATE
from daytally.errors import InvalidArgumentError, SchemaMismatchError
from daytally.functions.dates import utc_now
from daytally.plans.intake import insert_with_created_at, load_files
from daytally.queries.loads import csv_feed_load, json_feed_load
from daytally.session import using_settings
from daytally.sources.inputs import RECORD_SCHEMA
from daytally.sources.line_formats import CSV, JSON_LINES, parse_csv
from daytally.sources.text_files import numbered_lines
from tests.line_rules import EDGE_CASE_CSV_LINES, EDGE_CASE_JSON_LINES, expected_line
from tests.odd_inputs import write_inputs
from tests.support import NO_BROADCAST, assert_rows, connect_duckdb


@pytest.fixture
def inbox(tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        'id,name,value,date\n1,"cut off\n\n2,"a, b",2.5,2025-05-01\n3,mug,1,2025-5-1\n'
    )
    (landing_dir / "a.jsonl").write_text('{"id": 4, "date": "2025-05-02"}\n[4]')
    return str(landing_dir)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_lines_are_numbered_across_file_splits(spark, tmp_path, settings):
    files = {
        "large 100%+.csv": [f"line {i}" * (i % 4) for i in range(3000)],
        "small.csv": ["", "a"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    expected = [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with using_settings(spark, small_split_conf | settings), numbered_lines(
        spark, str(tmp_path), ".csv"
    ) as lines_df:
        assert_rows(lines_df, expected)


@pytest.mark.parametrize("line_format", [CSV, JSON_LINES], ids=["csv", "json"])
def test_loads_sample_files_from_directory_with_line_numbers(
    warehouse, sample_inputs, tmp_path, line_format
):
    lines = (
        connect_duckdb(sample_inputs)
        .sql("SELECT file_name, line_no, raw_line FROM feed_lines ORDER BY ALL")
        .fetchall()
    )
    landing_dir = tmp_path / "delivered"
    landing_dir.mkdir()
    for name, file_lines in groupby(lines, itemgetter(0)):
        (landing_dir / name).write_text(
            "".join(f"{text}\n" for *_, text in file_lines), encoding="utf-8"
        )
    load_files(warehouse, str(landing_dir), line_format, "sales")

    first_data_line = 2 if line_format is CSV else 1
    expected = [
        expected_line(*line)
        for line in lines
        if line[0].endswith(line_format.suffix) and line[1] >= first_data_line
    ]
    assert_rows(
        warehouse.read("sales"),
        [(*line[3:], *line[:2]) for line in expected if line[2]],
    )
    rejected_df = warehouse.read("sales_bad_lines").select("file_name", "line_no")
    assert_rows(rejected_df, [line[:2] for line in expected if not line[2]])


def test_load_preserves_line_numbers_in_large_file(warehouse, tmp_path):
    (tmp_path / "large.csv").write_text(
        "".join(f"{line_no},{'x' * 99},1,2025-05-01\n" for line_no in range(1, 80_001))
    )
    load_files(warehouse, str(tmp_path), CSV, "sales")
    assert warehouse.read("sales").filter("id = line_no").count() == 79_999


def test_named_deliveries_are_idempotent_and_rejected_lines_keep_source_location(
    warehouse, inbox
):
    for line_format in (CSV, JSON_LINES, CSV):
        load_files(warehouse, inbox, line_format, "sales", delivery="monday")
    assert_rows(
        warehouse.read("sales"),
        [
            (2, "a, b", 2.5, "2025-05-01", "a.csv", 4),
            (4, None, None, "2025-05-02", "a.jsonl", 1),
        ],
    )
    assert_rows(
        warehouse.read("sales_bad_lines"),
        [
            ("a.csv", 2, '1,"cut off', "malformed"),
            ("a.csv", 3, "", "malformed"),
            ("a.csv", 5, "3,mug,1,2025-5-1", "bad_date"),
            ("a.jsonl", 2, "[4]", "malformed"),
        ],
    )


@pytest.mark.parametrize("name", ["_b.csv", ".b.csv"])
def test_directory_with_file_hidden_from_spark_is_rejected(warehouse, inbox, name):
    Path(inbox, name).write_text("id,name,value,date\n5,cup,1,2025-05-01\n")
    with pytest.raises(InvalidArgumentError, match=name):
        load_files(warehouse, inbox, CSV, "sales")
    assert warehouse.table_names() == []


def test_load_preserves_existing_table_schema(warehouse, inbox):
    warehouse.create_table("sales", RECORD_SCHEMA, BY_DATE)
    load_files(warehouse, inbox, CSV, "sales")
    assert_rows(warehouse.read("sales"), [(2, "a, b", 2.5, "2025-05-01")])


def test_schema_with_unsupported_type_is_rejected():
    with pytest.raises(SchemaMismatchError):
        parse_csv(None, "id bigint, tags array<string>")


@pytest.mark.parametrize(
    ("query", "file_name", "originals"),
    [
        (csv_feed_load, "a.csv", EDGE_CASE_CSV_LINES[:10]),
        (json_feed_load, "a.jsonl", EDGE_CASE_JSON_LINES[:12]),
    ],
    ids=["csv", "json"],
)
def test_fuzzed_lines_match_reference_parser(
    spark, tmp_path, query, file_name, originals
):
    rng = random.Random(7)
    fuzz_tokens = ["", *'",\\{}[]:.-+eE019 \t\x00\x7f ﻿n', '""', "null", "true"]

    def mutate_line(line: str) -> str:
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset]
                + rng.choice(fuzz_tokens)
                + line[offset + rng.choice([0, 0, 1, 3]) :]
            )
        return line

    # Exclude lines with an escaped surrogate pair: mutation could leave a lone surrogate, which is not valid text.
    seed_lines = [line for line in originals if r"\ud83c" not in line]
    lines = [
        (file_name, line_no, mutate_line(rng.choice(seed_lines)))
        for line_no in range(2, 20_000)
    ]
    inputs = write_inputs(tmp_path, {"feed_lines": lines})
    expected = [expected_line(*line) for line in lines]
    assert 1000 < sum(line[2] for line in expected) < 19_000
    assert_rows(query(spark, inputs), expected)


def test_insert_with_created_at_writes_one_partition_with_current_utc_timestamp(
    warehouse, spark
):
    insert_with_created_at(warehouse, spark.range(100, numPartitions=4), "timed")
    (created_at,) = {row.created_at for row in warehouse.read("timed").collect()}
    assert timedelta(0) <= utc_now() - created_at < timedelta(minutes=5)
    assert len(warehouse.table("timed").snapshot().partitions) == 1
