"""Tests for finding candidate lines by blocking key in bounded scratch space."""

from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytally.llm import line_search
from daytally.llm.fuzzy_lines import remove_similar_lines
from daytally.llm.line_prints import (
    BLOCKS,
    blocks_of,
    hamming_distances,
    fingerprint_tolerance,
    outlines_of,
)
from daytally.operators import staging
from daytally.sources.literals import create_literal_df
from tests.llm.graphs import expected_components
from tests.llm.test_fuzzy_lines import with_typos


def have_similar_signatures(left, right, threshold=0.85):
    tolerance = sum(
        fingerprint_tolerance(np.array([len(line) for line in lines]), threshold)
        for lines in (left, right)
    )
    return hamming_distances(outlines_of(left), outlines_of(right)) <= tolerance


def test_staged_files_stay_under_three_times_input_size(
    spark, documents, prose, monkeypatch
):
    rows = [
        (doc_id, "\n".join(prose.text(50) for _ in range(20))) for doc_id in range(1000)
    ]
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    stage_until = staging._stage_until
    sizes = []
    existing = set(scratch_dir.iterdir())

    def stage_and_measure(*args):
        staged = stage_until(*args)
        sizes.append(
            sum(
                file.stat().st_size
                for path in set(scratch_dir.iterdir()) - existing
                for file in path.iterdir()
            )
        )
        return staged

    monkeypatch.setattr(staging, "_stage_until", stage_and_measure)
    assert remove_similar_lines(documents(rows)).filter(
        "n_removed_chars = 0"
    ).count() == len(rows)
    assert max(sizes) < 3 * sum(len(text) for _, text in rows)


@pytest.mark.parametrize("crowd", [None, 30], ids=["no crowds", "crowds"])
def test_buckets_contain_all_similar_pairs_in_multi_pass_search(
    spark, prose, monkeypatch, crowd
):
    originals = [prose.text(prose.randint(8, 60)) for _ in range(150)]
    lines = [
        *originals,
        *(with_typos(prose, line, 15 * len(line) // 100) for line in originals),
    ]
    lines += [
        prose.edited(max(originals, key=len), prose.randint(1, 12)) for _ in range(100)
    ]
    keys = blocks_of(lines, 0.85)
    candidate_pairs = [
        pair
        for pair in combinations(range(len(lines)), 2)
        if (keys[pair[0]] == keys[pair[1]]).any()
    ]
    similar_mask = have_similar_signatures(
        *([lines[node] for node in side] for side in zip(*candidate_pairs))
    )
    expected = {
        pair for pair, is_similar in zip(candidate_pairs, similar_mask) if is_similar
    }

    monkeypatch.setattr(line_search, "_LEAST_SCRATCH_BYTES", 0)
    monkeypatch.setattr(line_search, "_SWEEP_SHARE", 8)
    monkeypatch.setattr(line_search, "_CROWD_LINES", crowd or len(lines) + 1)
    monkeypatch.setattr(line_search, "_CROWD_SAMPLE", 15)
    rows = [(node, line, len(line)) for node, line in enumerate(lines)]
    nodes_by_bucket = {}
    lines_df = create_literal_df(
        spark, rows, "node long, content string, content_bytes int"
    )
    for bucket, node in sorted(line_search.find_circles(lines_df, 0.85).collect()):
        nodes_by_bucket.setdefault(bucket, []).append(node)
    actual = {
        pair for nodes in nodes_by_bucket.values() for pair in combinations(nodes, 2)
    }
    assert len(expected) > 1000 and expected <= actual
    assert expected_components(actual) == expected_components(expected)


@pytest.mark.parametrize("words", [2, 5, 10, 30, 100, 400])
@pytest.mark.parametrize(("threshold", "percent"), [(0.95, 5), (0.85, 15), (0.7, 30)])
def test_near_duplicates_at_threshold_have_similar_signatures(
    prose, words, threshold, percent
):
    lines = [prose.text(words) for _ in range(500)]
    copies = [with_typos(prose, line, percent * len(line) // 100) for line in lines]
    assert have_similar_signatures(lines, copies, threshold).all()


def test_near_duplicate_group_is_not_emitted_once_per_blocking_key(spark, prose):
    original = prose.text(60)
    lines = [prose.edited(original, 2) for _ in range(500)]
    rows = [(node, line, len(line)) for node, line in enumerate(lines)]
    buckets_df = line_search.find_circles(
        create_literal_df(spark, rows, "node long, content string, content_bytes int"),
        0.85,
    )
    assert buckets_df.select("node").distinct().count() == len(lines)
    assert buckets_df.count() < 16 * len(lines)


def test_signatures_are_shuffled_only_for_shared_blocking_keys(
    spark, prose, monkeypatch
):
    rows = [
        (node, line, len(line))
        for node, line in enumerate(prose.text(50) for _ in range(2000))
    ]
    map_groups = line_search.map_groups
    shuffle_bytes = []

    def measure_and_map(df, *args):
        size_exprs = [
            F.sum(F.octet_length(name))
            for name, dtype in df.dtypes
            if dtype == "binary"
        ]
        shuffle_bytes.extend(df.agg(*size_exprs).first())
        return map_groups(df, *args)

    monkeypatch.setattr(line_search, "map_groups", measure_and_map)
    line_search.find_circles(
        create_literal_df(spark, rows, "node long, content string, content_bytes int"),
        0.85,
    )
    assert 0 < sum(shuffle_bytes) < 10 * BLOCKS * len(rows)


def test_finds_pairs_with_max_length_difference_across_partitions(
    spark, prose, monkeypatch
):
    longer = [
        prose.text(400)[:length] for length in (*range(7, 200), *range(200, 1400, 20))
    ]
    shorter = [line[: len(line) - 15 * len(line) // 100] for line in longer]
    match_mask = (blocks_of(longer, 0.85) == blocks_of(shorter, 0.85)).any(
        axis=1
    ) & have_similar_signatures(longer, shorter)
    pairs = [(-1 - 997 * i, 2**40 + 499 * i) for i in range(len(longer))]
    node_lines = zip(np.ravel(pairs, order="F").tolist(), longer + shorter, strict=True)
    rows = [(node, line, len(line)) for node, line in node_lines]
    prose.shuffle(rows)

    monkeypatch.setattr(line_search, "_PILE_MARKS", 100)
    buckets_df = line_search.find_circles(
        create_literal_df(spark, rows, "node long, content string, content_bytes int"),
        0.85,
    )
    groups = buckets_df.groupBy("bucket").agg(F.collect_list("node")).collect()
    actual = {pair for _, nodes in groups for pair in combinations(sorted(nodes), 2)}
    assert (
        match_mask.sum() > 200
        and {pair for pair, is_match in zip(pairs, match_mask) if is_match} <= actual
    )


def make_near_duplicate_pairs(spark, prose, count):
    # Each synthetic line has a near-duplicate with one extra letter, so the pair shares nearly all blocking keys.
    lines = [
        line + suffix
        for line in (prose.text(150) for _ in range(count))
        for suffix in ("", "s")
    ]
    rows = [(node, line, len(line)) for node, line in enumerate(lines)]
    return create_literal_df(
        spark, rows, "node long, content string, content_bytes int"
    ), sum(map(len, lines))


def count_colocated_pairs(buckets_df):
    members = set(buckets_df.collect())
    return len(
        {node for bucket, node in members if node % 2 and (bucket, node - 1) in members}
    )


def test_extra_passes_do_not_reshuffle_all_signatures(spark, prose, monkeypatch):
    lines_df, _ = make_near_duplicate_pairs(spark, prose, 100)
    repartition = type(lines_df).repartition
    shuffle_bytes = {"bundle": [], "parcel": []}

    def measure_and_repartition(df, *args):
        if "entries" in df.columns:
            shuffle_bytes[df.columns[0]].append(
                df.agg(F.sum(F.octet_length("entries"))).first()[0]
            )
        return repartition(df, *args)

    monkeypatch.setattr(type(lines_df), "repartition", measure_and_repartition)
    monkeypatch.setattr(line_search, "_LEAST_SCRATCH_BYTES", 2**20)
    assert count_colocated_pairs(line_search.find_circles(lines_df, 0.85)) == 100
    assert (
        len(shuffle_bytes["parcel"]) >= 3
        and sum(shuffle_bytes["bundle"]) == 200 * 8 * line_search._ENTRY_WORDS
    )


def test_staged_data_stays_small_when_most_blocking_keys_are_shared(
    spark, prose, monkeypatch
):
    lines_df, text_bytes = make_near_duplicate_pairs(spark, prose, 1500)
    stage_and_observe = line_search.stage_and_observe
    staged_sizes = []

    def stage_and_record_size(df, **aggregates):
        staged, metrics = stage_and_observe(df, **aggregates)
        staged_sizes.append(metrics["size"])
        return staged, metrics

    monkeypatch.setattr(line_search, "stage_and_observe", stage_and_record_size)
    monkeypatch.setattr(line_search, "_LEAST_SCRATCH_BYTES", 0)
    monkeypatch.setattr(line_search, "_SWEEP_SHARE", 8)
    assert count_colocated_pairs(line_search.find_circles(lines_df, 0.85)) == 1500
    assert (
        sum(staged_sizes) > 0.6 * text_bytes and max(staged_sizes) < 0.35 * text_bytes
    )


def record_batch_sizes(monkeypatch):
    """Patch `map_groups` and return a list that collects the size in bytes of each batch's entries."""
    map_groups, sizes = line_search.map_groups, []

    def measure_and_map(df, key, *args):
        if key == "parcel":
            sizes.extend(
                size
                for _, size in df.groupBy(key)
                .agg(F.sum(F.octet_length("entries")))
                .collect()
            )
        return map_groups(df, key, *args)

    monkeypatch.setattr(line_search, "map_groups", measure_and_map)
    return sizes


def test_signature_is_not_shuffled_once_per_shared_blocking_key(
    spark, prose, monkeypatch
):
    (lines_df, _), sizes = make_near_duplicate_pairs(
        spark, prose, 300
    ), record_batch_sizes(monkeypatch)
    assert count_colocated_pairs(line_search.find_circles(lines_df, 0.85)) == 300
    assert 0 < sum(sizes) < 4 * 600 * 8 * line_search._ENTRY_WORDS


def test_equal_length_lines_are_spread_across_batches_without_losing_pairs(
    spark, prose, monkeypatch
):
    # Synthetic lines truncated to the same length, each with a near-duplicate that differs in the last letter.
    lines = [
        line + suffix
        for line in (prose.text(100)[:299] for _ in range(300))
        for suffix in "xy"
    ]
    rows = [(node, line, len(line)) for node, line in enumerate(lines)]
    sizes = record_batch_sizes(monkeypatch)
    monkeypatch.setattr(line_search, "_PARCEL_BYTES", 2**17)
    buckets_df = line_search.find_circles(
        create_literal_df(spark, rows, "node long, content string, content_bytes int"),
        0.85,
    )
    assert (
        count_colocated_pairs(buckets_df) == 300
        and len(sizes) >= 16
        and max(sizes) < sum(sizes) / 10
    )


def test_very_long_lines_share_a_bucket_with_truncated_copies(spark, prose):
    # Each synthetic line has a copy with the last 5% removed.
    originals = [prose.text(40_000)[:length] for length in (65_535, 66_000, 135_000)]
    lines = [
        line[: len(line) * percent // 100]
        for line in originals
        for percent in (100, 95)
    ]
    rows = [(node, line, len(line)) for node, line in enumerate(lines)]
    buckets_df = line_search.find_circles(
        create_literal_df(spark, rows, "node long, content string, content_bytes int"),
        0.85,
    )
    assert count_colocated_pairs(buckets_df) == 3
