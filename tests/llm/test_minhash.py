"""Tests for near-duplicate grouping and connected components against brute-force references."""

from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from daytally.errors import InvalidArgumentError
from daytally.llm import linking
from daytally.llm.arrays import binaries_to_matrix
from daytally.llm.components import connected_components
from daytally.llm.minhash import MinHash, drop_near_duplicates, group_near_duplicates
from daytally.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from daytally.sources.literals import create_literal_df
from tests.llm.graphs import expected_components
from tests.llm.prose import with_conflicting_columns, write_tables
from tests.support import assert_matches_sql, assert_rows


def shingles(text: str, width: int = 5) -> set:
    words = text.split()
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


@pytest.mark.parametrize("links_per_task", [100, 100_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, prose, links_per_task
):
    shuffled_nodes = prose.sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled_nodes),
        *((2500, leaf) for leaf in range(2000, 2500)),
        (7, 7),
    ]
    edges += [
        (prose.randrange(-900, -1), prose.randrange(-900, -1)) for _ in range(500)
    ]
    result = connected_components(
        create_literal_df(spark, edges, "node long, other long"), links_per_task
    )
    assert_rows(result, expected_components(edges).items())


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_b_bit_jaccard_estimate_corrects_for_random_collisions(prose, bits):
    minhash = MinHash(permutations=2048, bits=bits)
    original = prose.text(400)
    texts = [prose.edited(original, changes) for changes in (0, 5, 30, 400)]
    sketches = binaries_to_matrix(minhash.sign(pa.array(texts))["sketch"])
    expected = [
        len(shingles(text) & shingles(original))
        / len(shingles(text) | shingles(original))
        for text in texts
    ]
    assert sketches.shape[1] * 64 == 2048 * bits
    assert minhash.estimate(sketches, sketches[0]) == pytest.approx(expected, abs=0.06)


@pytest.mark.parametrize(
    "meeting_size", [1024, 6], ids=["one meeting", "many meetings"]
)
def test_groups_near_threshold_match_brute_force(documents, prose, meeting_size):
    base_text = prose.text(150)
    chain = [prose.text(100)]
    for _ in range(25):
        chain.append(prose.edited(chain[-1], 1))
    texts = [
        *(prose.edited(base_text, prose.randint(1, 4)) for _ in range(120)),
        *chain,
        *chain[:5],
    ]
    texts = prose.sample(texts, len(texts)) + [prose.text(50) for _ in range(20)]
    shingle_sets = [shingles(text) for text in texts]
    components = expected_components(
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if 5 * len(shingle_sets[i] & shingle_sets[j])
        >= 4 * len(shingle_sets[i] | shingle_sets[j])
    )
    groups_df = group_near_duplicates(
        documents(enumerate(texts)), meeting_size=meeting_size
    )
    assert 40 < len(components) < 130
    assert_rows(
        groups_df.select("doc_id", "component_id"),
        [(i, components.get(i, i)) for i in range(len(texts))],
    )


def test_large_near_duplicate_cluster_is_linked_without_cross_group_comparisons(
    documents, prose, monkeypatch
):
    monkeypatch.setattr(linking, "_seat_visitors", None)
    original = prose.text(300)
    df = documents([(doc_id, prose.edited(original, 1)) for doc_id in range(1500)])
    assert_rows(
        group_near_duplicates(df, meeting_size=32).select("component_id").distinct(),
        [(0,)],
    )


def test_query_matches_reference_sql_on_sample_data(spark, sample_inputs):
    assert_matches_sql(
        near_duplicate_groups(spark, sample_inputs),
        NEAR_DUPLICATE_GROUPS_SQL,
        sample_inputs,
    )


def test_query_matches_reference_sql_on_edge_cases_and_at_threshold(
    spark, prose, tmp_path
):
    def make_numbered_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(count + 2))

    short_texts = [
        "Hi",
        "hi ",
        "hi there",
        "HI\tthere",
        "É",
        "é",
        "a a a",
        "a a a a a",
        "a a",
    ]
    boundary_texts = [
        make_numbered_text("w", 100),
        make_numbered_text("w", 85),
        make_numbered_text("v", 100),
        make_numbered_text("v", 84),
    ]
    rows = [
        *enumerate(short_texts + boundary_texts),
        *prose.odd_rows(),
        (None, "hi"),
        (-5, ""),
        (-4, "hi there"),
    ]
    inputs = write_tables(tmp_path, documents=rows)
    assert_matches_sql(
        near_duplicate_groups(spark, inputs), NEAR_DUPLICATE_GROUPS_SQL, inputs
    )


def test_keeps_one_row_per_group_and_preserves_columns(documents, prose):
    text = prose.text(200)
    rows = [
        (2, text),
        (2, text),
        (3, prose.edited(text, 1)),
        (None, text),
        (4, None),
        (5, None),
        (6, "other"),
    ]
    expected = with_conflicting_columns(
        documents([(2, text), (4, None), (5, None), (6, "other")])
    )
    result = drop_near_duplicates(with_conflicting_columns(documents(rows)))
    assert result.columns == expected.columns
    assert_rows(result, expected.collect())


def test_empty_input_returns_no_rows_and_invalid_config_raises(documents):
    assert group_near_duplicates(documents([])).collect() == []
    for settings in (
        {"threshold": 0},
        {"permutations": 100},
        {"bits": 9},
        {"shingle_words": 0},
    ):
        with pytest.raises(InvalidArgumentError):
            MinHash(**settings)
