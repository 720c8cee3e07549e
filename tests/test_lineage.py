"""Tests for snapshot lineage with ancestor chains that span many blocks."""

import random
from datetime import datetime, timedelta

import pytest

from daytally.errors import LineageCycleError
from daytally.lineage import expiry
from daytally.lineage.ancestry import sum_over_ancestors, sum_over_descendants
from daytally.lineage.rings import sum_with_cycle_handling
from daytally.queries import metadata
from daytally.session import using_settings
from daytally.sources.literals import create_literal_df
from tests.odd_inputs import generate_edge_case_metadata, write_inputs
from tests.support import NO_BROADCAST, assert_matches_sql, assert_rows

SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
SIZE = 200


def make_snapshot_forest(spark, parents: dict, commit_order):
    """Build one table's snapshots in the given commit order, using each snapshot's id as its amount."""
    start = datetime(2025, 5, 1)
    rows = [
        ("t", node, parents[node], start + timedelta(seconds=rank), node)
        for rank, node in enumerate(commit_order)
    ]
    schema = "table_name string, snapshot_id long, parent_id long, committed_at timestamp_ntz, amount long"
    return create_literal_df(spark, rows, schema)


def get_ancestor_chain(node: int, parents: dict) -> list[int]:
    chain = []
    while node in parents and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain


def assert_lineage_sums(ancestor_sums, descendant_sums, chains: dict) -> None:
    assert_rows(
        ancestor_sums.select("snapshot_id", "amount"),
        [(node, sum(chain)) for node, chain in chains.items()],
    )
    assert_rows(
        descendant_sums.select("snapshot_id", "amount"),
        [
            (
                node,
                sum(
                    descendant for descendant, chain in chains.items() if node in chain
                ),
            )
            for node in chains
        ],
    )


@pytest.mark.parametrize(
    ("parent_of", "shuffled"),
    [
        (lambda node: node - 1, False),
        (lambda node: node - 1, True),
        (lambda node: 0 if node else None, False),
        (lambda node: node - random.Random(node).randint(1, 9), True),
    ],
    ids=["chain", "unordered chain", "star", "unordered branches"],
)
def test_lineage_sums_match_brute_force_traversal(spark, parent_of, shuffled):
    parents = {node: parent_of(node) for node in range(SIZE)}
    chains = {node: get_ancestor_chain(node, parents) for node in parents}
    snapshots = make_snapshot_forest(
        spark,
        parents,
        random.Random(3).sample(range(SIZE), SIZE) if shuffled else range(SIZE),
    )
    with using_settings(spark, SMALL_ARROW_BATCHES):
        ancestor_sums = sum_over_ancestors(snapshots, ["amount"])
        descendant_sums = sum_over_descendants(snapshots, ["amount"])
        assert_lineage_sums(ancestor_sums, descendant_sums, chains)


@pytest.mark.parametrize("length", [1, 40])
def test_cycle_raises_instead_of_looping_forever(spark, length):
    cyclic_snapshots = make_snapshot_forest(
        spark, {node: (node - 1) % length for node in range(length)}, range(length)
    )
    with using_settings(spark, SMALL_ARROW_BATCHES), pytest.raises(
        LineageCycleError, match="each other as ancestors"
    ):
        sum_over_ancestors(cyclic_snapshots, ["amount"])


def test_cycle_handling_counts_each_snapshot_once(spark, caplog):
    parents = {node: node - 1 for node in range(SIZE)} | {
        10: 10,
        20: 21,
        30: 77,
        100: 50,
        120: None,
        150: 152,
    }
    chains = {node: get_ancestor_chain(node, parents) for node in parents}
    snapshots = make_snapshot_forest(spark, parents, range(SIZE))
    with using_settings(spark, SMALL_ARROW_BATCHES):
        ancestor_sums = sum_with_cycle_handling(
            sum_over_ancestors, snapshots, ["amount"]
        )
        descendant_sums = sum_with_cycle_handling(
            sum_over_descendants, snapshots, ["amount"]
        )
        assert_lineage_sums(ancestor_sums, descendant_sums, chains)
    assert "counting each such ring once" in caplog.text


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (metadata.warehouse_history, metadata.TABLE_HISTORIES_SQL),
        (metadata.snapshot_expiry_plan, metadata.REMOVABLE_FILES_SQL),
    ],
    ids=["history", "expiry"],
)
def test_reports_traverse_cyclic_lineage(spark, tmp_path, caplog, query, sql):
    tables = generate_edge_case_metadata(seed=5)
    # Inject synthetic corruption: give every ninth snapshot a later snapshot as its parent.
    snapshots = tables["table_snapshots"]
    for i in range(0, len(snapshots) - 4, 9):
        snapshots[i] = (*snapshots[i][:2], snapshots[i + 4][0], *snapshots[i][3:])
    inputs = write_inputs(tmp_path, tables)
    assert_matches_sql(query(spark, inputs), sql, inputs)
    assert "ring" in caplog.text


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (metadata.warehouse_snapshot_totals, metadata.SNAPSHOT_TOTALS_SQL),
        (metadata.warehouse_live_files, metadata.LIVE_FILES_SQL),
        (metadata.snapshot_expiry_plan, metadata.REMOVABLE_FILES_SQL),
    ],
    ids=["totals", "live files", "expiry"],
)
def test_results_are_independent_of_batching_and_partitioning(
    spark, tmp_path, monkeypatch, query, sql
):
    inputs = write_inputs(tmp_path, generate_edge_case_metadata(seed=5))
    monkeypatch.setattr(expiry, "_STRETCH", 3)
    monkeypatch.setattr(expiry, "_SIBLING_GROUPS", 2)
    with using_settings(spark, {**SMALL_ARROW_BATCHES, **NO_BROADCAST}):
        assert_matches_sql(query(spark, inputs), sql, inputs)
