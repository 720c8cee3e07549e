"""Sums over the ancestors or descendants of every snapshot, for lineages of any depth.

No table has to fit in one task. Snapshots are sorted by table and commit time and split into blocks of
one Arrow batch, so a parent is usually in the same block as its child. Tasks resolve the links within
each block. That leaves the *boundary nodes*: snapshots that have a child in another block. These are
resolved by pointer jumping with Spark joins, which halves the length of every chain per iteration.
Sorting only reduces the number of boundary nodes; it does not affect the sums.

Both functions expect `table_name`, a unique `snapshot_id`, `parent_id`, `committed_at` and non-null
bigint amount columns. A chain ends at a parent that is null, missing or in another table. A cycle
raises LineageCycleError; see `rings` for cycle handling.
"""

from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.errors import LineageCycleError
from daytally.lineage import blocks
from daytally.operators.joins import Lookup, join_lookup, size_in_memory
from daytally.operators.staging import stage, stage_and_observe

# Pickle the blocks module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(blocks)

SNAPSHOT_KEY = ["table_name", "snapshot_id"]


def sum_over_ancestors(snapshots: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Replace each amount with its sum over the snapshot and all its ancestors."""
    partial_sums = _partition_into_blocks(
        snapshots, lambda block: blocks.with_sums(block, amounts, over_ancestors=True)
    )
    boundary_nodes = partial_sums.select(*SNAPSHOT_KEY, "exit_id", *amounts).join(
        _sum_by_exit(partial_sums, []), SNAPSHOT_KEY, "semi"
    )
    boundary_nodes = _iterate_until_converged(
        boundary_nodes, lambda nodes: _jump_pointers(nodes.rows, nodes, amounts)
    )
    return _jump_pointers(partial_sums, boundary_nodes, amounts).select(
        snapshots.columns
    )


def sum_over_descendants(snapshots: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """Replace each amount with its sum over the snapshot and all its descendants."""

    def propagate_to_ancestors(nodes: Lookup) -> DataFrame:
        return _add_amounts(
            _jump_pointers(nodes.rows, nodes, []),
            _sum_by_exit(nodes.rows, amounts),
            amounts,
        )

    partitioned = _partition_into_blocks(snapshots, lambda block: block)
    boundary_nodes = partitioned.select(*SNAPSHOT_KEY, "exit_id").join(
        _sum_by_exit(partitioned, amounts), SNAPSHOT_KEY
    )
    cross_block_sums = _iterate_until_converged(boundary_nodes, propagate_to_ancestors)
    combined = _add_amounts(partitioned, cross_block_sums.rows, amounts)
    return (
        combined.groupBy("block_id")
        .applyInArrow(
            lambda block: blocks.with_sums(block, amounts, over_ancestors=False),
            combined.schema.toNullable(),
        )
        .select(snapshots.columns)
    )


def _partition_into_blocks(
    snapshots: DataFrame, preprocess: Callable[[blocks.Block], blocks.Block]
) -> DataFrame:
    """Split the snapshots into blocks, preprocess each block, and add `block_id` and `exit_id`."""
    sort_cols = ["table_name", "committed_at", "snapshot_id"]
    schema = (
        snapshots.schema.toNullable().add("block_id", "long").add("exit_id", "long")
    )
    ordered = snapshots.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return stage(
        ordered.mapInArrow(
            lambda batches: (blocks.with_exits(preprocess(batch)) for batch in batches),
            schema,
        )
    )


def _iterate_until_converged(
    boundary_nodes: DataFrame, step: Callable[[Lookup], DataFrame]
) -> Lookup:
    """Repeat `step` until every `exit_id` is null. An iteration that resolves no node indicates a cycle."""
    prev_unresolved = None
    while True:
        boundary_nodes, metrics = stage_and_observe(
            boundary_nodes,
            open=F.count("exit_id"),
            size_bytes=size_in_memory(boundary_nodes),
        )
        lookup = Lookup(boundary_nodes, metrics["size_bytes"])
        if not metrics["open"]:
            return lookup
        if metrics["open"] == prev_unresolved:
            raise LineageCycleError("Snapshots name each other as ancestors")
        boundary_nodes = step(lookup)
        prev_unresolved = metrics["open"]


def _jump_pointers(
    df: DataFrame, boundary_nodes: Lookup, amounts: Sequence[str]
) -> DataFrame:
    """Add the amounts of the boundary node at each row's `exit_id`, then advance to that node's `exit_id`."""
    ancestor = F.struct("exit_id", *amounts).alias("above")
    lookup = Lookup(
        boundary_nodes.rows.select(
            "table_name", F.col("snapshot_id").alias("exit_id"), ancestor
        ),
        boundary_nodes.size_bytes,
    )
    sums = {name: F.col(name) + F.zeroifnull(f"above.{name}") for name in amounts}
    joined = join_lookup(df, lookup, ["table_name", "exit_id"])
    return joined.withColumns({**sums, "exit_id": F.col("above.exit_id")}).drop("above")


def _sum_by_exit(df: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """For each boundary node, sum the amounts of the rows whose `exit_id` references it."""
    grouped = df.filter(F.col("exit_id").isNotNull()).groupBy(
        "table_name", F.col("exit_id").alias("snapshot_id")
    )
    return grouped.agg(
        F.count("*").alias("senders"), *(F.sum(name).alias(name) for name in amounts)
    ).drop("senders")


def _add_amounts(
    df: DataFrame, increments: DataFrame, amounts: Sequence[str]
) -> DataFrame:
    """Add the amounts from `increments`, which must have at most one row per snapshot."""
    joined = df.join(
        increments.select(*SNAPSHOT_KEY, F.struct(*amounts).alias("extra")),
        SNAPSHOT_KEY,
        "left",
    )
    return joined.withColumns(
        {name: F.col(name) + F.zeroifnull(f"extra.{name}") for name in amounts}
    ).drop("extra")
