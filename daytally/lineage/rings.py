"""Damaged metadata in which snapshots name each other as ancestors.

One such table must not fail a report on all the others. The snapshots of a ring have the same ancestors
and the same descendants, so the ring can stand as a single snapshot without a parent.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.errors import LineageCycleError
from daytally.lineage.ancestry import SNAPSHOT_KEY
from daytally.operators.joins import join_lookup, stage_lookup
from daytally.operators.staging import stage, stage_and_observe

log = logging.getLogger(__name__)

SumFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def sum_with_cycle_handling(
    sum_function: SumFunction, snapshots: DataFrame, amounts: Sequence[str]
) -> DataFrame:
    """Apply a function such as `sum_over_ancestors`. On LineageCycleError, collapse the cycles and retry."""
    try:
        return sum_function(snapshots, amounts)
    except LineageCycleError as error:
        log.warning("%s; counting each such ring once", error)

    cycle_members = stage_lookup(_find_cycles(snapshots))

    def with_canonical_id(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
        lookup = cycle_members._replace(
            rows=cycle_members.rows.withColumnRenamed("snapshot_id", id_col)
        )
        joined = join_lookup(df, lookup, ["table_name", id_col])
        return joined.withColumn(output_col, F.coalesce("lowest_id", id_col)).drop(
            "lowest_id"
        )

    canonicalized = stage(
        with_canonical_id(
            with_canonical_id(snapshots, "snapshot_id", "node_id"),
            "parent_id",
            "above_id",
        )
    )
    forest = canonicalized.groupBy(
        "table_name", F.col("node_id").alias("snapshot_id")
    ).agg(
        F.max(F.nullif("above_id", "node_id")).alias("parent_id"),
        F.min("committed_at").alias("committed_at"),
        *(F.sum(name).alias(name) for name in amounts),
    )
    sums = stage_lookup(
        sum_function(forest, amounts).select(
            F.col("snapshot_id").alias("node_id"), *amounts
        )
    )
    return join_lookup(canonicalized.drop(*amounts), sums, ["node_id"], "inner").select(
        snapshots.columns
    )


def _find_cycles(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that belong to a cycle, each with that cycle's `lowest_id`.

    Each iteration doubles the hops per edge and drops the chains that have ended. Once the hop count
    reaches the number of remaining snapshots, an edge can only point to one of them by traversing a cycle.
    """
    edges = snapshots.select(
        *SNAPSHOT_KEY, "parent_id", F.col("snapshot_id").alias("lowest_id")
    )
    hops = 1
    while True:
        ancestor = F.struct("parent_id", "lowest_id").alias("above")
        lookup = stage_lookup(
            edges.select(
                "table_name", F.col("snapshot_id").alias("parent_id"), ancestor
            )
        )
        next_edges = join_lookup(
            edges, lookup, ["table_name", "parent_id"], "inner"
        ).select(
            *SNAPSHOT_KEY,
            "above.parent_id",
            F.least("lowest_id", "above.lowest_id").alias("lowest_id"),
        )
        edges, metrics = stage_and_observe(next_edges, left=F.count("*"))
        hops *= 2
        if hops >= metrics["left"]:
            referenced_ids = edges.select(
                F.col("parent_id").alias("snapshot_id")
            ).distinct()
            return edges.drop("parent_id").join(referenced_ids, "snapshot_id", "semi")
