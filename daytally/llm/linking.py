"""Cluster similar items without materializing all pairs in a bucket.

Two items are linked if they share a bucket, their sketches match and their contents pass verification. Items are
compared in *comparison groups* of bounded size (column `meeting`). Each group skips pairs that are already
connected, and emits one edge per component that it merges into another.

1. Items with no matching sketch in any of their buckets are filtered out before any content is fetched.
2. The rest are grouped by anchor, the minimum node in their buckets. A large anchor group is split into comparison
   groups twice, with different salts, so that the groups overlap and a set of duplicates connects in one round.
3. Where a bucket still spans several components, members of the smaller ones probe the primary groups (column
   `home`) of the larger ones.

The third step makes the result exact. A cluster of near-duplicates takes time linear in its size. Only items that
share a bucket with many others and match none of them are compared with them all, spread over many tasks.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.arrays import binaries_to_matrix
from daytally.llm.batches import Columns, map_groups
from daytally.llm.collisions import NO_HASH, find_colliding_entries
from daytally.llm.components import connected_components, with_component
from daytally.llm.rows import join_aggregate
from daytally.operators.staging import stage, stage_and_observe, staged_result

COMPARISON_GROUP_SIZE = 1024

# An item uses one slot in a comparison group, or proportionally more if its content exceeds this size.
_SLOT_BYTES = 8 * 1024


class Similarity(Protocol):
    """Defines item buckets and the two checks that a pair from one bucket must pass. Both must be symmetric."""

    def buckets_of(self, items: pa.RecordBatch) -> np.ndarray:
        """Return one row of buckets per item, from its `buckets` or `content` column."""

    def are_close(self, sketches: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Compare packed sketches row by row."""

    def confirm(self, content: object, others: np.ndarray) -> np.ndarray:
        """Verify matches by comparing one item's full content with each of `others`."""


@staged_result
def link_similar(
    items: DataFrame,
    fetch_contents: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    meeting_size: int = COMPARISON_GROUP_SIZE,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Return the `connected_components` of the similarity graph over `items`.

    An item has a unique `node`, its `buckets` and `sketch` as packed 64-bit integers, and `content_bytes`, the
    size of its content. `fetch_contents` takes a subset of the items and returns the `node` and `content` of each.
    `meeting_size` is the comparison group size. It bounds task memory and does not affect the result.

    The `buckets` column is optional if the caller has already searched the buckets and passes `entries`: materialized
    `(bucket, node)` rows in which any two items that could be linked share a bucket.
    """
    payload_cols = [
        *(name for name in ("buckets", "sketch") if name in items.columns),
        "content",
    ]
    members = _find_candidate_members(items, entries, similarity, meeting_size)
    anchors = members.groupBy("node").agg(F.min("anchor").alias("anchor"))
    slots = F.greatest(F.lit(1.0), F.col("content_bytes") / _SLOT_BYTES)
    anchored = stage(items.withColumn("seats", slots).join(anchors, "node"))
    with_group_counts = join_aggregate(
        anchored,
        anchored.groupBy("anchor").agg(_count_comparison_groups(meeting_size)),
        "anchor",
    )
    group_ids = (
        F.when(
            F.col("meetings") > 1,
            F.array(_assign_comparison_group(0), _assign_comparison_group(1)),
        )
        .otherwise(F.array(_assign_comparison_group(0)))
        .alias("deals")
    )
    candidates = stage(
        with_group_counts.join(fetch_contents(anchored), "node").select(
            "node", "seats", group_ids, *payload_cols
        )
    )

    initial_groups = candidates.select(
        F.explode("deals").alias("meeting"),
        F.col("node").alias("component"),
        F.lit(False).alias("guest"),
        *payload_cols
    )
    components = connected_components(
        _compare_within_groups(initial_groups, similarity)
    )

    assignments = stage(
        with_component(
            candidates.select("node", "seats", F.col("deals")[0].alias("home")),
            components,
        )
    )
    probes, metrics = stage_and_observe(
        _plan_cross_group_probes(members, assignments), visits=F.count("*")
    )
    if not metrics["visits"]:
        return components
    probe_groups = _seat_visitors(probes, assignments, meeting_size).join(
        candidates.select("node", *payload_cols), "node"
    )
    return connected_components(
        _compare_within_groups(probe_groups, similarity).union(components)
    )


@staged_result
def _find_candidate_members(
    items: DataFrame,
    entries: DataFrame | None,
    similarity: Similarity,
    meeting_size: int,
) -> DataFrame:
    """Return `(bucket, node, anchor)` for items with a sketch match in that bucket. Large buckets keep all members."""
    if entries is None:
        entries = stage(
            find_colliding_entries(items, "node", "buckets").toDF("bucket", "node")
        )
    bucket_sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("anchor")
    )
    large_buckets = stage(
        bucket_sizes.filter(F.col("size") > meeting_size).drop("size")
    )

    small_buckets = entries.join(large_buckets, "bucket", "anti").join(
        items.select("node", "sketch"), "node"
    )
    filtered = map_groups(
        small_buckets,
        "bucket",
        partial(_filter_bucket_members, similarity),
        "bucket long, node long, anchor long",
    )
    return filtered.unionByName(entries.join(large_buckets, "bucket"))


def _filter_bucket_members(
    similarity: Similarity, batch: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    sketches = binaries_to_matrix(batch["sketch"])
    nodes = batch["node"].to_numpy()
    sizes = np.diff(bounds)
    bucket_ends = np.repeat(bounds[1:], sizes)
    has_match = np.zeros(len(nodes), bool)
    rows = np.arange(len(nodes))
    for offset in range(1, sizes.max()):
        rows = rows[rows + offset < bucket_ends[rows]]
        pending = rows[~(has_match[rows] & has_match[rows + offset])]
        matches = pending[
            similarity.are_close(sketches[pending], sketches[pending + offset])
        ]
        has_match[matches] = has_match[matches + offset] = True
    anchors = np.repeat(
        np.minimum.reduceat(np.where(has_match, nodes, nodes.max()), bounds[:-1]), sizes
    )
    return {
        "bucket": batch["bucket"].filter(has_match),
        "node": nodes[has_match],
        "anchor": anchors[has_match],
    }


def _count_comparison_groups(meeting_size: int) -> Column:
    return F.ceil(F.sum("seats") / meeting_size).alias("meetings")


def _assign_comparison_group(salt: int) -> Column:
    """Hash a node to one of its anchor's comparison groups. Salt 0 gives its primary group."""
    return F.xxhash64(
        "anchor", F.lit(salt), F.pmod(F.xxhash64("node", F.lit(salt)), "meetings")
    )


def _plan_cross_group_probes(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Route each `node` to every other primary group where a member of a larger component shares a bucket with it.

    A large cluster fills many buckets with nearly the same members, and so usually the same anchor. Buckets with
    the same anchor are merged to avoid planning duplicate probes.
    """
    with_sizes = join_aggregate(
        assignments, assignments.groupBy("component").count(), "component"
    )
    merged_buckets = members.select(F.col("anchor").alias("bucket"), "node").distinct()
    bucket_members = stage(
        merged_buckets.join(with_sizes.withColumnRenamed("home", "own_home"), "node")
    )
    priority = F.struct("count", "component")
    target_groups = bucket_members.groupBy(
        "bucket", F.col("own_home").alias("home")
    ).agg(F.max(priority).alias("host_standing"))

    # A bucket's largest component never probes. Filtering it out first keeps the cost of a large cluster linear.
    spans_groups = F.min("own_home") != F.max("own_home")
    top_components = (
        bucket_members.groupBy("bucket")
        .agg(F.when(spans_groups, F.max(priority)).alias("top_standing"))
        .dropna()
    )
    probe_nodes = stage(
        bucket_members.join(stage(top_components), "bucket").filter(
            priority < F.col("top_standing")
        )
    )
    should_probe = (F.col("home") != F.col("own_home")) & (
        priority < F.col("host_standing")
    )
    return (
        probe_nodes.join(target_groups, "bucket")
        .filter(should_probe)
        .select("node", "component", "seats", "home")
        .distinct()
    )


def _seat_visitors(
    visits: DataFrame, assignments: DataFrame, meeting_size: int
) -> DataFrame:
    """Salt each primary group's probes into batches of bounded size, and replicate its members to every batch."""
    salt_counts = stage(
        visits.groupBy("home").agg(_count_comparison_groups(meeting_size))
    )
    salt = F.pmod(F.xxhash64("node"), "meetings")
    probes = visits.join(salt_counts, "home").withColumns(
        {"turn": salt, "guest": F.lit(True)}
    )
    targets = assignments.join(salt_counts, "home").select(
        "*",
        F.explode(F.sequence(F.lit(0), F.col("meetings") - 1)).alias("turn"),
        F.lit(False).alias("guest"),
    )
    return probes.unionByName(targets).select(
        F.xxhash64("home", "turn").alias("meeting"), "node", "component", "guest"
    )


def _compare_within_groups(
    group_members: DataFrame, similarity: Similarity
) -> DataFrame:
    return map_groups(
        group_members,
        "meeting",
        partial(_merge_components, similarity),
        "node long, other long",
    )


def _merge_components(
    similarity: Similarity, batch: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    """Compare each group's probe rows with its target rows or, if it has no probes, all rows with each other."""
    buckets = similarity.buckets_of(batch)
    sketches = binaries_to_matrix(batch["sketch"])
    is_probe = batch["guest"].to_numpy(zero_copy_only=False)
    initial_labels = batch["component"].to_numpy()
    contents = batch["content"].to_numpy(zero_copy_only=False)
    labels = initial_labels.copy()
    # Invert the sentinel on the probe side so that two missing buckets never match.
    probe_buckets = np.where(buckets == NO_HASH, ~buckets, buckets)
    for start, end in pairwise(bounds.tolist()):
        group_rows = np.arange(start, end)
        group_labels = labels[start:end]
        probes = group_rows[is_probe[start:end]].tolist()
        targets = group_rows[~is_probe[start:end]]
        for row in probes or range(start, end - 1):
            candidates = targets if probes else targets[row - start + 1 :]
            candidates = candidates[labels[candidates] != labels[row]]
            if len(candidates):
                candidates = candidates[
                    (buckets[candidates] == probe_buckets[row]).any(axis=1)
                ]
                candidates = candidates[
                    similarity.are_close(sketches[candidates], sketches[row])
                ]
            if len(candidates):
                matches = candidates[
                    similarity.confirm(contents[row], contents[candidates])
                ]
                min_label, *merged_labels = sorted(
                    {int(labels[row]), *labels[matches].tolist()}
                )
                for label in merged_labels:
                    group_labels[group_labels == label] = min_label
    changed = labels != initial_labels
    return {"node": initial_labels[changed], "other": labels[changed]}
