"""Connected components of a graph of any size, by iterative contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.rows import join_aggregate
from daytally.operators.staging import stage, stage_and_observe, staged_result
from daytally.session import add_package_to_worker_path

LINKS_PER_TASK = 500_000


@staged_result
def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each `node` in the edge list `(node, other)` to its `component`, the smallest reachable node ID.

    Each round labels every node with its own ID or a neighbour's, and keeps only edges between different labels.
    This uses only aggregations and equi-joins, so no task holds a node's full adjacency list. Contraction repeats
    until at most `links_per_task` edges remain, which are then resolved in a single task.
    """
    add_package_to_worker_path(links.sparkSession)
    return _contract_graph(stage(links), links_per_task, level=0)


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`, defaulting to the node ID if it is missing from `components`."""
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def label_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node in `range(n_nodes)`, given `edges` of shape (2, n_edges).

    Uses vectorized union-find: attach each edge's larger root to its smaller root and compress paths, until no
    edge connects two different trees.
    """
    roots = np.arange(n_nodes)
    while (edges[0] != edges[1]).any():
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _contract_graph(links: DataFrame, links_per_task: int, level: int) -> DataFrame:
    # The first round picks the smallest neighbour, which collapses star graphs immediately. Later rounds use a
    # pseudorandom order, which shortens chains regardless of how their nodes are numbered.
    priority = F.xxhash64("other", F.lit(level)) if level else F.col("other")
    endpoints = F.explode(F.array("node", "other"))
    neighbours = links.withColumn("end", endpoints).select(
        F.col("end").alias("node"), endpoints.alias("other")
    )
    labels = stage(
        neighbours.groupBy("node").agg(F.min_by("other", priority).alias("label"))
    )

    relabelled = links.join(labels, "node").join(
        labels.toDF("other", "other_label"), "other"
    )
    cross_edges = relabelled.filter(F.col("label") != F.col("other_label"))
    pairs = cross_edges.select(
        F.greatest("label", "other_label"), F.least("label", "other_label")
    ).toDF("node", "other")
    contracted_edges, metrics = stage_and_observe(pairs.distinct(), links=F.count("*"))
    if metrics["links"] <= links_per_task:
        label_mapping = contracted_edges.coalesce(1).mapInArrow(
            _find_local_components, "node long, component long"
        )
    else:
        components = stage(_contract_graph(contracted_edges, links_per_task, level + 1))
        min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
        label_mapping = join_aggregate(components, min_nodes, "component").select(
            "node", F.col("smallest").alias("component")
        )
    return with_component(labels.toDF("member", "node"), label_mapping).select(
        F.col("member").alias("node"), "component"
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [np.zeros((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes = np.unique(edges)
    yield pa.record_batch(
        {
            "node": nodes,
            "component": nodes[label_components(len(nodes), nodes.searchsorted(edges))],
        }
    )
