"""Sums along parent links within one Arrow batch of snapshots. This module runs on the executors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Block = pa.RecordBatch | pa.Table


def find_parent_indices(block: Block) -> np.ndarray:
    """Return the row index of each snapshot's parent, or -1 if the parent is not in the same block and table.

    Links that lead into a cycle are treated as pointing outside the block.
    """
    indices = pc.index_in(block["parent_id"], value_set=block["snapshot_id"])
    same_table = pc.equal(block["table_name"].take(indices), block["table_name"])
    parents = pc.if_else(same_table, indices, -1).fill_null(-1).to_numpy()
    return np.where(parents[_find_root_indices(parents)] < 0, parents, -1)


def with_exits(block: Block) -> Block:
    """Add `block_id` and `exit_id`, the parent ID of each snapshot's root within the block."""
    roots = _find_root_indices(find_parent_indices(block))
    block = block.append_column(
        "block_id", pa.repeat(block["snapshot_id"][0], block.num_rows)
    )
    return block.append_column("exit_id", block["parent_id"].take(roots))


def with_sums(block: Block, amounts: Sequence[str], over_ancestors: bool) -> Block:
    """Replace each amount with its sum over the snapshot and its ancestors (or descendants) in the block."""
    sums = np.column_stack([block[name].to_numpy() for name in amounts])
    for indices, ancestors in _iter_pointer_jumps(find_parent_indices(block)):
        if over_ancestors:
            sums[indices] += sums[ancestors]
        else:
            np.add.at(sums, ancestors, sums[indices])
    for name, column in zip(amounts, sums.T, strict=True):
        block = block.set_column(
            block.schema.get_field_index(name), name, pa.array(column)
        )
    return block


def _find_root_indices(parents: np.ndarray) -> np.ndarray:
    """Return the index of each row's root, or of an arbitrary cycle member if its chain enters a cycle."""
    roots = np.arange(len(parents))
    for indices, ancestors in _iter_pointer_jumps(parents):
        roots[indices] = roots[ancestors]
    return roots


def _iter_pointer_jumps(parents: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, ancestor indices) for the rows with an ancestor at distance 1, 2, 4, and so on."""
    for _ in range(len(parents).bit_length()):
        indices = np.flatnonzero(parents >= 0)
        if not indices.size:
            return
        yield indices, parents[indices]
        parents = np.where(parents >= 0, parents[parents], -1)
