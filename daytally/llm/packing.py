"""Bin-pack document pieces into training sequences without splitting them further.

Best-fit decreasing runs on the histogram of piece lengths, so the plan size depends on the sequence length rather
than the corpus size. Each piece is then joined to its planned slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.errors import InvalidArgumentError
from daytally.llm.rows import nest_columns, number_rows, unnest_columns
from daytally.operators.staging import stage
from daytally.sources.literals import create_literal_df

_RANK_COLUMNS = ("length", "doc_id", "piece")


class Placement(NamedTuple):
    """An assignment of `pieces` equal-length pieces, from `first_rank`, to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenSequences(NamedTuple):
    """A range of consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a best-fit decreasing packing plan from a histogram of piece lengths.

    Identically filled sequences are processed as one range, so run time does not scale with the number of pieces.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise InvalidArgumentError(f"Every piece must have 1 to {capacity} tokens")
    placements = []
    open_sequences = [_OpenSequences(capacity, 0, sum(histogram.values()))]
    for length in sorted(histogram, reverse=True):
        placed = 0
        while remaining := histogram[length] - placed:
            free_tokens, first_id, count = open_sequences.pop(
                bisect_left(open_sequences, (length,))
            )
            # After taking a piece, a sequence remains the best fit for this length until no more pieces fit.
            per_sequence = min(free_tokens // length, remaining)
            used = min(count, remaining // per_sequence)
            placements.append(
                Placement(
                    length,
                    placed,
                    used * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_tokens,
                )
            )
            placed += used * per_sequence
            insort(
                open_sequences,
                _OpenSequences(free_tokens - per_sequence * length, first_id, used),
            )
            if used < count:
                insort(
                    open_sequences,
                    _OpenSequences(free_tokens, first_id + used, count - used),
                )
    return placements


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous `offset`. Requires `doc_id`, `piece` and `length` columns.

    Equal-length pieces are assigned in `doc_id` and `piece` order, null ids first, so the result does not depend on
    partitioning. Duplicate rows each get a slot. Other columns are preserved unless an output column has the same name.
    A length that is null or outside 1 to `capacity` raises `InvalidArgumentError`. Empty input returns no rows.
    """
    staged = stage(
        nest_columns(
            pieces, *_RANK_COLUMNS, F.monotonically_increasing_id().alias("serial")
        )
    )
    slots = _assign_slots(staged.drop("row"), capacity)
    return unnest_columns(
        staged.join(slots, "serial"),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def _assign_slots(pieces: DataFrame, capacity: int) -> DataFrame:
    """Map each piece's `serial` to a slot by joining to the plan on length and rank within that length."""
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    placements = plan_best_fit(histogram, capacity)
    lengths = sorted(histogram)
    rank_offsets = dict(
        zip(lengths, accumulate(map(histogram.get, lengths), initial=0), strict=False)
    )
    schema = ", ".join(
        f"{name} long" for name in (*Placement._fields, "shorter_pieces")
    )
    plan = create_literal_df(
        pieces.sparkSession, [(*p, rank_offsets[p.length]) for p in placements], schema
    )

    numbered, _ = number_rows(pieces, [F.col(name) for name in _RANK_COLUMNS])
    slot_index = F.col("number") - F.col("shorter_pieces") - F.col("first_rank")
    join_condition = (
        (F.col("row.length") == F.col("length"))
        & (slot_index >= 0)
        & (slot_index < F.col("pieces"))
    )
    return numbered.join(F.broadcast(plan), join_condition).select(
        "row.serial",
        (
            F.col("first_sequence")
            + F.call_function("div", slot_index, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset") + slot_index % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_pieces` output per sequence: total `length`, concatenated `ids`, and `pieces` for attention masks."""
    piece_struct = F.struct("offset", "length", "doc_id", "piece", "ids")
    sorted_pieces = F.sort_array(F.collect_list(piece_struct))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.aggregate(
            sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
        ).alias("ids"),
        F.transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias(
            "pieces"
        ),
    )
