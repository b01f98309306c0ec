"""Pack tokenised documents into sequences of several context sizes, batched into training steps.

1. Split each document into pieces no longer than the longest tier, and route each piece to the
   shortest tier it fits in.
2. Pack each tier using best-fit decreasing bin packing.
3. Fill the remaining space from the shorter tiers, splitting a piece only if no whole piece fits.
4. Sort each tier's sequences by attention cost and assign them in snake order to steps with equal
   token counts.

Planning uses only lengths and runs in *cells*: hash buckets of a few thousand pieces. The token ids
are written once and attached to the plan in a single join.
"""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from rowtide.frames import named
from rowtide.llm.tasks import Rows, map_groups
from rowtide.llm.tokens import ID_BYTES
from rowtide.operators.ordered import SlicedWindow
from rowtide.storage.scratch import Workspace

_COST_CLASSES = 256
_CELL_SLICE_BITS = 10
_SEQUENCE_SCHEMA = (
    "cell long, number int, tier long, cost long, "
    "pieces array<struct<row: long, copy: long, start: long, length: long, offset: long>>"
)


@dataclass(frozen=True)
class Packing:
    """Packing settings: ascending context sizes, tokens per step and target pieces per cell."""

    tiers: tuple[int, ...] = (256, 512, 1024, 2048)
    step_tokens: int = 65_536
    cell_pieces: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
        ):
            raise ValueError("tiers must be positive and rising")
        if self.step_tokens < 1 or any(self.step_tokens % tier for tier in self.tiers):
            raise ValueError(
                "a step must hold a whole number of sequences of every tier"
            )


def pack_documents(
    docs: DataFrame,
    ids: Column,
    settings: Packing = Packing(),
    id_column: str = "doc_id",
) -> DataFrame:
    """Pack binary token ``ids`` (see :func:`tokens.token_ids`) and return one row per piece.

    The columns are ``doc_id``, ``copy``, ``doc_tokens``, ``start`` and ``length`` within the
    document, the piece's ``ids``, ``sequence_id``, ``offset`` within the sequence, ``tier`` and
    ``step_id``. Every token belongs to exactly one piece, and at most one sequence per cell is not
    full. Sequence and step ids are consecutive from 0; only a tier's last step may be partial.

    Duplicate rows are all packed, as ``copy`` 0, 1 and so on. A null ``doc_id`` is packed like any
    other, rows without token ids are dropped, other columns are ignored, and empty input returns no
    rows. The result doesn't depend on the order or partitioning of the input.
    """
    with Workspace(docs.sparkSession, "packing") as workspace:
        tokens = workspace.result(
            docs.select(named(id_column).alias("doc_id"), ids.alias("ids")).select(
                "*",
                monotonically_increasing_id().alias("row"),
                expr(f"length(ids) DIV {ID_BYTES}").alias("doc_tokens"),
                xxhash64(lit(settings.seed), "doc_id", "ids").alias("draw"),
            )
        )
        sequences = workspace.store(
            _plan_sequences(workspace.store(_pieces(tokens, settings)), settings)
        )
        plan = workspace.result(
            _assign_steps(sequences, settings).select(
                inline("pieces"), "sequence_id", "tier", "step_id"
            )
        )
    return tokens.join(plan.hint("shuffle_hash"), "row").selectExpr(
        "doc_id",
        "copy",
        "doc_tokens",
        "start",
        "length",
        f"substring(ids, start * {ID_BYTES} + 1, length * {ID_BYTES}) AS ids",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
    )


def _pieces(tokens: DataFrame, settings: Packing) -> DataFrame:
    """Split each document copy into pieces that fit the longest tier, each with a ``lot`` hash."""
    max_length = settings.tiers[-1]
    return (
        tokens.filter("doc_tokens > 0")
        .groupBy("doc_id", "draw", "doc_tokens")
        .agg(F.min("row").alias("row"), F.count("*").alias("copies"))
        .withColumn("copy", expr("explode(sequence(0L, copies - 1))"))
        .withColumn(
            "start", expr(f"explode(sequence(0L, doc_tokens - 1, {max_length}L))")
        )
        .selectExpr(
            "xxhash64(draw, copy, start) AS lot",
            "row",
            "copy",
            "start",
            f"least({max_length}, doc_tokens - start) AS length",
        )
    )


def _plan_sequences(pieces: DataFrame, settings: Packing) -> DataFrame:
    cell = pmod("lot", lit(pieces.count() // settings.cell_pieces + 1))
    keyed_pieces = pieces.select(cell.alias("key"), cell.alias("cell"), *_Piece._fields)
    return map_groups(
        keyed_pieces, ["key"], partial(_plan_cell, settings.tiers), _SEQUENCE_SCHEMA
    )


def _assign_steps(sequences: DataFrame, settings: Packing) -> DataFrame:
    """Add ``step_id`` and ``sequence_id``, balancing attention cost across a tier's full steps."""
    first_sequence = first_step = 0
    cases = []
    for tier, count in sorted(
        sequences.groupBy("tier").count().collect(), reverse=True
    ):
        full_steps, remainder = divmod(count, settings.step_tokens // tier)
        cases.append(
            f"WHEN {tier} THEN array({first_sequence}L, {first_step}L, {full_steps}L)"
        )
        first_sequence = first_sequence + count
        first_step = first_step + full_steps + bool(remainder)
    layout = expr(f"CASE tier {' '.join(cases)} END" if cases else "array(0L, 0L, 0L)")
    first_sequence = layout[0]
    first_step = layout[1]
    full_steps = layout[2]

    bucketed = sequences.withColumn(
        "cost", expr(f"cost * {_COST_CLASSES} DIV (tier * tier)")
    )
    slices = [col("cost"), shiftright("cell", _CELL_SLICE_BITS)]
    cost_window = SlicedWindow(["tier"], ["cost", "cell", "number"], slices)
    rank = col("rank") - 1
    batch_size = expr(f"{settings.step_tokens} DIV tier")
    round_index = floor(try_divide(rank, full_steps))
    round_offset = try_mod(rank, full_steps)
    step = when(round_index % 2 == 0, round_offset).otherwise(
        full_steps - 1 - round_offset
    )
    index = when(
        rank < full_steps * batch_size, step * batch_size + round_index
    ).otherwise(rank)
    return cost_window.with_row_number(bucketed, "rank").withColumns(
        {
            "sequence_id": first_sequence + index,
            "step_id": first_step + floor(index / batch_size),
        }
    )


class _Piece(NamedTuple):
    length: int
    lot: int
    row: int
    copy: int
    start: int


_Window = tuple[int, list[_Piece]]
_FIRST = itemgetter(0)


def _plan_cell(tiers: tuple[int, ...], rows: list[tuple]) -> Rows:
    pool = sorted(_Piece(*row[1:]) for row in rows)
    for sequence_index, (tier, pieces) in enumerate(_pack_tiers(pool, tiers)):
        placements, offset = [], 0
        for piece in pieces:
            placements.append(
                (piece.row, piece.copy, piece.start, piece.length, offset)
            )
            offset += piece.length
        yield rows[0][0], sequence_index, tier, sum(
            piece.length**2 for piece in pieces
        ), placements


def _pack_tiers(
    pool: list[_Piece], tiers: tuple[int, ...]
) -> Iterator[tuple[int, list[_Piece]]]:
    """Yield each tier's packed sequences, consuming ``pool``, which must be sorted by length."""
    for tier, shorter_tier in reversed(list(zip(tiers, (0, *tiers)))):
        while pool and pool[-1].length > shorter_tier:
            tier_start = bisect_right(pool, shorter_tier, key=_FIRST)
            bins = deque(_best_fit(pool[tier_start:], tier))
            del pool[tier_start:]
            while bins:
                free_space, pieces = bins.popleft()
                while free_space and (pool or bins):
                    if not pool:
                        # No shorter pieces remain, so unpack the emptiest bin to use as filler.
                        pool.extend(sorted(bins.pop()[1]))
                    pieces.append(_take_filler(pool, free_space))
                    free_space -= pieces[-1].length
                yield tier, pieces


def _best_fit(pieces: list[_Piece], capacity: int) -> list[_Window]:
    """Pack by best-fit decreasing and return each bin's free space and pieces, fullest first."""
    bins: list[_Window] = []
    for piece in reversed(pieces):
        index = bisect_left(bins, piece.length, key=_FIRST)
        free_space, bin_pieces = (
            bins.pop(index) if index < len(bins) else (capacity, [])
        )
        bin_pieces.append(piece)
        insort(bins, (free_space - piece.length, bin_pieces), key=_FIRST)
    return bins


def _take_filler(pool: list[_Piece], free_space: int) -> _Piece:
    """Pop the longest piece that fits, or split a prefix off the shortest piece if none does."""
    piece = pool.pop(max(bisect_right(pool, free_space, key=_FIRST) - 1, 0))
    if piece.length <= free_space:
        return piece
    insort(
        pool,
        piece._replace(
            length=piece.length - free_space, start=piece.start + free_space
        ),
    )
    return piece._replace(length=free_space)
