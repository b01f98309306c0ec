"""Gaps-and-islands analysis of integer sequences, such as offsets or transaction numbers.

A partial aggregate first packs the numbers into 64-bit bitmaps. This deduplicates them and
shrinks a dense sequence by a factor of 64 before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rowtide.operators.ordered import SlicedWindow, numeric_order_window

_SLICE_BITS = 20


def _set_bit_positions_sql(bitmap_sql: str) -> str:
    return f"filter(sequence(0, 63), position -> getbit({bitmap_sql}, position) = 1)"


def _pieces(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``piece_start`` and ``piece_end`` for each consecutive range within a 64-bit bitmap."""
    bitmaps = df.groupBy(*keys, expr(f"{column} & ~63L").alias("base")).agg(
        expr(f"bit_or(shiftleft(1L, int({column} & 63)))").alias("bits")
    )
    starts = _set_bit_positions_sql("bits & ~shiftleft(bits, 1)")
    ends = _set_bit_positions_sql("bits & ~shiftrightunsigned(bits, 1)")
    bounds = f"IF(bits = -1, array(named_struct('0', 0, '1', 63)), arrays_zip({starts}, {ends}))"
    return bitmaps.selectExpr(
        *keys, "base", f"inline({bounds}) AS (low, high)"
    ).selectExpr(*keys, "base + low AS piece_start", "base + high AS piece_end")


def _range_window(keys: Sequence[str]) -> SlicedWindow:
    return numeric_order_window(keys, "piece_start", _SLICE_BITS)


def find_gaps(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``gap_start``, ``gap_end`` and ``missing_count`` for each gap in a key's sequence."""
    ranges_after_gaps = _range_window(keys).annotate(
        _pieces(df, keys, column),
        previous={"previous_end": col("piece_end")},
        where="piece_start > previous_end + 1",
    )
    return ranges_after_gaps.selectExpr(
        *keys,
        "previous_end + 1 AS gap_start",
        "piece_start - 1 AS gap_end",
        "piece_start - previous_end - 1 AS missing_count",
    )


def find_consecutive_ranges(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return ``range_start``, ``range_end`` and ``missing_before`` for each maximal range per key."""
    missing_before = "piece_start - previous_end - 1"
    is_range_start = f"{missing_before} IS DISTINCT FROM 0"
    is_range_end = "next_start - 1 IS DISTINCT FROM piece_end"
    boundaries = _range_window(keys).annotate(
        _pieces(df, keys, column),
        previous={"previous_end": col("piece_end")},
        following={"next_start": col("piece_start")},
        where=f"{is_range_start} OR {is_range_end}",
    )
    start_struct = (
        f"struct(piece_start AS range_start, {missing_before} AS missing_before)"
    )
    return (
        _range_window(keys)
        .annotate(
            boundaries, previous={"opening": expr(start_struct)}, where=is_range_end
        )
        .withColumn("opening", expr(f"IF({is_range_start}, {start_struct}, opening)"))
        .selectExpr(
            *keys,
            "opening.range_start",
            "piece_end AS range_end",
            "opening.missing_before",
        )
    )
