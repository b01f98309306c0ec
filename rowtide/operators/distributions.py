"""Exact quantiles without holding a group's values in memory.

Spark's ``percentile`` collects all distinct values of a group in one task. This module builds on a
frequency table ranked with a sliced window, so each quantile becomes an ordinary aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

from rowtide.operators.ordered import numeric_order_window


def with_ranks(
    counts: DataFrame, keys: Sequence[str], column: str, slice_bits: int
) -> DataFrame:
    """Rank a table with one row per key and integer value, weighted by its ``frequency`` column.

    Group the result by the keys and aggregate it with the other functions in this module.
    """
    frequency = col("frequency")
    return numeric_order_window(keys, column, slice_bits).annotate(
        counts,
        sum_before={"ranks_before": frequency},
        total={"ranks_in_all": frequency},
    )


def _value_at_rank(column: str, rank: Column) -> Column:
    ranks_before = col("ranks_before")
    return F.max(
        when(
            (ranks_before < rank) & (rank <= ranks_before + col("frequency")),
            col(column),
        )
    )


def nearest_rank_percentile(column: str, percent: int) -> Column:
    """Return the value at rank ``ceil(group size * percent / 100)``."""
    return _value_at_rank(column, expr(f"(ranks_in_all * {percent:d} + 99) div 100"))


def median(column: str) -> Column:
    """Return the middle value, or the mean of the two middle values for an even count."""
    lower = _value_at_rank(column, expr("(ranks_in_all + 1) div 2"))
    upper = _value_at_rank(column, expr("ranks_in_all div 2 + 1"))
    return (lower + upper) / 2


def mean(column: str) -> Column:
    """Return the mean, using an exact decimal sum so the result doesn't depend on partitioning."""
    weighted_sum = F.sum(col(column).cast("decimal(19,0)") * col("frequency"))
    return try_divide(weighted_sum.cast("double"), F.sum("frequency"))
