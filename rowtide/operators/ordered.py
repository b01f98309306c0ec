"""Window functions over groups that may be too large for one task.

A standard window sorts a whole group in one task, and change feeds are skewed: one row key or one
partition can hold a third of all records. Here each group is split into ordered slices. Each slice
is windowed independently, and only its first and last rows join the window that spans all slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)

from rowtide.frames import named, quoted
from rowtide.operators.changes import LOG_ORDER

# For a group of ten billion rows, these keep both slice size and slice count below a million.
_LOG_SLICE_BITS = 28
_OFFSET_SLICE_BITS = 14

OutputColumns = Mapping[str, Column]
_NO_OUTPUTS: OutputColumns = MappingProxyType({})


class _RunningAggregate(NamedTuple):
    """An aggregate function and the function that merges two of its partial results."""

    aggregate: Callable[..., Column]
    combine: Callable[[Column, Column], Column]


_SUM = _RunningAggregate(F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0)))
_MAX = _RunningAggregate(F.max, greatest)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys``, sorted by ``order`` and split by the ``slices`` values.

    ``slices`` must be non-decreasing in ``order``, and ``order`` must be unique within a group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slices: Sequence[Column]

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``. Keeping it between :meth:`annotate` calls lets them share a shuffle."""
        if "_slice" in df.columns:
            return df
        return df.withColumn("_slice", struct(*self.slices))

    def annotate(
        self,
        df: DataFrame,
        *,
        previous: OutputColumns = _NO_OUTPUTS,
        following: OutputColumns = _NO_OUTPUTS,
        sum_before: OutputColumns = _NO_OUTPUTS,
        max_before: OutputColumns = _NO_OUTPUTS,
        total: OutputColumns = _NO_OUTPUTS,
        where: str = "true",
    ) -> DataFrame:
        """Add window columns over each group. Each mapping is from output name to input column.

        ``previous`` and ``following`` are the lag and lead of the input, ``sum_before`` and
        ``max_before`` aggregate it over all preceding rows (0 and null if there are none), and
        ``total`` sums it over the group. The data is read once and shuffled twice, or three times
        for aggregates. ``where`` filters the result; it may reference the lag and lead columns but
        not the aggregates, and most rows that fail it are dropped after the first shuffle.
        """
        slice_window = self._window("_slice")
        # Interior rows stay partitioned by slice, so a task gets at most two rows per other slice.
        boundary_window = self._window("_inner_slice")
        is_first = col("_is_first")
        is_last = col("_is_last")

        # Columns for the three passes: within slices, across boundaries, then within slices again.
        local_cols = {
            "_is_first": lag(lit(1)).over(slice_window).isNull(),
            "_is_last": lead(lit(1)).over(slice_window).isNull(),
        }
        boundary_cols, final_cols = {}, {}

        for outputs, shift, is_boundary in (
            (previous, lag, is_first),
            (following, lead, is_last),
        ):
            for name, value in outputs.items():
                local_cols[name] = shift(value).over(slice_window)
                boundary_cols[name] = when(
                    is_boundary, shift(value).over(boundary_window)
                ).otherwise(col(name))

        for outputs, (aggregate, combine) in ((sum_before, _SUM), (max_before, _MAX)):
            for name, value in outputs.items():
                carry = f"_carry_{name}"
                local_cols[name] = aggregate(value).over(_preceding_frame(slice_window))
                slice_agg = when(is_last, combine(col(name), value))
                boundary_cols[carry] = aggregate(slice_agg).over(
                    _preceding_frame(boundary_window)
                )
                final_cols[name] = combine(
                    col(name), first(carry).over(_unbounded_frame(slice_window))
                )

        for name, value in total.items():
            local_cols[name] = F.sum(value).over(_unbounded_frame(slice_window))
            boundary_cols[name] = F.sum(when(is_last, col(name))).over(
                _unbounded_frame(boundary_window)
            )
            final_cols[name] = first(name).over(_unbounded_frame(slice_window))

        return (
            self.sliced(df)
            .withColumns(local_cols)
            .withColumn("_inner_slice", when(~is_first & ~is_last, col("_slice")))
            .filter(f"_inner_slice IS NULL OR ({where})")
            .withColumns(boundary_cols)
            .withColumns(final_cols)
            .filter(where)
            .select(
                *map(
                    quoted,
                    dict.fromkeys([*df.columns, *previous, *following, *final_cols]),
                )
            )
        )

    def run_starts(
        self, df: DataFrame, value: Column, previous: OutputColumns
    ) -> DataFrame:
        """Return the first row of each run of consecutive equal values.

        The ``previous`` inputs are taken from the first row of the preceding run. All rows are
        shuffled once, and the run starts found within each slice are shuffled again.
        """
        slice_window = self._window("_slice")
        boundary_window = self._window("_inner_slice")
        run_number = col("_place")

        def equals_previous(window: WindowSpec) -> Column:
            return struct(value).eqNullSafe(lag(struct(value)).over(window))

        # A slice's first run may continue from an earlier slice, which also affects its second run.
        is_interior = (run_number > 2) & lead(lit(1)).over(slice_window).isNotNull()
        local_cols = {
            name: lag(column).over(slice_window) for name, column in previous.items()
        }
        boundary_cols = {
            name: when(run_number > 2, col(name)).otherwise(
                lag(column).over(boundary_window)
            )
            for name, column in previous.items()
        }
        return (
            self.sliced(df)
            .withColumn("_goes_on", equals_previous(slice_window))
            .filter("NOT _goes_on")
            .withColumns({"_place": row_number().over(slice_window), **local_cols})
            .withColumn("_inner_slice", when(is_interior, col("_slice")))
            .withColumn(
                "_goes_on", (run_number == 1) & equals_previous(boundary_window)
            )
            .filter("NOT _goes_on")
            .withColumns(boundary_cols)
            .select(*map(quoted, [*df.columns, *previous]))
        )

    def with_row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number per group. See :meth:`with_max_before` for caveats."""
        numbered = self._carried(df, name, lit(1), _SUM)
        return numbered.withColumn(name, col(name) + 1)

    def with_sum_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the sum over all preceding rows. See :meth:`with_max_before` for caveats."""
        return self._carried(df, name, value, _SUM)

    def with_max_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the maximum over all preceding rows, shuffling the rows only once.

        The input is read a second time for the per-slice aggregates, so this suits large groups
        that come straight from a columnar scan. Keys must not be null.
        """
        return self._carried(df, name, value, _MAX)

    def _carried(
        self, df: DataFrame, name: str, value: Column, running_agg: _RunningAggregate
    ) -> DataFrame:
        aggregate, combine = running_agg
        sliced = self.sliced(df)
        slice_keys = [*self.keys, "_slice"]
        group_window = Window.partitionBy(*self.keys).orderBy("_slice")
        prefix_aggs = (
            sliced.groupBy(*slice_keys)
            .agg(aggregate(value).alias("_total"))
            .select(
                *slice_keys,
                aggregate("_total")
                .over(_preceding_frame(group_window))
                .alias("_carry"),
            )
        )
        # The join shuffles only the prefix aggregates; the rows reuse the window's partitioning.
        return (
            sliced.withColumn(
                name, aggregate(value).over(_preceding_frame(self._window("_slice")))
            )
            .join(prefix_aggs.hint("shuffle_hash"), slice_keys)
            .select(*df.columns, combine(col(name), col("_carry")).alias(name))
        )

    def _window(self, slice_column: str) -> WindowSpec:
        return Window.partitionBy(*map(named, self.keys), slice_column).orderBy(
            *map(named, self.order)
        )


def log_order_window(
    keys: Sequence[str], order: Sequence[str] = LOG_ORDER
) -> SlicedWindow:
    """Return a window over changes in log order, sliced every 256 MiB of the source log."""
    return SlicedWindow(
        keys, order, [col("log_file"), shiftright("log_pos", _LOG_SLICE_BITS)]
    )


def numeric_order_window(
    keys: Sequence[str], column: str, slice_bits: int
) -> SlicedWindow:
    """Return a window ordered by a unique integer, with up to ``2 ** slice_bits`` rows per slice."""
    return SlicedWindow(keys, [column], [shiftright(column, slice_bits)])


def offset_order_window(keys: Sequence[str]) -> SlicedWindow:
    """Return a window in offset order, for groups that each lie within one topic partition."""
    return numeric_order_window(keys, "record_offset", _OFFSET_SLICE_BITS)
