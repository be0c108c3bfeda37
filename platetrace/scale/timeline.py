"""Skew-resistant window operations per key, such as lag and running total.

A plain window sends all rows of a key to one task. A :class:`Timeline` does that only for
non-hot keys. The rows of a hot key are deduplicated, split into time slices that are sorted in
parallel, and linked by carrying over a few rows per slice. Without hot keys the plan is
the plain window: one shuffle and one sort.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from platetrace.functions.clock import seconds_between, slot_number
from platetrace.scale.hot_keys import hot_key_predicate, hot_key_predicates
from platetrace.scale.scratch import materialize_partitions

_SLICE = "_slice"
_IS_CARRYOVER = "_borrowed"


def lag_column_name(column: str, offset: int = 1) -> str:
    """Return the name of a column lagged by ``offset`` rows, such as ``prev_x`` or ``prev2_x``."""
    if offset == 0:
        return column
    return f"prev_{column}" if offset == 1 else f"prev{offset}_{column}"


@dataclass(frozen=True, eq=False)
class Timeline:
    """An ordered window over each key's rows that splits hot keys into time slices.

    Attributes:
        keys: the partition key columns.
        order: the sort columns. The first is a timestamp, sorted nulls first.
        hot: a predicate for the keys to slice, or None to disable slicing.
        bursts: a predicate for slices that are still too large, as after a bulk load. They are
            split further by the second sort column, which must then also be a timestamp.
        slice_s: the slice duration in seconds.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot: Column | None = None
    bursts: Column | None = None
    slice_s: int = 300

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Timeline":
        """Create a timeline that slices the hot keys detected in ``df``."""
        return cls(keys, order, hot_key_predicate(df, keys))

    @classmethod
    def cutting_bursts(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Like :meth:`of`, but also split individual slices that are hot in ``df``."""
        slice_keys = [*keys, slot_number(order[0], cls.slice_s)]
        return cls(keys, order, *hot_key_predicates(df, keys, slice_keys))

    @property
    def is_sliced(self) -> Column:
        """Whether a row belongs to a hot key. Valid on the output of the methods below."""
        return F.lit(False) if self.hot is None else F.col(_SLICE).isNotNull()

    @property
    def window(self) -> WindowSpec:
        """The window over a key or a hot key's slice. Valid on the output of the methods below."""
        partition_cols = self.keys if self.hot is None else [*self.keys, _SLICE]
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def distinct_with_previous(self, df: DataFrame, depth: int = 1) -> DataFrame:
        """Return distinct key and sort values, with the sort columns lagged 1 to ``depth`` rows."""
        df = self._arranged(df.select(*self.keys, *self.order), (), depth)
        is_duplicate = reduce(
            and_, (F.col(c).eqNullSafe(F.col(lag_column_name(c))) for c in self.order)
        )
        df = df.withColumns(self._lags([1])).filter(~is_duplicate)
        return self._own(df.withColumns(self._lags(range(2, depth + 1))))

    def with_previous(self, df: DataFrame, merge: Sequence[Column]) -> DataFrame:
        """Add the previous row's sort values to each row.

        Tied rows of a hot key are merged using the aggregates in ``merge``: one per remaining
        column, aliased to that column's name. Tied rows of other keys stay separate.
        """
        return self._own(self._arranged(df, merge, 1).withColumns(self._lags([1])))

    def with_running_total(
        self, df: DataFrame, output_col: str, amount: Column
    ) -> DataFrame:
        """Add a running total of ``amount``, including tied rows. Keys must not be null."""
        if self.hot is None:
            return df.withColumn(output_col, F.sum(amount).over(self.window))
        df = self._with_earlier_slices(df, F.sum, {output_col: amount})
        return df.withColumn(
            output_col, F.sum(amount).over(self.window) + F.zeroifnull(output_col)
        )

    def with_earlier_maxima(self, df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
        """Add each named expression's maximum over the preceding rows. Keys must not be null."""
        preceding_window = self.window.rowsBetween(Window.unboundedPreceding, -1)
        maxima = {
            name: F.max(expr).over(preceding_window) for name, expr in exprs.items()
        }
        if self.hot is None:
            return df.withColumns(maxima)
        df = self._with_earlier_slices(df, F.max, exprs)
        return df.withColumns(
            {name: F.greatest(slice_max, name) for name, slice_max in maxima.items()}
        )

    def with_run_number(
        self, lagged_df: DataFrame, output_col: str, max_gap_s: int
    ) -> DataFrame:
        """Sessionize each key's rows into runs numbered from 1. Requires the lagged timestamp.

        A new run starts after every gap of more than ``max_gap_s`` seconds.
        """
        gap_s = seconds_between(lag_column_name(self.order[0]), self.order[0])
        return self.with_running_total(
            lagged_df, output_col, F.when(gap_s <= max_gap_s, 0).otherwise(1)
        )

    def _with_earlier_slices(
        self,
        df: DataFrame,
        agg_func: Callable[[Column | str], Column],
        exprs: dict[str, Column],
    ) -> DataFrame:
        """Add each expression aggregated over the key's earlier slices, or null if it has none."""
        if _SLICE not in df.columns:
            df = df.withColumn(_SLICE, F.when(self.hot, self._slice()))
        key_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
        carryover_df = (
            df.filter(self.is_sliced)
            .groupBy(*self.keys, _SLICE)
            .agg(*(agg_func(expr).alias(name) for name, expr in exprs.items()))
            .withColumns(
                {name: agg_func(name).over(preceding_window) for name in exprs}
            )
        )
        return df.join(carryover_df, [*self.keys, _SLICE], "left")

    def _lags(self, offsets: Sequence[int]) -> dict[str, Column]:
        window = self.window
        return {
            lag_column_name(c, n): F.lag(c, n).over(window)
            for n in offsets
            for c in self.order
        }

    def _slot(self, order_index: int) -> Column:
        return slot_number(self.order[order_index], self.slice_s).alias("slot")

    def _slice(self) -> Column:
        """Return a non-null slice ID that sorts in the same order as the rows it covers."""
        if self.bursts is None:
            return F.struct(self._slot(0))
        subslice = F.when(self.bursts, F.struct(self.order[0], self._slot(1)))
        return F.struct(self._slot(0), subslice.alias("finer"))

    def _arranged(
        self, df: DataFrame, merge: Sequence[Column], depth: int
    ) -> DataFrame:
        """Slice the hot keys and add the ``depth`` preceding rows to each slice as carryover.

        Linking slices reads the hot rows several times, so they are split out in one input scan.
        """
        if self.hot is None:
            return df
        partitions = dict(
            materialize_partitions(df, self.hot.cast("int"), "timeline", gathered=False)
        )
        non_hot_df, hot_df = (partitions.get(value, df.limit(0)) for value in (0, 1))
        hot_df = (
            hot_df.groupBy(*self.keys, *self.order).agg(*merge)
            if merge
            else hot_df.distinct()
        )
        hot_df = hot_df.withColumn(_SLICE, self._slice())
        combined_df = hot_df.unionByName(non_hot_df, allowMissingColumns=True)
        carryover_df = self._borrowed(hot_df, depth).withColumn(
            _IS_CARRYOVER, F.lit(True)
        )
        return combined_df.withColumn(_IS_CARRYOVER, F.lit(False)).unionByName(
            carryover_df
        )

    def _borrowed(self, sliced_df: DataFrame, depth: int) -> DataFrame:
        """Return each slice's last rows, reassigned to the later slices whose lags need them."""
        descending_window = Window.partitionBy(*self.keys, _SLICE).orderBy(
            *map(F.desc, self.order)
        )
        tails_df = (
            sliced_df.withColumn("_from_end", F.row_number().over(descending_window))
            .filter(F.col("_from_end") <= depth)
            .drop("_from_end")
        )
        following_window = (
            Window.partitionBy(*self.keys).orderBy(*self.order).rowsBetween(1, depth)
        )
        return (
            tails_df.withColumn(
                "_next_slices", F.collect_set(_SLICE).over(following_window)
            )
            .withColumn(
                _SLICE, F.explode(F.array_remove("_next_slices", F.col(_SLICE)))
            )
            .drop("_next_slices")
        )

    def _own(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.hot is None
            else df.filter(~F.col(_IS_CARRYOVER)).drop(_IS_CARRYOVER)
        )
