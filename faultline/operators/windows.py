"""Window functions over ordered rows, with a standard implementation and one for skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from faultline.operators.sizing import repartition_for_parallelism
from faultline.workspace import materialize

# Given the values of two consecutive rows, returns whether the second continues the run of the first.
ContinuationPredicate = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class OrderedWindow:
    """A window partitioned by ``keys`` and ordered by ``order``. Each key is processed in a single task.

    The keys must not be null, and ``order`` must uniquely identify the rows within a key.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def with_neighbours(
        self,
        df: DataFrame,
        value: Column,
        before: str | None = None,
        after: str | None = None,
    ) -> DataFrame:
        """Add the previous non-null ``value`` as column ``before`` and the next one as column ``after``."""
        return df.withColumns(
            {
                name: self._nearest(value, func_name)
                for name, func_name in _get_lag_lead_specs(before, after)
            }
        )

    def with_running_total(
        self, df: DataFrame, weight: Column, running: str, total: str
    ) -> DataFrame:
        """Add the cumulative sum of ``weight``, including the current row, and its total for the key."""
        return df.withColumns(
            {running: self._sum_so_far(weight), total: self._sum_of_all(weight)}
        )

    def with_run_numbers(
        self,
        df: DataFrame,
        value: Column,
        continues_run: ContinuationPredicate,
        number: str,
        total: str,
    ) -> DataFrame:
        """Add each row's run number, starting at 1 for each key, and the key's total number of runs."""
        flagged_df = df.withColumn(
            number, self._starts_run(value, value, continues_run)
        )
        return flagged_df.withColumns(
            {number: self._sum_so_far(number), total: self._sum_of_all(number)}
        )

    def _spec(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _nearest(self, value: Column | str, func_name: str) -> Column:
        nearest_non_null = F.call_function(
            func_name, value, F.lit(1), F.lit(None), F.lit(True)
        )
        return nearest_non_null.over(self._spec())

    def _sum_so_far(self, weight: Column | str) -> Column:
        return F.sum(weight).over(
            self._spec().rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def _sum_of_all(self, weight: Column | str) -> Column:
        return F.sum(weight).over(
            self._spec().rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    def _starts_run(
        self,
        first_value: Column,
        last_value: Column,
        continues_run: ContinuationPredicate,
    ) -> Column:
        previous = F.lag(last_value).over(self._spec())
        return F.when(continues_run(previous, first_value), 0).otherwise(1)


@dataclass(frozen=True)
class SlicedWindow(OrderedWindow):
    """An ``OrderedWindow`` that splits each key across tasks. With no keys, the window spans the whole table.

    ``slice_by`` splits each key's rows into slices and must be non-decreasing in ``order``. One window runs
    within each slice, and a second runs over one summary row per slice to propagate results across slice
    boundaries.
    """

    slice_by: Column

    def with_neighbours(
        self,
        df: DataFrame,
        value: Column,
        before: str | None = None,
        after: str | None = None,
    ) -> DataFrame:
        sliced_df = self._sliced(df)
        specs = _get_lag_lead_specs(before, after)
        sort_key = F.when(value.isNotNull(), self._place())
        boundary_values = {
            "lag": F.max_by(value, sort_key),
            "lead": F.min_by(value, sort_key),
        }
        cross_slice_df = self._summarise(
            sliced_df,
            **{f"_{name}": boundary_values[func_name] for name, func_name in specs},
        ).withColumns(
            {
                f"_{name}": self._across._nearest(f"_{name}", func_name)
                for name, func_name in specs
            }
        )
        within_slice_df = self._within.with_neighbours(
            self._spread(sliced_df), value, before, after
        )
        neighbour_cols = (F.coalesce(name, f"_{name}").alias(name) for name, _ in specs)
        return within_slice_df.join(cross_slice_df, self._within.keys).select(
            *df.columns, *neighbour_cols
        )

    def with_running_total(
        self, df: DataFrame, weight: Column, running: str, total: str
    ) -> DataFrame:
        sliced_df = self._sliced(df)
        within_slice_df = self._spread(sliced_df).withColumn(
            running, self._within._sum_so_far(weight)
        )
        summary_df = self._summarise(
            sliced_df, _local=F.sum(weight), _added=F.sum(weight)
        )
        return self._continued(within_slice_df, summary_df, running, total).select(
            *df.columns, running, total
        )

    def with_run_numbers(
        self,
        df: DataFrame,
        value: Column,
        continues_run: ContinuationPredicate,
        number: str,
        total: str,
    ) -> DataFrame:
        sliced_df = self._spread(self._sliced(df))
        within_slice_df = self._within.with_run_numbers(
            sliced_df, value, continues_run, number, total
        ).drop(total)
        summary_df = self._summarise(
            within_slice_df,
            _first=F.min_by(value, self._place()),
            _last=F.max_by(value, self._place()),
            _local=F.max(number),
        )
        n_new_runs = (
            F.col("_local")
            - 1
            + self._across._starts_run(F.col("_first"), F.col("_last"), continues_run)
        )
        numbered_df = self._continued(
            within_slice_df, summary_df.withColumn("_added", n_new_runs), number, total
        )
        return numbered_df.select(*df.columns, number, total)

    @property
    def _within(self) -> OrderedWindow:
        return OrderedWindow([*self.keys, "_slice"], self.order)

    @property
    def _across(self) -> OrderedWindow:
        return OrderedWindow(self.keys, ["_slice"])

    def _sliced(self, df: DataFrame) -> DataFrame:
        return materialize(df).withColumn("_slice", self.slice_by)

    def _spread(self, sliced_df: DataFrame) -> DataFrame:
        return repartition_for_parallelism(
            sliced_df, *self._within.keys, n_rows=sliced_df.count()
        )

    def _place(self) -> Column:
        return F.col(self.order[0]) if len(self.order) == 1 else F.struct(*self.order)

    def _summarise(self, sliced_df: DataFrame, **aggregates: Column) -> DataFrame:
        return sliced_df.groupBy(*self._within.keys).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )

    def _continued(
        self,
        within_slice_df: DataFrame,
        summary_df: DataFrame,
        counter: str,
        total: str,
    ) -> DataFrame:
        """Offset each slice's counter so that it ends at the cumulative sum of ``_added`` instead of at ``_local``."""
        offsets_df = self._across.with_running_total(
            summary_df, F.col("_added"), "_reached", total
        ).select(
            *self._within.keys,
            (F.col("_reached") - F.col("_local")).alias("_offset"),
            total,
        )
        return within_slice_df.join(offsets_df, self._within.keys).withColumn(
            counter, F.col(counter) + F.col("_offset")
        )


def _get_lag_lead_specs(before: str | None, after: str | None) -> list[tuple[str, str]]:
    return [
        (name, func_name)
        for name, func_name in ((before, "lag"), (after, "lead"))
        if name
    ]
