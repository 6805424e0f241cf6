"""Skew-tolerant window operations per key: lag, lead, running totals and run detection.

A standard window processes each key in one task. That is the cheapest plan for ordinary sensors, so
non-skewed keys use it, with one shuffle shared by all later steps. Skewed keys are instead split into
consecutive slices that are processed in parallel. Each slice is aggregated to one summary row, a window
over the summaries computes the contribution of earlier or later slices, and that is joined back to the
rows. The result is identical to that of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    struct,
    when,
)

from plumeline.functions.columns import ColumnOrName, as_column, null_to_zero
from plumeline.operators.skew import Crowding, require_same_types
from plumeline.session import get_shuffle_partitions

# Struct column on skewed rows that holds the keys and the slice index.
SLICE = "_slice"
_NUMBER = "_number"


@dataclass(frozen=True)
class _WindowScan:
    """A window function, ``over``, applied to each of ``values`` and excluding the current row.

    For skewed keys it runs twice: within each slice, and across the per-slice aggregates
    produced by ``summarize``. ``combine`` merges the two results.
    """

    values: dict[str, ColumnOrName]
    summarize: Callable[[str], Column]
    over: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    ``quiet`` holds the rows of non-skewed keys, and ``crowded`` holds those of skewed keys, if any.
    ``piled`` is true if so many skewed rows share one sort key value that slicing cannot distribute them.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    crowding: Crowding
    quiet: DataFrame
    crowded: DataFrame | None = None
    piled: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        spread_by: Sequence[str] | None = None,
    ) -> "Timeline":
        """Build a timeline from ``df``. The input is sampled first, so it should be a scan or a checkpoint.

        ``spread_by`` is the subset of ``keys`` to repartition by. Joins and aggregations that use only
        those keys then need no additional shuffle.
        """
        skew = Crowding.measure(df, spread_by or keys, _sort_key(order_cols))
        non_skewed, skewed = skew.split(df)
        timeline = cls(
            tuple(keys), tuple(order_cols), skew, non_skewed.repartition(*skew.keys)
        )
        if skewed is None:
            return timeline
        bounds = skew.cut(_sort_key(order_cols))
        sliced = (
            bounds.number(skewed, _NUMBER)
            .withColumn(SLICE, struct(_NUMBER, *keys))
            .drop(_NUMBER)
        )
        return replace(
            timeline,
            crowded=sliced if bounds.piled else _repartition_by_slice(sliced, keys),
            piled=bounds.piled,
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.quiet
            if self.crowded is None
            else self.quiet.unionByName(self.crowded.drop(SLICE))
        )

    def map(
        self,
        transform: Callable[[DataFrame], DataFrame],
        skewed_transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "Timeline":
        """Apply a transformation, which must not modify the key or order columns."""
        skewed = (
            None
            if self.crowded is None
            else (skewed_transform or transform)(self.crowded)
        )
        return replace(self, quiet=transform(self.quiet), crowded=skewed)

    def where(self, condition: Column) -> "Timeline":
        return self.map(lambda df: df.where(condition))

    def with_columns(self, **values: Column) -> "Timeline":
        return self.map(lambda df: df.withColumns(values))

    def regroup(self, keys: Sequence[str], ties: Sequence[str] = ()) -> "Timeline":
        """Partition the same rows by new ``keys``, appending ``ties`` to the sort order as tiebreakers."""
        if not set(self.crowding.keys) <= set(keys):
            raise ValueError(
                f"the keys {keys} must include {self.crowding.keys}, by which the rows are spread"
            )
        skewed = self.crowded
        if skewed is not None:
            skewed = _repartition_by_slice(
                skewed.withColumn(SLICE, struct(f"{SLICE}.{_NUMBER}", *keys)), keys
            )
        return replace(
            self, keys=tuple(keys), order=(*self.order, *ties), crowded=skewed
        )

    def lookup(self, dimension: DataFrame, how: str = "left") -> "Timeline":
        """Join a dimension table that has one row per value of the ``spread_by`` keys.

        Dimension rows for skewed keys are broadcast if there are few enough. The join on non-skewed rows
        reuses their existing partitioning.
        """
        join_keys = list(self.crowding.keys)
        require_same_types(self.quiet, dimension, join_keys)
        _, skewed_dimension = self.crowding.split(dimension)
        return self.map(
            lambda df: df.join(dimension, join_keys, how),
            lambda df: df.join(self.crowding.share(skewed_dimension), join_keys, how),
        )

    def keep_greatest(self, *rank_cols: str) -> "Timeline":
        """Deduplicate on the key and order columns, keeping the greatest row by ``rank_cols`` (nulls rank lowest)."""
        payload_cols = [
            *rank_cols,
            *(
                name
                for name in self.quiet.columns
                if name not in (*self.keys, *self.order, *rank_cols)
            ),
        ]

        def deduplicate_with_window(df: DataFrame, window: WindowSpec) -> DataFrame:
            sort_key = _sort_key(self.order)
            is_last = ~sort_key.eqNullSafe(
                lead(sort_key).over(window.orderBy(*self.order, *rank_cols))
            )
            return df.withColumn("_last", is_last).where("_last").drop("_last")

        def deduplicate_with_partial_agg(df: DataFrame) -> DataFrame:
            deduplicated = df.groupBy(*self.order, SLICE).agg(
                F.max(struct(*payload_cols)).alias("_row")
            )
            return _repartition_by_slice(
                deduplicated.select(SLICE, *self.order, "_row.*"), self.keys
            )

        return self.map(
            partial(deduplicate_with_window, window=self._within_key()),
            (
                deduplicate_with_partial_agg
                if self.piled
                else partial(deduplicate_with_window, window=self._within_slice())
            ),
        )

    def look_back(self, **values: ColumnOrName) -> "Timeline":
        """Add the previous non-null value of each expression (lag, ignoring nulls)."""
        scan = _WindowScan(
            values,
            summarize=lambda name: max_by(name, self._position_if_present(name)),
            over=lambda name, window: expr(f"lag(`{name}`) IGNORE NULLS").over(window),
            combine=coalesce,
        )
        return self._scan(scan)

    def look_ahead(self, **values: ColumnOrName) -> "Timeline":
        """Add the next non-null value of each expression (lead, ignoring nulls)."""
        return self._scan(self._look_ahead(values))

    def sum_before(self, **values: ColumnOrName) -> "Timeline":
        """Add the running sum of each expression over all preceding rows, or 0 on the first row."""
        scan = _WindowScan(
            values,
            summarize=F.sum,
            over=lambda name, window: null_to_zero(
                F.sum(name).over(_preceding_rows(window))
            ),
            combine=lambda within_slice, cross_slice: within_slice + cross_slice,
        )
        return self._scan(scan)

    def max_before(self, **values: ColumnOrName) -> "Timeline":
        """Add the running maximum of each expression over all preceding rows, or null on the first row."""
        return self._scan(_max_before(values))

    def max_before_and_next(
        self, max_values: dict[str, ColumnOrName], lead_values: dict[str, ColumnOrName]
    ) -> "Timeline":
        """Compute :meth:`max_before` and :meth:`look_ahead` in a single pass."""
        return self._scan(_max_before(max_values), self._look_ahead(lead_values))

    def mark_runs(self, state: ColumnOrName, name: str) -> "Timeline":
        """Label each consecutive run of the same non-null ``state`` with the sort key of its first row."""
        has_changed = ~as_column(state).eqNullSafe(col("_state_before"))
        labelled = self.look_back(_state_before=state).mark_sections(has_changed, name)
        return labelled.map(lambda df: df.drop("_state_before"))

    def mark_sections(self, is_start: Column, name: str) -> "Timeline":
        """Label each row with the sort key of the latest row at or before it where ``is_start`` is true."""
        with_starts = self.with_columns(
            _start=when(is_start, _sort_key(self.order))
        ).look_back(**{name: "_start"})
        return with_starts.map(
            lambda df: df.withColumn(name, coalesce("_start", name)).drop("_start")
        )

    def with_trail(self, name: str, value: Column, length: int) -> "Timeline":
        """Add an array of ``value`` over a trailing window of ``length`` rows ending at the current row, oldest first.

        ``value`` must be non-null. The array is shorter on the first rows of each key.
        """

        def collect_trailing(df: DataFrame, window: WindowSpec) -> DataFrame:
            lagged = [
                lag(name, offset).over(window) for offset in range(length - 1, 0, -1)
            ]
            padded = df.withColumn(name, value).withColumns(
                {
                    name: array(*lagged, name),
                    "_filled": least(row_number().over(window), lit(length)),
                }
            )
            return padded.withColumn(name, F.slice(name, -col("_filled"), length)).drop(
                "_filled"
            )

        def collect_trailing_across_slices(df: DataFrame) -> DataFrame:
            within_slice = collect_trailing(df, self._within_slice())
            slice_tails = within_slice.groupBy(SLICE).agg(
                max_by(name, _sort_key(self.order)).alias("_end")
            )
            preceding_tails = collect_list("_end").over(
                self._across_slices().rowsBetween(1 - length, -1)
            )
            cross_slice = slice_tails.select(
                SLICE, flatten(preceding_tails).alias("_outside")
            )
            combined = concat("_outside", name)
            truncated = F.slice(combined, -least(size(combined), lit(length)), length)
            trailing_values = when(size(name) < length, truncated).otherwise(col(name))
            return (
                within_slice.join(cross_slice, SLICE, "left")
                .withColumn(name, trailing_values)
                .drop("_outside")
            )

        return self.map(
            lambda df: collect_trailing(df, self._within_key()),
            collect_trailing_across_slices,
        )

    def _look_ahead(self, values: dict[str, ColumnOrName]) -> _WindowScan:
        return _WindowScan(
            values,
            summarize=lambda name: min_by(name, self._position_if_present(name)),
            over=lambda name, window: expr(f"lead(`{name}`) IGNORE NULLS").over(window),
            combine=coalesce,
        )

    def _scan(self, *scans: _WindowScan) -> "Timeline":
        """Evaluate ``scans`` over a single window."""
        named_scans = [(name, scan) for scan in scans for name in scan.values]

        def scan_by_key(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {
                    name: scan.over(name, self._within_key())
                    for name, scan in named_scans
                }
            )

        def scan_by_slice(df: DataFrame) -> DataFrame:
            summaries = df.groupBy(SLICE).agg(
                *(scan.summarize(name).alias(name) for name, scan in named_scans)
            )
            cross_slice_expr = struct(
                *(
                    scan.over(name, self._across_slices()).alias(name)
                    for name, scan in named_scans
                )
            )
            joined = df.join(
                summaries.select(SLICE, cross_slice_expr.alias("_outside")),
                SLICE,
                "left",
            )
            window = self._within_slice()
            cross_slice = col("_outside")
            results = {
                name: scan.combine(scan.over(name, window), cross_slice[name])
                for name, scan in named_scans
            }
            return joined.withColumns(results).drop("_outside")

        inputs = {name: as_column(scan.values[name]) for name, scan in named_scans}
        return self.with_columns(**inputs).map(scan_by_key, scan_by_slice)

    def _position_if_present(self, name: str) -> Column:
        return when(col(name).isNotNull(), _sort_key(self.order))

    def _within_key(self) -> WindowSpec:
        """Return the per-key window. Shuffle keys come first, so a sort-merge join on them needs no extra sort."""
        keys = dict.fromkeys([*self.crowding.keys, *self.keys])
        return Window.partitionBy(*keys).orderBy(*self.order)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(SLICE).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*(f"{SLICE}.{key}" for key in self.keys)).orderBy(
            f"{SLICE}.{_NUMBER}"
        )


def _max_before(values: dict[str, ColumnOrName]) -> _WindowScan:
    return _WindowScan(
        values,
        summarize=F.max,
        over=lambda name, window: F.max(name).over(_preceding_rows(window)),
        combine=greatest,
    )


def _repartition_by_slice(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by slice, with an explicit partition count so that Spark won't coalesce the partitions.

    The keys are shuffled only as fields of the slice column, which lets rows and summaries reuse the same shuffle.
    """
    shuffled = df.drop(*keys).repartition(
        get_shuffle_partitions(df.sparkSession), SLICE
    )
    return shuffled.withColumns({key: col(SLICE)[key] for key in keys})


def _sort_key(order_cols: Sequence[str]) -> Column:
    return col(order_cols[0]) if len(order_cols) == 1 else struct(*order_cols)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
