"""Skew-resistant running aggregates and previous/next values within ordered groups.

A window partitioned by branch or dataset sends all rows of a hot key to a single task. `scan` detects hot keys with a
sketch and range-partitions their rows, in sort order, into equal-sized slices. It aggregates each slice, then adds a
carry row to every slice with the totals of the preceding slices. For a hot key, a task therefore processes at most one
slice, or one row per slice. All other groups use a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.columns import ColumnOrName, as_column, union_by_name
from tideline.operators import skew
from tideline.sources.staging import stage

# Target one range partition per core, within these row limits, so that each task can sort its partition in memory.
MIN_RANGE_ROWS, MAX_RANGE_ROWS = 10_000, 200_000


@dataclass(frozen=True)
class Measure:
    """An aggregate over the rows strictly before, or strictly after, each row. Nulls are ignored.

    Without a `combine` function, it returns the nearest non-null value.
    """

    value: ColumnOrName
    combine: Callable[[str], Column] | None
    looks_back: bool

    def slice_total(self, name: str, order: Sequence[str]) -> Column:
        if self.combine:
            return self.combine(name)
        sort_key = F.when(F.col(name).isNotNull(), F.struct(*order))
        return F.max_by(name, sort_key) if self.looks_back else F.min_by(name, sort_key)

    def running(
        self,
        name: str,
        group: Sequence[str],
        order: Sequence[str],
        *order_prefix: Column,
    ) -> Column:
        sort_direction = F.asc if self.looks_back else F.desc
        window = Window.partitionBy(*group).orderBy(
            *order_prefix, *map(sort_direction, order)
        )
        agg_expr = (
            self.combine(name) if self.combine else F.last(name, ignorenulls=True)
        )
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))


def sum_before(value: ColumnOrName) -> Measure:
    return Measure(value, F.sum, looks_back=True)


def min_before(value: ColumnOrName) -> Measure:
    return Measure(value, F.min, looks_back=True)


def last_before(value: ColumnOrName) -> Measure:
    return Measure(value, None, looks_back=True)


def sum_after(value: ColumnOrName) -> Measure:
    return Measure(value, F.sum, looks_back=False)


def min_after(value: ColumnOrName) -> Measure:
    return Measure(value, F.min, looks_back=False)


def first_after(value: ColumnOrName) -> Measure:
    return Measure(value, None, looks_back=False)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    distinct: bool = False,
    at_most: int | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, computed within each group of `keys`; null where there is nothing to aggregate.

    Rows that tie in `order` stay in one slice, so end it with an id as a tiebreaker. Null keys form their own group.
    With `distinct`, tied rows must be exact duplicates and are deduplicated. `rows` is staged unless `at_most`, an
    upper bound on the row count, is low enough to rule out hot keys.
    """
    return (
        OrderedGroups.of(rows, keys, order, distinct, at_most)
        .measure(**measures)
        .rows()
    )


def scan_in_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    distinct: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Like `scan`, but range-partition by `keys` and skip staging the input. Use when `rows` is cheap to reread.

    Groups with the same key prefix are co-located, so their shared values compress well in the shuffle.
    """
    return (
        OrderedGroups.in_ranges(rows, keys, order, distinct).measure(**measures).rows()
    )


@dataclass(frozen=True)
class OrderedGroups:
    """The steps of `scan`, for callers that filter between measures.

    `busy` contains the rows with hot keys. `quiet` contains the rest, which are still shuffled only once.
    """

    group: Sequence[str]
    order: Sequence[str]
    quiet: DataFrame
    busy: DataFrame | None = None
    slices: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        distinct: bool = False,
        at_most: int | None = None,
    ) -> "OrderedGroups":
        hot_keys = None
        if at_most is None or at_most >= skew.BUSY_ROWS:
            rows, hot_keys = skew.stage_and_find_hot_keys(rows, keys)
        return cls._split(rows, keys, order, distinct, hot_keys)

    @classmethod
    def in_ranges(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str], distinct: bool
    ) -> "OrderedGroups":
        row_count, hot_keys = skew.count_and_find_hot_keys(rows, keys)
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(num_cores, row_count // MIN_RANGE_ROWS), 1 + row_count // MAX_RANGE_ROWS
        )
        return cls._split(rows, keys, order, distinct, hot_keys, num_partitions)

    @classmethod
    def _split(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        distinct: bool,
        hot_keys: skew.HotKeys | None,
        num_partitions: int | None = None,
    ) -> "OrderedGroups":
        key_hash = F.xxhash64(*keys)
        group = ["_group", *keys]
        regular = rows.where(~hot_keys.condition) if hot_keys else rows
        regular = (
            regular.repartitionByRange(num_partitions, *keys)
            if num_partitions
            else regular
        ).withColumn("_group", key_hash)
        if distinct:
            # Duplicates are adjacent in the sort that the measures already require.
            sort_key = F.struct(*order)
            is_duplicate = sort_key.eqNullSafe(
                F.lag(sort_key).over(Window.partitionBy(*group).orderBy(*order))
            )
            regular = (
                regular.withColumn("_copy", is_duplicate)
                .where("NOT _copy")
                .drop("_copy")
            )
        if not hot_keys:
            return cls(group, order, regular)
        skewed = rows.where(hot_keys.condition).withColumn("_group", key_hash)
        skewed = (skewed.distinct() if distinct else skewed).repartitionByRange(
            hot_keys.tasks, "_group", *order
        )
        # Range boundaries are sampled, so stage the result to ensure every later read sees the same slices.
        return cls(
            group,
            order,
            regular,
            stage(skewed.withColumn("_slice", F.spark_partition_id())),
            hot_keys.tasks,
        )

    def measure(self, **measures: Measure) -> "OrderedGroups":
        value_cols = {name: as_column(m.value) for name, m in measures.items()}
        running_cols = {
            name: m.running(name, self.group, self.order)
            for name, m in measures.items()
        }
        skewed = (
            None
            if self.busy is None
            else self._measure_slices(self.busy.withColumns(value_cols), measures)
        )
        return replace(
            self,
            quiet=self.quiet.withColumns(value_cols).withColumns(running_cols),
            busy=skewed,
        )

    def where(self, condition: Column | str) -> "OrderedGroups":
        skewed = None if self.busy is None else stage(self.busy.where(condition))
        return replace(self, quiet=self.quiet.where(condition), busy=skewed)

    def rows(self) -> DataFrame:
        return (
            self.quiet
            if self.busy is None
            else self.quiet.unionByName(self.busy.drop("_slice"))
        ).drop("_group")

    def _measure_slices(
        self, rows: DataFrame, measures: dict[str, Measure]
    ) -> DataFrame:
        slice_keys = [*self.group, "_slice"]
        slice_totals = [
            m.slice_total(name, self.order).alias(name) for name, m in measures.items()
        ]
        across_slices = {
            name: m.running(name, self.group, ["_slice"])
            for name, m in measures.items()
        }
        within_slice = {
            name: m.running(name, slice_keys, self.order, F.desc("_carried"))
            for name, m in measures.items()
        }
        carry_rows = (
            rows.groupBy(*slice_keys)
            .agg(*slice_totals)
            .withColumns({**across_slices, "_carried": F.lit(True)})
        )
        return (
            union_by_name(rows, carry_rows)
            .repartitionById(self.slices, "_slice")
            .withColumns(within_slice)
            .where("_carried IS NULL")
            .drop("_carried")
        )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group. Uses an aggregate, so rows are reduced map-side before the shuffle."""
    return _pick_per_key(rows, keys, order, F.max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return _pick_per_key(rows, keys, order, F.min_by)


def _pick_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: Callable
) -> DataFrame:
    payload = F.struct(*(name for name in rows.columns if name not in keys))
    return aggregate(
        rows, keys, agg_func(payload, F.struct(*order)).alias("_row")
    ).selectExpr(*keys, "_row.*")


def aggregate(rows: DataFrame, keys: Sequence[str], *exprs: Column) -> DataFrame:
    """Run `groupBy(keys).agg(exprs)` for string or struct values, where Spark uses sort-based aggregation.

    A leading hash column resolves nearly all sort comparisons without comparing the long keys.
    """
    return (
        rows.groupBy(F.xxhash64(*keys).alias("_group"), *keys)
        .agg(*exprs)
        .drop("_group")
    )
