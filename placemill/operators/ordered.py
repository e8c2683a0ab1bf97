"""Numbering, running totals and neighbours within groups of any size.

A window sends each group through one task. Here the rows are sorted across the cluster and cut into
slices of bounded size instead. Windows run inside the slices, and one summary row per group and
slice carries totals and edge values over the borders.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from placemill.sources.scratch import stage

SLICE_ROWS = 8192

# `monotonically_increasing_id` counts a partition's rows up from its index times this step.
_PARTITION_STEP = 1 << 33


def sort_evenly(
    table: DataFrame, order: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Sort the rows of a stored table so that even a run of equal ones is shared between tasks."""
    marked = table.withColumn("_tie", F.monotonically_increasing_id())
    keys = [*order, "_tie"]
    ranges = (
        marked.repartitionByRange(tasks, *keys)
        if tasks
        else marked.repartitionByRange(*keys)
    )
    return ranges.drop("_tie").sortWithinPartitions(*order)


def number_rows(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number all rows from 1 without gaps, by `order` with nulls first.

    Each sorted partition numbers its own rows. Only one count per partition is collected.
    """
    marked = _sort_with_row_ids(rows, order)
    partition = f"CAST(_mark DIV {_PARTITION_STEP} AS INT)"
    sizes = dict(marked.groupBy(F.expr(partition)).count().collect())
    firsts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    first = f"array({', '.join(f'{number}L' for number in firsts)})[{partition}]"
    return marked.withColumn(name, F.expr(f"{first} + _mark % {_PARTITION_STEP}")).drop(
        "_mark"
    )


def _sort_with_row_ids(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    # Staged, because a second evaluation would sample other range borders and mark differently.
    return stage(
        rows.orderBy(*order).withColumn("_mark", F.monotonically_increasing_id())
    )


class WindowFunction(NamedTuple):
    """A window function, split into four steps.

    `inside` is its value within a slice. `summary` aggregates the slice, given that value and the
    row's position. `across` is a window over the group's summaries, given their column's name.
    `merge` makes the final value from those of `inside` and `across`.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    across: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class OrderedWindow:
    """Groups of rows with equal, non-null `keys`, each in the strict ascending order `order`."""

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, rows: DataFrame) -> DataFrame:
        """Add the `_slice` column that `scan` needs. It stays valid if rows are filtered out.

        Sorting samples `rows` first, so pass a table or the output of a shuffle, not a fresh parse.
        """
        marked = _sort_with_row_ids(rows, [*self.keys, *self.order])
        return marked.withColumn("_slice", F.expr(f"_mark DIV {SLICE_ROWS}")).drop(
            "_mark"
        )

    def scan(self, sliced: DataFrame, **measures: WindowFunction) -> DataFrame:
        """Add one column per measure, computed over each whole group."""
        in_slice = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        in_group = Window.partitionBy(*self.keys).orderBy("_slice")
        position = F.struct(*self.order)

        inside, summaries, across, merged = {}, [], {}, {}
        for name, measure in measures.items():
            carry = f"_carry_{name}"
            inside[name] = measure.inside(in_slice)
            summaries.append(measure.summary(F.col(name), position).alias(carry))
            across[carry] = measure.across(carry, in_group)
            merged[name] = measure.merge(F.col(name), F.col(carry))

        local = sliced.withColumns(inside)
        carried = (
            local.groupBy(*self.keys, "_slice").agg(*summaries).withColumns(across)
        )
        return (
            local.join(carried, [*self.keys, "_slice"])
            .withColumns(merged)
            .drop(*across)
        )


def running_total(value: str = "1L") -> WindowFunction:
    """The sum of a non-null SQL expression up to this row; by default the row's number."""
    term = F.expr(value)
    return WindowFunction(
        inside=lambda rows: F.sum(term).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda inside, position: F.sum(term),
        across=lambda total, slices: F.sum(total).over(slices) - F.col(total),
        merge=lambda inside, before: inside + before,
    )


def group_size() -> WindowFunction:
    """The number of rows in the group."""
    whole = Window.unboundedPreceding, Window.unboundedFollowing
    return WindowFunction(
        inside=lambda rows: F.lit(0),
        summary=lambda inside, position: F.count("*"),
        across=lambda size, slices: F.sum(size).over(slices.rowsBetween(*whole)),
        merge=lambda inside, size: size,
    )


def lag_values(value: str, count: int = 1) -> WindowFunction:
    """A SQL expression's values, nulls too, in the up to `count` rows before; nearest first."""
    boxed = F.expr(f"named_struct('value', {value})")

    def nearest_first(values: Column | str, window: WindowSpec) -> Column:
        return F.reverse(F.collect_list(values).over(window.rowsBetween(-count, -1)))

    def joined(near: Column, far: Column) -> Column:
        return F.slice(F.concat(near, far), 1, count)

    return WindowFunction(
        inside=lambda rows: nearest_first(boxed, rows),
        summary=lambda inside, position: F.max_by(
            joined(F.array(boxed), inside), position
        ),
        across=lambda tail, slices: F.flatten(nearest_first(tail, slices)),
        merge=lambda inside, before: joined(inside, before)["value"],
    )


def lead_value(value: str) -> WindowFunction:
    """A SQL expression's value in the next row; null for a group's last row."""
    boxed = F.expr(f"named_struct('value', {value})")
    return WindowFunction(
        inside=lambda rows: F.lead(boxed).over(rows),
        summary=lambda inside, position: F.min_by(boxed, position),
        across=lambda first, slices: F.lead(first).over(slices),
        merge=lambda inside, after: F.coalesce(inside, after)["value"],
    )


def next_non_null(value: str) -> WindowFunction:
    """A SQL expression's value in the next row in which it is not null."""
    term = F.expr(value)
    return WindowFunction(
        inside=lambda rows: F.expr(f"lead({value}) IGNORE NULLS").over(rows),
        summary=lambda inside, position: F.min_by(
            term, F.when(F.isnotnull(term), position)
        ),
        across=lambda first, slices: F.expr(f"lead({first}) IGNORE NULLS").over(slices),
        merge=F.coalesce,
    )
