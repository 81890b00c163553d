"""Skew-tolerant window functions over ordered groups of any size.

Normal-sized groups use a plain window. An oversized group is split into slices, and each slice
receives one extra *carry row* that aggregates the rest of the group. The carry row sorts first, so
the same window, now partitioned by slice, resumes where the previous slice ended. The table is
shuffled once and nothing is joined back to it.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.operators.slicing import (
    SLICE_COLUMN,
    SORT_PREFIX_COLUMN,
    SlicePlan,
    plan_slices,
    repartition_by_keys,
)
from touchledger.sources.scratch import materialize

# An aggregate that ignores nulls and can merge its own partial results: sum, min or max.
AggregateFn = Callable[[Column], Column]

_CARRY_COLUMN = "_carry"
_END_COLUMN = "_end"


@dataclass(frozen=True)
class WindowColumn:
    """Specification of a window column; see `agg_preceding`, `previous_row` and `agg_group`."""

    combine: AggregateFn
    value: Column
    whole_group: bool = False
    within: tuple[str, ...] = ()


def agg_preceding(
    agg_fn: AggregateFn, value: Column, within: Sequence[str] = ()
) -> WindowColumn:
    """Aggregate `value` over the rows preceding the current row; null if there are none.

    `within` lists additional columns to partition the window by.
    """
    return WindowColumn(agg_fn, value, within=tuple(within))


def previous_row(*columns: str) -> WindowColumn:
    """Select the given columns of the previous row as a struct; null for the first row."""
    return WindowColumn(_last_non_null, F.struct(*columns))


def agg_group(
    agg_fn: AggregateFn, value: Column, within: Sequence[str] = ()
) -> WindowColumn:
    """Aggregate `value` over the whole group, optionally partitioned further by `within`."""
    return WindowColumn(agg_fn, value, whole_group=True, within=tuple(within))


def with_window_columns(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **columns: WindowColumn
) -> DataFrame:
    """Add window columns partitioned by `keys` and ordered by the numeric columns in `order`.

    Null is treated like any other key value. If `keys` is empty, all rows form one group.
    """
    return with_sliced_window_columns(
        rows, keys, order, plan_slices(rows, keys, order), columns
    )


def with_sliced_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_plan: SlicePlan | None,
    columns: Mapping[str, WindowColumn],
) -> DataFrame:
    """Add window columns like `with_window_columns`, using a precomputed slice plan."""
    values = {name: column.value for name, column in columns.items()}
    if slice_plan is None:
        return rows.withColumns(values).withColumns(
            _build_window_expressions(columns, keys, order)
        )

    sliced_rows = rows.withColumn(SLICE_COLUMN, slice_plan.number)
    # Scan the skewed rows once, into partial aggregates from which all carry rows are derived.
    subgroup_keys = sorted(
        {name for column in columns.values() for name in column.within}
    )
    skewed_rows = sliced_rows.where(slice_plan.is_cut).withColumns(
        {**values, _END_COLUMN: F.struct(*order)}
    )
    summaries = materialize(
        _aggregate_summaries(
            skewed_rows, [*keys, *subgroup_keys, SLICE_COLUMN], columns
        )
    )
    carry_dfs = []
    for within in sorted({column.within for column in columns.values()}):
        subgroup_columns = {
            name: column for name, column in columns.items() if column.within == within
        }
        carry_dfs.append(_build_carry_rows(summaries, keys, within, subgroup_columns))
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    carry_rows = (
        reduce(union, carry_dfs)
        .withColumn(_CARRY_COLUMN, F.struct(*columns))
        .drop(*columns)
    )

    def build_window_input(name: str, column: WindowColumn) -> Column:
        # In a sliced group, whole-group aggregates come from the carry row alone.
        row_value = (
            F.when(~slice_plan.is_cut, column.value)
            if column.whole_group
            else column.value
        )
        return F.when(F.col(_CARRY_COLUMN).isNull(), row_value).otherwise(
            F.col(_CARRY_COLUMN)[name]
        )

    # Compute the window inputs after the shuffle so that they do not add to the shuffled data.
    return (
        repartition_by_keys(
            union(sliced_rows, carry_rows),
            *keys,
            SLICE_COLUMN,
            total_rows=slice_plan.total_rows
        )
        .withColumns(
            {name: build_window_input(name, column) for name, column in columns.items()}
        )
        .withColumn(SORT_PREFIX_COLUMN, F.xxhash64(*keys, SLICE_COLUMN))
        .withColumns(
            _build_window_expressions(
                columns, [SORT_PREFIX_COLUMN, *keys, SLICE_COLUMN], order
            )
        )
        .where(F.col(_CARRY_COLUMN).isNull())
        .drop(SORT_PREFIX_COLUMN, SLICE_COLUMN, _CARRY_COLUMN)
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _build_window_expressions(
    columns: Mapping[str, WindowColumn], keys: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    def build_expression(name: str, column: WindowColumn) -> Column:
        frame_end = Window.unboundedFollowing if column.whole_group else -1
        window = Window.partitionBy(*keys, *column.within).orderBy(*order)
        return column.combine(F.col(name)).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return {name: build_expression(name, column) for name, column in columns.items()}


def _aggregate_summaries(
    rows: DataFrame, keys: Sequence[str], columns: Mapping[str, WindowColumn]
) -> DataFrame:
    """Aggregate rows or finer-grained summaries. `_END_COLUMN` is the last covered row's sort key."""
    aggregates = {}
    for name, column in columns.items():
        if column.combine is _last_non_null:
            aggregates |= {
                name: F.max_by(name, _END_COLUMN),
                _END_COLUMN: F.max(_END_COLUMN),
            }
        else:
            aggregates[name] = column.combine(F.col(name))
    return rows.groupBy(*keys).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def _build_carry_rows(
    summaries: DataFrame,
    keys: Sequence[str],
    within: Sequence[str],
    columns: Mapping[str, WindowColumn],
) -> DataFrame:
    """Build one row of cross-slice aggregates per slice. Its null `order` columns sort first."""
    slice_summaries = _aggregate_summaries(
        summaries, [*keys, *within, SLICE_COLUMN], columns
    ).drop(_END_COLUMN)
    return slice_summaries.withColumns(
        _build_window_expressions(columns, keys, [SLICE_COLUMN])
    )
