"""Aggregate each ordered group into one row of totals and delimited sequences.

A normal-sized group is collected and sorted once, and all its sequences are derived from that
array. An oversized group is never collected whole: its slices are aggregated by separate tasks, and
only their finished strings are brought together and concatenated into the final value.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.operators.running import (
    agg_preceding,
    previous_row,
    with_sliced_window_columns,
)
from touchledger.operators.slicing import (
    SLICE_COLUMN,
    SORT_PREFIX_COLUMN,
    SlicePlan,
    plan_slices,
    repartition_by_keys,
)

FIRST_STEP_COLUMN = "first_step"
LAST_STEP_COLUMN = "last_step"
SEGMENT_COLUMN = "segment_no"

# Spark's maximum row size.
MAX_ROW_BYTES = 2**31

# Group sizes are checked before aggregation if this many bytes per step would exceed that limit.
STEP_BYTES_ESTIMATE = 64

_STEPS_COLUMN = "_steps"
_LEAD_IN_COLUMN = "_lead_in"


class SequenceTooLongError(ValueError):
    """Raised when a group's sequences would exceed the maximum row size."""


@dataclass(frozen=True)
class Total:
    """An aggregate that can merge its own partial results: the sum, min or max of a value."""

    combine: Callable[[Column], Column]
    value: Column


@dataclass(frozen=True)
class DelimitedSequence:
    """A delimited string with one item per step, skipping nulls; null if all items are null.

    `items` maps the sorted array of steps to an array of the same length. An item may depend on its
    own step and on the previous one, which `shift_array_right` provides.
    """

    items: Callable[[Column], Column]
    separator: str

    def join(self, items: Column) -> Column:
        """Concatenate an array of items with the separator."""
        joined = F.array_join(items.cast("array<string>"), self.separator)
        return F.when(F.array_max(items).isNotNull(), joined)


def shift_array_right(values: Column) -> Column:
    """Shift an array right by one position, filling the first element with null."""
    return F.slice(F.array_prepend(values, F.lit(None)), 1, F.size(values))


@dataclass(frozen=True)
class SequenceAggregation:
    """An ordered aggregation grouped by `keys`, whose steps are structs of `order` and `payload`.

    `sets` maps output column names to payload fields whose distinct non-null values are collected.
    """

    keys: Sequence[str]
    order: Sequence[str]
    payload: Sequence[Column | str]
    totals: Mapping[str, Total]
    texts: Mapping[str, DelimitedSequence]
    sets: Mapping[str, str] = field(default_factory=dict)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Return one row per group with its keys, totals, texts, sets, `first_step` and `last_step`.

        Raises `SequenceTooLongError`, before shuffling the rows, if a group is certain to exceed
        the maximum row size.
        """
        slice_plan = plan_slices(rows, self.keys, self.order)
        # Every step has to be shuffled anyway, so map-side aggregation would only add a sort.
        if slice_plan is None:
            return self._fold(rows.repartition(*self.keys), self.keys)
        regular_rows = repartition_by_keys(
            rows.where(~slice_plan.is_cut), *self.keys, total_rows=slice_plan.total_rows
        )
        regular_groups = self._fold(regular_rows, self.keys)
        skewed_rows = rows.where(slice_plan.is_cut).withColumn(
            SLICE_COLUMN, slice_plan.number
        )
        if slice_plan.largest_group * STEP_BYTES_ESTIMATE > MAX_ROW_BYTES:
            self._check_fit(skewed_rows)
        slice_keys = [*self.keys, SLICE_COLUMN]
        partial_results = self._fold(
            repartition_by_keys(skewed_rows, *slice_keys),
            slice_keys,
            without_first_item=True,
        )
        return regular_groups.unionByName(self._stitch(partial_results))

    def apply_in_segments(self, rows: DataFrame, steps_per_segment: int) -> DataFrame:
        """Like `apply`, but return one row per `steps_per_segment` steps, with a 1-based `segment_no`.

        No output value then grows with the size of a group. Concatenating the segments' strings in
        order gives the strings of the whole group.
        """

        def aggregate_segments(
            subset: DataFrame, slice_plan: SlicePlan | None
        ) -> DataFrame:
            steps = subset.withColumn("_step", self._step())
            window_columns = {
                "_count": agg_preceding(F.sum, F.lit(1)),
                "_before": previous_row("_step"),
            }
            indexed = with_sliced_window_columns(
                steps, self.keys, self.order, slice_plan, window_columns
            )
            step_index = F.zeroifnull("_count")
            segments = indexed.withColumn(
                SEGMENT_COLUMN, F.floor(step_index / steps_per_segment) + 1
            )
            lead_in = F.when(
                step_index % steps_per_segment == 0, F.col("_before._step")
            )
            return self._fold(segments, [*self.keys, SEGMENT_COLUMN], lead_in=lead_in)

        slice_plan = plan_slices(rows, self.keys, self.order)
        if slice_plan is None:
            return aggregate_segments(rows, None)
        # Segments can span slices, so skewed groups need a second shuffle. Other groups avoid it.
        regular_segments = aggregate_segments(rows.where(~slice_plan.is_cut), None)
        return regular_segments.unionByName(
            aggregate_segments(rows.where(slice_plan.is_cut), slice_plan)
        )

    def _step(self) -> Column:
        return F.struct(*self.order, *self.payload)

    def _check_fit(self, rows: DataFrame) -> None:
        single_step = F.array(self._step())
        step_bytes = sum(
            F.zeroifnull(
                F.octet_length(sequence.join(sequence.items(single_step)))
                + len(sequence.separator)
            )
            for sequence in self.texts.values()
        )
        group_sizes = rows.groupBy(*self.keys).agg(F.sum(step_bytes).alias("bytes"))
        if oversized_group := group_sizes.where(F.col("bytes") > MAX_ROW_BYTES).first():
            raise SequenceTooLongError(
                f"The sequences of {oversized_group.asDict()} do not fit into one row. Build them in "
                "segments instead, as journey_segments does."
            )

    def _fold(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        without_first_item: bool = False,
        lead_in: Column | None = None,
    ) -> DataFrame:
        """Aggregate by `keys`. On a group's first row, `lead_in` is the step preceding the group."""
        aggregated = rows.groupBy(
            F.xxhash64(*keys).alias(SORT_PREFIX_COLUMN), *keys
        ).agg(
            F.sort_array(F.collect_list(self._step())).alias(_STEPS_COLUMN),
            *(
                []
                if lead_in is None
                else [F.collect_list(lead_in).alias(_LEAD_IN_COLUMN)]
            ),
            *(
                total.combine(total.value).alias(name)
                for name, total in self.totals.items()
            ),
        )
        steps = F.col(_STEPS_COLUMN)
        steps_with_lead_in = (
            steps if lead_in is None else F.concat(_LEAD_IN_COLUMN, steps)
        )
        items = {
            name: sequence.items(steps_with_lead_in)
            for name, sequence in self.texts.items()
        }
        if lead_in is not None:
            num_steps = F.size(steps)
            items = {
                name: F.slice(array, -num_steps, num_steps)
                for name, array in items.items()
            }
        if without_first_item:
            items = {
                name: F.slice(array, 2, F.size(steps)) for name, array in items.items()
            }
        return aggregated.withColumns(items).select(
            *keys,
            *self.totals,
            *(
                sequence.join(F.col(name)).alias(name)
                for name, sequence in self.texts.items()
            ),
            *(
                _distinct_non_null(steps[source]).alias(name)
                for name, source in self.sets.items()
            ),
            F.element_at(steps, 1).alias(FIRST_STEP_COLUMN),
            F.element_at(steps, -1).alias(LAST_STEP_COLUMN),
        )

    def _stitch(self, partial_results: DataFrame) -> DataFrame:
        """Merge per-slice results, deriving each slice's first item from the boundary steps alone."""
        slice_bounds = F.sort_array(
            F.collect_list(F.struct(SLICE_COLUMN, FIRST_STEP_COLUMN, LAST_STEP_COLUMN))
        )
        boundary_steps = F.flatten(
            F.transform(
                slice_bounds,
                lambda bounds: F.array(
                    bounds[FIRST_STEP_COLUMN], bounds[LAST_STEP_COLUMN]
                ),
            )
        )

        def concat_slices(name: str, sequence: DelimitedSequence) -> Column:
            heads = F.filter(sequence.items(boundary_steps), lambda _, i: i % 2 == 0)
            tails = F.sort_array(F.collect_list(F.struct(SLICE_COLUMN, name)))[name]
            parts = F.zip_with(
                heads, tails, lambda head, tail: F.array(head.cast("string"), tail)
            )
            return sequence.join(F.flatten(parts)).alias(name)

        return partial_results.groupBy(*self.keys).agg(
            *(
                total.combine(F.col(name)).alias(name)
                for name, total in self.totals.items()
            ),
            *(concat_slices(name, sequence) for name, sequence in self.texts.items()),
            *(
                _distinct_non_null(F.flatten(F.collect_list(name))).alias(name)
                for name in self.sets
            ),
            F.min(FIRST_STEP_COLUMN).alias(FIRST_STEP_COLUMN),
            F.max(LAST_STEP_COLUMN).alias(LAST_STEP_COLUMN),
        )


def _distinct_non_null(values: Column) -> Column:
    return F.array_compact(F.array_distinct(values))
