"""Reporting helpers for aggregated tables: top-N rankings, grand totals and joined metrics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.measures import percent
from touchledger.operators.running import agg_preceding, with_window_columns
from touchledger.sources.scratch import materialize


def top(
    rows: DataFrame, n: int, key: str, order_by: Column, rank_column: str
) -> DataFrame:
    """Return the first `n` rows by `order_by`, with a 1-based rank column after the key.

    Ties are broken by key, nulls last. Each task emits only its local top rows.
    """
    order = [order_by, F.asc_nulls_last(key)]
    rank = F.row_number().over(Window.orderBy(*order)).alias(rank_column)
    other_columns = [name for name in rows.columns if name != key]
    return rows.orderBy(*order).limit(n).select(key, rank, *other_columns)


def with_rank(rows: DataFrame, order_by: Column, name: str) -> DataFrame:
    """Add a 1-based rank, ascending by a non-null numeric column. Ties share a rank."""
    materialized = materialize(rows.withColumn("_by", order_by))
    counts = materialized.groupBy("_by").count()
    ranks = with_window_columns(
        counts, [], ["_by"], _ahead=agg_preceding(F.sum, F.col("count"))
    )
    ranked = materialized.join(
        ranks.select("_by", (F.zeroifnull("_ahead") + 1).alias(name)), "_by"
    )
    return ranked.drop("_by")


def with_index(rows: DataFrame, name: str) -> DataFrame:
    """Add a consecutive 0-based index to distinct rows, ordered by row hash."""
    hashed = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    indexed = with_window_columns(
        hashed, [], ["_hash"], _ahead=agg_preceding(F.sum, F.lit(1))
    )
    return indexed.select(*rows.columns, F.zeroifnull("_ahead").alias(name))


def over_global_window(aggregate: Column) -> Column:
    """Evaluate an aggregate over all rows of a fixed-size report, such as a top-N list.

    All rows move to one partition. For a table that grows with the data, use `with_grand_totals`.
    """
    return aggregate.over(Window.partitionBy())


def percent_of_total(name: str) -> Column:
    """Return a column as a percentage of its sum over a fixed-size report."""
    return percent(name, over_global_window(F.sum(name)))


def with_grand_totals(rows: DataFrame, **totals: Column) -> DataFrame:
    """Add table-wide aggregates to every row, computing the input only once."""
    materialized = materialize(rows)
    grand_totals = materialized.agg(
        *(column.alias(name) for name, column in totals.items())
    )
    return with_scalar_columns(materialized, grand_totals)


def with_scalar_columns(rows: DataFrame, single_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using a scalar subquery."""
    constants = single_row.select(F.struct(*single_row.columns)).scalar()
    return rows.withColumn("_constants", constants).select(
        *rows.columns, "_constants.*"
    )


def full_outer_join(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Combine tables that have one row per key, equivalent to a null-safe full outer join."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    value_columns = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )
