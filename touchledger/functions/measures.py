"""Count, rate and cost measures over the silver table, defined once and shared by reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CPO = "cost_per_order_predicted"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return F.try_divide(100.0 * _to_column(part), total)


def percent_above(value: Column | str, baseline: Column | str) -> Column:
    """Return the percentage by which `value` exceeds `baseline`."""
    return percent(_to_column(value) - _to_column(baseline), baseline)


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimals so floating-point summation order does not affect comparisons."""
    return F.round(value, 9)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a non-null value to the range [`lower`, `upper`]."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning zero instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


# Conversions and attributions count flagged impressions, not orders: one order flags many rows.
_MEASURES = {
    "impressions": lambda: F.count("*"),
    "clicks": lambda: F.count_if("click"),
    "conversions": lambda: F.count_if("conversion"),
    "attributed_conversions": lambda: F.count_if("attribution"),
    "spend": lambda: F.sum("cost"),
    "avg_cost": lambda: F.avg("cost"),
    "avg_cpo": lambda: F.avg(CPO),
    "min_cpo": lambda: F.min(CPO),
    "max_cpo": lambda: F.max(CPO),
    "stddev_cpo": lambda: F.stddev_samp(CPO),
    "avg_attributed_cpo": lambda: F.avg("cost_per_order_actual"),
    "ctr": lambda: percent(measure("clicks"), measure("impressions")),
    "cvr": lambda: percent(measure("conversions"), measure("impressions")),
    "attribution_rate": lambda: percent(
        measure("attributed_conversions"), measure("conversions")
    ),
    "cpm": lambda: F.try_divide(1000 * measure("spend"), measure("impressions")),
    "cpc": lambda: F.try_divide(measure("spend"), measure("clicks")),
    "cpa": lambda: F.try_divide(measure("spend"), measure("attributed_conversions")),
}


def measure(name: str) -> Column:
    """Return the aggregate expression for the named measure."""
    return _MEASURES[name]()


def measures(*names: str, **aliases: str) -> list[Column]:
    """Return the named measures, followed by those aliased as `column_name="measure"`."""
    measure_by_alias = {**{name: name for name in names}, **aliases}
    return [measure(name).alias(alias) for alias, name in measure_by_alias.items()]
