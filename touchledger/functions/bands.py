"""Bucket numeric values into labelled bands."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_index(value: Column, upper_bounds: Iterable[float]) -> Column:
    """Return the 0-based index of the first of the ascending `upper_bounds` that is >= `value`."""
    return sum(((value > bound).cast("int") for bound in upper_bounds), F.lit(0))


def band_label(index: Column, labels: Iterable[str]) -> Column:
    """Return the label at the given 0-based index."""
    return F.get(F.array(*map(F.lit, labels)), index)


def band_columns(value: Column, bands: Mapping[str, float], name: str) -> list[Column]:
    """Return the value's band label as `name` and the band's 1-based position as `sort_order`.

    `bands` maps labels to inclusive upper bounds in ascending order; the last must be infinite.
    """
    index = band_index(value, bands.values())
    return [band_label(index, bands).alias(name), (index + 1).alias("sort_order")]
