"""Building blocks for column expressions that work through the words or lines of one text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with the value computed once.

    A column that an array function uses in its lambda would be computed anew for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """The array from 0 to `count - 1`, which is empty unless the count is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def total(numbers: Column) -> Column:
    """The sum of an array of integers."""
    return F.aggregate(
        numbers, F.lit(0).cast("long"), lambda so_far, number: so_far + number
    )


def running_totals(numbers: Column) -> Column:
    """The sums up to and including each element of an array, in a logarithmic number of passes."""

    def add_earlier(sums: Column, step: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda own, at: own + F.nvl(F.get(sums, at - reach), F.lit(0))
        )

    def scan(array: Column) -> Column:
        passes = F.ceil(F.log2(F.size(array) + 1)).cast("int")
        return F.aggregate(indices(passes), array, add_earlier)

    return let(numbers, scan)


def split_lines(text: Column) -> Column:
    """The stretches between the line feeds of a text."""
    return F.split(text, "\n")


def has_word(line: Column) -> Column:
    """Tell whether a line holds more than white space."""
    return line.rlike(WORD_PATTERN)
