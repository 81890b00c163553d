"""Validate and parse raw log lines.

Spark's CSV reader is too permissive for this format: it accepts '+1', ' 1' and 'NaN' as numbers,
silently skips blank lines and cannot report which field made a line malformed.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField

from touchledger.schemas import LOG_SCHEMA

# Regex for each numeric type. The only 32-bit fields in the log are 0/1 flags.
_TYPE_PATTERNS = {
    IntegerType(): "[01]",
    LongType(): "-?[0-9]+",
    DoubleType(): r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?",
}

# Length-bounded regexes: a match cannot overflow its type, so it needs no range check.
_BOUNDED_TYPE_PATTERNS = {
    IntegerType(): "[01]",
    LongType(): "-?[0-9]{1,18}+",
    DoubleType(): r"-?[0-9]{1,18}+(?:\.[0-9]++)?(?:[eE][-+]?[0-9]{1,2}+)?",
}

_NULLABLE_FIELD = "cost"
_NON_NEGATIVE_FIELD = "timestamp"


@dataclass(frozen=True)
class LogFormat:
    """Line format: 22 unquoted fields delimited by `separator`, with an optional trailing CR."""

    separator: str = "\t"

    def __post_init__(self) -> None:
        if (
            len(self.separator) != 1
            or self.separator.isalnum()
            or self.separator in "+-.\r\n"
        ):
            raise ValueError(
                f"{self.separator!r} cannot separate the fields of a log line"
            )

    @property
    def _separator_pattern(self) -> str:
        return "\\" + self.separator

    def fields(self, line: Column) -> Column:
        """Split a line into an array of raw field strings."""
        stripped = F.when(
            line.endswith("\r"), F.left(line, F.length(line) - 1)
        ).otherwise(line)
        return F.split(stripped, self._separator_pattern)

    def is_header(self, line: Column) -> Column:
        """Check whether a line is a header. Headers may repeat anywhere in a file."""
        first_column = LOG_SCHEMA.names[0]
        return line.startswith(first_column + self.separator) | line.isin(
            first_column, first_column + "\r"
        )

    def is_record(self, line: Column) -> Column:
        """Check whether a line is a well-formed impression record.

        A fast-path regex matches nearly all valid lines; the rest fall back to per-field checks.
        """
        pattern = self._separator_pattern.join(map(self._usual_pattern, LOG_SCHEMA))
        # Pass the fields to a lambda so the line is split once instead of once per check.
        return line.rlike(rf"\A{pattern}\z") | F.exists(
            F.array(self.fields(line)), _all_fields_valid
        )

    def _usual_pattern(self, field: StructField) -> str:
        if field.dataType == StringType():
            return f"[^{self._separator_pattern}]*+"
        pattern = _BOUNDED_TYPE_PATTERNS[field.dataType]
        return (
            pattern.removeprefix("-?") if field.name == _NON_NEGATIVE_FIELD else pattern
        )


TAB_SEPARATED = LogFormat()


def cast_fields(fields: Column) -> list[Column]:
    """Cast the fields of a well-formed line to the 22 log columns. Empty fields become null."""
    return [
        F.when(fields[index] != "", fields[index])
        .try_cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(LOG_SCHEMA)
    ]


def first_invalid_field(fields: Column) -> Column:
    """Return the name of the first of the 22 fields to violate the schema, or null if none does."""
    return F.coalesce(
        *(
            F.when(~_is_valid_field(F.get(fields, index), field), field.name)
            for index, field in enumerate(LOG_SCHEMA)
            if field.dataType != StringType()
        )
    )


def _all_fields_valid(fields: Column) -> Column:
    return (F.size(fields) == len(LOG_SCHEMA)) & first_invalid_field(fields).isNull()


def _is_valid_field(text: Column, field: StructField) -> Column:
    value = text.try_cast(field.dataType)
    if field.dataType == DoubleType():
        in_range = F.abs(value) < float("inf")
    else:
        in_range = (
            value >= 0 if field.name == _NON_NEGATIVE_FIELD else value.isNotNull()
        )
    is_valid = text.rlike(
        rf"\A{_TYPE_PATTERNS[field.dataType]}\z"
    ) & in_range.eqNullSafe(True)
    return is_valid | (text == "") if field.name == _NULLABLE_FIELD else is_valid
