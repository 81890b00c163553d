"""Tests for log line validation and parsing. All lines, including corrupt ones, are synthetic."""

import math
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.awkward import HEADER, EDGE_CASE_NUMBERS, EDGE_CASE_STRINGS
from tests.support import column, make_impression, make_log_line, records
from touchledger.functions.log_lines import (
    TAB_SEPARATED,
    LogFormat,
    first_invalid_field,
    cast_fields,
)
from touchledger.schemas import LOG_SCHEMA

FIELD_TYPES = {field.name: field.dataType.simpleString() for field in LOG_SCHEMA}


def make_lines_df(spark, lines):
    return spark.createDataFrame(pa.table({"number": range(len(lines)), "line": lines}))


def is_valid_field(name: str, text: str) -> bool:
    if FIELD_TYPES[name] == "int":
        return text in ("0", "1")
    if FIELD_TYPES[name] == "bigint":
        min_value = 0 if name == "timestamp" else -(2**63)
        return bool(re.fullmatch("-?[0-9]+", text)) and min_value <= int(text) < 2**63
    is_number = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text)
    return math.isfinite(float(text)) if is_number else (name, text) == ("cost", "")


def test_validates_and_casts_edge_cases_in_all_numeric_fields(spark):
    cases = [
        (name, text)
        for name in FIELD_TYPES
        if FIELD_TYPES[name] != "string"
        for text in EDGE_CASE_NUMBERS
    ]
    lines_df = make_lines_df(
        spark, [make_log_line(**{name: text}) for name, text in cases]
    )
    fields = TAB_SEPARATED.fields(F.col("line"))
    parsed_df = lines_df.select(
        "number",
        TAB_SEPARATED.is_record(F.col("line")).alias("is_record"),
        first_invalid_field(fields).alias("bad_field"),
        *cast_fields(fields),
    )
    for (name, text), row in zip(cases, records(parsed_df, "number"), strict=True):
        is_valid = is_valid_field(name, text)
        assert (row["is_record"], row["bad_field"]) == (
            is_valid,
            None if is_valid else name,
        )
        if is_valid and text:
            assert row[name] == (float if FIELD_TYPES[name] == "double" else int)(text)


def test_preserves_strings_and_parses_empty_string_as_null(spark):
    lines_df = make_lines_df(
        spark, [make_log_line(uid=text, cat9=text) + "\r" for text in EDGE_CASE_STRINGS]
    )
    parsed_df = lines_df.orderBy("number").select(
        *cast_fields(TAB_SEPARATED.fields(F.col("line")))
    )
    expected = [
        make_impression(uid=text or None, cat9=text or None)
        for text in EDGE_CASE_STRINGS
    ]
    assert records(parsed_df) == expected


def test_strips_only_one_trailing_carriage_return(spark):
    lines_df = make_lines_df(spark, [make_log_line() + "\r\r"])
    assert (
        lines_df.select(*cast_fields(TAB_SEPARATED.fields(F.col("line")))).first().cat9
        == "x\r"
    )


def test_reports_first_invalid_field(spark):
    lines_df = make_lines_df(spark, [make_log_line(click="yes", cpo="n/a")])
    assert (
        lines_df.select(
            first_invalid_field(TAB_SEPARATED.fields(F.col("line")))
        ).first()[0]
        == "click"
    )


def test_detects_header_by_first_field(spark):
    headers = [HEADER, "timestamp", "timestamp\r", "timestamp\tanything"]
    non_headers = ["timestamps\tuid", " timestamp", "Timestamp", ""]
    headers_df = make_lines_df(spark, headers + non_headers).where(
        TAB_SEPARATED.is_header(F.col("line"))
    )
    assert column(headers_df, "line", "number") == headers


@pytest.mark.parametrize("separator", [",", "|", "^"])
def test_parses_custom_separators(spark, separator):
    log_format = LogFormat(separator)
    line = F.col("line")
    lines_df = make_lines_df(
        spark, [make_log_line().replace("\t", separator), make_log_line()]
    )
    parsed_df = lines_df.where(log_format.is_record(line)).select(
        *cast_fields(log_format.fields(line))
    )
    assert records(parsed_df) == [make_impression()]


@pytest.mark.parametrize("separator", ["", "ab", "7", "-", "\n"])
def test_rejects_ambiguous_separators(separator):
    with pytest.raises(ValueError):
        LogFormat(separator)
