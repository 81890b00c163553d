"""Test discovery and ingestion of delivered log files. All malformed lines are synthetic."""

import gzip

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.awkward import HEADER
from tests.support import (
    assert_same_table,
    index_by_key,
    column,
    make_log_line,
    write_files,
)
from touchledger.functions.log_lines import LogFormat
from touchledger.layers.bronze import ingest
from touchledger.schemas import IMPRESSIONS_SCHEMA
from touchledger.sources import sinks
from touchledger.sources.deliveries import discover_deliveries


def make_log_lines(*uids):
    return [make_log_line(uid=uid) for uid in uids]


def test_selects_main_file_by_suffix_depth_size_and_name(spark, tmp_path):
    files = {
        "suffix/large.csv": ["x" * 99],
        "suffix/a/b/small.tsv": ["x"],
        "depth/top.tsv": ["x"],
        "depth/below/large.tsv": ["x" * 99],
        "size/a.tsv": ["xxx"],
        "size/b.tsv": ["éé"],
        "name/b.csv": ["x"],
        "name/B.csv": ["x"],
        "none/LOG.TSV": ["x"],
        "none/log.tsv.tmp": ["x"],
        "none/_SUCCESS": [],
        "none/.log.tsv.crc": ["x"],
        "loose.tsv": ["x"],
        "readme.txt": ["x"],
    }
    (tmp_path / "empty").mkdir()
    deliveries = index_by_key(
        discover_deliveries(spark, write_files(tmp_path, files)), "delivery"
    )
    assert {name: tuple(row.values())[1:] for name, row in deliveries.items()} == {
        "suffix": ("a/b/small.tsv", 2, 2, 2),
        "depth": ("top.tsv", 2, 2, 2),
        "size": ("b.tsv", 5, 2, 2),
        "name": ("B.csv", 2, 2, 2),
        "none": (None, None, 0, 4),
        "empty": (None, None, 0, 0),
        "loose.tsv": ("loose.tsv", 2, 1, 1),
    }


def test_assigns_ids_in_delivery_and_line_order(spark, tmp_path):
    files = {
        "day_9/log.tsv": [HEADER, *make_log_lines("d"), HEADER, *make_log_lines("d")],
        "day_10/log.csv": [
            *make_log_lines("b"),
            "",
            "cut\tshort",
            make_log_line(click=2),
            *make_log_lines("c"),
        ],
        "Day/log.tsv": [line + "\r" for line in [HEADER, *make_log_lines("a")]],
        "Day/old/log.tsv": make_log_lines("ignored", "ignored"),
        "day_11/notes.txt": make_log_lines("ignored"),
    }
    result = ingest(
        spark, write_files(tmp_path / "raw", files), str(tmp_path / "bronze")
    )
    assert column(result.table, "uid", "impression_id") == ["a", "b", "c", "d", "d"]
    assert column(result.table, "impression_id", "impression_id") == [1, 2, 3, 4, 5]
    assert (result.rows, result.malformed_lines) == (5, 3)
    assert result.deliveries_without_log == ("day_11",)


@pytest.mark.parametrize("name", ["log.tsv", "_log.tsv"])
def test_round_trip_across_many_input_splits(spark, sample_data, tmp_path, name):
    original_df = spark.read.parquet(
        str(sample_data / "sf0.001" / "impressions.parquet")
    )
    rows = original_df.orderBy("impression_id").drop("impression_id").toArrow()
    lines = [
        line for row in rows.to_pylist() for line in (make_log_line(**row), "noise")
    ]
    source = write_files(
        tmp_path / "raw", {f"a/{name}": lines[:5001], "b/log.tsv": lines[5001:]}
    )

    bronze_df = ingest(
        spark, source, str(tmp_path / "bronze"), split_bytes=30_000
    ).table

    assert len(bronze_df.inputFiles()) > 15
    assert_same_table(
        bronze_df, rows.add_column(0, "impression_id", [range(1, len(rows) + 1)])
    )


def test_ids_are_stable_across_task_retries(spark, tmp_path):
    @F.udf("boolean")
    def fail_on_first_attempt(line):
        if "\t7\t" in line and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")
        return True

    class FlakyLogFormat(LogFormat):
        def is_record(self, line):
            return super().is_record(line) & fail_on_first_attempt(line)

    uids = [str(i % 10) for i in range(90)]
    source = write_files(tmp_path / "raw", {"a/log.tsv": make_log_lines(*uids)})
    options = {"log_format": FlakyLogFormat(), "split_bytes": 2000}
    bronze_df = ingest(spark, source, str(tmp_path / "bronze"), **options).table
    assert sorted(bronze_df.select("impression_id", "uid").collect()) == list(
        enumerate(uids, 1)
    )


def test_does_not_commit_when_source_changes_between_passes(
    spark, tmp_path, monkeypatch
):
    source = write_files(tmp_path / "raw", {"a/log.tsv": make_log_lines("a", "b")})
    output = str(tmp_path / "bronze")
    original_write_draft = sinks.write_draft

    def corrupt_source_then_write(*args):
        write_files(
            tmp_path / "raw",
            {"a/log.tsv": [make_log_line(click=2), *make_log_lines("b")]},
        )
        return original_write_draft(*args)

    monkeypatch.setattr(sinks, "write_draft", corrupt_source_then_write)
    with pytest.raises(RuntimeError, match="changed"):
        ingest(spark, source, output)
    assert sinks.current_version(spark, output) is None


@pytest.mark.parametrize("name", ["log.tsv", "_log.tsv"])
def test_byte_order_mark_makes_first_line_malformed(spark, tmp_path, name):
    lines_with_bom = ["\ufeff" + make_log_line(uid="marked"), *make_log_lines("b", "c")]
    source = write_files(
        tmp_path / "raw",
        {"1/log.tsv": make_log_lines("a"), f"2/{name}": lines_with_bom},
    )
    result = ingest(spark, source, str(tmp_path / "bronze"), split_bytes=50)
    assert column(result.table, "uid", "impression_id") == ["a", "b", "c"]
    assert result.malformed_lines == 1


def test_handles_special_characters_in_file_names(spark, tmp_path):
    names = [
        "a b.tsv",
        "100%20.tsv",
        "[1]{a,b}*?.tsv",
        "k=v/#1.tsv",
        "_old/x.tsv",
        "été.tsv",
    ]
    names += [
        ".x.tsv",
        "_ y%.tsv",
        "_été.tsv",
        "at 12:00.tsv",
        "12:00/log.tsv",
        "a\\b.tsv",
    ]
    files = {f"{i:02}/{name}": make_log_lines(name) for i, name in enumerate(names)}
    bronze_df = ingest(
        spark, write_files(tmp_path / "raw", files), str(tmp_path / "out [1]")
    ).table
    assert column(bronze_df, "uid", "impression_id") == names


def test_ingests_direct_file_path_regardless_of_suffix(spark, tmp_path):
    path = tmp_path / "download.gz"
    path.write_bytes(
        gzip.compress("\n".join([HEADER, *make_log_lines("a", "b")]).encode())
    )
    bronze_df = ingest(spark, str(path), str(tmp_path / "bronze")).table
    assert column(bronze_df, "uid", "impression_id") == ["a", "b"]


def test_ingests_directory_as_single_delivery(spark, tmp_path):
    files = {"v1/log.tsv": make_log_lines("a"), "v2/log.tsv": make_log_lines("b", "c")}
    source = write_files(tmp_path / "raw", files)
    bronze_df = ingest(
        spark, source, str(tmp_path / "bronze"), single_delivery=True
    ).table
    assert column(bronze_df, "uid", "impression_id") == ["b", "c"]


def test_source_without_log_files_raises_unless_allowed(spark, tmp_path):
    source = write_files(tmp_path / "raw", {"a/notes.txt": ["x"]})
    output = str(tmp_path / "bronze")
    with pytest.raises(FileNotFoundError, match="holds no"):
        ingest(spark, source, output)
    with pytest.raises(FileNotFoundError, match="does not exist"):
        ingest(spark, str(tmp_path / "absent"), output, allow_no_log=True)
    bronze_df = ingest(spark, source, output, allow_no_log=True).table
    assert bronze_df.schema == IMPRESSIONS_SCHEMA and bronze_df.isEmpty()
