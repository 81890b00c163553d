"""Tests for sinks, scratch space and upsert tables."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import index_by_key, column, write_files
from touchledger.session import session_settings
from touchledger.sources import filesystem, scratch, sinks
from touchledger.sources.revised import TOMBSTONE_COLUMN, UpsertTable


class TestSinks:
    def test_write_overwrites_table_with_zstd_parquet(self, spark, tmp_path):
        path = str(tmp_path)
        sinks.write_table(spark.range(100), path)
        sinks.write_table(spark.range(2), path)
        assert column(sinks.read_table(spark, path), "id", "id") == [0, 1]
        assert column(spark.read.parquet(path), "id", "id") == [0, 1]
        assert sorted(pq.read_table(path)["id"].to_pylist()) == [0, 1]
        footers = map(pq.read_metadata, tmp_path.glob("*.parquet"))
        codecs = {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }
        assert codecs == {"ZSTD"}

    def test_failed_write_keeps_previous_version_current(self, spark, tmp_path):
        sinks.write_table(spark.range(2), str(tmp_path))
        with pytest.raises(SparkRuntimeException):
            sinks.write_table(
                spark.range(9).where("assert_true(id < 8) is null"), str(tmp_path)
            )
        assert sinks.read_table(spark, str(tmp_path)).count() == 2

    def test_write_preserves_old_versions_and_unrelated_files(self, spark, tmp_path):
        path = write_files(tmp_path, {"thesis.txt": ["precious"]})
        sinks.write_table(spark.range(3), path)
        previous_version_dir = sinks.version_folder(
            path, sinks.current_version(spark, path)
        )
        assert sinks.write_table(spark.range(1), path).count() == 1
        assert spark.read.parquet(previous_version_dir).count() == 3
        assert (tmp_path / "thesis.txt").read_text() == "precious\n"

    @pytest.mark.parametrize("moves_made", [0, 1, 3])
    def test_interrupted_commit_is_recovered(
        self, spark, tmp_path, monkeypatch, moves_made
    ):
        path = str(tmp_path)
        original_move = filesystem.move

        def fail_during_move(spark, targets):
            original_move(spark, dict(list(targets.items())[:moves_made]))
            raise RuntimeError("made-up crash")

        sinks.write_table(spark.range(0, 4, numPartitions=2), path)
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
            patch.setattr(filesystem, "move", fail_during_move)
            sinks.write_table(spark.range(7, 9, numPartitions=2), path)
        assert column(sinks.read_table(spark, path), "id", "id") == [7, 8]

    def test_write_rejects_directory_with_unmanaged_parquet_files(
        self, spark, tmp_path
    ):
        pq.write_table(pa.table({"id": [7]}), tmp_path / "theirs.parquet")
        with pytest.raises(FileExistsError):
            sinks.write_table(spark.range(1), str(tmp_path))
        assert pq.read_table(tmp_path).to_pydict() == {"id": [7]}

    def test_empty_dataframe_overwrites_existing_table(self, spark, tmp_path):
        sinks.write_table(spark.range(5), str(tmp_path))
        sinks.write_table(spark.range(0), str(tmp_path))
        assert pq.read_table(tmp_path).to_pydict() == {"id": []}

    def test_json_report_is_overwritten_as_single_file(self, spark, tmp_path):
        path = tmp_path / "deep" / "report.json"
        report = {"é": [0.1, None]}
        sinks.write_json_report(spark, str(path), {"longer": "x" * 100})
        sinks.write_json_report(spark, str(path), report)
        assert path.is_file() and sinks.read_json_report(spark, str(path)) == report


class TestScratchSpace:
    def test_creates_unique_folders_in_checkpoint_dir(self, spark):
        first = scratch.create_scratch_folder(spark, "job")
        second = scratch.create_scratch_folder(spark, "job")
        assert first != second
        assert Path(first).parent == Path(scratch.get_checkpoint_dir(spark))

    def test_scope_removes_only_its_own_folders(self, spark):
        before_dir = scratch.create_scratch_folder(spark, "job")
        with scratch.scratch_scope():
            scoped_dir = scratch.create_scratch_folder(spark, "job")
            result_df = sinks.write_table(
                sinks.stage(spark.range(3), "working"), before_dir
            )
        after_dir = scratch.create_scratch_folder(spark, "job")
        assert [filesystem.exists(spark, path) for path in (scoped_dir, after_dir)] == [
            False,
            True,
        ]
        assert result_df.count() == 3

    def test_cluster_requires_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        configured_session = SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
        )
        assert scratch.get_checkpoint_dir(configured_session) == "/shared"
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

    def test_settings_are_restored_after_failure(self, spark):
        settings = {
            "spark.sql.shuffle.partitions": "3",
            "spark.touchledger.example": "on",
        }
        with pytest.raises(ZeroDivisionError), session_settings(spark, settings):
            raise ZeroDivisionError
        assert [spark.conf.get(name, None) for name in settings] == ["8", None]


class TestRevisedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        df = spark.createDataFrame(
            pa.table({"key": ["a", "b", None], "value": [1, 2, 3]})
        )
        sinks.write_table(df, str(tmp_path))
        return UpsertTable(spark, str(tmp_path), df.schema, ["key"])

    def merge(self, table, *changes):
        """Merge (key, value, revision) tuples into the table. A null value deletes the key."""
        changes_df = table.spark.createDataFrame(
            changes, "key string, value long, revision int"
        )
        table.merge(changes_df.withColumn(TOMBSTONE_COLUMN, changes_df.value.isNull()))

    def content(self, table):
        return {
            key: row["value"] for key, row in index_by_key(table.read(), "key").items()
        }

    def test_merge_keeps_latest_revision_without_rewriting_table(self, spark, table):
        version = sinks.current_version(spark, table.path)
        self.merge(
            table,
            ("a", 10, 1),
            ("a", 20, 5),
            ("b", None, 4),
            (None, 30, 2),
            ("c", 40, 3),
        )
        self.merge(table, ("a", 99, 2), ("b", 99, 3), ("c", None, 6))
        assert self.content(table) == {"a": 20, None: 30}
        assert sinks.current_version(spark, table.path) == version
        assert table.next_revision() == 7

    def test_compaction_retains_tombstones(self, table):
        self.merge(table, ("a", None, 5), ("b", 20, 5))
        table.compact()
        self.merge(table, ("b", 99, 1))
        table.compact()
        assert sorted(pq.read_table(table.path)["value"].to_pylist()) == [3, 20]
        self.merge(table, ("a", 99, 4), ("b", 21, 6))
        assert self.content(table) == {"b": 21, None: 3}

    def test_change_mark_tracks_only_effective_changes(self, table):
        assert table.change_mark() is None
        self.merge(table, ("a", 10, 2))
        mark = table.change_mark()
        table.compact()
        self.merge(table, ("a", 99, 1))
        assert table.change_mark() == mark is not None
        self.merge(table, ("b", None, 1))
        assert table.change_mark() != mark

    def test_merge_does_not_read_base_table(self, table):
        self.merge(table, ("a", 10, 2))
        table.compact()
        original_files = {
            file: file.read_bytes() for file in Path(table.path).glob("*.parquet")
        }
        # Corrupt the data files so that any read would fail.
        for file in original_files:
            file.write_bytes(b"unreadable")
        self.merge(table, ("a", 99, 1), ("b", 20, 1))
        for file, content in original_files.items():
            file.write_bytes(content)
        assert self.content(table) == {"a": 10, "b": 20, None: 3}

    def test_incomplete_compaction_is_ignored(self, spark, table):
        self.merge(table, ("a", 10, 1))
        # Simulate the partial output of a job that crashed mid-write.
        uncommitted_dir = sinks.version_folder(
            table.path, sinks.new_version(spark, table.path)
        )
        write_files(Path(uncommitted_dir), {"part-0.parquet": ["torn"]})
        assert self.content(table) == {"a": 10, "b": 2, None: 3}
        table.compact()
        assert self.content(table) == {"a": 10, "b": 2, None: 3}

    def test_overwrite_discards_merged_changes(self, spark, table):
        self.merge(table, ("a", 10, 1))
        sinks.write_table(
            spark.createDataFrame(pa.table({"key": ["a"], "value": [7]})), table.path
        )
        assert self.content(table) == {"a": 7}
