"""Merge-on-read upserts and deletes for Parquet tables.

Corrections are spread across the whole log, so copy-on-write would rewrite every file. Instead,
changes are appended to a change log in a hidden folder and applied at read time. `compact` merges
them into the base table for external readers. The latest revision of every changed key is stored
separately, so merging a batch never scans the base table.

Files are never modified in place. An interrupted or retried append leaves duplicate changes, which
are deduplicated on read. A table supports one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from touchledger.operators.joins import filter_newer_revisions, get_latest_per_key
from touchledger.operators.screening import (
    should_prefilter,
    repeated_hashes,
    screen,
    bitmap_anti_join,
)
from touchledger.sources import filesystem, sinks

TOMBSTONE_COLUMN = "_removed"

_CHANGES_SUFFIX = ".changes"
_REVISIONS_SUFFIX = ".revisions"


@dataclass(frozen=True)
class UpsertTable:
    """A table with the given `schema` and one row per key, resolved by highest revision.

    A change record has the table's columns plus the column named by `revision`. If its optional
    `_removed` column is true, it is a tombstone that deletes the key and may omit the data columns.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    revision: str = "revision"

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.read_with_revision().drop(self.revision)

    def read_with_revision(self) -> DataFrame:
        """Return the current rows with their revision, which is null for never-changed rows."""
        return self._newest().where(~_is_tombstone()).drop(TOMBSTONE_COLUMN)

    def history(self) -> DataFrame:
        """Return every version of every row since the last compaction, excluding tombstones."""
        history_df = self._base().unionByName(self._read(self._beside(_CHANGES_SUFFIX)))
        return history_df.where(~_is_tombstone()).drop(TOMBSTONE_COLUMN)

    def has_pending_changes(self) -> bool:
        """Return whether there are changes not yet compacted into the base table."""
        return filesystem.exists(self.spark, self._beside(_CHANGES_SUFFIX))

    def change_mark(self) -> int | None:
        """Return a checksum of each changed key's latest revision, or None if nothing has changed.

        Compaction does not affect the checksum.
        """
        latest_revisions_df = self._seen().groupBy(*self.keys).agg(F.max(self.revision))
        return latest_revisions_df.agg(F.bit_xor(F.xxhash64("*"))).first()[0]

    def next_revision(self) -> int:
        """Return a revision number greater than any stored revision."""
        return self._seen().agg(F.zeroifnull(F.max(self.revision))).first()[0] + 1

    def append(self, changes_df: DataFrame) -> None:
        """Append changes to the change log. The caller must ensure that they are not stale."""
        typed_df = changes_df.withColumn(
            self.revision, F.col(self.revision).cast("long")
        )
        sinks.append_rows(typed_df, self._beside(_CHANGES_SUFFIX))

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert the latest change per key, unless an equal or higher revision is stored."""
        latest_df = get_latest_per_key(changes_df, self.keys, self.revision)
        self.append(
            filter_newer_revisions(latest_df, self._seen(), self.keys, self.revision)
        )

    def compact(self) -> None:
        """Merge pending changes into the base table, making them visible to any Parquet reader.

        The revisions of deleted keys are retained, so a stale change cannot reinsert a row.
        """
        if not self.has_pending_changes():
            return
        version = sinks.new_version(self.spark, self.path)
        latest_revisions_df = (
            self._seen()
            .groupBy(*self.keys)
            .agg(F.max(self.revision).alias(self.revision))
        )
        sinks.append_rows(
            latest_revisions_df,
            sinks.version_folder(self.path, version) + _REVISIONS_SUFFIX,
        )
        sinks.write_draft(self.read_with_revision(), self.path, version)
        sinks.commit(self.spark, self.path, version)

    def _newest(self) -> DataFrame:
        if not self.has_pending_changes():
            return self._base()
        changes_df = self._read(self._beside(_CHANGES_SUFFIX))
        resolved_df = bitmap_anti_join(self._base(), changes_df, self.keys)
        if should_prefilter(changes_df.count()):
            changes_df, unique_df = screen(
                changes_df, repeated_hashes(changes_df, self.keys), self.keys
            )
            resolved_df = resolved_df.unionByName(unique_df)
        return resolved_df.unionByName(
            get_latest_per_key(changes_df, self.keys, self.revision)
        )

    def _base(self) -> DataFrame:
        has_committed_version = sinks.current_version(self.spark, self.path) is not None
        return self._read(self.path if has_committed_version else self._beside(""))

    def _seen(self) -> DataFrame:
        changes_df, revisions_df = (
            self._read(self._beside(suffix))
            for suffix in (_CHANGES_SUFFIX, _REVISIONS_SUFFIX)
        )
        return changes_df.unionByName(revisions_df).select(*self.keys, self.revision)

    def _beside(self, suffix: str) -> str:
        """Return the path of a sidecar folder for the current version.

        A table with no committed version uses a placeholder version that is never written.
        """
        version = sinks.current_version(self.spark, self.path) or "empty"
        return sinks.version_folder(self.path, version) + suffix

    def _read(self, folder: str) -> DataFrame:
        metadata_fields = [
            StructField(self.revision, LongType()),
            StructField(TOMBSTONE_COLUMN, BooleanType()),
        ]
        data_fields = [field for field in self.schema if field.name != self.revision]
        return sinks.read_if_present(
            self.spark, folder, StructType([*data_fields, *metadata_fields])
        )


def _is_tombstone() -> Column:
    return F.col(TOMBSTONE_COLUMN).eqNullSafe(True)
