"""Start and await streaming queries whose tables and checkpoints share an output directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from touchledger.sources import filesystem
from touchledger.sources.revised import UpsertTable

# Number of micro-batches between table compactions, which keep reads cheap.
COMPACT_EVERY = 100

# Use RocksDB for state that grows with the data and must stay off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Destination:
    """A stream's shared output directory. Restarting with the same one resumes from checkpoints.

    With a trigger `interval` such as "5 minutes", the stream runs continuously; otherwise it stops
    once all available data has been processed.
    """

    folder: str
    interval: str | None = None

    def path(self, table_name: str) -> str:
        """Return the storage path of the given output table."""
        return filesystem.join(self.folder, table_name)

    def table(
        self, spark: SparkSession, name: str, schema: StructType, keys: Sequence[str]
    ) -> UpsertTable:
        """Return the named output table, which uses micro-batch IDs as revisions."""
        return UpsertTable(spark, self.path(name), schema, keys)

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a streaming query with its own checkpoint location."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = filesystem.join(self.folder, "checkpoints", name)
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class StreamingTable:
    """Active streaming queries and a callable that reads their output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the table. If one fails, stop them all."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. They can be resumed from their checkpoints."""
        for query in self.queries:
            query.stop()


def upsert_batch(table: UpsertTable, rows: DataFrame, batch_id: int) -> None:
    """Upsert the rows changed by a micro-batch. Replaying a batch writes the same changes again."""
    table.append(rows.withColumn(table.revision, F.lit(batch_id)))
    if (batch_id + 1) % COMPACT_EVERY == 0:
        table.compact()


def maintain_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], destination: Destination, name: str
) -> StreamingTable:
    """Materialize a streaming aggregate, upserting only the groups changed by each micro-batch."""
    table = destination.table(
        aggregate_df.sparkSession, name, aggregate_df.schema, keys
    )
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda rows, batch_id: upsert_batch(table, rows, batch_id)
    )
    return StreamingTable([destination.start(writer, name)], table.read)
