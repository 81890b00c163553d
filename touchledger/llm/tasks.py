"""Run NumPy code on size-bounded batches of a DataFrame and broadcast models to workers."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchledger.llm.ragged import batch_slices

# Intermediate arrays use roughly 30 times as much memory as the input text.
MAX_TEXT_BYTES_PER_BATCH = 2**21

Columns = Mapping[str, Any]


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_text_bytes: int = MAX_TEXT_BYTES_PER_BATCH,
) -> DataFrame:
    """Apply `func` to batches holding at most `max_text_bytes` of `text`, or one oversized text.

    Null texts are passed as empty strings. `func` returns the columns of `schema`, keyed by name.
    """
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), max_text_bytes
            ):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), output_schema)

    return df.withColumn("text", F.coalesce("text", F.lit(""))).mapInArrow(
        process_batches, schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group as a single table. The caller must bound the group size."""
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), output_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Each worker deserializes it once."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))


class _PickledPayload(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)
