"""Helpers for building test tables and comparing results with reference SQL run in DuckDB."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tests import brute_force
from touchledger.layers.silver import clean
from touchledger.schemas import CONTEXT_FEATURES, INPUT_SCHEMAS, LOG_SCHEMA
from touchledger.sources.tables import read_input

_DEFAULT_IMPRESSION = {
    "timestamp": 0,
    "uid": "u",
    "campaign": "A",
    "conversion": 0,
    "conversion_timestamp": -1,
    "conversion_id": "-1",
    "attribution": 0,
    "click": 0,
    "click_pos": -1,
    "click_nb": -1,
    "cost": 1.0,
    "cpo": 0.25,
    "time_since_last_click": -1,
    **dict.fromkeys(CONTEXT_FEATURES, "x"),
}


@dataclass(frozen=True)
class Traffic:
    """Impressions from a data directory, as both Spark DataFrames and lists of dicts."""

    bronze: DataFrame
    silver: DataFrame
    rows: list[dict] = field(repr=False)
    billed: list[dict] = field(repr=False)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: Path) -> "Traffic":
        bronze_df = read_input(spark, str(data_dir), "impressions")
        rows = pq.read_table(data_dir / "impressions.parquet").to_pylist()
        return cls(bronze_df, clean(bronze_df), rows, brute_force.billed(rows))


def make_impression(**overrides) -> dict:
    """Build an impression, defaulting to a billed one with no click or conversion."""
    return {**_DEFAULT_IMPRESSION, **overrides}


def make_log_line(**fields) -> str:
    """Build an impression with the given overrides and format it as a tab-separated log line."""
    row = make_impression(**fields)
    return "\t".join(
        "" if row[name] is None else str(row[name]) for name in LOG_SCHEMA.names
    )


def make_impressions_with_ids(rows: Iterable[Mapping]) -> list[dict]:
    """Fill in impression defaults, using the 1-based row number where no ID is provided."""
    return [
        {"impression_id": row_number, **make_impression(**row)}
        for row_number, row in enumerate(rows, 1)
    ]


def as_arrow(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(as_arrow(table_name, rows))


def make_bronze_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, "impressions", make_impressions_with_ids(rows))


def make_silver_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return clean(make_bronze_df(spark, *rows))


def add_parquet_file(data_dir: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Append rows to a table in the data directory as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        as_arrow(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_files(root: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files from a mapping of relative path to lines, and return the root path."""
    for relative_path, lines in files.items():
        path = root / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + "\n" for line in lines).encode())
    return str(root)


def records(df: DataFrame, *order_by: str) -> list[dict]:
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in records(df, *order_by)]


def index_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = records(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(map(row.get, keys)): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in a data directory."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_glob = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_glob)).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding errors."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    schemas = [[(col.name, str(col.type)) for col in table.schema] for table in tables]
    assert schemas[0] == schemas[1]
    assert tables[0].num_rows == tables[1].num_rows

    columns_doubles_last = sorted(
        schemas[0], key=lambda name_and_type: name_and_type[1] == "double"
    )
    sort_keys = [(name, "ascending") for name, _ in columns_doubles_last]
    actual_sorted, expected_sorted = (table.sort_by(sort_keys) for table in tables)
    for name in actual_sorted.column_names:
        first_mismatch = np.flatnonzero(
            ~_match_mask(actual_sorted[name], expected_sorted[name])
        )[:1]
        assert (
            not first_mismatch.size
        ), f"{name}: {actual_sorted.take(first_mismatch)} in place of {expected_sorted.take(first_mismatch)}"


def _match_mask(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        matches = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-12
        )
    else:
        matches = pc.equal(actual, expected).fill_null(False).to_numpy()
    return matches | pc.and_(actual.is_null(), expected.is_null()).to_numpy()
