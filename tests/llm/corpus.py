"""Helpers for building and comparing small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.definitions import sql_definition
from touchledger.llm.tasks import arrow_schema

# Column names that the operators also use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "label",
    "number",
    "piece",
    "count",
    "path",
    "start",
    "weight",
    "key",
    "a.b",
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, with extra columns to test name collisions."""
    return with_conflicting_columns(table(spark, "doc_id long, text string", rows))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def random_text(seed: int, n_words: int, words_per_line: int = 10**9) -> str:
    """Generate random words, varied enough that no n-gram of several words repeats."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstu"
    words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(n_words)]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows that cover edge cases.

    Includes null and duplicate ids, a duplicate row, and texts that are null, empty, very long or
    contain no words.
    """
    return [
        (None, random_text(901, 30, 8)),
        (None, random_text(902, 30, 8)),
        (None, None),
        (900, None),
        (901, ""),
        (902, " \n\t\n"),
        (903, "?! ... --"),
        (904, random_text(904, 40, 8)),
        (904, random_text(904, 40, 8)),
        (905, random_text(905, 40, 8)),
        (905, random_text(906, 40, 8)),
        (
            -(2**62),
            "Ünï 𝒳cödé wörds\x00 İ ß 世界\r\nand   more\x0bof\x0cthem here and there\n",
        ),
        (2**62, random_text(907, 60_000)),
    ]


def split_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted deterministically by their values."""
    return sort_rows(
        zip(*(column.to_pylist() for column in rows.select(*columns).toArrow()))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def run_reference_sql(name: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(
                str(data_dir / f"{table_name}.parquet")
            ).create_view(table_name)
        return connection.sql(sql_definition(name)).to_arrow_table()
