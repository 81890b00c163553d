"""Test that document boundaries are recovered from flat token files regardless of block size."""

import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import sort_rows, table, collect_sorted_tuples
from touchledger.llm.token_counts import count_tokens, list_token_files

COLUMNS = ("path", "ordinal", "start", "n_tokens", "terminated")
LISTING_SCHEMA = "path string, length long"


def write(path, lengths, separator, dtype, terminated=True):
    """Write a token file with the given document lengths and return the expected output rows."""
    # Token ID 256 decodes as separator 1 when a read is off by one byte, exposing misalignment.
    token_ids = [token for length in lengths for token in [256] * length + [separator]]
    path.parent.mkdir(exist_ok=True)
    np.array(token_ids if terminated else token_ids[:-1], dtype).tofile(path)
    return [
        (
            f"file:{path}",
            i,
            sum(lengths[:i]) + i,
            length,
            terminated or i + 1 < len(lengths),
        )
        for i, length in enumerate(lengths)
    ]


@pytest.mark.parametrize(
    "id_bytes, separator, block_tokens", [(2, 1, 1), (2, 1, 7), (4, 70_000, 2**23)]
)
def test_round_trip(spark, tmp_path, id_bytes, separator, block_tokens):
    token_format = separator, f"<u{id_bytes}"
    expected = [
        *write(
            tmp_path / "a.bin", random.Random(1).choices(range(15), k=60), *token_format
        ),
        *write(
            tmp_path / "deep [1]" / "b 100%.bin", [0, 0, 4, 900, 0, 6], *token_format
        ),
        *write(tmp_path / "open.bin", [6, 21], *token_format, terminated=False),
        *write(tmp_path / "no separator.bin", [30], *token_format, terminated=False),
        *write(tmp_path / "empty.bin", [], *token_format),
    ]
    (tmp_path / "notes.txt").write_text("not tokens")
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), separator, id_bytes, block_tokens
    )
    assert collect_sorted_tuples(counts_df, *COLUMNS) == sort_rows(expected)


def test_ignores_duplicate_rows_null_rows_and_extra_columns(spark, tmp_path):
    expected = write(tmp_path / "a.bin", [3, 1], 1, "<u2")
    path = expected[0][0]
    files_df = table(
        spark, LISTING_SCHEMA, [(path, 12), (path, 12), (None, 4), (path, None)]
    )
    files_df = files_df.selectExpr("*", "5 as offset", "6 as start", "7 as ordinal")
    assert collect_sorted_tuples(count_tokens(files_df, 1), *COLUMNS) == expected


def test_handles_empty_directory(spark, tmp_path):
    assert count_tokens(list_token_files(spark, str(tmp_path)), 1).count() == 0


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    # The file is deliberately truncated partway through a token ID.
    (tmp_path / "a.bin").write_bytes(bytes(5))
    with pytest.raises(PythonException, match="ends inside an id"):
        count_tokens(list_token_files(spark, str(tmp_path)), 1)
