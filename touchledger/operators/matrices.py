"""Distributed inversion of a matrix partitioned into square tiles."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.session import register_pickle_by_value
from touchledger.sources.scratch import materialize

register_pickle_by_value(__name__)

# A tile with this many rows and columns takes 8 MB; a task needs at most four at a time.
TILE_SIZE = 1024


def invert_diagonally_dominant(
    entries: DataFrame, size: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Invert a diagonally dominant matrix. Input and output are `row`, `column`, `value` entries.

    Entries with the same coordinates are summed. Block Gauss-Jordan elimination runs one step per
    row of tiles. It never swaps rows, so structural zeros are exactly zero in the result.
    """
    grid_size = max(-(-size // tile_size), 1)
    tile_dim = max(-(-size // grid_size), 1)
    tiles = _to_tiles(entries, size, grid_size, tile_dim)
    for pivot_idx in range(grid_size):
        tiles = _eliminate(materialize(tiles), pivot_idx, tile_dim)
    flat_idx = F.col("pos")
    return (
        tiles.select("down", "across", F.posexplode("tile"))
        .select(
            (F.col("down") * tile_dim + F.floor(flat_idx / tile_dim)).alias("row"),
            (F.col("across") * tile_dim + flat_idx % tile_dim).alias("column"),
            F.col("col").alias("value"),
        )
        .where(F.greatest("row", "column") < size)
    )


def _to_tiles(
    entries: DataFrame, size: int, grid_size: int, tile_dim: int
) -> DataFrame:
    spark, index = entries.sparkSession, F.col("id")
    identity_padding = spark.range(size, grid_size * tile_dim).select(
        index, index, F.lit(1.0)
    )
    tile_placeholders = spark.range(grid_size * grid_size).select(
        F.floor(index / grid_size) * tile_dim, index % grid_size * tile_dim, F.lit(0.0)
    )

    def build_tile(key: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        flat_idx = pdf["row"] % tile_dim * tile_dim + pdf["column"] % tile_dim
        return pd.DataFrame(
            [(*key, np.bincount(flat_idx, pdf["value"], tile_dim * tile_dim))]
        )

    return (
        entries.select("row", "column", "value")
        .union(identity_padding)
        .union(tile_placeholders)
        .groupBy(*(F.floor(F.col(axis) / tile_dim) for axis in ("row", "column")))
        .applyInPandas(build_tile, "down long, across long, tile array<double>")
    )


def _eliminate(tiles: DataFrame, pivot_idx: int, tile_dim: int) -> DataFrame:
    in_pivot_row = F.col("down") == pivot_idx
    in_pivot_col = F.col("across") == pivot_idx

    def update_tile(
        in_pivot_row: bool, in_pivot_col: bool, *flat_tiles: np.ndarray
    ) -> np.ndarray:
        tile, pivot_col_tile, pivot_row_tile, pivot = (
            values.reshape(tile_dim, tile_dim) for values in flat_tiles
        )
        pivot_inv = _invert(pivot)
        if in_pivot_row:
            return pivot_inv if in_pivot_col else pivot_inv @ tile
        return (
            -tile @ pivot_inv
            if in_pivot_col
            else tile - pivot_col_tile @ pivot_inv @ pivot_row_tile
        )

    @F.pandas_udf("array<double>")
    def update_tiles_udf(pdf: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [update_tile(*row).ravel() for row in pdf.itertuples(index=False)]
        )

    pivot = tiles.where(in_pivot_row & in_pivot_col).select("tile").scalar()
    udf_args = F.struct(
        in_pivot_row, in_pivot_col, "tile", "beside", "above", pivot.alias("pivot")
    )
    return (
        tiles.join(
            tiles.where(in_pivot_col).select("down", F.col("tile").alias("beside")),
            "down",
        )
        .join(
            tiles.where(in_pivot_row).select("across", F.col("tile").alias("above")),
            "across",
        )
        .select("down", "across", update_tiles_udf(udf_args).alias("tile"))
    )


def _invert(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix by recursive 2x2 block inversion using the Schur complement."""
    if len(matrix) == 1:
        return 1 / matrix
    half = len(matrix) // 2
    top_left_inv = _invert(matrix[:half, :half])
    upper = top_left_inv @ matrix[:half, half:]
    lower = matrix[half:, :half] @ top_left_inv
    schur_inv = _invert(matrix[half:, half:] - matrix[half:, :half] @ upper)
    return np.block(
        [
            [top_left_inv + upper @ schur_inv @ lower, -upper @ schur_inv],
            [-schur_inv @ lower, schur_inv],
        ]
    )
