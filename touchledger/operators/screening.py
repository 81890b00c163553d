"""Prefilter rows that cannot have a match, so that they are not shuffled.

The prefilter is a fixed-size Bloom filter, built by an aggregation and applied by a broadcast join.
It only selects the rows that go through the exact join or aggregation, so it never changes a
result. Its false positive rate grows with the number of keys it holds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.operators.joins import MAX_BROADCAST_BYTES, semi_join, anti_join

# Maximum number of (word index, bits) rows in a filter. Ten million keys give 5% false positives.
SCREEN_WORDS = 2**20

# Below this row count, shuffling is faster than prefiltering.
MIN_SCREENED_ROWS = 100_000

# The deletion bitmap has one bit per stored row, grouped into pages of this many words.
WORDS_PER_PAGE = 64
MAX_BITMAP_ROWS = 8 * MAX_BROADCAST_BYTES

_HASH_COLUMN = "_key_hash"
_WORD_COLUMN = "_word"
_BITS_COLUMN = "_bits"
_FILE_COLUMN = "_file"
_ROW_COLUMN = "_row"
_PAGE_COLUMN = "_page"


def should_prefilter(count: int) -> bool:
    """Return whether avoiding a shuffle of `count` rows is worth the extra scans of their keys."""
    return count >= MIN_SCREENED_ROWS


def repeated_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hashes of `keys` that occur in more than one row. Only the hashes are shuffled."""
    return (
        rows.groupBy(_hash_keys(keys).alias(_HASH_COLUMN))
        .count()
        .where("count > 1")
        .select(_HASH_COLUMN)
    )


def screen(
    rows: DataFrame, hashes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches with a Bloom filter of `hashes`."""
    hash_column = F.col(_HASH_COLUMN)
    row_hash = _hash_keys(keys)
    bloom_filter = hashes.groupBy(_word(hash_column).alias(_WORD_COLUMN)).agg(
        F.bit_or(_bloom_mask(hash_column)).alias(_BITS_COLUMN)
    )
    hashed = rows.withColumn(_HASH_COLUMN, row_hash).withColumn(
        _WORD_COLUMN, _word(hash_column)
    )
    probed = hashed.join(F.broadcast(bloom_filter), _WORD_COLUMN, "left")
    might_match = F.coalesce(_BITS_COLUMN, F.lit(0)).bitwiseAND(
        _bloom_mask(hash_column)
    ) == _bloom_mask(hash_column)
    return probed.where(might_match).select(*rows.columns), probed.where(
        ~might_match
    ).select(*rows.columns)


def bloom_semi_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run `semi_join`, shuffling little more than the matching rows. `right` is read twice."""
    # Equal values of different types have different hashes.
    if rows.select(*keys).dtypes == right.select(*keys).dtypes:
        rows, _ = screen(rows, right.select(_hash_keys(keys).alias(_HASH_COLUMN)), keys)
    return semi_join(rows, right, keys)


def bitmap_anti_join(
    parquet_df: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run `anti_join` on a plain Parquet scan, shuffling only its keys.

    The positions of the rows to drop are broadcast as a bitmap with one bit per stored row. A table
    with too many rows for such a broadcast falls back to a regular anti join.
    """
    row_count = parquet_df.count() if parquet_df.inputFiles() else 0
    if not should_prefilter(row_count) or row_count > MAX_BITMAP_ROWS:
        return anti_join(parquet_df, right, keys)
    position_columns = {
        _FILE_COLUMN: F.xxhash64("_metadata.file_path"),
        _ROW_COLUMN: F.col("_metadata.row_index"),
    }
    with_positions = parquet_df.withColumns(position_columns)
    row_index = F.col(_ROW_COLUMN)
    page_index = F.floor(row_index / (64 * WORDS_PER_PAGE))
    word_index = (F.shiftright(row_index, 6) % WORDS_PER_PAGE).cast("int")

    matched = bloom_semi_join(
        with_positions.select(*keys, *position_columns), right, keys
    )
    words = matched.groupBy(
        _FILE_COLUMN, page_index.alias(_PAGE_COLUMN), word_index.alias(_WORD_COLUMN)
    ).agg(F.bit_or(_bit_mask(row_index)).alias(_BITS_COLUMN))
    sparse_pages = words.groupBy(_FILE_COLUMN, _PAGE_COLUMN).agg(
        F.map_from_entries(F.collect_list(F.struct(_WORD_COLUMN, _BITS_COLUMN))).alias(
            _BITS_COLUMN
        )
    )
    dense_words = F.transform(
        F.lit(list(range(WORDS_PER_PAGE))), lambda i: F.try_element_at(_BITS_COLUMN, i)
    )
    bitmap = F.broadcast(sparse_pages.withColumn(_BITS_COLUMN, dense_words))
    probed = with_positions.withColumn(_PAGE_COLUMN, page_index).join(
        bitmap, [_FILE_COLUMN, _PAGE_COLUMN], "left"
    )
    is_unmatched = (
        F.coalesce(F.get(_BITS_COLUMN, word_index), F.lit(0)).bitwiseAND(
            _bit_mask(row_index)
        )
        == 0
    )
    return probed.where(is_unmatched).select(*parquet_df.columns)


def _hash_keys(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys)


def _word(key_hash: Column) -> Column:
    return F.pmod(key_hash, F.lit(SCREEN_WORDS))


def _bloom_mask(key_hash: Column) -> Column:
    mask1, mask2, mask3 = (
        _bit_mask(F.shiftright(key_hash, shift)) for shift in (40, 48, 56)
    )
    return mask1.bitwiseOR(mask2).bitwiseOR(mask3)


def _bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with a single bit set, indexed by the low six bits of `number`."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )
