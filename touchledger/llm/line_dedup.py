"""Remove near-duplicate lines within a given edit distance, using a deletion-neighbourhood join.

A variant of a line has one gap per allowed edit, where zero or one character was deleted. Two lines
are within the maximum edit distance if and only if they share a variant. All lines with the same
variant are therefore near-duplicates of each other, so each is compared only with the earliest one
rather than pairwise.

A line has two variants per character, which would greatly inflate the corpus. For a single edit,
variants are therefore joined coarse-to-fine. All variants whose gap falls in the same block of the
line are identical outside that block, so the line without that block is the initial join key, and
only blocks that match another line are expanded further. No match is missed at any line length.

Implemented entirely with built-in Spark functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.documents import (
    update_doc_columns,
    broadcast_if_small,
    fingerprint,
    doc_key,
    temp_column_name,
)
from touchledger.llm.expressions import has_word, indices, let, split_lines
from touchledger.sources.sinks import stage

# Maximum number of blocks per line segment, and minimum block size in characters.
BLOCKS = 16
MIN_BLOCK_SIZE = 16

_LINE_KEY_COLUMNS = ["doc_id", "text_hash", "number"]


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return `docs` with duplicate lines removed from `text`, plus `n_lines` and `n_removed`.

    A line is removed if it is within `max_edits` character insertions, deletions or substitutions
    of any earlier line in the same or an earlier document, even if that line is also removed.
    Whitespace-only lines are retained and not counted. Null text stays null. Duplicate rows are
    treated as one document, so they retain the same lines.

    With two or more edits, all variants of every line are joined. The variant count grows as the
    line length to the power of `max_edits`, so this suits short lines like titles and log messages.
    """
    return update_doc_columns(
        docs, _retained_line_numbers(docs, max_edits), _deduplicated_text_columns
    )


def drop_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Like `dedup_lines`, but omit the counts and drop documents whose lines are all removed."""
    keep_col = temp_column_name()

    def build_updates(found: Column) -> dict[str, Column]:
        had_lines = has_word(F.coalesce("text", F.lit("")))
        return {
            "text": _deduplicated_text_columns(found)["text"],
            keep_col: found.isNotNull() | ~had_lines,
        }

    return (
        update_doc_columns(docs, _retained_line_numbers(docs, max_edits), build_updates)
        .where(F.col(keep_col))
        .drop(keep_col)
    )


def _retained_line_numbers(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return the `numbers` of the retained non-blank lines for each `doc` that has any."""
    lines = _explode_lines(docs)
    distinct_lines = stage(_first_occurrences(lines), "distinct-lines")
    retained = distinct_lines.select(*_LINE_KEY_COLUMNS)
    if max_edits > 0:
        candidates = (
            _find_candidate_lines(distinct_lines) if max_edits == 1 else retained
        )
        pieces = lines.join(
            broadcast_if_small(candidates), _LINE_KEY_COLUMNS, "left_semi"
        ).dropDuplicates(_LINE_KEY_COLUMNS)
        pieces = stage(
            pieces.withColumn("context", F.lit(0).cast("long")), "suspect-lines"
        )
        near_duplicates = _find_near_duplicate_lines(
            _narrow_to_candidate_blocks(pieces) if max_edits == 1 else pieces, max_edits
        )
        retained = retained.join(
            broadcast_if_small(stage(near_duplicates, "near-lines")),
            _LINE_KEY_COLUMNS,
            "left_anti",
        )
    by_document = retained.groupBy(F.struct("doc_id", "text_hash").alias("doc"))
    return by_document.agg(F.collect_list("number").alias("numbers"))


def _explode_lines(docs: DataFrame) -> DataFrame:
    texts = docs.select(doc_key(), "text")
    lines = texts.select(
        "doc", F.posexplode(split_lines(F.col("text"))).alias("number", "piece")
    )
    return lines.where(has_word(F.col("piece"))).select("doc.*", "number", "piece")


def _context_hash(
    context: Column, size: Column, deleted: Column | int, start: Column, width: Column
) -> Column:
    """Hash the text outside one block, for the variants of `piece` with `size` characters."""
    prefix = F.left("piece", start)
    suffix = F.substr("piece", start + width + deleted + 1)
    return F.xxhash64(context, size, prefix, suffix)


def _first_occurrences(lines: DataFrame) -> DataFrame:
    """Return each distinct line's first position and coarsest variants, which omit half of it."""
    half_hashes = {}
    for deleted in (0, 1):
        size = F.col("length") - deleted
        width = F.shiftright(size + 1, 1)
        for half, start in enumerate((F.lit(0), width)):
            half_hashes[f"half_{half}_{deleted}"] = _context_hash(
                F.lit(0), size, deleted, start, width
            )
    hashed_lines = lines.withColumn("length", F.length("piece")).select(
        F.struct(*_LINE_KEY_COLUMNS).alias("place"),
        fingerprint(F.col("piece")).alias("line"),
        *(key.alias(name) for name, key in half_hashes.items()),
    )
    distinct_lines = hashed_lines.groupBy("line.high", "line.low").agg(
        F.min("place").alias("place"),
        *(F.first(name).alias(name) for name in half_hashes),
    )
    return distinct_lines.select("place.*", *half_hashes)


def _find_candidate_lines(distinct_lines: DataFrame) -> DataFrame:
    variants = [
        F.struct(
            F.col(f"half_{half}_{deleted}").alias("context"),
            F.lit(deleted).alias("deleted"),
        )
        for half in (0, 1)
        for deleted in (0, 1)
    ]
    half_variants = distinct_lines.select(
        *_LINE_KEY_COLUMNS, F.inline(F.array(*variants))
    )
    return stage(
        _filter_shared_contexts(half_variants).select(*_LINE_KEY_COLUMNS), "suspects"
    )


def _filter_shared_contexts(variants: DataFrame) -> DataFrame:
    """Keep coarse variants whose `context` is shared by multiple lines, at least one by deletion."""
    counts = variants.groupBy("context").agg(
        F.count("*").alias("lines"), F.max("deleted").alias("deleted")
    )
    shared_contexts = stage(
        counts.where("lines > 1 and deleted = 1").select("context"), "shared-variants"
    )
    return variants.join(broadcast_if_small(shared_contexts), "context", "left_semi")


def _narrow_to_candidate_blocks(pieces: DataFrame) -> DataFrame:
    """Narrow lines to the short blocks in which they may differ from another line by one edit.

    A block's `context` is the hash of the rest of its line.
    """
    size = F.col("size")
    deleted = F.col("deleted")
    start = F.col("start")
    width = F.greatest(F.ceil(size / BLOCKS).cast("int"), F.lit(MIN_BLOCK_SIZE))
    short_blocks = []
    while True:
        blocks = (
            pieces.withColumn("deleted", F.explode(F.lit([0, 1])))
            .withColumn("size", F.length("piece") - deleted)
            .where(size >= 0)
            .withColumn("start", F.explode(F.sequence(F.lit(0), size, width)))
            .select(
                *_LINE_KEY_COLUMNS,
                _context_hash(F.col("context"), size, deleted, start, width).alias(
                    "context"
                ),
                F.substr("piece", start + 1, width + deleted).alias("piece"),
                (width == MIN_BLOCK_SIZE).alias("is_short"),
                "deleted",
            )
        )
        blocks = stage(_filter_shared_contexts(blocks).drop("deleted"), "blocks")
        short_blocks.append(blocks.where("is_short"))
        pieces = blocks.where("not is_short")
        if pieces.isEmpty():
            return reduce(DataFrame.unionByName, short_blocks)


def _find_near_duplicate_lines(pieces: DataFrame, max_edits: int) -> DataFrame:
    """Join pieces on all their variants, and verify each against the variant's earliest piece."""
    source_piece = F.struct(
        F.struct(*_LINE_KEY_COLUMNS).alias("place"), "context", "piece"
    ).alias("own")
    variants = pieces.select(
        source_piece, F.col("context").alias("key"), F.col("piece").alias("rest")
    )
    gap, deleted = F.col("gap"), F.col("deleted")
    for _ in range(max_edits):
        variants = (
            variants.withColumn("deleted", F.explode(F.lit([0, 1])))
            .withColumn("gap", F.explode(indices(F.length("rest") - deleted + 1)))
            .select(
                "own",
                F.xxhash64("key", F.left("rest", gap)).alias("key"),
                F.substr("rest", gap + deleted + 1).alias("rest"),
            )
        )
    variants = variants.select("own", F.xxhash64("key", "rest").alias("variant"))
    earliest = variants.groupBy("variant").agg(
        F.min("own").alias("first"), F.count("*").alias("lines")
    )
    candidate_pairs = variants.join(earliest.where("lines > 1"), "variant").where(
        "first.place < own.place"
    )
    within_max_edits = F.levenshtein("own.piece", "first.piece", max_edits) >= 0
    return (
        candidate_pairs.where("own.context = first.context")
        .where(within_max_edits)
        .select("own.place.*")
        .distinct()
    )


def _deduplicated_text_columns(found: Column) -> dict[str, Column]:
    retained_numbers = F.coalesce(found["numbers"], F.array())
    lines = split_lines(F.col("text"))

    def rebuild_text(lines: Column) -> Column:
        blank_numbers = F.filter(
            indices(F.size(lines)), lambda number: ~has_word(lines[number])
        )
        line_numbers = F.sort_array(F.concat(retained_numbers, blank_numbers))
        return F.array_join(
            F.transform(line_numbers, lambda number: lines[number]), "\n"
        )

    line_count = F.coalesce(F.array_size(F.filter(lines, has_word)), F.lit(0)).cast(
        "long"
    )
    text = F.when(F.col("text").isNotNull(), let(lines, rebuild_text))
    return {
        "text": text,
        "n_lines": line_count,
        "n_removed": line_count - F.size(retained_numbers),
    }
