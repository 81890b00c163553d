"""Positional inverted index for exact phrase and proximity search over a corpus.

The index is partitioned by document: each row is a segment holding the posting lists for a few
megabytes of text. Posting lists therefore stay bounded even for frequent terms, and neither indexing
nor searching shuffles postings. The index is a plain table that can be persisted and reused.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.documents import DOC_KEY_TYPE, doc_key
from touchledger.llm.ragged import (
    Ragged,
    batch_slices,
    concat_ranges,
    run_length_encode,
)
from touchledger.llm.tasks import Columns, arrow_schema, map_text_batches, share
from touchledger.llm.words import Words, hash_shingles, count_shingles
from touchledger.sources import filesystem

_SEGMENT_SCHEMA = (
    f"docs array<{DOC_KEY_TYPE}>, doc_sizes array<int>, "
    "terms array<long>, list_sizes array<int>, positions array<int>"
)
_MATCH_SCHEMA = f"doc {DOC_KEY_TYPE}, phrase long, start long, end long"

# Rows are large and positions are ascending, so use small row groups and delta encoding.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

_MAX_CANDIDATES_PER_BATCH = 2**19
_POSITION_NOT_FOUND = 2**31


def build_index(docs: DataFrame, segment_bytes: int = 2**22) -> DataFrame:
    """Index every word in `docs`. A text longer than `segment_bytes` gets its own segment.

    Each segment numbers words consecutively across its `docs` and stores the `positions` at which
    each of its `terms` occurs. A term is the 64-bit hash of a word.
    """

    def build_segment(batch: pa.RecordBatch) -> Columns:
        word_hashes = Words.of(batch["text"]).hashes()
        encoded = pa.array(word_hashes.values).dictionary_encode()
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        postings = np.sort(term_ids << 32 | np.arange(len(term_ids)))
        segment = {
            "docs": batch["doc"],
            "doc_sizes": word_hashes.sizes,
            "terms": encoded.dictionary,
            "list_sizes": np.bincount(term_ids),
            "positions": postings.astype(np.int32),
        }
        return {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in segment.items()
        }

    return map_text_batches(
        docs.select(doc_key(), "text"), build_segment, _SEGMENT_SCHEMA, segment_bytes
    )


def write_index(index: DataFrame, path: str) -> DataFrame:
    """Write the index to a new Parquet directory and return a DataFrame that reads from it."""
    index.write.options(**_WRITE_OPTIONS).parquet(path)
    return index.sparkSession.read.schema(_SEGMENT_SCHEMA).parquet(
        filesystem.escape_glob(path)
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the `doc` key and `n_words` for every indexed row."""
    rows = index.select(F.inline(F.arrays_zip("docs", "doc_sizes")))
    return rows.select(
        F.col("docs").alias("doc"), F.col("doc_sizes").cast("long").alias("n_words")
    )


def extract_phrases(items: DataFrame, width: int) -> DataFrame:
    """Return the `item_id`, `phrase` hash and `terms` of each `width`-word shingle in `text`.

    A text with fewer than `width` words yields one phrase, and a text with no words yields none.
    """

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        word_hashes = Words.of(batch["text"]).hashes()
        phrases = hash_shingles(word_hashes, width)
        starts = concat_ranges(
            word_hashes.offsets[:-1], count_shingles(word_hashes.sizes, width)
        )
        sizes = np.minimum(word_hashes.sizes, width)[phrases.owners]
        return {
            "item_id": batch["item_id"].take(phrases.owners),
            "phrase": phrases.values,
            "terms": Ragged.of_sizes(
                word_hashes.values[concat_ranges(starts, sizes)], sizes
            ).to_lists(),
        }

    texts = items.select(F.col("item_id").cast("string"), "text")
    return map_text_batches(
        texts, extract_shingles, "item_id string, phrase long, terms array<long>", 2**19
    )


def find_phrases(
    index: DataFrame, phrases: DataFrame, slop: int = 0, phrases_per_block: int = 2**18
) -> DataFrame:
    """Find every match of a `phrase` in a `doc`, as the half-open word range [`start`, `end`).

    The words of a phrase must appear in order, with at most `slop` intervening words in total. If
    several matches start at the same word, the shortest is returned.

    Phrases are broadcast in blocks of about `phrases_per_block`. Each block requires a full scan of
    the index, so the index should be persisted first.
    """
    distinct_phrases = phrases.select("phrase", "terms").dropDuplicates(["phrase"])
    num_blocks = max(1, math.ceil(distinct_phrases.count() / phrases_per_block))
    blocks = (
        distinct_phrases.where(F.pmod("phrase", F.lit(num_blocks)) == i)
        for i in range(num_blocks)
    )
    return reduce(
        DataFrame.unionByName, (_search(index, block, slop) for block in blocks)
    )


@dataclass(frozen=True)
class _PhraseBlock:
    """Encoded phrases. `words` has one row of `vocabulary` indices per phrase, padded with -1."""

    ids: np.ndarray
    vocabulary: pa.Array
    words: np.ndarray

    @classmethod
    def of(cls, phrases: pa.Table) -> "_PhraseBlock":
        terms = Ragged.from_lists(phrases["terms"])
        encoded = pa.array(terms.values).dictionary_encode()
        word_ids = np.full((len(terms), terms.sizes.max(initial=1)), -1, np.int32)
        word_ids[terms.owners, concat_ranges(0, terms.sizes)] = (
            encoded.indices.to_numpy()
        )
        return cls(phrases["phrase"].to_numpy(), encoded.dictionary, word_ids)


class _Segment:
    def __init__(self, row: pa.RecordBatch):
        columns = {name: row[name].flatten() for name in row.schema.names}
        self.docs = columns["docs"]
        self.terms = columns["terms"]
        self.doc_offsets = np.append(0, np.cumsum(columns["doc_sizes"].to_numpy()))
        self.lists = Ragged.of_sizes(
            columns["positions"].to_numpy(), columns["list_sizes"].to_numpy()
        )
        self.postings = np.append(
            self.lists.owners << 32 | self.lists.values, 2**63 - 1
        )

    def search(self, block: _PhraseBlock, slop: int) -> Iterator[Columns]:
        segment_term_ids = (
            pc.index_in(block.vocabulary, self.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        # Words missing from the segment get frequency 0, and padding ranks as the most frequent.
        frequency = np.append(
            np.append(self.lists.sizes, 0)[segment_term_ids], _POSITION_NOT_FOUND
        )
        candidates = np.flatnonzero((frequency > 0)[block.words].all(axis=1))
        word_ids = block.words[candidates]
        for batch in batch_slices(
            frequency[word_ids].min(axis=1) * (slop + 1), _MAX_CANDIDATES_PER_BATCH
        ):
            terms = segment_term_ids[word_ids[batch]]
            sizes = (word_ids[batch] >= 0).sum(axis=1)
            frequency_order = np.argsort(frequency[word_ids[batch]], axis=1)
            phrase_idx, start = self._intersect(terms, sizes, frequency_order, slop)
            end = self._shortest_end(terms, sizes, phrase_idx, start)
            doc_idx = np.searchsorted(self.doc_offsets, start, side="right") - 1
            is_match = (end - start <= sizes[phrase_idx] + slop) & (
                end <= self.doc_offsets[doc_idx + 1]
            )
            yield {
                "doc": self.docs.take(doc_idx[is_match]),
                "phrase": block.ids[candidates[batch]][phrase_idx[is_match]],
                "start": (start - self.doc_offsets[doc_idx])[is_match],
                "end": (end - self.doc_offsets[doc_idx])[is_match],
            }

    def _intersect(
        self,
        terms: np.ndarray,
        sizes: np.ndarray,
        frequency_order: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate starts by intersecting posting lists, each shifted by its word's offset."""
        rarest_postings = self.lists.take(
            terms[np.arange(len(terms)), frequency_order[:, 0]]
        )
        starts = (rarest_postings.values - frequency_order[rarest_postings.owners, 0])[
            :, None
        ] - np.arange(slop + 1)
        candidates, _ = run_length_encode(
            np.sort((rarest_postings.owners[:, None] << 32 | starts)[starts >= 0])
        )
        phrase_idx, start = np.divmod(candidates, 2**32)
        for rank in range(terms.shape[1]):
            offset = frequency_order[
                phrase_idx, np.minimum(rank, sizes[phrase_idx] - 1)
            ]
            gap = self._next(terms[phrase_idx, offset], start + offset) - (
                start + offset
            )
            within_slop = gap <= np.where(offset == 0, 0, slop)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        return phrase_idx, start

    def _shortest_end(
        self,
        terms: np.ndarray,
        sizes: np.ndarray,
        phrase_idx: np.ndarray,
        start: np.ndarray,
    ) -> np.ndarray:
        end = start + 1
        for offset in range(1, terms.shape[1]):
            active = offset < sizes[phrase_idx]
            end[active] = self._next(terms[phrase_idx[active], offset], end[active]) + 1
        return end

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's next occurrence at or after `position`, or `_POSITION_NOT_FOUND`."""
        posting = self.postings[np.searchsorted(self.postings, term << 32 | position)]
        return np.minimum(posting - (term << 32), _POSITION_NOT_FOUND)


def _search(index: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    broadcast_block = share(index.sparkSession, _PhraseBlock.of(phrases.toArrow()))
    schema = arrow_schema(_MATCH_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                for matches in _Segment(batch.slice(row_idx, 1)).search(
                    broadcast_block.value, slop
                ):
                    yield pa.RecordBatch.from_pydict(matches, schema)

    return index.mapInArrow(search_partition, _MATCH_SCHEMA)
