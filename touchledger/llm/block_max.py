"""Exact k-nearest-neighbour search over sparse unit vectors using a block-max inverted index.

Examples are partitioned into blocks, and the index stores each term's maximum weight per block.
This gives an upper bound on the cosine similarity between a query and any example in a block. Each
query scans blocks in descending order of that bound and terminates early once the bound falls below
its k-th best similarity. Queries are processed in vectorised batches.
"""

import numpy as np

from touchledger.llm.ragged import batch_slices, concat_ranges, run_length_encode
from touchledger.llm.tfidf import Vectors

# Quantise similarities to multiples of 1 / _SCALE so that floating-point error does not break ties.
_SCALE = 2**30
_MAX_CELLS_PER_BATCH = 2**21


class BlockMaxIndex:
    """Inverted index over example vectors, which must be non-negative and unit-length or empty."""

    def __init__(self, examples: Vectors, block_size: int = 64):
        self._block_size = block_size
        self._examples = _order_by_top_term(examples)
        self._block_count = -(-len(self._examples) // block_size)

        ordered = examples.take(self._examples)
        term_order = np.argsort(ordered.terms.values, kind="stable")
        block, self._places = np.divmod(
            ordered.terms.owners[term_order].astype(np.int32), block_size
        )
        self._weights = ordered.weights[term_order]
        # A run is the segment of a term's posting list that falls within a single block.
        self._runs, sizes = run_length_encode(
            self._run_key(ordered.terms.values[term_order], block)
        )
        self._run_offsets = np.append(0, np.cumsum(sizes))
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_offsets[:-1])

    def nearest(self, queries: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of the `k` nearest examples for each query.

        Results are sorted by descending similarity, with ties broken by lowest index. Examples that
        share no term with the query are excluded; unused slots hold index -1 and similarity 0.
        """
        top_k = np.zeros((len(queries), k), np.int64)
        cells_per_query = (queries.terms.sizes + 1) * (
            self._block_count + self._block_size
        )
        for batch in batch_slices(cells_per_query, _MAX_CELLS_PER_BATCH):
            top_k[batch] = self._search(
                queries.take(np.arange(batch.start, batch.stop)), k
            )
        cosines, tiebreaker = np.divmod(top_k, 2**32)
        return np.where(cosines > 0, 2**32 - 1 - tiebreaker, -1), cosines / _SCALE

    def _search(self, queries: Vectors, k: int) -> np.ndarray:
        """Return the top `k` matches, packed as integers that sort by cosine, then tiebreaker."""
        bounds = self._bounds(queries)
        block_order = np.argsort(-bounds, axis=1)
        top_k = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        for step in range(self._block_count):
            bound = bounds[active, block_order[active, step]]
            active = active[
                (bound > 0) & (bound * _SCALE + 1 >= top_k[active, -1] >> 32)
            ]
            if not len(active):
                break
            blocks = block_order[active, step]
            cosines = np.rint(
                self._cosines(queries.take(active), blocks) * _SCALE
            ).astype(np.int64)
            positions = blocks[:, None] * self._block_size + np.arange(self._block_size)
            candidates = cosines << 32 | (
                2**32 - 1 - self._examples.take(positions, mode="clip")
            )
            top_k[active] = np.sort(np.hstack([top_k[active], candidates]))[
                :, : -k - 1 : -1
            ]
        return top_k

    def _bounds(self, queries: Vectors) -> np.ndarray:
        starts = np.searchsorted(self._runs, self._run_key(queries.terms.values, 0))
        sizes = (
            np.searchsorted(self._runs, self._run_key(queries.terms.values + 1, 0))
            - starts
        )
        run_indices = concat_ranges(starts, sizes)
        blocks = self._runs[run_indices] & (2**32 - 1)
        return _accumulate(
            queries, sizes, blocks, self._run_maxima[run_indices], self._block_count
        )

    def _cosines(self, queries: Vectors, blocks: np.ndarray) -> np.ndarray:
        run_keys = self._run_key(queries.terms.values, blocks[queries.terms.owners])
        starts = self._run_offsets[np.searchsorted(self._runs, run_keys)]
        sizes = (
            self._run_offsets[np.searchsorted(self._runs, run_keys, side="right")]
            - starts
        )
        postings = concat_ranges(starts, sizes)
        positions = self._places[postings]
        weights = self._weights[postings]
        return _accumulate(queries, sizes, positions, weights, self._block_size)

    @staticmethod
    def _run_key(term: np.ndarray, block: np.ndarray | int) -> np.ndarray:
        return term.astype(np.int64) << 32 | block


def _accumulate(
    queries: Vectors,
    sizes: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    width: int,
) -> np.ndarray:
    """Sum weight products into one row per query. Each query term has `sizes` columns and weights."""
    flat_indices = np.repeat(queries.terms.owners, sizes) * width + columns
    sums = np.bincount(
        flat_indices, np.repeat(queries.weights, sizes) * weights, len(queries) * width
    )
    return sums.reshape(len(queries), width)


def _order_by_top_term(examples: Vectors) -> np.ndarray:
    """Return non-empty example indices, sorted by top-weighted term to tighten the block bounds."""
    non_empty = np.flatnonzero(examples.terms.sizes)
    weight_order = np.lexsort((-examples.weights, examples.terms.owners))
    top_entries = weight_order[examples.terms.offsets[non_empty]]
    return non_empty[
        np.lexsort((-examples.weights[top_entries], examples.terms.values[top_entries]))
    ]
