"""Sparse, L2-normalized TF-IDF vectors, whose dot product is their cosine similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.ragged import Ragged
from touchledger.llm.tasks import Columns

VECTOR_COLUMNS = "terms array<int>, weights array<double>"
FREQUENCY_COLUMNS = "term int, documents long"

# Sentinel term ID whose document frequency is the total number of documents.
_ALL_DOCUMENTS_TERM = -1


@dataclass(frozen=True)
class Vectors:
    """One sparse vector per text: term IDs in ascending order, with their counts or weights."""

    terms: Ragged
    weights: np.ndarray

    @classmethod
    def from_columns(cls, table: pa.Table | pa.RecordBatch) -> "Vectors":
        """Build vectors from the Arrow columns produced by `columns`."""
        return cls(
            Ragged.from_lists(table["terms"]),
            Ragged.from_lists(table["weights"]).values,
        )

    def __len__(self) -> int:
        return len(self.terms)

    def columns(self) -> Columns:
        """Return the vectors as columns matching `VECTOR_COLUMNS`."""
        weights = self.terms.with_values(self.weights)
        return {"terms": self.terms.to_lists(), "weights": weights.to_lists()}

    def take(self, indices: np.ndarray) -> "Vectors":
        """Return the vectors at `indices`, in that order."""
        weights = self.terms.with_values(self.weights)
        return Vectors(self.terms.take(indices), weights.take(indices).values)

    def frequencies(self) -> Columns:
        """Return each term's document frequency in these texts, as `FREQUENCY_COLUMNS`."""
        counts = np.bincount(self.terms.values)
        term_ids = np.flatnonzero(counts)
        return {
            "term": np.append(term_ids, _ALL_DOCUMENTS_TERM),
            "documents": np.append(counts[term_ids], len(self)),
        }

    def weighted(self, idf: np.ndarray) -> "Vectors":
        """Convert counts to `(1 + log(count)) * idf` weights and L2-normalize each vector."""
        weights = (1 + np.log(self.weights)) * idf[self.terms.values]
        row_ids = self.terms.owners
        norms = np.sqrt(np.bincount(row_ids, weights**2, len(self)))
        return Vectors(self.terms, weights / norms[row_ids])


def compute_idf(frequencies: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Aggregate `Vectors.frequencies` over a corpus and return the smoothed IDF of each term."""
    totals = (
        frequencies.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    )
    counts = np.zeros(vocabulary_size + 1)
    counts[totals["term"].to_numpy()] = totals["documents"].to_numpy()
    return 1 + np.log(
        (1 + counts[_ALL_DOCUMENTS_TERM]) / (1 + counts[:_ALL_DOCUMENTS_TERM])
    )
