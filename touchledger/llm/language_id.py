"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as a TF-IDF vector of hashed character 1- to 3-grams, computed over
lowercased letters with single spaces between words. Spherical k-means fits several centroids per
language to capture different scripts, dialects or genres. A text is rejected as an outlier if it is
farther from its nearest centroid than nearly all training examples of that language are from
theirs, since it is probably in another language.
"""

import unicodedata
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.documents import semi_join_docs, doc_key, sample_per_label
from touchledger.llm.ragged import Ragged, run_length_encode
from touchledger.llm.tasks import Columns, map_groups, map_text_batches, share
from touchledger.llm.tfidf import (
    FREQUENCY_COLUMNS,
    VECTOR_COLUMNS,
    Vectors,
    compute_idf,
)
from touchledger.sources.sinks import stage

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
NUM_FEATURES = 2**FEATURE_BITS

# Each centroid takes 256 KB, so this caps the broadcast model at 256 MB.
MAX_CENTROIDS = 1024

_MAX_TEXT_BYTES_PER_BATCH = 2**18
_SPACE = ord(" ")
_HASH_FACTOR = 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model. `languages` (which may repeat) and `radii` align with the `centroids` columns."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    examples_per_language: int = 2000,
    coverage: float = 0.995,
) -> LanguageModel:
    """Fit a model on the rows that have a non-null `lang` and at least one letter in `text`.

    Document frequencies are computed over all such rows. Centroids are fitted on a sample of at
    most `examples_per_language` distinct texts per language. A language's radius is the `coverage`
    quantile of its examples' cosine distances to their nearest centroid.
    """
    labelled_docs = docs.select(
        "doc_id", "text", F.col("lang").cast("string").alias("label")
    )
    labelled_docs = labelled_docs.where(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = compute_idf(
        map_text_batches(
            labelled_docs.select("text"),
            lambda batch: count_ngrams(batch["text"]).frequencies(),
            FREQUENCY_COLUMNS,
        ),
        NUM_FEATURES,
    )

    def vectorise(batch: pa.RecordBatch) -> Columns:
        vectors = count_ngrams(batch["text"]).weighted(idf)
        return {"label": batch["label"], "draw": batch["draw"], **vectors.columns()}

    def fit_centroids(examples: pa.Table) -> Columns:
        vectors = Vectors.from_columns(examples.sort_by("draw"))
        centroids, cosines = spherical_kmeans(vectors, centroids_per_language)
        return {
            "language": examples["label"][: len(centroids)],
            "number": np.arange(len(centroids)),
            "centroid": list(centroids),
            "radius": np.full(len(centroids), np.quantile(1 - cosines, coverage)),
        }

    labelled_keys = labelled_docs.select("label", doc_key())
    sample = stage(
        sample_per_label(labelled_keys, F.col("doc.text_hash"), examples_per_language),
        "sample",
    )
    examples = semi_join_docs(labelled_docs, sample).select("label", "text").distinct()
    examples = examples.withColumn("draw", F.xxhash64("text"))
    vectors = map_text_batches(
        examples, vectorise, f"label string, draw long, {VECTOR_COLUMNS}"
    )
    if (
        sample.select("label").distinct().count() * centroids_per_language
        > MAX_CENTROIDS
    ):
        raise ValueError(
            f"So many languages would need more than {MAX_CENTROIDS} centroids"
        )

    schema = "language string, number int, centroid array<float>, radius double"
    table = map_groups(vectors, ["label"], fit_centroids, schema).toArrow()
    table = table.sort_by([("language", "ascending"), ("number", "ascending")])
    centroids = (
        Ragged.from_lists(table["centroid"]).values.reshape(-1, NUM_FEATURES).T.copy()
    )
    return LanguageModel(
        idf, centroids, table["language"].to_pylist(), table["radius"].to_numpy()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the `nearest` language, its `cosine` and `language` for each row of `docs`.

    `language` equals `nearest`, or 'und' if the text is rejected as an outlier. Ties are broken by
    language name. Texts that are null or contain no letters get 'und' in both columns and a cosine
    of 0, as do all texts if the model has no languages.
    """
    broadcast_model = share(docs.sparkSession, model)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        model = broadcast_model.value
        labels = pa.array([*model.languages, UNDETERMINED])
        undetermined_index = len(model.languages)
        vectors = count_ngrams(batch["text"]).weighted(model.idf)
        cosines = np.pad(_cosines(vectors, model.centroids), [(0, 0), (0, 1)])
        has_letter = np.asarray(pc.match_substring_regex(batch["text"], r"\p{L}"))
        nearest = np.where(has_letter, cosines.argmax(axis=1), undetermined_index)
        cosine = cosines[np.arange(len(nearest)), nearest].clip(0, 1).round(6)
        within_radius = 1 - cosine <= np.append(model.radii, 0)[nearest]
        return {
            "doc_id": batch["doc_id"],
            "nearest": labels.take(nearest),
            "cosine": cosine,
            "language": labels.take(
                np.where(within_radius, nearest, undetermined_index)
            ),
        }

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, nearest string, cosine double, language string"
    return map_text_batches(texts, predict_batch, schema, _MAX_TEXT_BYTES_PER_BATCH)


def count_ngrams(texts: pa.Array) -> Vectors:
    """Count the hashed character n-grams in each text."""
    code_points = _normalized_code_points(texts)
    key_type = np.uint32 if len(code_points) < 2 ** (32 - FEATURE_BITS) else np.uint64
    row_start_keys = np.arange(len(code_points) + 1, dtype=key_type) << FEATURE_BITS
    row_keys = np.repeat(row_start_keys[:-1], code_points.sizes)
    sentinel = row_start_keys[-1]
    hashes = np.zeros(len(row_keys) + 1, np.uint32)
    keys = []
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points.values[shift:]) * np.uint32(_HASH_FACTOR)
        key = row_keys[shift:] | hashes >> (32 - FEATURE_BITS)
        key[row_keys[shift:] != row_keys[: len(key)]] = sentinel
        keys.append(key)
    unique_keys, counts = run_length_encode(np.sort(np.concatenate(keys)))
    offsets = np.searchsorted(unique_keys, row_start_keys)
    terms = (unique_keys[: offsets[-1]] & (NUM_FEATURES - 1)).astype(np.int64)
    return Vectors(Ragged(terms, offsets), counts[: offsets[-1]])


def spherical_kmeans(vectors: Vectors, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` unit centroids as rows, and each vector's cosine similarity to the nearest.

    Centroids are seeded from the first `k` vectors, and iteration stops when the mean similarity no
    longer improves. The returned similarities are leave-one-out: each vector is excluded from its
    own centroid, as an unseen text would be.
    """
    row_indices = vectors.terms.owners
    terms = vectors.terms.values
    # Non-seed vectors start in a placeholder cluster.
    assignments = np.minimum(np.arange(len(vectors)), k)
    prev_score = -1.0
    while True:
        flat_indices = assignments[row_indices] * NUM_FEATURES + terms
        sums = np.bincount(flat_indices, vectors.weights, (k + 1) * NUM_FEATURES)
        sums = sums.reshape(-1, NUM_FEATURES)[:k]
        norms = np.linalg.norm(sums, axis=1)
        centroids = (sums / np.maximum(norms, 1e-9)[:, None]).astype(np.float32)
        cosines = _cosines(vectors, centroids.T.copy())
        if cosines.max(axis=1).mean() < prev_score + 1e-5:
            break
        assignments = cosines.argmax(axis=1)
        prev_score = cosines.max(axis=1).mean()

    assigned_idx = np.arange(len(vectors)), assignments
    held_out_dot = cosines[assigned_idx] * norms[assignments] - 1
    cosines[assigned_idx] = held_out_dot / np.sqrt(
        np.maximum(norms[assignments] ** 2 - 2 * held_out_dot - 1, 1)
    )
    return centroids[norms > 0], cosines.max(axis=1)


def _cosines(vectors: Vectors, centroids: np.ndarray) -> np.ndarray:
    terms = vectors.terms.values
    weights = vectors.weights.astype(np.float32)
    cosines = np.zeros((len(vectors), centroids.shape[1]))
    for row, (start, end) in enumerate(pairwise(vectors.terms.offsets)):
        cosines[row] = weights[start:end] @ centroids.take(terms[start:end], axis=0)
    return cosines


def _normalized_code_points(texts: pa.Array) -> Ragged:
    """Return the code points of lowercased letters and marks, with one space around each word."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    translation_table = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    translation_table[code_points] = _SPACE
    for code_point in np.flatnonzero(translation_table):
        if unicodedata.category(chr(code_point))[0] in "LM":
            translation_table[code_point] = code_point
    normalized = Ragged.of_sizes(
        translation_table.take(code_points), np.fromiter(map(len, padded), np.int64)
    )
    keep_mask = normalized.values != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[normalized.offsets[:-1]] = True
    return normalized.where(keep_mask)
