"""Score texts for toxicity with a weighted k-nearest-neighbour classifier.

A few words can make a long text toxic, but similarity over all words would mostly reflect topic.
The vocabulary is therefore limited to terms (words and stems) associated with the toxic label.
An extra any-word term encodes length, so one match in a long text differs from many in a short one.
TF-IDF cosine similarity and neighbour search are exact over this vocabulary. Votes are weighted by
squared cosine and calibrated to probabilities by Platt scaling, fitted on leave-one-out votes.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.block_max import BlockMaxIndex
from touchledger.llm.documents import broadcast_if_small, sample_per_label
from touchledger.llm.ragged import Ragged, run_length_encode
from touchledger.llm.tasks import Columns, map_text_batches, share
from touchledger.llm.tfidf import (
    FREQUENCY_COLUMNS,
    VECTOR_COLUMNS,
    Vectors,
    compute_idf,
)
from touchledger.llm.words import Words, hash_shingles
from touchledger.sources.sinks import stage

_EVIDENCE_TYPE = "array<struct<doc_id: long, toxic: int, cosine: double>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters and size limits for the broadcast model.

    Training uses at most `examples_per_label` texts per label, downsampled further if the index
    would exceed `max_postings`. The vocabulary holds at most `max_terms` words and stems (word
    prefixes of `stem_bytes` bytes). Each term must be significantly more frequent in toxic examples
    than in the others, by a factor of at least `min_lift`. `neighbours` is the number of examples
    that vote on a text. `any_word_weight` replaces the IDF of the any-word term.
    """

    examples_per_label: int = 30_000
    max_postings: int = 2_000_000
    max_terms: int = 20_000
    stem_bytes: Sequence[int] = (4, 5, 6, 7)
    min_lift: float = 10.0
    neighbours: int = 15
    any_word_weight: float = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """The indexed examples with their IDs and labels, and the Platt scaling parameters."""

    settings: ToxicitySettings
    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    slope: float = 0.0
    intercept: float = -math.inf

    def votes(self, neighbours: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the weighted toxic vote share. One non-toxic pseudo-vote damps weak matches."""
        weights = cosines**2
        neighbour_labels = np.append(self.labels, 0)[neighbours]
        return (weights * neighbour_labels).sum(axis=1) / (weights.sum(axis=1) + 1)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on `docs`, using `labels` with columns `doc_id` and `toxic` (0 or 1).

    Document frequencies are computed over all of `docs`. Null or unmatched labels are ignored, and
    examples are deduplicated. If there are no toxic examples, every score is 0.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("label")
    )
    valid_labels = valid_labels.where("doc_id is not null and label in (0, 1)")
    examples = _examples(docs, valid_labels, settings)
    vocabulary = _select_terms_by_g_test(examples, settings)

    def count_batch(batch: pa.RecordBatch) -> Vectors:
        return _count_terms(batch["text"], vocabulary, settings.stem_bytes)

    def vectorise(batch: pa.RecordBatch) -> Columns:
        vectors = count_batch(batch).weighted(idf)
        return {"doc_id": batch["doc_id"], "label": batch["label"], **vectors.columns()}

    texts = docs.select("text")
    frequencies = map_text_batches(
        texts, lambda batch: count_batch(batch).frequencies(), FREQUENCY_COLUMNS
    )
    idf = compute_idf(frequencies, len(vocabulary) + 1)
    idf[-1] = settings.any_word_weight
    vectors = map_text_batches(
        examples, vectorise, f"doc_id long, label int, {VECTOR_COLUMNS}"
    )
    vectors = _downsample_to_max_postings(
        stage(vectors, "example-vectors"), settings.max_postings
    )

    table = vectors.toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    index = BlockMaxIndex(Vectors.from_columns(table))
    example_ids = table["doc_id"].to_numpy()
    example_labels = table["label"].to_numpy()
    model = ToxicityModel(settings, vocabulary, idf, index, example_ids, example_labels)
    return (
        _calibrate_model(model, vectors, valid_labels)
        if example_labels.any()
        else model
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, the toxicity probability `score` and its `evidence` for each row of `docs`.

    `evidence` lists the voting examples by descending similarity, with ties broken by ID. The score
    depends only on the text. A text with no vocabulary terms, such as a null or empty one, has no
    evidence and gets the minimum score, which is the toxicity rate among such examples.
    """
    broadcast_model = share(docs.sparkSession, model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        model = broadcast_model.value
        settings = model.settings
        counts = _count_terms(batch["text"], model.vocabulary, settings.stem_bytes)
        nearest, cosines = model.index.nearest(
            counts.weighted(model.idf), settings.neighbours
        )
        is_valid = nearest >= 0
        evidence = pa.StructArray.from_arrays(
            [
                model.example_ids[nearest[is_valid]],
                model.labels[nearest[is_valid]],
                cosines[is_valid],
            ],
            ["doc_id", "toxic", "cosine"],
        )
        return {
            "doc_id": batch["doc_id"],
            "score": _sigmoid(
                model.slope * model.votes(nearest, cosines) + model.intercept
            ),
            "evidence": Ragged.of_sizes(evidence, is_valid.sum(axis=1)).to_lists(),
        }

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_text_batches(
        texts, score_batch, f"doc_id long, score double, evidence {_EVIDENCE_TYPE}"
    )


def _hash_terms(words: Words, stem_bytes: Sequence[int]) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and hash of every word and stem."""
    hash_groups = [words.hashes(), *map(words.stem_hashes, stem_bytes)]
    rows, hashes = zip(*((group.owners, group.values) for group in hash_groups))
    return np.concatenate(rows), pa.array(np.concatenate(hashes))


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array, stem_bytes: Sequence[int]
) -> Vectors:
    """Count vocabulary terms per text, appending the any-word term only to texts with a match."""
    words = Words.of(texts)
    row, hashes = _hash_terms(words, stem_bytes)
    term = pc.index_in(hashes, vocabulary).fill_null(-1).to_numpy()
    row = row[term >= 0]
    term = term[term >= 0]
    any_word_id = len(vocabulary)
    cells, counts = run_length_encode(
        np.sort(np.append(row << 32 | term, row << 32 | any_word_id))
    )
    row, term = np.divmod(cells, 2**32)
    counts = np.where(term == any_word_id, words.starts.sizes[row], counts)
    return Vectors(
        Ragged.of_sizes(term, np.bincount(row, minlength=len(texts))), counts
    )


def _examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample labelled texts and deduplicate them by MinHash, which near-duplicates usually share.

    Otherwise every rare word in a heavily duplicated toxic text would appear to predict toxicity.
    """
    sample = stage(
        sample_per_label(labels, F.col("doc_id"), settings.examples_per_label), "sample"
    )
    labelled = docs.select("doc_id", "text").join(broadcast_if_small(sample), "doc_id")

    def add_minhash(batch: pa.RecordBatch) -> Columns:
        shingles = hash_shingles(Words.of(batch["text"]).hashes(), 5)
        minhash = np.full(len(shingles), 2**63 - 1)
        np.minimum.at(minhash, shingles.owners, shingles.values)
        return {**dict(zip(batch.schema.names, batch.columns)), "least": minhash}

    hashed = map_text_batches(
        labelled, add_minhash, "doc_id long, label int, text string, least long"
    )
    deduplicated = hashed.groupBy("label", "least").agg(
        F.min(F.struct("doc_id", "text")).alias("first")
    )
    return stage(deduplicated.select("label", "first.*"), "examples")


def _select_terms_by_g_test(
    examples: DataFrame, settings: ToxicitySettings
) -> pa.Array:
    """Select the top toxic terms by G-test, with a threshold that grows with the sample size."""

    def count_by_label(batch: pa.RecordBatch) -> Columns:
        row, hashes = _hash_terms(Words.of(batch["text"]), settings.stem_bytes)
        encoded = hashes.dictionary_encode()
        row, term = np.divmod(
            run_length_encode(np.sort(row << 32 | encoded.indices.to_numpy()))[0], 2**32
        )
        toxic = np.bincount(term, batch["label"].to_numpy()[row])
        return {
            "term": encoded.dictionary,
            "toxic": toxic,
            "clean": np.bincount(term) - toxic,
        }

    label_counts = dict(examples.groupBy("label").count().collect())
    total_toxic = label_counts.get(1, 0)
    total_clean = label_counts.get(0, 0)
    counts = map_text_batches(
        examples, count_by_label, "term long, toxic long, clean long"
    ).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic, clean = F.col("toxic"), F.col("clean")
    g_statistic = 2 * (
        _log_likelihood(toxic, clean)
        + _log_likelihood(total_toxic - toxic, total_clean - clean)
        - _log_likelihood(F.lit(total_toxic), F.lit(total_clean))
    )
    candidates = counts.where(
        toxic * total_clean >= settings.min_lift * clean * total_toxic
    )
    candidates = candidates.where(
        g_statistic >= 2 * math.log(max(total_toxic + total_clean, 2))
    )
    top_terms = candidates.orderBy(g_statistic.desc(), "term").limit(settings.max_terms)
    return top_terms.toArrow()["term"].combine_chunks()


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Return the Bernoulli log-likelihood of the label counts at their observed proportion."""
    toxic_part, clean_part, total_part = (
        count * F.log(F.greatest(count, F.lit(1)))
        for count in (toxic, clean, toxic + clean)
    )
    return toxic_part + clean_part - total_part


def _downsample_to_max_postings(vectors: DataFrame, max_postings: int) -> DataFrame:
    """Halve the hash-based sampling rate until the examples have at most `max_postings` postings."""
    sampled, modulus = vectors, 1
    while (sampled.agg(F.sum(F.size("terms"))).first()[0] or 0) > max_postings:
        modulus *= 2
        sampled = vectors.where(
            F.pmod(F.xxhash64("label", "doc_id"), F.lit(modulus)) == 0
        )
    return sampled


def _calibrate_model(
    model: ToxicityModel, examples: DataFrame, labels: DataFrame
) -> ToxicityModel:
    broadcast_model = share(examples.sparkSession, model)

    def vote_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.value
        k = model.settings.neighbours
        for batch in batches:
            nearest, cosines = model.index.nearest(Vectors.from_columns(batch), k + 1)
            is_other = model.example_ids[nearest] != batch["doc_id"].to_numpy()[:, None]
            vote_mask = is_other & (is_other.cumsum(axis=1) <= k)
            votes = model.votes(nearest, cosines * vote_mask)
            yield pa.record_batch({"label": batch["label"], "vote": votes})

    vote_table = examples.mapInArrow(
        vote_leave_one_out, "label int, vote double"
    ).toArrow()
    vote_table = vote_table.sort_by([("label", "ascending"), ("vote", "ascending")])
    votes = vote_table["vote"].to_numpy()
    example_labels = vote_table["label"].to_numpy()
    slope, intercept = fit_sigmoid(
        votes, example_labels, labels.agg(F.avg("label")).first()[0]
    )
    return replace(model, slope=slope, intercept=intercept)


def fit_sigmoid(
    votes: np.ndarray, labels: np.ndarray, toxic_rate: float
) -> tuple[float, float]:
    """Fit Platt scaling from votes to probabilities. Return the non-negative slope and intercept.

    Labels are reweighted to `toxic_rate`, the base rate before sampling. Each iteration minimises
    a quadratic upper bound on the loss (Jaakkola and Jordan), so the fit cannot overshoot.
    """
    counts = np.bincount(labels, minlength=2)
    weights = np.array([1 - toxic_rate, toxic_rate])[labels] / counts[labels]
    targets = np.array([1 / (counts[0] + 2), (counts[1] + 1) / (counts[1] + 2)])[labels]
    bins, bin_ids = np.unique(votes.round(3), return_inverse=True)
    bin_weights = np.bincount(bin_ids, weights)
    bin_targets = np.bincount(bin_ids, weights * (targets - 0.5))
    design = np.column_stack([bins, np.ones(len(bins))])
    coefs = np.zeros(2)
    delta = 1.0
    while delta > 1e-6:
        logits = np.maximum(np.abs(design @ coefs), 1e-9)
        curvature = bin_weights * np.tanh(logits / 2) / (2 * logits)
        new_coefs = np.linalg.lstsq(
            design.T * curvature @ design, design.T @ bin_targets
        )[0]
        coefs, delta = new_coefs, np.abs(new_coefs - coefs).max()
    if coefs[0] < 0:
        return fit_sigmoid(np.zeros(len(votes)), labels, toxic_rate)
    return float(coefs[0]), float(coefs[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
