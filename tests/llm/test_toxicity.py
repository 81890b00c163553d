"""Test block-max search against dense dot products and the toxicity classifier on held-out data."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    table,
    collect_sorted_tuples,
)
from tests.support import records
from touchledger.llm import queries
from touchledger.llm.block_max import BlockMaxIndex
from touchledger.llm.documents import read_corpus_table
from touchledger.llm.ragged import Ragged
from touchledger.llm.tfidf import Vectors
from touchledger.llm.toxicity import (
    ToxicitySettings,
    fit_sigmoid,
    fit_toxicity,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic words that stand in for real insults.
TOXIC_WORDS = ["zyxwag", "qwyjor", "vexzub", "jyqqox"]


def make_sparse_and_dense_vectors(seed, num_rows):
    rng = np.random.default_rng(seed)
    counts = rng.integers(1, 3, (num_rows, 40)) * (
        rng.random((num_rows, 40)) < 0.6 / np.arange(1, 41)
    )
    row_ids, term_ids = np.nonzero(counts)
    terms = Ragged.of_sizes(term_ids, np.bincount(row_ids, minlength=num_rows))
    vectors = Vectors(terms, counts[row_ids, term_ids]).weighted(np.linspace(1, 3, 40))
    dense = np.zeros(counts.shape)
    dense[row_ids, term_ids] = vectors.weights
    return vectors, dense


@pytest.mark.parametrize(
    "examples, block_size", [(0, 4), (3, 4), (700, 1), (700, 16), (700, 1024)]
)
def test_block_max_search_matches_brute_force_including_ties(examples, block_size):
    (index_vectors, index_dense), (query_vectors, query_dense) = (
        make_sparse_and_dense_vectors(1, examples),
        make_sparse_and_dense_vectors(2, 200),
    )
    neighbors, similarities = BlockMaxIndex(index_vectors, block_size).nearest(
        query_vectors, 5
    )
    for row, exact_scores in enumerate(query_dense @ index_dense.T):
        top_k = [
            i
            for i in np.argsort(-exact_scores.round(9), kind="stable")[:5]
            if exact_scores[i] > 0
        ]
        assert list(neighbors[row]) == top_k + [-1] * (5 - len(top_k))
        assert np.allclose(similarities[row, : len(top_k)], exact_scores[top_k])


def test_calibration_recovers_true_sigmoid_parameters():
    rng = np.random.default_rng(1)
    votes = rng.random(50_000)
    labels = (rng.random(len(votes)) < 1 / (1 + np.exp(3 - 6 * votes))).astype(int)
    assert fit_sigmoid(votes, labels, labels.mean()) == pytest.approx((6, -3), abs=0.15)
    sample_mask = (labels == 1) | (rng.random(len(votes)) < 0.3)
    fitted_params = fit_sigmoid(votes[sample_mask], labels[sample_mask], labels.mean())
    assert fitted_params == pytest.approx((6, -3), abs=0.2)
    assert fit_sigmoid(1 - votes, labels, labels.mean())[0] == 0


@pytest.fixture(scope="module")
def taught(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    rows = [
        (
            doc_id,
            " ".join([random_text(doc_id, 60), *rng.sample(TOXIC_WORDS, 2 * toxic)]),
        )
        for doc_id, toxic in labels
    ]
    unusable_labels = [(None, 1), (904, None), (777, 1), (900, 0), (0, 1)]
    return documents(spark, [*rows, *edge_case_rows()]), table(
        spark, LABELS_SCHEMA, [*labels, *unusable_labels]
    )


def test_detects_toxicity_at_end_of_long_text_and_scores_edge_cases_low(spark, taught):
    toxic_row = (1000, f"{random_text(1000, 80_000)} ZYXWAGS, vexzub!")
    scores_df = score_toxicity(
        documents(spark, [toxic_row, *edge_case_rows()]), fit_toxicity(*taught)
    )
    *other_rows, most_toxic = records(scores_df, "score")
    assert most_toxic["doc_id"] == 1000 and most_toxic["score"] > 0.9
    assert len(most_toxic["evidence"]) == 15 and all(
        neighbor["toxic"] for neighbor in most_toxic["evidence"]
    )
    assert len(other_rows) == len(edge_case_rows()) and all(
        0 < row["score"] < 0.1 for row in other_rows
    )


def test_model_respects_size_limits(taught):
    settings = ToxicitySettings(examples_per_label=50, max_terms=3, max_postings=30)
    model = fit_toxicity(*taught, settings)
    assert len(model.vocabulary) == 3 and 0 < len(model.labels) <= 60


def test_handles_empty_labels_and_documents(spark):
    docs_df = documents(spark, [(1, "text"), (2, None)])
    empty_df = documents(spark, [])
    model = fit_toxicity(empty_df, table(spark, LABELS_SCHEMA, []))
    assert collect_sorted_tuples(score_toxicity(docs_df, model), "*") == [
        (1, 0.0, []),
        (2, 0.0, []),
    ]
    assert score_toxicity(empty_df, model).count() == 0


def test_held_out_accuracy_and_calibration(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labeled_df = scores_df.join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    toxic, predicted, score = np.array(
        collect_sorted_tuples(labeled_df, "toxic", "predicted", "score")
    ).T
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.01
    assert abs(score.mean() - toxic.mean()) < 0.02
