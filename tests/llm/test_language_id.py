"""Test n-gram counts against a reference count, and the language classifier on unseen rows."""

import random
import re
from collections import Counter

import pyarrow as pa

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from touchledger.llm import queries
from touchledger.llm.documents import read_corpus_table
from touchledger.llm.language_id import count_ngrams, fit_languages, identify_languages

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def synthetic_language_text(alphabet, seed, n_words=60):
    """Generate text in a synthetic language that uses only the given alphabet."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(n_words)
    )


def test_ngram_counts_are_independent_of_other_texts_in_batch():
    texts = ["Abab,  ÄB 12 ab!", "", "世界 世界", "7"]
    batch_counts = count_ngrams(pa.array(texts)).columns()
    for i, text in enumerate(texts):
        normalised = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        ngrams = Counter(
            normalised[j : j + n]
            for n in (1, 2, 3)
            for j in range(len(normalised) - n + 1)
        )
        assert sorted(batch_counts["weights"][i].as_py()) == sorted(ngrams.values())
        assert (
            batch_counts["terms"][i]
            == count_ngrams(pa.array([text])).columns()["terms"][0]
        )


def test_handles_multi_script_language_unknown_language_and_edge_cases(spark):
    scripts = [("abcde", "two scripts"), ("абвгд", "two scripts"), ("defgh", "other")]
    train_rows = [
        (i, synthetic_language_text(scripts[i % 3][0], i), scripts[i % 3][1])
        for i in range(300)
    ]
    dirty_rows = [
        (None, None, "ghost"),
        (1, "123", "ghost"),
        (2, synthetic_language_text("xyz", 2), None),
        train_rows[0],
    ]
    model = fit_languages(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, train_rows + dirty_rows))
    )
    assert set(model.languages) == {"two scripts", "other"}

    test_rows = [
        *(
            (i, synthetic_language_text(alphabet, 1000 + i, 200))
            for i, (alphabet, _) in enumerate(scripts)
        ),
        (
            3,
            f"{synthetic_language_text('abcde', 1, 100)} {synthetic_language_text('defgh', 2, 200_000)}",
        ),
        (4, synthetic_language_text("wxyzh", 5)),
    ]
    predictions_df = identify_languages(
        documents(spark, test_rows + edge_case_rows()), model
    )
    rows = collect_sorted_tuples(
        predictions_df, "doc_id", "nearest", "language", "cosine"
    )
    labels_by_id = {
        doc_id: (nearest, language) for doc_id, nearest, language, _ in rows
    }
    assert len(rows) == len(test_rows + edge_case_rows()) and all(
        0 <= row[3] <= 1 for row in rows
    )
    assert [labels_by_id[i][1] for i in range(3)] == [
        language for _, language in scripts
    ]
    assert labels_by_id[3][0] == "other" and labels_by_id[4] == ("other", "und")
    assert {labels_by_id[doc_id] for doc_id in (900, 901, 902, 903)} == {("und", "und")}


def test_breaks_ties_by_language_name(spark):
    model = fit_languages(
        table(spark, LABELLED_SCHEMA, [(1, "same text", "b"), (2, "same text", "a")])
    )
    predictions_df = identify_languages(documents(spark, [(3, "Same text")]), model)
    assert collect_sorted_tuples(predictions_df, "nearest", "cosine") == [("a", 1.0)]


def test_handles_empty_training_set(spark):
    model = fit_languages(table(spark, LABELLED_SCHEMA, []))
    predictions_df = identify_languages(documents(spark, [(1, "words")]), model)
    assert collect_sorted_tuples(predictions_df, "*") == [(1, "und", 0.0, "und")]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_held_out_accuracy(spark, sample_data):
    sf_dir = str(sample_data / "sf0.01")
    predictions_df = queries.document_languages(spark, sf_dir).where("held_out")
    predictions_df = predictions_df.join(
        read_corpus_table(spark, sf_dir, "documents"), "doc_id"
    )
    accuracy, rejection_rate = predictions_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.98 and rejection_rate < 0.03
