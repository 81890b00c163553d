"""Test the positional index and the contamination rule against a brute-force search."""

import random

import pytest

from tests.llm.corpus import (
    run_reference_sql,
    documents,
    sort_rows,
    edge_case_rows,
    split_words,
    random_text,
    table,
    collect_sorted_tuples,
)
from tests.support import assert_same_table
from touchledger.llm import queries
from touchledger.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    index_corpus,
)
from touchledger.llm.phrase_index import (
    build_index,
    find_phrases,
    extract_phrases,
    write_index,
)

BENCHMARK_SCHEMA = "item_id long, text string"
REPORT_COLUMNS = ("doc.doc_id", "n_words", "n_hit", "items", "contaminated")


def find_occurrences(words, phrase, slop=0):
    for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
        n_matched = 0
        for pos, word in enumerate(words[start : start + len(phrase) + slop], start):
            n_matched += word == phrase[n_matched]
            if n_matched == len(phrase):
                yield start, pos + 1
                break


def expected_overlap(doc_id, text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        for offset in range(max(len(item_words) - 12, min(len(item_words), 1))):
            for start, end in find_occurrences(words, item_words[offset : offset + 13]):
                hit_positions.update(range(start, end))
                matched_ids.add(item_id)
    sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        doc_id,
        len(words),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_finds_phrases_across_segments_and_blocks_with_small_vocabulary(
    spark, tmp_path, slop
):
    rng = random.Random(slop)
    texts = [" ".join(rng.choices("aaaabbcd", k=rng.randint(0, 40))) for _ in range(60)]
    query_phrases = {
        " ".join(rng.choices("aabcde", k=rng.randint(1, 5))) for _ in range(60)
    }
    segments = build_index(documents(spark, enumerate(texts)), 200)
    index = write_index(segments, str(tmp_path / "index"))
    items = list(enumerate(sorted(query_phrases)))
    phrases = extract_phrases(table(spark, BENCHMARK_SCHEMA, items), 5)
    matches_df = find_phrases(index, phrases, slop, phrases_per_block=25).join(
        phrases, "phrase"
    )
    assert collect_sorted_tuples(
        matches_df, "doc.doc_id", "item_id", "start", "end"
    ) == sort_rows(
        (doc_id, str(item_id), *span)
        for doc_id, text in enumerate(texts)
        for item_id, phrase in items
        for span in find_occurrences(text.split(), phrase.split(), slop)
    )


def test_contamination_rule_on_injected_overlaps_and_edge_cases(spark):
    passage = random_text(1, 30)
    ngram = random_text(2, 13)
    halves = ngram.split()[:6], ngram.split()[6:]
    items = [
        *[(9, passage), (10, passage), (2, ngram), (2, ngram), (3, "Short, item!")],
        *[
            (4, None),
            (5, "..."),
            (None, random_text(901, 20)),
            (6, random_text(904, 15)),
            (7, random_text(907, 14)),
        ],
    ]
    rows = [
        (1, f"{random_text(3, 20)}. {passage.upper().replace(' ', ', ')}"),
        (2, f"{ngram} {random_text(4, 247)}"),
        (3, f"{ngram} {random_text(4, 248)}"),
        (4, " ".join(ngram.split()[:12])),
        (5, " ".join(halves[0])),
        (6, " ".join(halves[1])),
        (7, "a short item and a short\nitem"),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows)
    benchmark = table(spark, BENCHMARK_SCHEMA, items)
    expected = [expected_overlap(*row, items) for row in rows]
    assert [row[-1] for row in expected[:7]] == [
        True,
        True,
        False,
        False,
        False,
        False,
        True,
    ]
    assert collect_sorted_tuples(
        benchmark_overlap(index_corpus(docs), benchmark), *REPORT_COLUMNS
    ) == sort_rows(expected)

    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    expected_clean = [row for row, report in zip(rows, expected) if not report[-1]]
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(
        expected_clean
    )


def test_handles_empty_input(spark):
    index = index_corpus(documents(spark, [(1, None)]))
    report = benchmark_overlap(index, table(spark, BENCHMARK_SCHEMA, []))
    assert collect_sorted_tuples(report, *REPORT_COLUMNS) == [(1, 0, 0, [], False)]
    assert (
        drop_contaminated(
            documents(spark, []), table(spark, BENCHMARK_SCHEMA, [(1, "a b")])
        ).count()
        == 0
    )


def test_report_matches_reference_sql(spark, sample_data):
    actual = queries.benchmark_contamination(
        spark, str(sample_data / "sf0.01")
    ).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_same_table(
        actual, run_reference_sql("benchmark_contamination", sample_data / "sf0.01")
    )
