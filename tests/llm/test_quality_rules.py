"""Test quality metrics against a Python reference and boilerplate removal on synthetic sites."""

import random
import re
from collections import Counter

from tests.llm.corpus import (
    run_reference_sql,
    sort_rows,
    edge_case_rows,
    random_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import assert_same_table
from touchledger.llm import queries
from touchledger.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    evaluate_quality,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "doc_id long, text string, source string", rows)
    )


def expected_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 5 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "a\n",
        "𝒳#\t",
        "<é>\r\n",
        "\n",
        " \n",
        " ",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=i))) for i in range(200)]
    rows += [*edge_case_rows(), (200, "again and again " * 30_000)]
    metrics_df = evaluate_quality(make_pages_df(spark, [(*row, None) for row in rows]))
    expected = [(doc_id, *expected_metrics(text or "")) for doc_id, text in rows]
    assert collect_sorted_tuples(
        metrics_df, "doc.doc_id", *METRIC_COLUMNS
    ) == sort_rows(expected)


def test_removes_boilerplate_per_host_and_drops_depleted_documents(spark):
    rules = QualityRules(max_line_documents=3, max_line_percent=10)
    footer = random_text(999, 48)

    def make_site_rows(source, first_id, count, n_words=20):
        doc_ids = range(first_id, first_id + count)
        return [
            (
                doc_id,
                f"{random_text(doc_id, n_words)}\n\n{footer.title()}, page {doc_id}!",
                source,
            )
            for doc_id in doc_ids
        ]

    def strip_footer(rows):
        return [
            (doc_id, text.rpartition("\n")[0], source) for doc_id, text, source in rows
        ]

    frequent_footer_rows = [
        *make_site_rows("a", 0, 4),
        *make_site_rows("a", 4, 1, n_words=13),
    ]
    null_host_rows = make_site_rows(None, 10, 4)
    depleted_rows = [
        *make_site_rows("a", 5, 1, n_words=12),
        (6, f"{footer} page 7", "a"),
    ]
    rare_footer_rows = make_site_rows("b", 20, 3)
    same_text_rows = [(doc_id, random_text(30, 20), "c") for doc_id in range(30, 60)]
    large_site_rows = [
        *make_site_rows("d", 100, 4),
        *((doc_id, random_text(doc_id, 20), "d") for doc_id in range(104, 140)),
    ]
    other_host_row = (*frequent_footer_rows[0][:2], "e")
    duplicate_row = frequent_footer_rows[1]
    edge_rows = [(*row, "f") for row in edge_case_rows()]
    unchanged_rows = [
        *rare_footer_rows,
        *same_text_rows,
        *large_site_rows,
        other_host_row,
    ]

    docs_df = make_pages_df(
        spark,
        [
            *frequent_footer_rows,
            duplicate_row,
            *null_host_rows,
            *depleted_rows,
            *unchanged_rows,
            *edge_rows,
        ],
    )
    filtered_df = apply_quality_rules(docs_df, rules)
    assert filtered_df.columns == docs_df.columns
    valid_edge_rows = [
        row for row in edge_rows if not expected_metrics(row[1] or "")[-1]
    ]
    expected = [
        *strip_footer([*frequent_footer_rows, duplicate_row, *null_host_rows]),
        *unchanged_rows,
        *valid_edge_rows,
    ]
    assert collect_sorted_tuples(filtered_df, "doc_id", "text", "source") == sort_rows(
        expected
    )


def test_handles_empty_input(spark):
    assert apply_quality_rules(make_pages_df(spark, [])).count() == 0


def test_quality_verdicts_match_reference_sql(spark, sample_data):
    actual = queries.quality_verdicts(spark, str(sample_data / "sf0.01")).toArrow()
    assert any(actual["n_boilerplate_lines"].to_pylist())
    assert_same_table(
        actual, run_reference_sql("quality_verdicts", sample_data / "sf0.01")
    )
