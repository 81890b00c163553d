"""Test the deletion-neighbourhood join against brute-force pairwise edit distance."""

import os
import random

import pytest

from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_sorted_tuples,
)
from touchledger.llm import documents as document_helpers
from touchledger.llm.line_dedup import dedup_lines, drop_repeated_lines


def within(left, right, max_edits):
    prefix_length = len(os.path.commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    suffix_pairs = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    return (
        left == right
        or max_edits > 0
        and any(within(*pair, max_edits - 1) for pair in suffix_pairs)
    )


def brute_force_dedup(texts, max_edits):
    seen = []
    for doc_id, text in enumerate(texts):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if not (
                line.strip()
                and any(within(line, earlier, max_edits) for earlier in seen)
            ):
                retained_lines.append(line)
            seen += [line] if line.strip() else []
        n_non_blank = sum(bool(line.strip()) for line in lines)
        yield doc_id, "\n".join(retained_lines), n_non_blank, len(lines) - len(
            retained_lines
        )


def introduce_typo(line, rng):
    """Corrupt the line by inserting, deleting or replacing at most one character."""
    pos = rng.choice(
        [0, len(line) // 2, len(line) - 1, len(line), rng.randint(0, len(line))]
    )
    return (
        line[:pos] + rng.choice(["", "a", "é", "𝒳"]) + line[pos + rng.randint(0, 1) :]
    )


@pytest.mark.parametrize(
    "max_edits, lengths, broadcast_rows",
    [
        (0, range(1, 12), 2**18),
        (1, [*range(1, 40), 255, 256, 257, 272, 700, 4097], 2**18),
        (1, [*range(1, 20), 300], 0),
        (2, range(1, 16), 2**18),
    ],
)
def test_matches_brute_force(spark, monkeypatch, max_edits, lengths, broadcast_rows):
    monkeypatch.setattr(document_helpers, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(max_edits)
    lines = ["", " ", " "]
    for length in lengths:
        original = "".join(rng.choices("aab é", k=length))
        for n_edits in (0, 0, 1, 1, 1, 2, 2, 3):
            lines.append(original)
            for _ in range(n_edits):
                lines[-1] = introduce_typo(lines[-1], rng)
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)]
    deduplicated_df = dedup_lines(documents(spark, enumerate(texts)), max_edits)
    expected = sort_rows(brute_force_dedup(texts, max_edits))
    assert (
        collect_sorted_tuples(deduplicated_df, "doc_id", "text", "n_lines", "n_removed")
        == expected
    )


def test_handles_edge_cases_long_line_and_high_frequency_line(spark):
    rows = edge_case_rows()
    footer = "All rights reserved"
    long_line = rows[-1][1]
    pages = [(doc_id, f"{random_text(doc_id, 6)}\n{footer}") for doc_id in range(200)]
    one_edit, two_edits = (
        f"{long_line[:99_999]}#{long_line[100_000:]}",
        f"#{long_line}#",
    )
    variants = [(2**62 + 1, one_edit), (2**62 + 2, two_edits), (-5, rows[0][1])]
    docs = documents(spark, [*rows, *pages, *variants])
    deduplicated_df = drop_repeated_lines(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        *rows,
        pages[0],
        *((doc_id, random_text(doc_id, 6)) for doc_id in range(1, 200)),
        (2**62 + 2, two_edits),
    ]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        expected
    )


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
