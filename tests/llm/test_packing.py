"""Test sequence packing against a greedy reference, and the round trip back to documents."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support import records
from touchledger.llm import queries
from touchledger.llm.packing import (
    PackingSettings,
    assemble_sequences,
    balance_sequences,
    pack_documents,
)
from touchledger.llm.tokenizing import resolve_tokenizer_path
from touchledger.sources.sinks import stage

LENGTHS = st.lists(st.integers(1, 32), max_size=60)


@given(LENGTHS)
def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity(lengths):
    settings = PackingSettings(capacity=32, quadratic_cost=0.25, cut_to_fit=False)
    sequences = [[] for _ in range(-(-sum(lengths) // 32))]
    expected = []
    for chunk in sorted(range(len(lengths)), key=lambda chunk: -lengths[chunk]):
        if all(sum(sequence) + lengths[chunk] > 32 for sequence in sequences):
            sequences.append([])
        candidates = [
            i
            for i, sequence in enumerate(sequences)
            if sum(sequence) + lengths[chunk] <= 32
        ]
        best = min(candidates, key=lambda i: sum(map(settings.cost, sequences[i])))
        expected.append((chunk, 0, lengths[chunk], best, sum(sequences[best])))
        sequences[best].append(lengths[chunk])
    assert list(balance_sequences(lengths, settings)) == expected


@given(LENGTHS)
def test_cut_to_fit_minimises_sequence_count(lengths):
    source_positions, target_positions = [], []
    for chunk, start, length, sequence, offset in balance_sequences(
        lengths, PackingSettings(capacity=32)
    ):
        source_positions += [(chunk, start + pos) for pos in range(length)]
        target_positions += [32 * sequence + offset + pos for pos in range(length)]
        assert 0 < length <= 32 - offset
    assert sorted(source_positions) == [
        (i, pos) for i, size in enumerate(lengths) for pos in range(size)
    ]
    assert (
        len(set(target_positions)) == len(target_positions)
        and max(target_positions, default=0) < sum(lengths) + 32
    )


def test_balances_costs_better_than_length_sorted_packing():
    settings = PackingSettings(quadratic_cost=1 / 256)
    lengths = sorted(
        random.Random(1).choices([20, 50, 100, 300, 900], [9, 6, 4, 2, 1], k=3000)
    )
    _, _, length, sequence, _ = np.array([*balance_sequences(lengths, settings)]).T
    balanced_costs = np.bincount(sequence, settings.cost(length))
    baseline_costs = np.bincount(
        np.cumsum(lengths) // 2048, settings.cost(np.array(lengths))
    )
    assert balanced_costs.std() < baseline_costs.std() / 2


def test_round_trip_across_multiple_groups_with_edge_case_rows(spark):
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    rows = [*((i, random_text(i, i * 3)) for i in range(80)), *edge_case_rows()]
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (str(doc_id), len(ids), pos, token) for pos, token in enumerate(ids)
        ]

    settings = PackingSettings(capacity=256, group_bytes=100_000)
    chunks_df = stage(
        pack_documents(documents(spark, rows), tokenizer_path, settings), "pieces"
    )
    sequences = {
        row["sequence_id"]: row
        for row in records(assemble_sequences(chunks_df, 256, pad_id=7))
    }
    actual = []
    for chunk in records(chunks_df):
        sequence = sequences[chunk["sequence_id"]]
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert len(ids) == 256 and set(ids[sum(sequence["lengths"]) :]) <= {7}
        chunk_tokens = enumerate(
            ids[chunk["offset"] :][: chunk["length"]], chunk["start"]
        )
        actual += [
            (str(chunk["doc_id"]), chunk["doc_tokens"], pos, token)
            for pos, token in chunk_tokens
        ]
    assert sorted(actual) == sorted(expected)
    assert len(sequences) <= len(expected) / 256 + 5


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(queries.PACKING_TOKENIZER)
        ).count()
        == 0
    )


def test_packs_sample_corpus_contiguously_with_minimal_padding(spark, sample_data):
    sequences = defaultdict(list)
    for chunk in records(
        queries.packed_pieces(spark, str(sample_data / "sf0.01")), "offset"
    ):
        sequences[chunk["sequence_id"]].append(chunk)
    padding = 0
    for chunks in sequences.values():
        *offsets, size = accumulate((chunk["length"] for chunk in chunks), initial=0)
        assert [chunk["offset"] for chunk in chunks] == offsets and size <= 2048
        padding += 2048 - size
    assert padding < 2048
