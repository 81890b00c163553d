"""Test jump consistent hashing against a reference, and shard and slot assignment invariants."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, sort_rows, edge_case_rows, collect_sorted_tuples
from touchledger.llm import queries
from touchledger.llm.sharding import assign_shards, jump_hash, find_reassigned_rows


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments):
    shard_sizes = Counter(shard for shard, _ in assignments)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted(assignments) == expected


@pytest.mark.parametrize("shards", [1, 2, 40, 100_000])
def test_jump_hash_matches_reference_implementation(shards):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, 500)
    assert list(jump_hash(keys, shards)) == [
        reference_jump_hash(int(key) % 2**64, shards) for key in keys
    ]


def test_resharding_moves_rows_evenly_and_only_to_new_shards(spark):
    reassigned_counts_df = (
        find_reassigned_rows(spark.range(50_000), 40, 50, key="id")
        .groupBy("new_shard")
        .count()
    )
    shard_sizes = dict(collect_sorted_tuples(reassigned_counts_df, "*"))
    assert sorted(shard_sizes) == list(range(40, 50))
    assert all(880 < size < 1120 for size in shard_sizes.values())


def test_slots_are_contiguous_and_deterministic_with_edge_cases_and_hot_key(spark):
    rows = [
        *((i if i % 3 else None, f"text {i}") for i in range(600)),
        *edge_case_rows(),
    ]
    extra_columns = {"slot": F.lit("x"), "tags": F.create_map("key", "key")}
    docs_df = documents(spark, rows).withColumns(extra_columns)
    sharded_df = assign_shards(docs_df, 7)
    assert sharded_df.columns == [
        *(name for name in docs_df.columns if name != "slot"),
        "shard",
        "slot",
    ]
    actual = collect_sorted_tuples(sharded_df, "doc_id", "text", "shard", "slot")
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    assert len({(row[0], row[2]) for row in actual}) == len({row[0] for row in rows})
    assert_contiguous_slots([row[2:] for row in actual])
    rerun_df = assign_shards(docs_df.repartition(3), 7, stretch_bits=2)
    assert collect_sorted_tuples(rerun_df, "doc_id", "text", "shard", "slot") == actual


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).count() == 0


def test_document_shards_on_sample_corpus(spark, sample_data):
    shards_df = queries.document_shards(spark, str(sample_data / "sf0.01"))
    rows = collect_sorted_tuples(
        shards_df, "doc_id", "size", "text_crc32", "shard", "slot", "grown_shard"
    )
    source_rows = pq.read_table(
        sample_data / "sf0.01" / "documents.parquet"
    ).to_pylist()
    encoded_docs = [(row["doc_id"], row["text"].encode()) for row in source_rows]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded_docs
    ]
    assert [row[:3] for row in rows] == sort_rows(expected)
    assert_contiguous_slots([row[3:5] for row in rows])
    assert {row[3] for row in rows} == set(range(40))
    assert {new_shard for *_, shard, _, new_shard in rows if new_shard != shard} == {40}
