"""Test word and shingle hashing, tokenisation, sampling and connected components."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from tests.llm.corpus import split_words, table, collect_sorted_tuples
from touchledger.llm import documents, tokenizing
from touchledger.llm.components import connected_components
from touchledger.llm.tokenizing import Encoder, resolve_tokenizer_path
from touchledger.llm.words import Words, hash_shingles

FRAGMENTS = [
    *"aAzZ09 .,'\n\t\r\x00  é́Σ世𝒳",
    "  ",
    "'s",
    "the",
    "abcdefgh",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)


def assert_hashes_match(hashes, values):
    assert [len(row) for row in hashes] == [len(row) for row in values]
    pairs = {pair for rows in zip(hashes, values) for pair in zip(*rows)}
    assert (
        len(pairs)
        == len({digest for digest, _ in pairs})
        == len({value for _, value in pairs})
    )


@given(TEXTS)
def test_word_and_shingle_hashes_are_consistent_and_collision_free(texts):
    words = [split_words(text) for text in texts]
    hashes = Words.of(pa.array(texts)).hashes()
    assert_hashes_match(hashes.to_lists().to_pylist(), words)
    shingles = [
        [tuple(row[i : i + 3]) for i in range(max(len(row) - 2, min(len(row), 1)))]
        for row in words
    ]
    assert_hashes_match(hash_shingles(hashes, 3).to_lists().to_pylist(), shingles)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("cache_bytes", [200, 2**20])
def test_per_word_encoding_matches_full_text_encoding(name, cache_bytes, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", cache_bytes)
    encoder = Encoder(resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(deadline=None)
    @given(TEXTS)
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected

    assert_encodings_match()


def test_falls_back_to_full_text_when_tokenizer_merges_across_words(tmp_path):
    vocabulary = {"a": 0, " ": 1, "a ": 2, "a a": 3}
    Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "a")])).save(
        str(tmp_path / "own.json")
    )
    assert list(
        Encoder(str(tmp_path / "own.json")).encode(pa.array(["a a"])).values
    ) == [3]


def test_special_tokens_are_encoded_as_plain_text_when_disabled():
    encoder = Encoder(resolve_tokenizer_path("byte_bpe_50k.json"), special_tokens=False)
    assert 50256 not in encoder.encode(pa.array(["one <|endoftext|> two"])).values


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn("label", F.col("id") < 3)
    samples = [
        collect_sorted_tuples(
            documents.sample_per_label(df.repartition(n_partitions), F.col("id"), 100),
            "label",
            "id",
        )
        for n_partitions in (1, 5)
    ]
    assert samples[0] == samples[1]
    assert [label for label, _ in samples[0]] == [False] * 100 + [True] * 3


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_connected_components_of_chain_star_and_cycle(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_ROWS", broadcast_rows)
    chain = random.Random(1).sample(range(60), 60)
    star = [(199, leaf) for leaf in range(100, 199)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        (201, 202),
        (202, 200),
        (200, 201),
        (300, 300),
    ]
    components_df = connected_components(table(spark, "node long, other long", edges))
    non_root_nodes = [*range(1, 60), *range(101, 200), 201, 202]
    assert dict(collect_sorted_tuples(components_df, "node", "root")) == {
        node: node // 100 * 100 for node in non_root_nodes
    }
    assert components_df.count() == len(non_root_nodes)
