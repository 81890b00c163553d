"""Test the Chosen Path similarity join against brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    split_words,
    random_text,
    collect_sorted_tuples,
)
from touchledger.llm import chosen_path, jaccard_join
from touchledger.llm.chosen_path import estimate_split_depth, plan_search
from touchledger.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    similar_pairs,
    cluster_near_duplicates,
)


def brute_force_similar_pairs(texts):
    """Return the Jaccard similarity of each near-duplicate pair, keyed by its list indices."""
    words = [split_words(text) for text in texts]
    shingles = [
        {tuple(row[i : i + 5]) for i in range(max(len(row) - 4, 1)) if row}
        for row in words
    ]
    similarities = {}
    for left, right in combinations(range(len(texts)), 2):
        intersection = len(shingles[left] & shingles[right])
        union = len(shingles[left]) + len(shingles[right]) - intersection
        if (texts[left] or "") == (texts[right] or "") or (
            intersection and 5 * intersection >= 4 * union
        ):
            similarities[left, right] = intersection / union if union else 1.0
    return similarities


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def near_duplicate_corpus():
    """Build texts with borderline and exact duplicates, a transitive chain, and boilerplate."""
    cluster = [
        apply_random_edits(random_text(1, 120), seed, 1 + seed % 2)
        for seed in range(60)
    ]
    chain = [
        " ".join(random_text(2, 400).split()[start : start + 104])
        for start in range(0, 200, 10)
    ]
    unrelated = [
        f"{random_text(3, 40)} {random_text(100 + seed, 40)}" for seed in range(50)
    ]
    texts = [
        *cluster,
        *[cluster[0]] * 30,
        *chain,
        *unrelated,
        "Two words",
        "two, WORDS!",
        "two",
    ]
    return random.Random(4).sample(texts, len(texts))


@pytest.mark.parametrize("bucket_size", [512, 12])
def test_clusters_and_link_counts_match_brute_force(spark, bucket_size):
    texts = near_duplicate_corpus()
    pairs, roots = brute_force_similar_pairs(texts), list(range(len(texts)))
    for left, right in pairs:
        low, high = sorted((roots[left], roots[right]))
        roots = [low if root == high else root for root in roots]
    settings = JoinSettings(bucket_size=bucket_size, max_depth=3, recall=0.999999)
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)), settings)
    assert collect_sorted_tuples(
        clusters_df, "doc.doc_id", "head.doc_id", "n_links"
    ) == sort_rows(
        (doc_id, root, sum(doc_id in pair for pair in pairs))
        for doc_id, root in enumerate(roots)
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    cluster = [apply_random_edits(random_text(1, 200), seed, 1) for seed in range(600)]
    outliers = [
        apply_random_edits(random_text(1, 200), seed, 3) for seed in range(2000, 2003)
    ]
    original_tiling = jaccard_join.deal_into_tiles
    replication_factors = []

    def tiling_spy(members, blocks):
        tiles = original_tiling(members, blocks)
        replication_factors.append(tiles.count() / members.count())
        return tiles

    monkeypatch.setattr(jaccard_join, "deal_into_tiles", tiling_spy)
    texts = [*cluster, *outliers]
    settings = JoinSettings(bucket_size=16, max_depth=2, recall=0.999999)
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)), settings)
    link_counts = Counter(
        doc_id for pair in brute_force_similar_pairs(texts) for doc_id in pair
    )
    expected = sort_rows(
        (doc_id, 0, link_counts[doc_id]) for doc_id in range(len(texts))
    )
    assert (
        collect_sorted_tuples(clusters_df, "doc.doc_id", "head.doc_id", "n_links")
        == expected
    )
    assert max(replication_factors) < 2


def test_large_cluster_is_split_once_per_level_with_linear_row_growth(
    spark, monkeypatch, capsys
):
    original_split = chosen_path._split
    row_counts = []

    def split_spy(active, threshold):
        members = original_split(active, threshold)
        row_counts.append(members.count())
        return members

    monkeypatch.setattr(chosen_path, "_split", split_spy)
    for size in (20, 200):
        cluster_df = spark.range(size).selectExpr(
            "id doc", "1.0 weight", "sequence(1L, 64L) sketch"
        )
        chosen_path.assign_leaf_buckets(
            cluster_df, 0.8, runs=3, bucket_weight=4, max_depth=2
        ).explain()
    assert row_counts[2:] == [10 * count for count in row_counts[:2]]
    assert "Generate" not in capsys.readouterr().out


def test_returns_each_pair_once_with_exact_similarity(spark):
    texts = list(dict.fromkeys(near_duplicate_corpus()))
    settings = JoinSettings(bucket_size=20, max_depth=2, recall=0.999999)
    pairs_df = similar_pairs(documents(spark, enumerate(texts)), settings)
    expected = [
        (*pair, similarity)
        for pair, similarity in brute_force_similar_pairs(texts).items()
    ]
    assert collect_sorted_tuples(
        pairs_df, "doc_id", "other_id", "similarity"
    ) == sort_rows(expected)


def test_meets_target_recall_at_threshold_and_max_depth(spark):
    text_specs = [
        (seed, n_words)
        for seed in range(300)
        for n_words in (54, 44 if seed < 200 else 43)
    ]
    docs = documents(spark, enumerate(random_text(*spec) for spec in text_specs))
    pairs = collect_sorted_tuples(
        similar_pairs(docs, JoinSettings(recall=0.9, bucket_size=1, max_depth=3)), "*"
    )
    assert {similarity for _, _, similarity in pairs} == {0.8}
    assert 180 <= len(set(pairs)) == len(pairs) <= 200


def test_run_count_increases_with_recall_and_depth():
    baseline_runs, _ = plan_search(0.8, 0.999, 5)
    assert plan_search(0.8, 0.9, 5)[0] < baseline_runs < plan_search(0.8, 0.999, 9)[0]
    assert plan_search(1.0, 0.999, 5) == (1, 64)
    with pytest.raises(ValueError):
        plan_search(0.8, 1.0, 5)


def test_split_depth_grows_logarithmically_with_corpus_size():
    assert [
        estimate_split_depth(n_texts, 512) for n_texts in (0, 10**5, 10**7, 10**10)
    ] == [5, 5, 8, 13]


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    rows = edge_case_rows()
    docs = documents(
        spark,
        [*rows, (5, apply_random_edits(rows[-1][1], 1, 50)), (6, rows[0][1].upper())],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [None, None, None, 902, 903, 904, 905, 905, -(2**62), 5]
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in expected_ids
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
