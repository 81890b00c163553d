"""Find near-duplicate documents with a chosen-path Jaccard similarity join on word shingles.

1. Exact duplicates are collapsed into their earliest document, and each distinct text is sketched.
2. `chosen_path` partitions the sketches into buckets, using enough runs to reach the target recall.
3. `cliques` resolves large groups of near-duplicates that splitting cannot separate.
4. `tiles` compares the sketches within each bucket to select candidate texts.
5. Only the candidate texts are fetched, and `tiles` compares their full shingle sets.

Every match is therefore verified, and pairs are never emitted as rows except by `similar_pairs`. A
text shorter than the shingle size forms a single shingle. Null texts are treated as empty, and a
text with no words matches only its exact duplicates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.llm.chosen_path import (
    SKETCH_SIZE,
    estimate_split_depth,
    assign_leaf_buckets,
    plan_search,
    sketches,
)
from touchledger.llm.cliques import clique_edges, find_cliques
from touchledger.llm.components import connected_components
from touchledger.llm.documents import (
    DOC_KEY_TYPE,
    broadcast_if_small,
    fingerprint,
    semi_join_docs,
    doc_key,
    with_text,
    anti_join_docs,
)
from touchledger.llm.ragged import Ragged
from touchledger.llm.tasks import Columns, map_groups, map_text_batches
from touchledger.llm.tiles import (
    TILE_KEYS,
    plan_bucket_blocks,
    deal_into_tiles,
    find_component_roots,
    find_similar_pairs_in_tile,
)
from touchledger.llm.words import Words, hash_shingles
from touchledger.sources.sinks import stage

# A text's weight in a bucket is its shingle count divided by this value, with a minimum of 1.
SHINGLES_PER_MEMBER = 1024


@dataclass(frozen=True)
class JoinSettings:
    """Match criteria and tuning parameters for the similarity join.

    Two texts match if the Jaccard similarity of their `shingle_words`-word shingles is at least
    `threshold`. Each match is found with probability at least `recall`. Buckets with more than
    `bucket_size` members are split up to `max_depth` times, then compared in blocks of that size;
    these two settings affect only performance. By default the depth, and hence the number of runs,
    grows logarithmically with corpus size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    bucket_size: int = 512
    max_depth: int | None = None

    def sets_of(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Return the hashed shingles of each text."""
        return hash_shingles(Words.of(texts).hashes(), self.shingle_words)


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the key `doc`, the cluster's `head` and `n_links` for each row of `docs`.

    A cluster is a connected component of the match graph, and its head is its earliest document.
    `n_links` counts the other rows that directly match this one, including exact duplicates.
    """
    texts = _distinct_texts(docs, settings)
    members = _bucket_members(texts, settings)
    weight_cutoff = settings.bucket_size
    cliques = find_cliques(
        docs, members, settings.sets_of, settings.threshold, weight_cutoff
    )
    members = members.join(broadcast_if_small(cliques), "doc", "left")

    def build_spanning_edges(tile: pa.Table) -> Columns:
        tile = _sort_by_doc_key(tile)
        sets = settings.sets_of(tile["text"])
        copies = tile["copies"].to_numpy()
        left, right, _ = find_similar_pairs_in_tile(tile, sets, settings.threshold)
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        match_counts = np.bincount(src, copies[dst], len(tile)).astype(np.int64)
        matched_rows = np.flatnonzero(match_counts)
        return {
            "node": tile["doc"].take(matched_rows),
            "other": tile["doc"].take(
                find_component_roots(len(tile), left, right)[matched_rows]
            ),
            "links": match_counts[matched_rows],
        }

    schema = f"node {DOC_KEY_TYPE}, other {DOC_KEY_TYPE}, links long"
    tile_edges = map_groups(
        _tile_candidates(docs, members, settings),
        TILE_KEYS,
        build_spanning_edges,
        schema,
    )
    edges = stage(tile_edges.unionByName(clique_edges(members)), "spanning-links")
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    clusters = (
        texts.select("digest", "copies", F.col("doc").alias("node"))
        .join(degrees, "node", "left")
        .join(connected_components(edges), "node", "left")
        .select(
            "digest",
            F.coalesce("root", "node").alias("head"),
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
    )
    clusters = broadcast_if_small(stage(clusters.where("n_links > 0"), "classes"))
    assignments = docs.select(doc_key(), _text_digest()).join(
        clusters, "digest", "left"
    )
    return assignments.select(
        "doc",
        F.coalesce("head", "doc").alias("head"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one unmodified row per cluster: its head, deduplicated if it is repeated."""
    clusters = cluster_near_duplicates(docs, settings).where("n_links > 0")
    doc_counts = clusters.groupBy(
        "doc", (F.col("doc") == F.col("head")).alias("is_head")
    ).count()
    duplicates = stage(doc_counts.where("not is_head or count > 1"), "surplus")
    deduplicated_heads = semi_join_docs(
        docs, duplicates.where("is_head")
    ).dropDuplicates(["doc_id", "text"])
    return anti_join_docs(docs, duplicates).union(deduplicated_heads)


def similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each matching pair of distinct texts once: `doc_id`, later `other_id`, `similarity`.

    Each text is represented by its earliest document. The output is quadratic in the size of a
    near-duplicate group; `cluster_near_duplicates` counts the pairs without listing them.
    """

    def list_pairs(tile: pa.Table) -> Columns:
        tile = _sort_by_doc_key(tile)
        sets = settings.sets_of(tile["text"])
        ids = pc.struct_field(tile["doc"], "doc_id")
        left, right, similarity = find_similar_pairs_in_tile(
            tile, sets, settings.threshold
        )
        return {
            "doc_id": ids.take(np.minimum(left, right)),
            "other_id": ids.take(np.maximum(left, right)),
            "similarity": similarity,
        }

    members = _bucket_members(_distinct_texts(docs, settings), settings)
    candidates = _tile_candidates(
        docs, members.withColumn("clique", F.lit(None).cast("long")), settings
    )
    schema = "doc_id long, other_id long, similarity double"
    return map_groups(candidates, TILE_KEYS, list_pairs, schema)


def _sort_by_doc_key(tile: pa.Table) -> pa.Table:
    sort_keys = [
        (pc.field("doc", name), "ascending") for name in ("doc_id", "text_hash")
    ]
    return tile.sort_by(sort_keys, null_placement="at_start")


def _text_digest() -> Column:
    return fingerprint(F.coalesce("text", F.lit(""))).alias("digest")


def _distinct_texts(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        sets = settings.sets_of(batch["text"])
        return {
            "digest": batch["digest"],
            "doc": batch["doc"],
            "weight": np.maximum(sets.sizes / SHINGLES_PER_MEMBER, 1),
            "sketch": sketches(sets).to_lists(),
        }

    schema = f"digest struct<high: long, low: long>, doc {DOC_KEY_TYPE}, weight double, sketch array<long>"
    sketched = map_text_batches(
        docs.select(_text_digest(), doc_key(), "text"), sketch_batch, schema, 2**19
    )
    texts = sketched.groupBy("digest").agg(
        F.min("doc").alias("doc"),
        F.count("*").alias("copies"),
        F.first("weight").alias("weight"),
        F.first("sketch").alias("sketch"),
    )
    return stage(texts, "sketches")


def _bucket_members(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the distinct texts that share a bucket with another, along with those `buckets`."""
    sets = texts.where(F.size("sketch") > 0).drop("digest")
    bucket_size = settings.bucket_size
    depth = settings.max_depth or estimate_split_depth(
        texts.agg(F.sum("weight")).first()[0] or 0, bucket_size
    )
    runs, _ = plan_search(settings.threshold, settings.recall, depth)
    buckets = assign_leaf_buckets(sets, settings.threshold, runs, bucket_size, depth)
    return stage(sets.join(buckets, "doc"), "members")


def _tile_candidates(
    docs: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign the texts that pass the sketch filter in a bucket to that bucket's tiles."""
    candidates = _filter_by_sketch_similarity(
        members.withColumn("bucket", F.explode("buckets")), settings
    )
    blocks = plan_bucket_blocks(candidates, settings.bucket_size)
    return deal_into_tiles(with_text(candidates, docs), blocks)


def _filter_by_sketch_similarity(
    members: DataFrame, settings: JoinSettings
) -> DataFrame:
    _, min_matches = plan_search(settings.threshold, settings.recall, max_depth=0)
    sketch_threshold = min_matches / (2 * SKETCH_SIZE - min_matches)
    schema = f"doc {DOC_KEY_TYPE}, bucket long, buckets array<long>, clique long, copies long, weight double"

    def filter_tile(tile: pa.Table) -> Columns:
        left, right, _ = find_similar_pairs_in_tile(
            tile, Ragged.from_lists(tile["sketch"]), sketch_threshold
        )
        matched = tile.take(np.flatnonzero(np.bincount(np.concatenate([left, right]))))
        return dict(zip(matched.column_names, matched.columns))

    tiled_members = deal_into_tiles(
        members, plan_bucket_blocks(members, settings.bucket_size)
    )
    candidates = map_groups(tiled_members, TILE_KEYS, filter_tile, schema)
    return stage(candidates.dropDuplicates(["doc", "bucket"]), "promising")
