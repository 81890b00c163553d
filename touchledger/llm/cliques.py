"""Detect cliques in large groups of near-duplicates in linear time.

Splitting cannot separate such a group, and pairwise comparison would be quadratic. Instead, each
member is compared with a single *centre*: the shingles present in a majority of members. If a
member lacks m of the centre's c shingles and has e extra ones, any two members share at least
c - m1 - m2 shingles out of at most c + e1 + e2. Their Jaccard similarity reaches the threshold t if
both satisfy m + t * e < (1 - t) * c / 2.

Members within that bound form a clique. The bound holds for any centre, so the sample used to build
it affects only performance. All other members go through the usual pairwise comparison.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.documents import (
    DOC_KEY_TYPE,
    broadcast_if_small,
    sample_per_label,
    with_text,
)
from touchledger.llm.ragged import Ragged, run_length_encode
from touchledger.llm.tasks import Columns, map_groups, map_text_batches
from touchledger.sources.sinks import stage

# Maximum number of members sampled to compute a centre by majority vote.
VOTERS = 15

ShingleSetBuilder = Callable[[pa.Array | pa.ChunkedArray], Ragged]


def find_cliques(
    docs: DataFrame,
    members: DataFrame,
    build_sets: ShingleSetBuilder,
    threshold: float,
    weight_cutoff: float,
) -> DataFrame:
    """Return a materialised table mapping each clique member `doc` to its single `clique`.

    `members` is a materialised table of `doc`, `weight` and `buckets`. Only buckets whose total
    weight exceeds `weight_cutoff` are searched.
    """
    labelled_docs = _label_heavy_bucket_members(members, weight_cutoff)
    if labelled_docs.isEmpty():
        return labelled_docs.withColumnRenamed("label", "clique")

    def compute_centre(sample: pa.Table) -> Columns:
        shingles, counts = run_length_encode(
            np.sort(build_sets(sample["text"]).distinct().values)
        )
        return {
            "label": sample["label"][:1],
            "centre": [shingles[2 * counts > len(sample)]],
        }

    def filter_clique_members(batch: pa.RecordBatch) -> Columns:
        sets = build_sets(batch["text"]).distinct()
        labels = batch["label"].to_numpy()
        in_clique = np.zeros(len(sets), bool)
        for label in np.unique(labels):
            rows = np.flatnonzero(labels == label)
            member_sets = sets.take(rows)
            centre = batch["centre"][rows[0]].values.to_numpy()
            overlap = member_sets.where(np.isin(member_sets.values, centre)).sizes
            distance = len(centre) - overlap + threshold * (member_sets.sizes - overlap)
            in_clique[rows] = distance < (1 - threshold) * len(centre) / 2 - 1e-6
        return {"doc": batch["doc"].filter(in_clique), "clique": labels[in_clique]}

    texts = stage(with_text(labelled_docs, docs), "crowd-texts")
    sampled_texts = texts.join(
        sample_per_label(labelled_docs, F.col("doc"), VOTERS), "doc", "left_semi"
    )
    centres = map_groups(
        sampled_texts, ["label"], compute_centre, "label long, centre array<long>"
    )
    candidates = texts.join(stage(centres, "centres"), "label")
    return stage(
        map_text_batches(
            candidates, filter_clique_members, f"doc {DOC_KEY_TYPE}, clique long"
        ),
        "cliques",
    )


def clique_edges(members: DataFrame) -> DataFrame:
    """Return an edge from each `node` to its clique's earliest doc (`other`), with its `links` count."""
    clique_members = members.where("clique is not null").select(
        "doc", "copies", "clique"
    )
    totals = clique_members.groupBy("clique").agg(
        F.min("doc").alias("other"), F.sum("copies").alias("all")
    )
    return clique_members.join(
        broadcast_if_small(stage(totals, "clique-sizes")), "clique"
    ).select(
        F.col("doc").alias("node"),
        "other",
        (F.col("all") - F.col("copies")).alias("links"),
    )


def _label_heavy_bucket_members(members: DataFrame, weight_cutoff: float) -> DataFrame:
    """Assign each `doc` in a heavy bucket the `label` of one near-duplicate group.

    A group spans many overlapping buckets. Each doc picks its heaviest bucket as its `home`, then
    takes the most common `home` within that bucket as its label. This relabels the few docs that
    are missing from the group's heaviest bucket.
    """
    memberships = members.select("doc", "weight", F.explode("buckets").alias("bucket"))
    bucket_weights = memberships.groupBy("bucket").agg(F.sum("weight").alias("total"))
    heavy_buckets = stage(
        bucket_weights.where(F.col("total") > weight_cutoff), "heavy-buckets"
    )
    memberships = memberships.join(broadcast_if_small(heavy_buckets), "bucket")
    home_buckets = memberships.groupBy("doc").agg(
        F.max(F.struct("total", "bucket"))["bucket"].alias("home")
    )
    home_buckets = stage(home_buckets, "homes")
    home_counts = (
        memberships.join(home_buckets, "doc").groupBy("bucket", "home").count()
    )
    most_common_home = F.max(F.struct("count", "home"))["home"].alias("label")
    labels = stage(
        home_counts.groupBy("bucket").agg(most_common_home).toDF("home", "label"),
        "labels",
    )
    return stage(
        home_buckets.join(broadcast_if_small(labels), "home").select("doc", "label"),
        "crowds",
    )
