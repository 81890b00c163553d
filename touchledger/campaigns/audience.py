"""Campaign audience metrics: reach over time and pairwise audience overlap."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.measures import measures
from touchledger.functions.sketches import distinct_sketch, hash_for_sketch
from touchledger.functions.touches import has_user_and_campaign
from touchledger.operators.sparse import SparseRows, coalesce_batches
from touchledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

_OVERLAP_SCHEMA = "campaign_a string, campaign_b string, users long, converters long"


def rolling_reach(silver: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily, trailing-window and cumulative distinct users per campaign and day.

    One HyperLogLog sketch is built per campaign and day; longer periods merge the daily sketches.
    """
    daily_sketches = (
        silver.where(F.col("uid").isNotNull())
        .groupBy("campaign", "day_number")
        .agg(
            *measures("impressions"),
            distinct_sketch(hash_for_sketch(F.col("uid"))).alias("users")
        )
    )

    def estimate_reach(start_offset: int) -> Column:
        window = (
            Window.partitionBy("campaign")
            .orderBy("day_number")
            .rangeBetween(start_offset, 0)
        )
        return F.hll_sketch_estimate(F.hll_union_agg("users").over(window))

    return daily_sketches.withColumns(
        {
            "reach_day": F.hll_sketch_estimate("users"),
            "reach_week": estimate_reach(1 - window_days),
            "reach_to_date": estimate_reach(Window.unboundedPreceding),
        }
    ).drop("users")


def campaigns_by_user(silver: DataFrame) -> DataFrame:
    """Return one row per user with the sorted `campaigns` they saw and whether they `converted`.

    The array size is bounded by the number of campaigns, even for very active users. Impressions
    without a user or a campaign are excluded.
    """
    by_user = silver.where(has_user_and_campaign()).groupBy("uid")
    return by_user.agg(
        F.sort_array(F.collect_set("campaign")).alias("campaigns"),
        F.bool_or("conversion").alias("converted"),
    ).drop("uid")


def audience_overlap(silver: DataFrame) -> DataFrame:
    """Compute the exact audience overlap for every pair of campaigns with a user in common.

    The counts are the Gram matrix of the user-by-campaign matrix. Each task multiplies its own
    block of users and emits only partial sums, which avoids exploding users into campaign pairs.
    """
    pair_counts = (
        campaigns_by_user(silver)
        .mapInArrow(_count_shared_users, _OVERLAP_SCHEMA)
        .groupBy("campaign_a", "campaign_b")
        .agg(
            F.sum("users").alias("shared_users"),
            F.sum("converters").alias("shared_converters"),
        )
    )
    # The diagonal holds each campaign's total audience size.
    is_diagonal = F.col("campaign_a") == F.col("campaign_b")
    shared_users = F.col("shared_users")
    audience_size = F.max(F.when(is_diagonal, shared_users))
    audience_columns = {
        "users_a": audience_size.over(Window.partitionBy("campaign_a")),
        "users_b": audience_size.over(Window.partitionBy("campaign_b")),
    }
    jaccard = (
        shared_users / (F.col("users_a") + F.col("users_b") - shared_users)
    ).alias("jaccard")
    return (
        pair_counts.withColumns(audience_columns)
        .where(~is_diagonal)
        .select(
            "campaign_a",
            "campaign_b",
            *audience_columns,
            shared_users,
            jaccard,
            "shared_converters"
        )
    )


def _count_shared_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero upper-triangular entries of the Gram matrix for each block of users."""
    for block in coalesce_batches(batches):
        flat_campaigns = block["campaigns"].flatten()
        names = flat_campaigns.unique().sort()
        lengths = block["campaigns"].value_lengths().to_numpy()
        matrix = SparseRows(
            lengths, pc.index_in(flat_campaigns, names).to_numpy(), len(names)
        )
        converted = block["converted"].to_numpy(zero_copy_only=False)
        gram_rows = zip(
            matrix.gram_lines(np.ones(len(block))), matrix.gram_lines(converted)
        )
        entries = []
        for (row, users), (_, converters) in gram_rows:
            columns = row + np.flatnonzero(users[row:])
            entries.append(
                [
                    np.full(len(columns), row),
                    columns,
                    users[columns],
                    converters[columns],
                ]
            )
        indices_a, indices_b, users, converters = np.concatenate(
            entries, axis=1
        ).astype(np.int64)
        yield pa.record_batch(
            [names.take(indices_a), names.take(indices_b), users, converters],
            ["campaign_a", "campaign_b", "users", "converters"],
        )
