"""Bootstrap confidence intervals for each campaign's cost per acquisition (CPA).

Users, not impressions, are the independent sampling units. They are first aggregated into a fixed
number of hash buckets per campaign, and the buckets are resampled (Chamandy et al. 2012). In a
small campaign nearly every user has their own bucket; in a large one each bucket has the variance
of a sum of users. All impressions are used, but the resampling cost is independent of input size.
"""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.functions.measures import measures
from touchledger.functions.touches import has_user_and_campaign
from touchledger.operators.slicing import repartition_by_keys
from touchledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# With this many buckets, the interval width is accurate to about 1.5%.
BUCKETS = 2048

_INTERVAL_SCHEMA = (
    "campaign string, users long, attributed_users long, "
    "cpa double, cpa_low double, cpa_high double"
)


def cpa_intervals(
    silver: DataFrame,
    min_attributed_users: int = 5,
    confidence: float = 0.95,
    num_resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Compute each campaign's CPA with a percentile bootstrap confidence interval.

    Impressions without a user or a campaign are excluded. Bounds are deterministic for a given seed.
    """
    user_totals = (
        silver.where(has_user_and_campaign())
        .groupBy("campaign", "uid")
        .agg(*measures("spend", acquisitions="attributed_conversions"))
    )
    bucket = F.pmod(F.xxhash64("campaign", "uid", F.lit(seed)), F.lit(BUCKETS))
    bucket_totals = user_totals.groupBy("campaign", bucket.alias("bucket")).agg(
        F.count("*").alias("users"),
        F.count_if(F.col("acquisitions") > 0).alias("attributed_users"),
        F.sum("spend").alias("spend"),
        F.sum("acquisitions").alias("acquisitions"),
    )
    tail_probability = (1 - confidence) / 2

    def bootstrap_interval(key: tuple[str], pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket")
        spend = pdf["spend"].to_numpy()
        acquisitions = pdf["acquisitions"].to_numpy()
        rng = np.random.default_rng([seed, zlib.crc32(key[0].encode())])
        sample_indices = rng.integers(len(pdf), size=(num_resamples, len(pdf)))
        with np.errstate(divide="ignore"):
            resampled_cpa = spend[sample_indices].sum(axis=1) / acquisitions[
                sample_indices
            ].sum(axis=1)
        bounds = np.quantile(
            resampled_cpa,
            [tail_probability, 1 - tail_probability],
            method="inverted_cdf",
        )
        counts = pdf[["users", "attributed_users"]].sum()
        return pd.DataFrame(
            [(*key, *counts, spend.sum() / acquisitions.sum(), *bounds)]
        )

    total_attributed_users = F.sum("attributed_users").over(
        Window.partitionBy("campaign")
    )
    return (
        repartition_by_keys(bucket_totals, "campaign")
        .withColumn("is_proven", total_attributed_users >= min_attributed_users)
        .where("is_proven")
        .groupBy("campaign")
        .applyInPandas(bootstrap_interval, _INTERVAL_SCHEMA)
    )
