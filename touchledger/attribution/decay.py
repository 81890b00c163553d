"""Fit the decay of the platform's attribution probability with time since the last click.

The probability is modelled as exp(-rate * delay), with one rate per campaign. Maximum likelihood
estimation takes many iterations, so the delays are binned first: those within 0.1% of each other
are replaced by two points with the same mean and variance. This introduces a relative error of
about 1e-10 in the rate and caps a campaign at roughly 10,000 rows, regardless of conversion count.
"""

from math import log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.clock import DAY
from touchledger.functions.touches import is_on_conversion_path, touch_struct
from touchledger.operators.slicing import repartition_by_keys
from touchledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

BIN_WIDTH = 0.001
BISECTION_STEPS = 64

_FIT_SCHEMA = (
    "campaign string, observations long, attributed long, decay_per_day double"
)


def last_click_delays(silver: DataFrame) -> DataFrame:
    """Return the campaign, `delay` in days and attribution flag of each path's last click.

    Last clicks that have no campaign or do not precede the conversion are excluded.
    """
    last_click = F.max(touch_struct("campaign", "conversion_timestamp", "attribution"))
    delay = (F.col("conversion_timestamp") - F.col("timestamp")) / DAY
    return (
        silver.where(is_on_conversion_path() & F.col("click"))
        .groupBy("conversion_id")
        .agg(last_click.alias("last_click"))
        .select("last_click.*")
        .where(F.col("campaign").isNotNull() & (delay > 0))
        .select("campaign", delay.alias("delay"), "attribution")
    )


def fit_decay(silver: DataFrame) -> DataFrame:
    """Estimate each campaign's daily decay rate and half-life by maximum likelihood.

    The rate is 0 if every conversion was attributed to the platform, and null if none was.
    """
    bins = (
        last_click_delays(silver)
        .groupBy(
            "campaign", "attribution", F.floor(F.log("delay") / BIN_WIDTH).alias("bin")
        )
        .agg(
            F.count("*").alias("clicks"),
            F.avg("delay").alias("centre"),
            F.stddev_pop("delay").alias("radius"),
        )
    )
    fits = (
        repartition_by_keys(bins, "campaign")
        .groupBy("campaign")
        .applyInPandas(_fit_campaign, _FIT_SCHEMA)
    )
    return fits.withColumn(
        "half_life_days", F.try_divide(F.lit(log(2)), "decay_per_day")
    )


def _fit_campaign(key: tuple[str], bins: pd.DataFrame) -> pd.DataFrame:
    attributed = bins["attribution"].to_numpy()
    clicks, mean, stddev = (
        bins[name].to_numpy() for name in ("clicks", "centre", "radius")
    )
    if attributed.all() or not attributed.any():
        rate = 0.0 if attributed.all() else None
    else:
        delays = np.stack([mean - stddev, mean + stddev])[:, ~attributed]
        rate = _solve_mle_rate(
            delays, clicks[~attributed] / 2, clicks[attributed] @ mean[attributed]
        )
    return pd.DataFrame([(*key, clicks.sum(), clicks[attributed].sum(), rate)])


def _solve_mle_rate(
    delays: np.ndarray, weights: np.ndarray, attributed_delay_sum: float
) -> float:
    """Solve sum(d / (exp(rate * d) - 1)) = `attributed_delay_sum` for the rate by bisection.

    The sum is weighted and runs over the unattributed delays d. Each term lies between
    1 / rate - d / 2 and 1 / rate, which brackets the root.
    """
    unattributed_count = len(delays) * weights.sum()
    low = unattributed_count / (attributed_delay_sum + (weights * delays).sum() / 2)
    high = unattributed_count / attributed_delay_sum
    with np.errstate(over="ignore"):
        for _ in range(BISECTION_STEPS):
            rate = sqrt(low * high)
            rate_too_low = (
                weights * delays / np.expm1(rate * delays)
            ).sum() > attributed_delay_sum
            low, high = (rate, high) if rate_too_low else (low, rate)
    return sqrt(low * high)
