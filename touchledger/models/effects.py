"""Estimate each campaign's effect on a user's conversion odds, controlling for other campaigns.

The model is a logistic regression with one example per user and one binary feature per campaign.
The L2 penalty is half the sum of the squared campaign coefficients; the intercept is unpenalized.
"""

from functools import partial
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.campaigns.audience import campaigns_by_user
from touchledger.functions.measures import sum_or_zero
from touchledger.operators.newton import LossTerms, minimize
from touchledger.operators.sparse import SparseRows
from touchledger.session import register_pickle_by_value
from touchledger.sources.scratch import materialize

register_pickle_by_value(__name__)


def campaign_effects(silver: DataFrame) -> DataFrame:
    """Return each campaign's audience and `odds_ratio`, plus the no-exposure `baseline_odds`.

    Both estimates are null if all users or none converted. Impressions with a null user or campaign
    are excluded.
    """
    campaign_sets = materialize(_aggregate_by_campaign_set(silver))
    audiences = materialize(
        campaign_sets.withColumn("campaign", F.explode("campaigns"))
        .groupBy("campaign")
        .agg(
            F.sum("users").alias("exposed_users"),
            F.sum("converters").alias("exposed_converters"),
        )
    )
    users, converters = campaign_sets.agg(
        sum_or_zero("users"), sum_or_zero("converters")
    ).first()
    if converters in (0, users):
        null_double = F.lit(None).cast("double")
        return audiences.withColumns(
            {"odds_ratio": null_double, "baseline_odds": null_double}
        )

    names, weights = _fit(
        campaign_sets, audiences, log(converters / (users - converters))
    )
    odds_ratios = pa.table({"campaign": names, "odds_ratio": np.exp(weights[1:])})
    effects = audiences.join(
        silver.sparkSession.createDataFrame(odds_ratios), "campaign"
    )
    return effects.withColumn("baseline_odds", F.lit(exp(weights[0])))


def _aggregate_by_campaign_set(silver: DataFrame) -> DataFrame:
    """Count users and converters per distinct set of campaigns, giving one example per set."""
    return (
        campaigns_by_user(silver)
        .groupBy("campaigns")
        .agg(F.count("*").alias("users"), F.count_if("converted").alias("converters"))
    )


def _fit(
    campaign_sets: DataFrame, audiences: DataFrame, overall_log_odds: float
) -> tuple[pa.Array, np.ndarray]:
    """Return the campaign names and fitted weights: the intercept, then one per campaign."""
    sort_keys = [("exposed_users", "descending"), ("campaign", "ascending")]
    names = audiences.toArrow().sort_by(sort_keys)["campaign"].combine_chunks()
    initial_weights = np.append(overall_log_odds, np.zeros(len(names)))
    penalties = np.append(0.0, np.ones(len(names)))
    return names, minimize(
        campaign_sets, partial(_log_loss, names), initial_weights, penalties, 1e-5
    )


def _log_loss(names: pa.Array, block: pa.RecordBatch, weights: np.ndarray) -> LossTerms:
    lengths = block["campaigns"].value_lengths().to_numpy()
    campaign_idx = pc.index_in(block["campaigns"].flatten(), names).to_numpy()
    design_matrix = SparseRows(
        lengths + 1, np.insert(campaign_idx + 1, np.cumsum(lengths), 0), len(weights)
    )
    users = block["users"].to_numpy()
    converters = block["converters"].to_numpy()
    log_odds = design_matrix.times(weights)
    probability = np.exp(-np.logaddexp(0, -log_odds))
    return LossTerms(
        (users * np.logaddexp(0, log_odds) - converters * log_odds).sum(),
        design_matrix.weighted_sum(users * probability - converters),
        [(design_matrix, users * probability * (1 - probability))],
    )
