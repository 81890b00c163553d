"""Train a conversion model on ordered journeys and attribute each conversion to its touches.

This is an additive hazard model, following Zhang, Wei and Ren (2014). Each pattern of campaigns,
clicks, order and time gaps has a strength (its hazard), and a journey's `expected_conversions` is
the sum of its patterns' strengths. It converts with probability 1 - exp(-expected_conversions).
The model only sees journey-level labels, and journeys are never truncated.

A pattern's log strength is an intercept plus a weight for its kind. Role patterns also add a
campaign weight and a campaign-role interaction weight. Every campaign has its own weights.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.measures import sum_or_zero
from touchledger.functions.touches import is_on_conversion_path
from touchledger.models.patterns import (
    COUNT_KIND_OFFSET,
    JOURNEY_KEYS,
    NUM_PATTERN_KINDS,
    OCCURS,
    ROLES,
    journey_patterns,
    with_shapley_value,
)
from touchledger.operators.joins import lookup_join
from touchledger.operators.newton import LossTerms, minimize
from touchledger.operators.running import agg_group, with_window_columns
from touchledger.operators.sparse import SparseRows
from touchledger.session import register_pickle_by_value
from touchledger.sources.scratch import materialize
from touchledger.sources.sinks import stage

register_pickle_by_value(__name__)

# L2 penalties for the intercept, the pattern kind weights and the campaign weights.
BASE_PENALTY = 0.01
KIND_PENALTY = 0.5
CAMPAIGN_PENALTY = 5.0

_FACTOR_COLUMNS = [f"factor_{role}" for role in ROLES]
_TOUCH_COLUMNS = (
    "conversion_id",
    "impression_id",
    "uid",
    "campaign",
    "timestamp",
    "click",
)


@dataclass(frozen=True)
class SequenceModel:
    """A fitted model: one strength per pattern kind and a table of factors per campaign and role.

    Factors default to 1 for campaigns that are null or were not seen in training.
    """

    strengths: list[float]
    campaigns: DataFrame

    def score_journeys(self, journeys: DataFrame) -> DataFrame:
        """Return `converted`, `expected_conversions` and `conversion_probability` per encoded journey."""
        patterns_df = journeys.select(*JOURNEY_KEYS, F.inline("patterns"))
        expected_conversions = F.sum(self._strength(F.col("kind")))
        return (
            lookup_join(patterns_df, self.campaigns, ["campaign"])
            .groupBy(*JOURNEY_KEYS)
            .agg(
                is_on_conversion_path().cast("int").alias("converted"),
                expected_conversions.alias("expected_conversions"),
                (-F.expm1(-expected_conversions)).alias("conversion_probability"),
            )
        )

    def credit(self, silver: DataFrame) -> DataFrame:
        """Return one row per conversion path touch, with its exact Shapley value and credit share.

        A coalition's value is the `expected_conversions` predicted for a journey of only those
        touches. Within a path, `shapley_value` sums to the path's prediction and `credit` sums
        to 1.
        """
        touches = lookup_join(
            silver.where(is_on_conversion_path()).select(*_TOUCH_COLUMNS),
            self.campaigns,
            ["campaign"],
        )
        shapley_df = with_shapley_value(stage(touches, "path_touches"), self._strength)
        shapley_value = F.col("shapley_value")
        expected_conversions = F.col("expected_conversions")
        return with_window_columns(
            stage(shapley_df.drop(*_FACTOR_COLUMNS), "touch_values"),
            ["conversion_id"],
            ["impression_id"],
            expected_conversions=agg_group(F.sum, shapley_value),
        ).select(
            *_TOUCH_COLUMNS,
            "touch_position",
            "gap_seconds",
            (-F.expm1(-expected_conversions)).alias("conversion_probability"),
            expected_conversions,
            shapley_value,
            (shapley_value / expected_conversions).alias("credit"),
        )

    def _strength(self, kind: Column | int) -> Column:
        if isinstance(kind, int) and kind >= COUNT_KIND_OFFSET:
            return F.lit(self.strengths[kind])
        factor = F.get(F.array(*_FACTOR_COLUMNS), F.shiftright(F.lit(kind), 1))
        return F.lit(self.strengths)[kind] * F.coalesce(factor, F.lit(1.0))


def encode(silver: DataFrame) -> DataFrame:
    """Encode each journey as its patterns and stage the result, since it is read several times."""
    return stage(journey_patterns(silver), "journey_patterns")


def is_held_out(num_buckets: int = 5) -> Column:
    """Return a deterministic predicate that holds out about one in `num_buckets` journeys."""
    return F.pmod(F.hash(*JOURNEY_KEYS), F.lit(num_buckets)) == 0


def fit(journeys: DataFrame) -> SequenceModel:
    """Fit the model to encoded journeys by penalized maximum likelihood.

    The loss of unconverted journeys is a plain sum over their patterns, so they are aggregated to
    one count per pattern.
    """
    converted_df = journeys.where(is_on_conversion_path()).select(
        "patterns", F.lit(1).cast("long").alias("count")
    )
    unconverted_df = (
        journeys.where(~is_on_conversion_path())
        .select(F.explode("patterns"))
        .groupBy("col")
        .count()
    )
    unconverted_df = unconverted_df.select(F.array("col").alias("patterns"), "count")
    examples = materialize(
        converted_df.withColumn("converted", F.lit(True)).union(
            unconverted_df.withColumn("converted", F.lit(False))
        )
    )
    campaign_patterns = examples.select(F.inline("patterns"), "count").where(
        "campaign is not null"
    )
    campaign_counts = (
        campaign_patterns.groupBy("campaign")
        .agg(F.sum("count").alias("uses"))
        .toArrow()
    )
    sorted_campaigns = campaign_counts.sort_by(
        [("uses", "descending"), ("campaign", "ascending")]
    )
    names = sorted_campaigns["campaign"].combine_chunks()
    num_conversions, num_patterns = examples.agg(
        F.count_if("converted"), sum_or_zero(F.size("patterns") * F.col("count"))
    ).first()

    group_sizes = [1, NUM_PATTERN_KINDS, len(ROLES) * len(names)]
    penalties = np.repeat([BASE_PENALTY, KIND_PENALTY, CAMPAIGN_PENALTY], group_sizes)
    initial_weights = np.repeat(
        [np.log((num_conversions + 1) / (num_patterns + 2)), 0, 0], group_sizes
    )
    objective = partial(_log_loss, names)
    line_search_fn = partial(_line_search_losses, names)
    weights = minimize(
        examples, objective, initial_weights, penalties, 0.02, line_search_fn
    )

    intercept, kind_weights, role_weights = np.split(
        weights, [1, 1 + NUM_PATTERN_KINDS]
    )
    role_weights = role_weights.reshape(len(ROLES), len(names))
    role_weights[OCCURS + 1 :] += role_weights[OCCURS]
    factors = pa.table(
        {"campaign": names, **dict(zip(_FACTOR_COLUMNS, np.exp(role_weights)))}
    )
    strengths = np.exp(intercept + kind_weights).tolist()
    return SequenceModel(strengths, journeys.sparkSession.createDataFrame(factors))


def _build_design_matrix(
    names: pa.Array, patterns: pa.StructArray, num_features: int
) -> SparseRows:
    """Build one sparse row per pattern. A campaign's OCCURS weight doubles as its main effect."""
    kind = patterns.field("kind").to_numpy()
    campaign_idx = (
        pc.index_in(patterns.field("campaign"), names).fill_null(-1).to_numpy()
    )
    role = kind // 2
    main_effect_idx = 1 + NUM_PATTERN_KINDS + campaign_idx
    all_true = np.ones(len(kind), bool)
    feature_idx = np.column_stack(
        [0 * kind, 1 + kind, main_effect_idx, main_effect_idx + role * len(names)]
    )
    is_active = np.column_stack(
        [all_true, all_true, campaign_idx >= 0, (campaign_idx >= 0) & (role != OCCURS)]
    )
    return SparseRows(is_active.sum(axis=1), feature_idx[is_active], num_features)


def _line_search_losses(
    names: pa.Array,
    block: pa.RecordBatch,
    weights: np.ndarray,
    step: np.ndarray,
    shares: np.ndarray,
) -> np.ndarray:
    journey_idx = np.repeat(
        np.arange(len(block)), block["patterns"].value_lengths().to_numpy()
    )
    design_matrix = _build_design_matrix(
        names, block["patterns"].flatten(), len(weights)
    )
    log_strengths = design_matrix.times(weights)
    deltas = design_matrix.times(step)
    counts = block["count"].to_numpy()
    converted = block["converted"].to_numpy(zero_copy_only=False)

    def compute_loss(step_size: float) -> float:
        totals = counts * np.bincount(
            journey_idx, np.exp(log_strengths + step_size * deltas)
        )
        return totals[~converted].sum() - np.log(-np.expm1(-totals[converted])).sum()

    # A step size that badly overshoots gives an infinite loss, so the line search rejects it.
    with np.errstate(over="ignore", divide="ignore"):
        return np.array([compute_loss(step_size) for step_size in shares])


def _log_loss(names: pa.Array, block: pa.RecordBatch, weights: np.ndarray) -> LossTerms:
    num_features = len(weights)
    journey_idx = np.repeat(
        np.arange(len(block)), block["patterns"].value_lengths().to_numpy()
    )
    design_matrix = _build_design_matrix(
        names, block["patterns"].flatten(), num_features
    )
    strengths = block["count"].to_numpy()[journey_idx] * np.exp(
        design_matrix.times(weights)
    )

    # Per-journey loss and its first and second derivatives with respect to total strength.
    converted = block["converted"].to_numpy(zero_copy_only=False)
    totals = np.bincount(journey_idx, strengths)
    conversion_probs = -np.expm1(-totals)
    survival_probs = np.exp(-totals)
    losses = np.where(converted, -np.log(conversion_probs), totals)
    first_derivs = np.where(converted, -survival_probs / conversion_probs, 1.0)
    second_derivs = np.where(converted, survival_probs / conversion_probs**2, 0.0)

    # Jacobian of each journey's total strength with respect to the weights.
    flat_idx = journey_idx[design_matrix.rows] * num_features + design_matrix.columns
    unique_idx, inverse_idx = np.unique(flat_idx, return_inverse=True)
    partial_derivs = np.bincount(inverse_idx, strengths[design_matrix.rows])
    jacobian = SparseRows(
        np.bincount(unique_idx // num_features),
        unique_idx % num_features,
        num_features,
        partial_derivs,
    )
    hessian_terms = [
        (design_matrix, first_derivs[journey_idx] * strengths),
        (jacobian, second_derivs),
    ]
    return LossTerms(losses.sum(), jacobian.weighted_sum(first_derivs), hessian_terms)
