"""Attribute conversions to campaigns by removal effect in a first-order Markov chain of journeys.

A single matrix inversion avoids solving the chain once per removal. Let A be the diagonal matrix of
campaign visit counts minus the campaign-to-campaign transition counts, and let B be its inverse.
Then 1 / B[c, c] is the expected number of journeys that visit campaign c, and B times the counts of
transitions into Conversion gives each campaign's conversion probability. The number of conversions
lost by removing c is the product of the two.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.measures import sum_or_zero
from touchledger.functions.touches import has_user_and_campaign, is_on_conversion_path
from touchledger.operators.joins import lookup_join
from touchledger.operators.matrices import TILE_SIZE, invert_diagonally_dominant
from touchledger.operators.reports import with_grand_totals, with_index
from touchledger.operators.running import (
    agg_preceding,
    agg_group,
    previous_row,
    with_window_columns,
)
from touchledger.schemas import TOUCH_ORDER
from touchledger.sources.scratch import materialize


def count_transitions(silver: DataFrame) -> DataFrame:
    """Count transitions (`steps`) from `origin` to `campaign` and the `conversions` right after.

    A journey is a user's touches for one conversion, or all their non-converting touches. A null
    origin marks the start of a journey. Impressions without a user or a campaign are excluded.
    """
    touches = with_window_columns(
        silver.where(has_user_and_campaign()),
        ["uid", "conversion_id"],
        TOUCH_ORDER,
        touch_before=previous_row("campaign"),
        touches_before=agg_preceding(F.sum, F.lit(1)),
        touches=agg_group(F.sum, F.lit(1)),
    )
    is_last = F.zeroifnull("touches_before") + 1 == F.col("touches")
    return touches.groupBy(
        F.col("touch_before.campaign").alias("origin"), "campaign"
    ).agg(
        F.count("*").alias("steps"),
        F.count_if(is_last & is_on_conversion_path()).alias("conversions"),
    )


def removal_effect_credit(silver: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Compute each campaign's removal effect and allocate conversion credit in proportion to it.

    The removal effect is the fraction of conversions lost when the campaign is removed.
    """
    transitions = materialize(count_transitions(silver))
    campaigns = materialize(
        with_index(transitions.select("campaign").distinct(), "state")
    )
    num_campaigns, num_journeys, num_conversions = transitions.agg(
        F.count_distinct("campaign"),
        sum_or_zero(F.when(F.col("origin").isNull(), F.col("steps"))),
        sum_or_zero("conversions"),
    ).first()

    # Conversion is the last state, so the inverse's last column holds the conversion probabilities.
    inverse = invert_diagonally_dominant(
        _transition_matrix_entries(transitions, campaigns, num_campaigns),
        num_campaigns + 1,
        tile_size,
    )
    row = F.col("row")
    column = F.col("column")
    value = F.col("value")
    lost_conversions = F.abs(F.max(F.when(column == num_campaigns, value))) / F.max(
        F.when(column == row, value)
    )
    effects = (
        inverse.where((column == row) | (column == num_campaigns))
        .groupBy(row.alias("state"))
        .agg((lost_conversions / max(num_conversions, 1)).alias("removal_effect"))
        .join(campaigns, "state")
    )
    share = F.zeroifnull(F.try_divide("removal_effect", "all_effects"))
    return with_grand_totals(effects, all_effects=F.sum("removal_effect")).select(
        "campaign",
        F.lit(num_conversions / max(num_journeys, 1)).alias("base_probability"),
        "removal_effect",
        (num_conversions * share).alias("credit"),
    )


def _transition_matrix_entries(
    transitions: DataFrame, campaigns: DataFrame, conversion_state: int
) -> DataFrame:
    origins = campaigns.select(
        F.col("campaign").alias("origin"), F.col("state").alias("source")
    )
    indexed = lookup_join(
        lookup_join(transitions, campaigns, ["campaign"]), origins, ["origin"]
    )
    source = F.col("source")
    state = F.col("state")
    conversion = F.lit(conversion_state).cast("long")
    entry_structs = [
        F.struct(
            row.alias("row"),
            column.alias("column"),
            value.cast("double").alias("value"),
        )
        for row, column, value in (
            (state, state, F.col("steps")),
            (source, state, -F.col("steps")),
            (state, conversion, -F.col("conversions")),
        )
    ]
    entries = indexed.select(F.inline(F.array(*entry_structs))).where(
        "row is not null and value != 0"
    )
    return entries.union(
        transitions.sparkSession.range(1).select(conversion, conversion, F.lit(1.0))
    )
