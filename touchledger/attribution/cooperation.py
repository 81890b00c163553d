"""Shapley value attribution, weighting each campaign by its conversion probability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.attribution.rules import allocate_proportional_credit
from touchledger.functions.touches import is_on_conversion_path
from touchledger.operators.joins import lookup_join
from touchledger.operators.shapley import with_shapley_value
from touchledger.sources.scratch import materialize


def shapley_credit(silver_df: DataFrame) -> DataFrame:
    """Allocate each conversion across the non-null campaigns on its path by Shapley value.

    A campaign's `conversion_chance` is the fraction of its impressions on conversion paths. The
    value of a coalition of campaigns is the probability that at least one of them converts.
    """
    impressions_df = silver_df.where(F.col("campaign").isNotNull())
    probabilities_df = materialize(
        impressions_df.groupBy("campaign").agg(
            F.avg(is_on_conversion_path().cast("double")).alias("conversion_chance")
        )
    )
    path_campaigns_df = (
        impressions_df.where(is_on_conversion_path())
        .select("conversion_id", "campaign")
        .distinct()
    )
    path_probabilities_df = lookup_join(
        path_campaigns_df, probabilities_df, ["campaign"]
    )
    shapley_df = with_shapley_value(
        path_probabilities_df, ["conversion_id"], "conversion_chance"
    )
    credits_df = allocate_proportional_credit(
        shapley_df.withColumnRenamed("shapley_value", "weight")
    )
    return credits_df.join(probabilities_df, "campaign").select(
        "campaign", "paths", "conversion_chance", "credit"
    )
