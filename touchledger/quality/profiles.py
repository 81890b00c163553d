"""Data quality profiles of bronze and silver. Violations are reported but never acted on."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions import clock
from touchledger.functions.measures import sum_or_zero
from touchledger.functions.sketches import distinct_sketch, hash_for_sketch, merge_group
from touchledger.layers.silver import is_billed, sentinel_to_null
from touchledger.operators.reports import full_outer_join
from touchledger.schemas import MISSING_VALUE, CONTEXT_FEATURES
from touchledger.sources.sinks import read_json_report, write_json_report


def violation_aggregates() -> list[Column]:
    """Return aggregate expressions that count data quality violations in bronze."""
    is_attributed_without_cpo = (F.col("attribution") == 1) & (
        F.col("cpo") == MISSING_VALUE
    )
    return [
        F.count_if(F.col("uid").isNull()).alias("null_uids"),
        F.count_if(F.col("cost") < 0).alias("negative_costs"),
        F.count_if(is_attributed_without_cpo).alias("bad_attribution_records"),
    ]


def quality_report(bronze: DataFrame) -> DataFrame:
    """Return one row of bronze violation counts, volumes and time range, using a single scan."""
    min_timestamp = F.min("timestamp")
    max_timestamp = F.max("timestamp")
    metrics_df = bronze.agg(
        *violation_aggregates(),
        F.count("*").alias("total_rows"),
        F.count_distinct("uid").alias("distinct_users"),
        F.count_distinct("campaign").alias("distinct_campaigns"),
        sum_or_zero("conversion").alias("total_conversions"),
        sum_or_zero("attribution").alias("attributed_conversions"),
        F.count_distinct(sentinel_to_null("conversion_id")).alias(
            "distinct_conversion_ids"
        ),
        min_timestamp.alias("min_timestamp"),
        max_timestamp.alias("max_timestamp"),
        (max_timestamp - min_timestamp).alias("timestamp_duration"),
    )
    return _with_attributed_share(metrics_df)


def save_quality_report(report: DataFrame, path: str) -> dict[str, Any]:
    """Write the report's twelve base metrics as JSON; return them plus `attributed_share`."""
    metrics = report.first().asDict()
    base_metrics = {
        name: value for name, value in metrics.items() if name != "attributed_share"
    }
    write_json_report(report.sparkSession, path, base_metrics)
    return metrics


def read_quality_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved quality report back into a single-row DataFrame."""
    metrics = read_json_report(spark, path)
    columns = [F.lit(value).cast("long").alias(name) for name, value in metrics.items()]
    return _with_attributed_share(spark.range(1, numPartitions=1).select(*columns))


def _with_attributed_share(report: DataFrame) -> DataFrame:
    share = F.try_divide("attributed_conversions", "total_conversions")
    return report.withColumn("attributed_share", share)


def cpo_profile(bronze: DataFrame) -> DataFrame:
    """Return one row with the time span of bronze and its cost per order by attribution."""

    def average_cpo(attribution: int) -> Column:
        return F.avg(F.when(F.col("attribution") == attribution, F.col("cpo")))

    return bronze.agg(
        ((F.max("timestamp") - F.min("timestamp")) / clock.DAY).alias("duration_days"),
        average_cpo(1).alias("avg_cpo_attributed"),
        average_cpo(0).alias("avg_cpo_not_attributed"),
        F.min("cpo").alias("min_cpo"),
        F.max("cpo").alias("max_cpo"),
    )


def flag_checks(silver: DataFrame) -> DataFrame:
    """Run seven completeness and consistency checks on silver; return row counts as strings."""
    click, conversion, attribution = map(F.col, ("click", "conversion", "attribution"))
    checks = {
        "Total Records": F.lit(True),
        "Records with NULL uid": F.col("uid").isNull(),
        "Records with cost = 0": F.col("cost") == 0,
        "Conversions without clicks": conversion & ~click,
        "Attributed conversions without clicks": attribution & ~click,
        "Conversions without conversion_id": conversion
        & F.col("conversion_id").isNull(),
        "Attribution without conversion": attribution & ~conversion,
    }
    counts = [
        F.count_if(condition).cast("string").alias(name)
        for name, condition in checks.items()
    ]
    return silver.agg(*counts).unpivot([], None, "check_name", "value")


def daily_drop_report(bronze: DataFrame) -> DataFrame:
    """Count the rows that cleaning keeps or drops per day, and the conversions lost as a result.

    A conversion is lost if none of its impressions, on any day, is billed.
    """
    cost, keys = F.col("cost"), ["day_number", "fate"]
    cleaning_status = (
        F.when(is_billed(), "kept")
        .when(cost == 0, "zero_cost")
        .when(cost < 0, "negative_cost")
        .otherwise("null_cost")
    )
    classified_df = bronze.withColumns(
        {"day_number": clock.day_number(F.col("timestamp")), "fate": cleaning_status}
    )
    volumes_df = classified_df.groupBy(*keys).agg(
        F.count("*").alias("impressions"),
        F.sum("conversion").alias("conversions"),
        F.sum("attribution").alias("attributed_conversions"),
    )
    # The collected set is bounded: at most three entries per conversion for each day of the log.
    dropped_keys = F.collect_set(F.when(F.col("fate") != "kept", F.struct(*keys)))
    lost_conversions_df = (
        classified_df.where(sentinel_to_null("conversion_id").isNotNull())
        .groupBy("conversion_id")
        .agg(dropped_keys.alias("entries"), F.count_if(is_billed()).alias("kept_rows"))
        .where(F.col("kept_rows") == 0)
        .select(F.inline("entries"))
        .groupBy(*keys)
        .agg(F.count("*").alias("lost_conversion_ids"))
    )
    return full_outer_join(keys, volumes_df, lost_conversions_df).fillna(
        0, ["lost_conversion_ids"]
    )


def estimate_cardinalities(bronze: DataFrame) -> DataFrame:
    """Return the missing count and approximate distinct count of each id and context column."""
    columns = {
        name: sentinel_to_null(name) if name == "conversion_id" else F.col(name)
        for name in ("uid", "campaign", "conversion_id", *CONTEXT_FEATURES)
    }

    # Hash in a separate projection to keep it in whole-stage codegen, which sketching cannot use.
    hashed_df = bronze.select(
        merge_group().alias("merge_group"),
        *(hash_for_sketch(column).alias(name) for name, column in columns.items()),
    )
    partial_aggs = [
        F.struct(
            (F.count("*") - F.count(name)).alias("missing"),
            distinct_sketch(name).alias("sketch"),
        ).alias(name)
        for name in columns
    ]
    final_aggs = [
        F.struct(
            sum_or_zero(f"{name}.missing").alias("missing"),
            F.hll_union_agg(f"{name}.sketch").alias("sketch"),
        ).alias(name)
        for name in columns
    ]
    return (
        hashed_df.groupBy("merge_group")
        .agg(*partial_aggs)
        .agg(*final_aggs)
        .unpivot([], None, "column_name", "profile")
        .select(
            "column_name",
            F.col("profile.missing").alias("missing_rows"),
            F.hll_sketch_estimate("profile.sketch").alias("approx_distinct"),
        )
    )
