"""Collect the key metrics of the exploratory analyses into a single summary document."""

from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.attribution import baseline
from touchledger.campaigns import performance
from touchledger.functions.clock import HOUR
from touchledger.journeys import lengths, paths, waits
from touchledger.plans.warehouse import Warehouse
from touchledger.pricing import bidding, distribution
from touchledger.session import run_concurrently
from touchledger.sources import filesystem, sinks
from touchledger.sources.scratch import materialize
from touchledger.traffic import volume

SUMMARY_PATH = "gold/eda_summary.json"
EXPORTS = {
    "gold/campaign_performance": performance.most_attributed,
    "gold/conversion_paths_sample": paths.sample_paths,
}

_METRICS_SCHEMA = pa.schema(
    {
        "section": pa.string(),
        "campaign_rank": pa.int32(),
        "campaign": pa.string(),
        "metric": pa.string(),
        "metric_value": pa.float64(),
    }
)


def summarize(silver: DataFrame) -> dict[str, Any]:
    """Compute the seven summary sections using four concurrent scans and one shuffle by user."""
    spark = silver.sparkSession

    def collect_user_stats() -> list[list[dict[str, Any]]]:
        activity_df = lengths.user_activity(
            silver, (waits.time_to_conversion_seconds() / HOUR).alias("hours")
        )
        users_df = materialize(activity_df.select("touchpoints", "converted", "hours"))
        return run_concurrently(
            spark,
            lambda: _collect_as_dicts(lengths.describe_lengths(users_df)),
            lambda: _collect_as_dicts(
                waits.describe_conversion_lags(users_df.where("hours is not null"))
            ),
        )

    agg_groups = (
        volume.overview_aggregates(),
        baseline.summary_aggregates(),
        bidding.bidding_gap_aggregates(),
    )
    (totals,), (cpo_stats,), top_campaigns, (journey_stats, (lag_stats,)) = (
        run_concurrently(
            spark,
            lambda: _collect_as_dicts(
                silver.agg(*(F.struct(*aggs) for aggs in agg_groups))
            ),
            lambda: _collect_as_dicts(distribution.statistics(silver)),
            lambda: _collect_as_dicts(performance.most_attributed(silver)),
            collect_user_stats,
        )
    )
    overview, attribution_stats, gap_stats = totals.values()

    all_users_stats = next((row for row in journey_stats if row["status"] == "All"), {})
    return {
        "dataset_overview": overview,
        "cpo_stats": cpo_stats,
        "campaign_performance": sorted(
            top_campaigns, key=lambda row: row["campaign_rank"]
        ),
        "attribution_baseline": _omit_keys(
            attribution_stats, "clickless_conversion_pct", "investigate"
        ),
        "user_journey_stats": _omit_keys(all_users_stats, "status"),
        "time_to_conversion_median_hours": lag_stats["median_hours"],
        "predicted_vs_actual_cpo_gap_pct": gap_stats["gap_pct"],
    }


def publish_analyses(warehouse: Warehouse) -> list[str]:
    """Write the summary and exports of silver next to the gold tables and return their paths."""
    silver = warehouse.read("silver")
    output_paths = {
        name: filesystem.join(warehouse.root, name) for name in (SUMMARY_PATH, *EXPORTS)
    }
    sinks.write_json_report(
        warehouse.spark, output_paths[SUMMARY_PATH], summarize(silver)
    )
    for name, build_export in EXPORTS.items():
        sinks.write_table(build_export(silver), output_paths[name])
    return list(output_paths.values())


def summary_to_metrics(spark: SparkSession, summary: dict[str, Any]) -> DataFrame:
    """Flatten a summary to one row per metric. `campaign_rank` is 0 for non-campaign sections."""
    rows = []
    for section, content in summary.items():
        if not isinstance(content, list):
            content = [content if isinstance(content, dict) else {section: content}]
        for record in content:
            dimensions = (
                section,
                record.get("campaign_rank", 0),
                record.get("campaign"),
            )
            for metric, value in _omit_keys(
                record, "campaign_rank", "campaign"
            ).items():
                metric_value = None if value is None else float(value)
                rows.append(
                    dict(
                        zip(_METRICS_SCHEMA.names, (*dimensions, metric, metric_value))
                    )
                )
    return spark.createDataFrame(pa.Table.from_pylist(rows, _METRICS_SCHEMA))


def _collect_as_dicts(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows to the driver as dicts. Safe because no section has more than 20 rows."""
    return [row.asDict(recursive=True) for row in df.collect()]


def _omit_keys(record: dict[str, Any], *keys: str) -> dict[str, Any]:
    return {key: value for key, value in record.items() if key not in keys}
