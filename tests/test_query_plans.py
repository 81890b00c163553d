"""Physical plan checks for scalability: pruned scans, few shuffles, no row-wise Python UDFs."""

import re

import pytest

from touchledger.campaigns import performance
from touchledger.journeys import lengths, paths
from touchledger.layers.touchpoints import campaign_touchpoints
from touchledger.layers.user_journeys import journey_segments, user_journeys
from touchledger.quality import audits, profiles
from touchledger.sources.sinks import stage
from touchledger.sources.tables import read_input
from touchledger.traffic import rhythm


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}", plan, re.MULTILINE))


def test_cleaning_pushes_down_filters_without_shuffle(sample, plan_of):
    plan = plan_of(sample.silver)
    assert steps(plan, "Exchange") == 0 and "GreaterThan(cost,0.0)" in plan


def test_reports_prune_unused_columns(sample, plan_of):
    plan = plan_of(rhythm.days_without_traffic(sample.silver))
    assert "ReadSchema: struct<timestamp:bigint,cost:double>" in plan


def test_path_reports_push_filters_down_to_staged_silver(awkward, plan_of):
    plan = plan_of(paths.path_sizes(stage(awkward.silver, "silver")))
    assert "PushedFilters: [IsNotNull(conversion_id)]" in plan


def test_quality_report_uses_single_scan(sample, plan_of):
    assert steps(plan_of(profiles.quality_report(sample.bronze)), "Scan") == 1


def test_top_n_reports_avoid_global_sort(sample, plan_of):
    assert (
        steps(plan_of(performance.most_attributed(sample.silver)), "TakeOrdered") == 1
    )


def test_user_totals_are_partially_aggregated_before_shuffle(sample, plan_of):
    plan = plan_of(lengths.user_activity(sample.silver))
    assert plan.index("partial_count") < plan.index("hashpartitioning(uid")


@pytest.mark.parametrize(
    "build", [user_journeys, journey_segments, campaign_touchpoints]
)
def test_gold_table_uses_one_shuffle_and_no_join(sample, plan_of, build):
    plan = plan_of(build(sample.silver))
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, 1)
    assert not re.search("Join|Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "build", [user_journeys, journey_segments, campaign_touchpoints]
)
def test_skewed_users_are_partitioned_by_slice_without_join(
    awkward, tiny_slices, plan_of, build
):
    plan = plan_of(build(awkward.silver))
    assert re.search(r"hashpartitioning\(uid#\d+, _slice", plan)
    assert not re.search("Join|Broadcast|SinglePartition|from_json", plan)


def test_skew_handling_limits_scan_count(awkward, tiny_slices, plan_of):
    assert steps(plan_of(campaign_touchpoints(awkward.silver)), "Scan parquet") == 1
    assert steps(plan_of(user_journeys(awkward.silver)), "Scan parquet") == 2


def test_skewed_user_journeys_use_no_window(awkward, tiny_slices, plan_of):
    assert steps(plan_of(user_journeys(awkward.silver)), "Window") == 0


def test_conversion_audit_does_not_join_impressions_to_orders(
    spark, sample, sample_data, plan_of
):
    orders_df = read_input(spark, str(sample_data / "sf0.01"), "conversion_orders")
    assert "Join" not in plan_of(
        audits.find_mislabelled_conversions(sample.bronze, orders_df)
    )


def test_running_aggregates_are_not_shuffled(awkward, tiny_slices, plan_of):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)", plan_of(campaign_touchpoints(awkward.silver))
    )
    (touch_columns,) = [columns for columns in shuffle_inputs if "cost#" in columns]
    assert not re.search("journey_|_before", touch_columns)


@pytest.mark.parametrize("build", [user_journeys, campaign_touchpoints])
def test_sort_partitions_scale_with_input_size(
    awkward, tiny_slices, plan_of, monkeypatch, build
):
    monkeypatch.setattr("touchledger.operators.slicing.SORTABLE_ROWS", 10)
    partition_counts = re.findall(
        r"hashpartitioning\(uid#.*, (\d+)\)", plan_of(build(awkward.silver))
    )
    assert max(map(int, partition_counts)) >= len(awkward.billed) / 10
