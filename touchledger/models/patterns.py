"""Extract patterns from ordered journeys and attribute their value to individual touches.

A *touch type* is a combination of campaign and click flag. A journey's patterns record

- for each touch type, whether it *occurs*, *follows* some touch, or *precedes* some touch;
- whether the number of touches or clicks reaches a threshold;
- whether the time gap between two of its touches reaches a threshold.

Patterns are binary features, so even the very long journey of a shared device has few of them. The
subsets of touches that match a pattern are simple enough to compute exact Shapley values from
running sums. All values derive from one game: a coalition wins if it contains touch j and none of
j's m *competitors*. Its Shapley value is 1 / (m + 1) for j and -1 / (m * (m + 1)) per competitor.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.clock import DAY, HOUR, WEEK
from touchledger.functions.touches import is_on_conversion_path, touch_struct
from touchledger.operators.running import (
    agg_preceding,
    agg_group,
    previous_row,
    with_sliced_window_columns,
)
from touchledger.operators.slicing import (
    SORT_PREFIX_COLUMN,
    plan_slices,
    repartition_by_keys,
)
from touchledger.schemas import TOUCH_ORDER

# A journey is either a conversion path or all of a user's touches that are not on any path.
JOURNEY_KEYS = ("conversion_id", "unconverted_uid")
TOUCH_TYPE_KEYS = ("campaign", "click")

OCCURS, FOLLOWS, PRECEDES = ROLES = range(3)
COUNT_THRESHOLDS = (
    *(("touches", threshold) for threshold in (1, 2, 3, 5, 9)),
    *(("clicks", threshold) for threshold in (1, 2, 3)),
)
GAP_THRESHOLDS = (60, HOUR, 6 * HOUR, DAY, WEEK)

# Pattern kinds are numbered in order: each role without and with a click, then counts, then gaps.
COUNT_KIND_OFFSET = 2 * len(ROLES)
GAP_KIND_OFFSET = COUNT_KIND_OFFSET + len(COUNT_THRESHOLDS)
NUM_PATTERN_KINDS = GAP_KIND_OFFSET + len(GAP_THRESHOLDS)

# Maps a pattern kind to its value. For role patterns, the value may depend on the row's campaign.
PatternValueFn = Callable[[Column | int], Column]


def journey_patterns(silver: DataFrame) -> DataFrame:
    """Return one row per journey with its `patterns`: a `kind` each and, for roles, a `campaign`."""
    touches = silver.withColumn(
        "unconverted_uid", F.when(~is_on_conversion_path(), F.col("uid"))
    )
    # Aggregating before the shuffle costs two extra sorts, which only pays off for oversized journeys.
    slices = plan_slices(touches, JOURNEY_KEYS, TOUCH_ORDER)
    if slices is None:
        journeys = _summarize_journeys(touches.repartition(*JOURNEY_KEYS))
    else:
        unsliced_df = repartition_by_keys(
            touches.where(~slices.is_cut), *JOURNEY_KEYS, total_rows=slices.total_rows
        )
        journeys = _summarize_journeys(unsliced_df).unionByName(
            _summarize_journeys(touches.where(slices.is_cut))
        )
    first, last = F.col("first"), F.col("last")

    def pattern_if(condition: Column, kind: Column, campaign: Column) -> Column:
        singleton = F.array(F.struct(kind.alias("kind"), campaign.alias("campaign")))
        return F.when(condition, singleton).otherwise(F.array())

    def build_role_patterns(touch_type: Column) -> Column:
        conditions = {
            OCCURS: F.lit(True),
            FOLLOWS: touch_type["last"] > first,
            PRECEDES: touch_type["first"] < last,
        }
        kinds = [_role_kind(role, touch_type["click"]) for role in ROLES]
        return F.concat(
            *(
                pattern_if(conditions[role], kinds[role], touch_type["campaign"])
                for role in ROLES
            )
        )

    threshold_checks = [
        *(F.col(name) >= threshold for name, threshold in COUNT_THRESHOLDS),
        *(last["timestamp"] - first["timestamp"] >= gap for gap in GAP_THRESHOLDS),
    ]
    null_campaign = F.lit(None).cast("string")
    threshold_patterns = [
        pattern_if(check, F.lit(kind), null_campaign)
        for kind, check in enumerate(threshold_checks, COUNT_KIND_OFFSET)
    ]
    patterns = F.concat(
        F.flatten(F.transform("sorts", build_role_patterns)), *threshold_patterns
    )
    return journeys.select(*JOURNEY_KEYS, patterns.alias("patterns"))


def with_shapley_value(touches: DataFrame, value_fn: PatternValueFn) -> DataFrame:
    """Add `shapley_value`, `touch_position` and `gap_seconds` to staged conversion path touches.

    A coalition's value is the total value of the patterns it would match as a standalone journey.
    """
    role_count_df = _shapley_from_roles_and_counts(touches, value_fn)
    return role_count_df.join(
        _shapley_from_gaps(touches, value_fn), "impression_id"
    ).select(
        *touches.columns,
        "touch_position",
        "gap_seconds",
        (F.col("value") + F.col("gap_value")).alias("shapley_value"),
    )


def _summarize_journeys(touches: DataFrame) -> DataFrame:
    """Aggregate each journey's counts and first/last touch, with first/last per type in `sorts`."""
    touch_types = touches.groupBy(
        F.xxhash64(*JOURNEY_KEYS).alias(SORT_PREFIX_COLUMN),
        *JOURNEY_KEYS,
        *TOUCH_TYPE_KEYS,
    ).agg(
        F.count("*").alias("n"),
        F.min(touch_struct()).alias("first"),
        F.max(touch_struct()).alias("last"),
    )
    return touch_types.groupBy(SORT_PREFIX_COLUMN, *JOURNEY_KEYS).agg(
        F.collect_list(F.struct(*TOUCH_TYPE_KEYS, "first", "last")).alias("sorts"),
        F.sum("n").alias("touches"),
        F.sum(F.col("n") * F.col("click").cast("int")).alias("clicks"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


def _role_kind(role: int, click: Column) -> Column:
    return 2 * role + click.cast("int")


def _share_per_competitor(value: Column, num_competitors: Column) -> Column:
    return F.zeroifnull(F.try_divide(value / (num_competitors + 1), num_competitors))


def _shapley_from_roles_and_counts(
    touches: DataFrame, value_fn: PatternValueFn
) -> DataFrame:
    """Compute each touch's Shapley value from the role and count patterns.

    A touch type that occurs matches FOLLOWS unless it has a single touch and that touch is first.
    A touch's competitors are therefore the other touches of its type and all earlier touches.
    PRECEDES is symmetric.
    """
    path_keys = ["conversion_id"]
    one = F.lit(1)
    click = F.col("click")
    slices = plan_slices(touches, path_keys, TOUCH_ORDER)
    count_aggs = {
        "last_touch": previous_row("timestamp"),
        "before": agg_preceding(F.sum, one),
        "touches": agg_group(F.sum, one),
        "clicks": agg_group(F.sum, click.cast("int")),
        "alike_before": agg_preceding(F.sum, one, TOUCH_TYPE_KEYS),
        "alike": agg_group(F.sum, one, TOUCH_TYPE_KEYS),
    }
    counts_df = with_sliced_window_columns(
        touches, path_keys, TOUCH_ORDER, slices, count_aggs
    )

    type_count = F.col("alike")
    other_types_before = F.zeroifnull("before") - F.zeroifnull("alike_before")
    num_competitors = {
        FOLLOWS: type_count - 1 + other_types_before,
        PRECEDES: F.col("touches") - 1 - other_types_before,
    }
    role_values = [value_fn(_role_kind(role, click)) for role in ROLES]
    follows_share, precedes_share = (
        _share_per_competitor(role_values[role], num_competitors[role])
        for role in (FOLLOWS, PRECEDES)
    )
    share_aggs = {
        "back": agg_group(F.sum, follows_share),
        "back_before": agg_preceding(F.sum, follows_share),
        "back_alike_before": agg_preceding(F.sum, follows_share, TOUCH_TYPE_KEYS),
        "ahead_before": agg_preceding(F.sum, precedes_share),
        "ahead_alike": agg_group(F.sum, precedes_share, TOUCH_TYPE_KEYS),
        "ahead_alike_before": agg_preceding(F.sum, precedes_share, TOUCH_TYPE_KEYS),
    }
    shares_df = with_sliced_window_columns(
        counts_df, path_keys, TOUCH_ORDER, slices, share_aggs
    )

    totals = {name: F.zeroifnull(name) for name in share_aggs}
    contributions = [
        role_values[OCCURS] / type_count,
        *(
            role_values[role] * (1 / type_count - 1 / (num_competitors[role] + 1))
            for role in num_competitors
        ),
        totals["back"]
        - totals["back_before"]
        - follows_share
        + totals["back_alike_before"],
        totals["ahead_alike"]
        - totals["ahead_alike_before"]
        - precedes_share
        + totals["ahead_before"],
    ]
    is_counted = {"touches": F.lit(True), "clicks": click}
    for kind, (name, threshold) in enumerate(COUNT_THRESHOLDS, COUNT_KIND_OFFSET):
        contributes = is_counted[name] & (F.col(name) >= threshold)
        contributions.append(
            F.when(contributes, value_fn(kind) / F.col(name)).otherwise(0.0)
        )
    return shares_df.select(
        *touches.columns,
        (F.zeroifnull("before") + 1).alias("touch_position"),
        (F.col("timestamp") - F.col("last_touch.timestamp")).alias("gap_seconds"),
        sum(contributions).alias("value"),
    )


def _shapley_from_gaps(touches: DataFrame, value_fn: PatternValueFn) -> DataFrame:
    """Compute each touch's Shapley value from the gap patterns.

    A gap pattern is absent only if no touch is at least that long after the first. A touch's
    competitors are therefore all earlier touches and all touches at least one gap later. To avoid a
    range join, each touch adds a marker row per gap to the path's timeline, shifted by that gap.
    """
    path_keys = ["conversion_id"]
    order_cols = ["moment", "is_touch", "impression_id"]
    gap = F.col("gap")
    gap_offsets = F.posexplode(F.lit([*GAP_THRESHOLDS, 0])).alias("gap_no", "gap")
    timeline = touches.select(*path_keys, *TOUCH_ORDER, gap_offsets).withColumns(
        {"moment": F.col("timestamp") + gap, "is_touch": (gap == 0).cast("int")}
    )
    slices = plan_slices(timeline, path_keys, order_cols)
    count_aggs = {
        "touches": agg_group(F.sum, F.col("is_touch")),
        "passed": agg_preceding(F.sum, F.col("is_touch")),
        "before": agg_preceding(F.sum, F.lit(1), ["gap"]),
    }
    counts_df = with_sliced_window_columns(
        timeline, path_keys, order_cols, slices, count_aggs
    )

    gap_values = F.array(
        *(value_fn(kind) for kind in range(GAP_KIND_OFFSET, NUM_PATTERN_KINDS)),
        F.lit(0.0),
    )
    pattern_value = gap_values[F.col("gap_no")]
    num_competitors = F.zeroifnull("before") + F.col("touches") - F.zeroifnull("passed")
    share = _share_per_competitor(pattern_value, num_competitors)
    share_aggs = {
        "echoed": agg_preceding(F.sum, share),
        "shares": agg_group(F.sum, share, ["gap"]),
        "shares_before": agg_preceding(F.sum, share, ["gap"]),
    }
    shares_df = with_sliced_window_columns(
        counts_df, path_keys, order_cols, slices, share_aggs
    )

    later_shares = F.col("shares") - F.zeroifnull("shares_before") - share
    marker_value = (
        pattern_value * (1 / F.col("touches") - 1 / (num_competitors + 1))
        + later_shares
    )
    value = F.when(gap == 0, F.zeroifnull("echoed")).otherwise(marker_value)
    return shares_df.groupBy("impression_id").agg(F.sum(value).alias("gap_value"))
