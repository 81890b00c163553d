with touches as (
    select
        *,
        row_number() over journey as place,
        timestamp - lag(timestamp, 1, timestamp) over journey as gap
    from (${silver_clean_impressions})
    window journey as (partition by uid order by timestamp, impression_id)
)
select
    uid,
    min(day_number) as first_touch_day,
    max(day_number) as last_touch_day,
    last_touch_day - first_touch_day as journey_length_days,
    min(timestamp) as first_timestamp,
    max(conversion_timestamp) filter (conversion) as conversion_timestamp,
    max(conversion_timestamp) filter (conversion) - first_timestamp as time_to_conversion_seconds,
    count(*) as total_impressions,
    count(*) filter (click) as total_clicks,
    sum(cost) as total_cost,
    bool_or(conversion) as converted,
    bool_or(attribution) as platform_attributed,
    sum(cost_per_order_actual) as actual_cpo_sum,
    avg(cost_per_order_predicted) as avg_predicted_cpo,
    max(click_nb) as total_clicks_before_conversion,
    string_agg(campaign, '|' order by place) as campaign_sequence,
    string_agg(if(click, '1', '0'), '|' order by place) as click_sequence,
    string_agg(gap, '|' order by place) filter (uid is not null) as time_gaps_seconds,
    string_agg(distinct conversion_id, '|' order by conversion_id) as conversion_ids,
    count(distinct campaign) as unique_campaigns,
    arg_min_null(campaign, place) as first_touch_campaign,
    arg_max_null(campaign, place) as last_touch_campaign,
    unique_campaigns > 1 as cross_channel_journey,
    journey_length_days / greatest(total_impressions - 1, 1) as avg_days_between_touches,
    if(platform_attributed, total_cost, null) as user_acquisition_cost
from touches
group by uid
