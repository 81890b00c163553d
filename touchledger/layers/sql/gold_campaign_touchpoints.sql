select
    impression_id, uid, timestamp, day_number, hour_of_day, campaign, click, conversion,
    conversion_id, attribution, cost, cost_per_order_actual, cost_per_order_predicted, click_pos,
    click_nb, time_since_last_click, time_period,
    count(*) over so_far as touchpoint_position,
    lag(impression_id) over so_far is null as is_first_touch,
    lead(impression_id) over so_far is null as is_last_touch,
    count(*) over journey as total_journey_length,
    (timestamp - min(timestamp) over journey) / 86400 as days_since_first_touch,
    (max(conversion_timestamp) filter (conversion) over journey - timestamp) / 86400
        as days_until_conversion,
    cume_dist() over so_far as position_normalized,
    lag(impression_id) over exposures is not null as is_repeat_campaign,
    count(*) over exposures as campaign_exposure_count,
    if(lag(campaign) over so_far is null, false, lag(campaign) over so_far <> campaign)
        as cross_channel_flag,
    bool_or(attribution) over journey as user_has_platform_attribution,
    click and conversion as is_converting_click,
    click_pos = 0 as is_first_click_in_sequence
from (${silver_clean_impressions})
window
    journey as (partition by uid),
    so_far as (partition by uid order by timestamp, impression_id),
    exposures as (partition by uid, campaign order by timestamp, impression_id)
