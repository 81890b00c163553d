select
    count(*) as total_impressions,
    count(distinct uid) as unique_users,
    count(distinct campaign) as unique_campaigns,
    min(timestamp) as min_timestamp,
    max(timestamp) as max_timestamp,
    (max_timestamp - min_timestamp) / 86400 as duration_days,
    round_even(max_timestamp / 86400, 0)::int as max_day_number,
    count(*) filter (click = 1) as total_clicks,
    count(*) filter (conversion = 1) as total_conversions,
    count(*) filter (attribution = 1) as attributed_conversions,
    count(distinct conversion_id) filter (conversion_id <> '-1') as unique_conversion_ids
from impressions
where cost > 0
