select
    uid, first_timestamp, last_timestamp, first_touch_campaign, last_touch_campaign,
    total_impressions, total_clicks, total_cost, unique_campaigns, converted, platform_attributed,
    conversion_timestamp
from (${gold_user_journeys})
join (
    select uid as owner, max(timestamp) as last_timestamp
    from impressions
    where cost > 0
    group by uid
) on uid is not distinct from owner
