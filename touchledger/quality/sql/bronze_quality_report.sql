select
    count(*) - count(uid) as null_uids,
    count(*) filter (cost < 0) as negative_costs,
    count(*) filter (attribution = 1 and cpo = -1) as bad_attribution_records,
    count(*) as total_rows,
    count(distinct uid) as distinct_users,
    count(distinct campaign) as distinct_campaigns,
    count(*) filter (conversion = 1) as total_conversions,
    count(*) filter (attribution = 1) as attributed_conversions,
    count(distinct conversion_id) filter (conversion_id <> '-1') as distinct_conversion_ids,
    min(timestamp) as min_timestamp,
    max(timestamp) as max_timestamp,
    max_timestamp - min_timestamp as timestamp_duration,
    attributed_conversions / nullif(total_conversions, 0) as attributed_share
from impressions
