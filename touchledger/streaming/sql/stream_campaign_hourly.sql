select
    campaign,
    timestamp // 3600 * 3600 as hour_start,
    count(*) as impressions,
    count(*) filter (click = 1) as clicks,
    count(*) filter (conversion = 1) as conversions,
    count(*) filter (attribution = 1) as attributed_conversions,
    sum(cost) as spend,
    spend / nullif(attributed_conversions, 0) as cpa
from (${impression_content_dedup})
where cost > 0
group by campaign, hour_start
