select
    campaign,
    count(*) as impressions,
    count(distinct uid) as users,
    count(*) filter (click = 1) as clicks,
    count(*) filter (conversion = 1) as conversions,
    count(*) filter (attribution = 1) as attributed_conversions,
    count(distinct conversion_id) filter (conversion_id <> '-1') as distinct_conversions,
    sum(cost) as total_cost,
    avg(cpo) as avg_cpo,
    avg(cpo) filter (attribution = 1) as avg_attributed_cpo,
    100 * clicks / count(*) as ctr,
    100 * conversions / count(*) as cvr,
    100 * attributed_conversions / nullif(conversions, 0) as attribution_rate,
    total_cost / nullif(clicks, 0) as cpc,
    total_cost / nullif(attributed_conversions, 0) as cpa
from impressions
where cost > 0
group by campaign
