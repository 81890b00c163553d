with earnings as (
    select campaign as closer, count(*) as paths, sum(revenue) as earned
    from (${path_touches})
    left join (select distinct conversion_id, revenue from conversion_orders) using (conversion_id)
    where place = path_length
    group by campaign
)
select
    campaign,
    total_cost as spend,
    coalesce(paths, 0) as conversions,
    coalesce(earned, 0) as revenue,
    revenue / spend as roas,
    revenue - spend as profit,
    round(profit, 9) > 0 as profitable,
    sum(revenue) over () / sum(spend) over () as overall_roas
from (${campaign_totals}) left join earnings on campaign is not distinct from closer
