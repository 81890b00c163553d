with ranked as (
    select
        *,
        row_number() over (partition by campaign order by cost, impression_id) - 1 as place,
        count(*) over (partition by campaign) as size
    from impressions
    where cost > 0
)
select
    campaign,
    (1 + 10 * place // size)::int as decile,
    count(*) as impressions,
    min(cost) as min_cost,
    max(cost) as max_cost,
    sum(cost) as spend,
    count(*) filter (conversion = 1) as conversions,
    count(*) filter (attribution = 1) as attributed_conversions,
    100 * conversions / count(*) as cvr,
    spend / nullif(attributed_conversions, 0) as cpa
from ranked
group by campaign, decile
