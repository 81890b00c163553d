with listed as (
    select
        campaign,
        row_number() over (order by round(cpa, 9), campaign nulls last)::int as campaign_rank,
        impressions, attributed_conversions, total_cost, cpa, avg_cpo
    from (${campaign_totals})
    where attributed_conversions >= 10
    qualify campaign_rank <= 30
)
select
    * exclude (low, high),
    total_cost / impressions as avg_impression_cost,
    avg_cpo - cpa as cpo_cpa_diff,
    if(low = high, 0, least(floor(50 * (cpa - low) / (high - low)), 49))::int as cpa_bin
from (select *, min(cpa) over () as low, max(cpa) over () as high from listed)
