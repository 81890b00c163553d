select
    campaign,
    row_number() over (order by attributed_conversions desc, campaign nulls last)::int
        as campaign_rank,
    impressions, clicks, conversions, attributed_conversions, total_cost, avg_cpo,
    ctr, cvr, attribution_rate, cpa
from (${campaign_totals})
where impressions > 1000
qualify campaign_rank <= 20
