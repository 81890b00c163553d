select
    campaign,
    rank() over (order by cvr desc)::int as cvr_rank,
    impressions, users, clicks, conversions, attributed_conversions, distinct_conversions,
    total_cost, cvr, cpc, cpa
from (${campaign_totals})
