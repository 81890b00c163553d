select
    campaign,
    row_number() over (order by attribution_rate desc, campaign nulls last)::int as campaign_rank,
    impressions, conversions, attributed_conversions, attribution_rate, ctr
from (${campaign_totals})
where conversions >= 10
qualify campaign_rank <= 20
