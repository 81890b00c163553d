with campaigns as (
    select
        campaign,
        impressions,
        total_cost as spend,
        1000 * spend / impressions as cpm,
        quantile_cont(spend, [0.25, 0.75]) over () as spends,
        quantile_cont(cpm, [0.25, 0.75]) over () as cpms
    from (${campaign_totals})
)
select
    campaign,
    impressions,
    spend,
    100 * spend / sum(spend) over () as spend_pct,
    case
        when round(spend, 9) > round(spends[2], 9) then 'high'
        when round(spend, 9) < round(spends[1], 9) then 'low'
        else 'mid'
    end as spend_tier,
    cpm,
    cpms[2] + 1.5 * (cpms[2] - cpms[1]) as cpm_fence,
    round(cpm, 9) > round(cpm_fence, 9) as is_cpm_outlier
from campaigns
