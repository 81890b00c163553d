select
    sum(cost) as total_spend,
    count(*) filter (attribution = 1) as attributed_conversions,
    total_spend / nullif(attributed_conversions, 0) as actual_cpa,
    avg(cpo) filter (attribution = 1) as avg_predicted_cpo_for_attributed,
    avg(cpo) as overall_avg_cpo,
    100 * (avg_predicted_cpo_for_attributed - actual_cpa) / actual_cpa as gap_pct,
    case gap_pct > 0 when true then 'conservative' when false then 'aggressive' end as verdict
from impressions
where cost > 0
