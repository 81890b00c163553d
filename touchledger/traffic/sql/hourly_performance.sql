select
    hour_of_day,
    time_period,
    count(*) as impressions,
    count(*) filter (click) as clicks,
    count(*) filter (conversion) as conversions,
    count(*) filter (attribution) as attributed_conversions,
    100 * clicks / count(*) as ctr,
    100 * conversions / count(*) as cvr,
    avg(cost) as avg_cost,
    avg(cost_per_order_predicted) as avg_cpo
from (${silver_clean_impressions})
group by hour_of_day, time_period
