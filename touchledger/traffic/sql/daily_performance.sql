select
    day_number,
    count(*) as impressions,
    count(*) filter (conversion) as conversions,
    count(*) filter (attribution) as attributed_conversions,
    100 * conversions / count(*) as cvr,
    sum(cost) as daily_spend
from (${silver_clean_impressions})
group by day_number
