with silver as (${silver_clean_impressions})
select
    day_number % 7 as week_slot,
    count(distinct day_number) as days_observed,
    count(*) as impressions,
    count(*) filter (conversion) as conversions,
    sum(cost) as spend,
    count(*) / days_observed as impressions_per_day,
    100 * conversions / count(*) as cvr,
    cvr / (select nullif(100 * avg(conversion::int), 0) from silver) as cvr_lift
from silver
group by week_slot
