with days as (
    select campaign, round(sum(cost), 9) as spend, count(*) filter (conversion) as conversions
    from (${silver_clean_impressions})
    where campaign is not null
    group by campaign, day_number
    having conversions > 0 and spend > 0
)
select
    campaign,
    count(*) as days_used,
    if(count(distinct conversions) = 1, 0, regr_slope(ln(conversions), ln(spend))) as elasticity,
    pow(2, elasticity) as doubling_factor,
    round(elasticity, 9) < 1 as diminishing
from days
group by campaign
having days_used >= 3 and count(distinct spend) > 1
