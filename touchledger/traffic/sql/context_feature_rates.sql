select
    feature,
    feature_value,
    count(*) as impressions,
    count(*) filter (click = 1) as clicks,
    count(*) filter (conversion = 1) as conversions,
    sum(cost) as spend,
    100 * avg(click) as ctr,
    100 * avg(conversion) as cvr
from impressions
unpivot include nulls (
    feature_value for feature in (cat1, cat2, cat3, cat4, cat5, cat6, cat7, cat8, cat9)
)
where cost > 0
group by all
