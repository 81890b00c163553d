select
    campaign,
    least(sighting, 20)::int as exposure,
    count(*) as impressions,
    count(*) filter (click = 1) as clicks,
    count(*) filter (conversion = 1) as conversions,
    sum(cost) as spend,
    100 * avg(click) as ctr,
    100 * avg(conversion) as cvr
from (
    select
        *,
        row_number() over (partition by uid, campaign order by timestamp, impression_id) as sighting
    from impressions
    where cost > 0 and uid is not null and campaign is not null
)
group by all
