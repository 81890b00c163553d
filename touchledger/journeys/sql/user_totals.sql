select
    uid,
    count(*) as touchpoints,
    count(*) filter (click = 1) as clicks,
    count(distinct campaign) as campaigns,
    bool_or(conversion = 1) as converted,
    bool_or(attribution = 1) as attributed,
    sum(cost) as spend,
    max(nullif(conversion_timestamp, -1)) filter (conversion = 1) - min(timestamp) as wait
from impressions
where cost > 0
group by uid
