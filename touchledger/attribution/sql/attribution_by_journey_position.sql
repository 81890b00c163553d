with touches as (
    select
        attribution,
        lag(impression_id) over journey is null as opens,
        lead(impression_id) over journey is null as closes
    from impressions
    where cost > 0 and conversion_id <> '-1'
    window journey as (partition by uid order by timestamp, impression_id)
),
rates as (
    select
        if(opens, 'First', if(closes, 'Last', 'Middle')) as position_type,
        count(*) as total_impressions,
        count(*) filter (attribution = 1) as attributed_impressions,
        100 * attributed_impressions / total_impressions as attribution_rate
    from touches
    where not (opens and closes)
    group by position_type
),
favoured as (select position_type from rates where attribution_rate > 70)
select
    *,
    case
        when 'Last' in (from favoured) then 'last_touch'
        when 'First' in (from favoured) then 'first_touch'
        else 'other'
    end as verdict
from rates
