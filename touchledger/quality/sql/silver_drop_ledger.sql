with lost as (
    select conversion_id as lost_id from impressions where conversion_id <> '-1'
    except
    select conversion_id from impressions where cost > 0
)
select
    round_even(timestamp / 86400, 0)::int as day_number,
    case sign(cost)
        when 1 then 'kept' when 0 then 'zero_cost' when -1 then 'negative_cost' else 'null_cost'
    end as fate,
    count(*) as impressions,
    count(*) filter (conversion = 1) as conversions,
    count(*) filter (attribution = 1) as attributed_conversions,
    count(distinct lost_id) as lost_conversion_ids
from impressions left join lost on conversion_id = lost_id
group by all
