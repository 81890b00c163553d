select
    impression_id,
    timestamp,
    round_even(timestamp / 86400, 0)::int as day_number,
    round_even(timestamp % 86400 / 3600, 0)::int as hour_of_day,
    uid,
    campaign,
    click = 1 as click,
    conversion = 1 as conversion,
    if(conversion_timestamp = -1, null, conversion_timestamp) as conversion_timestamp,
    if(conversion_id = '-1', null, conversion_id) as conversion_id,
    attribution = 1 as attribution,
    if(click_pos = -1, null, click_pos) as click_pos,
    if(click_nb = -1, null, click_nb) as click_nb,
    cost,
    if(attribution = 1, cpo, null) as cost_per_order_actual,
    cpo as cost_per_order_predicted,
    if(time_since_last_click = -1, null, time_since_last_click) as time_since_last_click,
    case
        when hour_of_day < 6 or hour_of_day > 22 then 'night'
        when hour_of_day < 12 then 'morning'
        when hour_of_day < 18 then 'afternoon'
        else 'evening'
    end as time_period,
    columns('^cat[1-9]')
from impressions
where cost > 0
