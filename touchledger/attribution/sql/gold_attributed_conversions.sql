select
    conversion_id,
    campaign,
    count(*) as touches,
    bool_or(place = 1)::double as first_touch_credit,
    bool_or(place = path_length)::double as last_touch_credit,
    touches / any_value(path_length) as linear_credit,
    1 / count(*) over (partition by conversion_id) as shapley_credit,
    any_value(path_attributed) as platform_attributed
from (${path_touches})
group by conversion_id, campaign
