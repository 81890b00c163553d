select
    *,
    row_number() over (partition by conversion_id order by timestamp, impression_id) as place,
    count(*) over (partition by conversion_id) as path_length,
    bool_or(attribution = 1) over (partition by conversion_id) as path_attributed
from impressions
where cost > 0 and conversion_id <> '-1'
