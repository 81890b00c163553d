select
    conversion_id,
    count(*) as impressions,
    count(distinct uid) as users,
    count(distinct conversion_timestamp) filter (conversion_timestamp <> -1) as conversion_times,
    count(*) filter (conversion = 0) as unflagged_rows,
    count(*) filter (conversion_timestamp = -1) as untimed_rows,
    count(*) filter (
        conversion_timestamp <> -1
        and (conversion_timestamp < timestamp or conversion_timestamp > timestamp + 2592000)
    ) as outside_window_rows,
    count(distinct attribution) = 2 as mixed_attribution
from impressions
where conversion_id <> '-1'
group by conversion_id
having users > 1
    or conversion_times > 1
    or unflagged_rows + untimed_rows + outside_window_rows > 0
    or mixed_attribution
