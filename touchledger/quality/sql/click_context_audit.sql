with recomputed as (
    select
        *,
        if(conversion_id <> '-1' and click = 1, sum(click) over path_so_far - 1, -1) as position,
        if(conversion_id <> '-1', sum(click) over (partition by conversion_id), -1) as clicks,
        timestamp - max(timestamp) filter (click = 1 and uid is not null) over past as elapsed
    from impressions
    window
        path_so_far as (partition by conversion_id order by timestamp, impression_id),
        past as (
            partition by uid order by timestamp range between unbounded preceding and 1 preceding
        )
),
checked (impression_id, column_name, logged_value, expected_value) as (
    select impression_id, 'click_pos', click_pos, position::bigint from recomputed
    union all
    select impression_id, 'click_nb', click_nb, clicks::bigint from recomputed
    union all
    select impression_id, 'time_since_last_click', time_since_last_click, elapsed from recomputed
)
select * from checked where logged_value <> expected_value
