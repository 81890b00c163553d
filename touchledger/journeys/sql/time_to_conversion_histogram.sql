select
    bin_no,
    nullif(bin_no, -1) * 3.36::double as start_hours,
    start_hours + 3.36 as end_hours,
    count(*) as users
from (
    select if(wait < 0, -1, least(wait // 12096, 49))::int as bin_no
    from (${user_totals})
    where wait <= 604800
)
group by bin_no
