select
    bin_no,
    nullif(bin_no, -1) * 0.006::double as bin_start,
    bin_start + 0.006 as bin_end,
    count(*) as impressions
from (
    select if(cpo < 0, -1, least(floor(round(cpo / 0.006, 9)), 99))::int as bin_no
    from impressions
    where cost > 0 and cpo < 0.6
)
group by bin_no
