select
    ['0-1 hours', '1-6 hours', '6-24 hours', '1-3 days', '3-7 days', '7+ days'][sort_order]
        as time_window,
    sort_order,
    count(*) as conversions,
    100 * conversions / sum(conversions) over () as pct_of_conversions
from (
    select 1 + len([edge for edge in [1, 6, 24, 72, 168] if wait > 3600 * edge])::int as sort_order
    from (${user_totals})
    where wait is not null
)
group by sort_order
