select
    if(campaigns >= 4, '4+', campaigns::varchar) as campaigns_seen,
    count(*) as users,
    count(*) filter (converted) as converters,
    100 * converters / users as conversion_rate,
    100 * converters / nullif(sum(converters) over (), 0) as pct_of_converters
from (${user_totals})
group by campaigns_seen
