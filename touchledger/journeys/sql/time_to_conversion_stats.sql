select
    count(wait) as converters,
    avg(wait) / 3600 as avg_hours,
    stddev_samp(wait) / 3600 as stddev_hours,
    min(wait) / 3600 as min_hours,
    quantile_cont(wait, 0.25) / 3600 as p25_hours,
    quantile_cont(wait, 0.5) / 3600 as median_hours,
    quantile_cont(wait, 0.75) / 3600 as p75_hours,
    max(wait) / 3600 as max_hours,
    median_hours / 24 as median_days
from (${user_totals})
