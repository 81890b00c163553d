select
    case converted when true then 'Converted' when false then 'Not Converted' else 'All' end
        as status,
    count(*) as user_count,
    avg(touchpoints) as avg_touchpoints,
    stddev_samp(touchpoints) as stddev_touchpoints,
    min(touchpoints) as min_touchpoints,
    quantile_cont(touchpoints, 0.25) as p25_touchpoints,
    quantile_cont(touchpoints, 0.5) as median_touchpoints,
    quantile_cont(touchpoints, 0.75) as p75_touchpoints,
    max(touchpoints) as max_touchpoints
from (${user_totals})
group by rollup (converted)
having user_count > 0
