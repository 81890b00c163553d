select
    count(*) as paths,
    avg(path_length) as avg_touchpoints,
    stddev_samp(path_length) as stddev_touchpoints,
    min(path_length) as min_touchpoints,
    quantile_cont(path_length, 0.25) as p25_touchpoints,
    quantile_cont(path_length, 0.5) as median_touchpoints,
    quantile_cont(path_length, 0.75) as p75_touchpoints,
    max(path_length) as max_touchpoints
from (${path_touches})
where place = 1
