select
    count(cpo) as total_records,
    mean(cpo) as avg_cpo,
    quantile_cont(cpo, 0.5) as median_cpo,
    stddev_samp(cpo) as stddev_cpo,
    min(cpo) as min_cpo,
    max(cpo) as max_cpo,
    quantile_cont(cpo, 0.25) as p25_cpo,
    quantile_cont(cpo, 0.75) as p75_cpo
from impressions
where cost > 0
