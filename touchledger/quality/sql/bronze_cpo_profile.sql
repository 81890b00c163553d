select
    (max(timestamp) - min(timestamp)) / 86400 as duration_days,
    avg(cpo) filter (attribution = 1) as avg_cpo_attributed,
    avg(cpo) filter (attribution = 0) as avg_cpo_not_attributed,
    min(cpo) as min_cpo,
    max(cpo) as max_cpo
from impressions
