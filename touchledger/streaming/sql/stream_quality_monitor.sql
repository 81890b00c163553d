select
    timestamp // 3600 * 3600 as hour_start,
    count(*) as total_rows,
    count(*) - count(uid) as null_uids,
    count(*) filter (cost < 0) as negative_costs,
    count(*) filter (cost <= 0 or cost is null) as dropped_rows,
    count(*) filter (attribution = 1 and cpo = -1) as bad_attribution_records,
    null_uids + negative_costs = 0 as meets_expectations
from impressions
group by hour_start
