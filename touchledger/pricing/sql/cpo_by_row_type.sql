select
    ['Attributed (Actual CPO)', 'Converted but Not Attributed', 'No Conversion'][sort_order]
        as row_type,
    sort_order,
    count(*) as row_count,
    avg(cpo) filter (attribution = 1) as avg_actual_cpo,
    avg(cpo) as avg_predicted_cpo,
    min(cpo) as min_cpo,
    max(cpo) as max_cpo,
    stddev_samp(cpo) as stddev_cpo
from (select *, if(attribution = 1, 1, 3 - conversion) as sort_order from impressions)
where cost > 0
group by sort_order
