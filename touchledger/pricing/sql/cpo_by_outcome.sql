select
    if(
        conversion = 1,
        if(attribution = 1, 'Attributed Conversion', 'Non-Attributed Conversion'),
        if(click = 1, 'Click, No Conversion', 'No Click, No Conversion')
    ) as outcome_type,
    count(*) as row_count,
    avg(cpo) as avg_cpo,
    quantile_cont(cpo, 0.5) as median_cpo,
    avg(cost) as avg_cost
from impressions
where cost > 0
group by all
