select nullif(columns(*), 'nan'::double)
from (
    select
        corr(cpo, conversion) as cpo_conversion_corr,
        corr(cpo, attribution) as cpo_attribution_corr,
        corr(cpo, click) as cpo_click_corr,
        corr(cost, conversion) as cost_conversion_corr,
        corr(cost, attribution) as cost_attribution_corr
    from impressions
    where cost > 0
)
