with listed as (
    select
        campaign,
        row_number() over (order by round(stddev_samp(cpo), 9) desc, campaign nulls last)::int
            as campaign_rank,
        count(*) as impressions,
        avg(cpo) as avg_cpo,
        stddev_samp(cpo) as stddev_cpo,
        min(cpo) as min_cpo,
        max(cpo) as max_cpo
    from impressions
    where cost > 0
    group by campaign
    having count(*) > 100
    qualify campaign_rank <= 20
)
select
    *,
    max_cpo - min_cpo as cpo_range,
    count(*) filter (stddev_cpo > 0.01) over () as high_variance_campaigns,
    if(high_variance_campaigns > count(*) over () / 2, 'impression_level', 'campaign_level')
        as verdict
from listed
