select
    conversion_id,
    path_length as touchpoints_in_path,
    count(distinct campaign) as unique_campaigns_in_path,
    count(*) filter (click = 1) as clicks_in_path,
    path_attributed::int as platform_attributed,
    string_agg(campaign, ' -> ' order by place) as journey_path,
    sum(cost) as total_path_cost,
    avg(cpo) as avg_path_cpo
from (${path_touches})
group by all
