with steps as (
    select *, lag(campaign) over (partition by conversion_id order by place) as came_from
    from (${path_touches})
    where campaign is not null
),
paths as (
    select
        string_agg(campaign, ' -> ' order by place) filter (campaign is distinct from came_from)
            as path_pattern,
        bool_or(attribution = 1) as attributed,
        sum(cost) as path_cost
    from steps
    group by conversion_id
)
select
    path_pattern,
    row_number() over (order by count(*) desc, path_pattern)::int as pattern_rank,
    count(*) as conversions,
    count(*) filter (attributed) as attributed_conversions,
    avg(path_cost) as avg_path_cost,
    100 * conversions / sum(conversions) over () as pct_of_conversions
from paths
group by path_pattern
qualify pattern_rank <= 100
