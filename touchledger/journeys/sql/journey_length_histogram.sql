select
    touchpoints,
    converted,
    count(*) as users,
    count(*) filter (attributed) as attributed_users,
    sum(clicks)::bigint as total_clicks,
    sum(spend) as total_cost
from (${user_totals})
where touchpoints <= 20
group by all
