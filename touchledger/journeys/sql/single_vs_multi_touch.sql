select
    if(touchpoints > 1, 'Multi-Touch', 'Single-Touch') as journey_type,
    count(*) as total_users,
    count(*) filter (converted) as conversions,
    count(*) filter (attributed) as attributed_conversions,
    100 * conversions / total_users as conversion_rate,
    100 * attributed_conversions / nullif(conversions, 0) as attribution_rate,
    100 * total_users / sum(total_users) over () as pct_of_users,
    100 * conversions / nullif(sum(conversions) over (), 0) as pct_of_converters
from (${user_totals})
group by journey_type
