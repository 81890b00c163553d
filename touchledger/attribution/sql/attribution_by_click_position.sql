select
    ['No Click', 'First Click', 'Second Click', '3rd-4th Click', '5+ Clicks'][sort_order + 1]
        as click_position,
    sort_order,
    count(*) as impression_count,
    count(*) filter (conversion = 1) as conversions,
    count(*) filter (attribution = 1) as attributed_conversions,
    100 * attributed_conversions / nullif(conversions, 0) as attribution_rate
from (
    select *, if(abs(click_pos) <= 1, click_pos + 1, if(click_pos > 3, 4, 3))::int as sort_order
    from impressions
    where cost > 0
)
group by sort_order
